"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

Each document is scanned with sliding windows of roughly the item lengths, and each window's words are fingerprinted
with SimHash. A multi-index hash table returns all item windows within the Hamming radius. A candidate is a match if
that region of the document contains enough of the item's shingles, weighted by inverse document frequency (IDF)
across benchmark items.

Window sizes are rounded down to a few geometrically spaced values, with a stride of a quarter of the size. Each item
is indexed by all of its windows of that size, so an exact copy always produces an identical fingerprint. The radius
allows for edited copies. The index is broadcast, so the search never shuffles the corpus.

Tokenisation lowercases A-Z and treats ASCII punctuation as whitespace. Null and blank texts never match, nor do
items shorter than one shingle. Duplicate input rows produce a single result row.
"""

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from quartercast.llm.documents import select_id_and_text
from quartercast.llm.simhash import HammingIndex, WindowHasher
from quartercast.llm.tasks import map_documents, make_text_udf
from quartercast.llm.words import WHITE_SPACE, Words, window_hashes
from quartercast.llm.workspace import workspace
from quartercast.sources.scratch import materialize

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_WINDOW_GROWTH_FACTOR = 1.3
_MAX_WORD_WEIGHT = 4
_WEIGHT_BUCKETS = 1 << 20
_WORDS_PER_BATCH = 1 << 15

_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_DDL = "array<struct<item_id long, similarity double, start long, end long>>"


@dataclass(frozen=True)
class MatchSettings:
    """Matching parameters. A match must contain at least ``threshold`` of an item's ``width``-word shingles by weight.

    Candidates are 64-bit fingerprints within Hamming distance ``radius``. Each index covers up to roughly
    ``index_bytes`` of item text; a larger benchmark needs multiple passes over the corpus but gives the same result.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 11
    index_bytes: int = 500_000

    def __post_init__(self):
        if min(self.width, self.index_bytes) < 1 or not (
            0 < self.threshold <= 1 and 0 <= self.radius < 16
        ):
            raise ValueError(
                f"sizes must be positive, the threshold in (0, 1] and the radius below 16: {self}"
            )


@dataclass(frozen=True)
class BenchmarkFrequencies:
    """Frequencies over all ``n_items`` benchmark items. ``holders`` stores item counts for shared shingles only."""

    n_items: int
    word_weights: np.ndarray
    holders: Mapping[int, int]

    def weigh(self, shingles: np.ndarray) -> dict[int, float]:
        """Return the IDF weight of each distinct shingle in ``shingles``."""
        return {
            shingle: math.log1p(self.n_items / self.holders.get(shingle, 1))
            for shingle in shingles.tolist()
        }


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (item_id, text), omitting clean documents.

    The columns are doc_id, item_id, and the best match's similarity, start and end (byte offsets into the text).
    """
    df = select_id_and_text(docs)
    match_dfs = [
        materialize(df.select("doc_id", F.inline(_build_matches_column(df, index))))
        for index in _iter_broadcast_indexes(benchmark, settings)
    ]
    best_match = F.max_by(
        F.struct("similarity", "start", "end"),
        F.struct("similarity", -F.col("start"), "end"),
    )
    matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
    )
    return matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item. Rows are checked independently, regardless of id."""
    for i, index in enumerate(_iter_broadcast_indexes(benchmark, settings)):
        docs = materialize(docs) if i else docs
        docs = docs.filter(F.size(_build_matches_column(docs, index)) == 0)
    return docs


def _build_matches_column(docs: DataFrame, index: Broadcast) -> Column:
    return make_text_udf(
        docs.sparkSession, lambda texts: index.value.matches(texts), _MATCHES_DDL
    )("text")


def _iter_broadcast_indexes(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Broadcast]:
    """Hash-partition the benchmark based on its total text size and yield a broadcast index per partition."""
    typed_items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    with workspace(benchmark.sparkSession, "benchmark") as ws:
        items = ws.save(
            _with_hashes(
                typed_items.filter(F.isnotnull("text")).distinct(), settings.width
            )
        )
        n_items, n_bytes = (
            items.agg(F.count("*"), F.sum(F.octet_length("text"))).fillna(0).first()
        )
        n_parts = n_bytes // settings.index_bytes + 1
        items = items.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        )
        postings = items.select(
            "part", F.explode(F.array_distinct("shingles")).alias("shingle")
        )
        shared = ws.save(ws.with_groups(postings, "shingle", F.col("n_rows") > 1))
        word_weights = _word_weights(items, n_items)
        for part in range(n_parts):
            freqs = BenchmarkFrequencies(
                n_items,
                word_weights,
                dict(zip(*_collect_part_columns(shared, part, "shingle", "n_rows"))),
            )
            index = BenchmarkIndex(
                *_collect_part_columns(items, part, "item_id", "text"), freqs, settings
            )
            yield benchmark.sparkSession.sparkContext.broadcast(index)


def _with_hashes(items: DataFrame, width: int) -> DataFrame:
    """Add the columns ``shingles`` (shingle hashes) and ``slots`` (each word's bucket in the weight table)."""

    def hash_items(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], lower=True, separators=_SEPARATORS)
        hashes, counts = words.shingles(width)
        return dict(
            item_id=batch["item_id"],
            text=batch["text"],
            slots=to_list_array(_slots(words.hashes), words.offsets),
            shingles=to_list_array(hashes.view(np.int64), counts_to_offsets(counts)),
        )

    return map_documents(
        items,
        hash_items,
        "item_id long, text string, slots array<long>, shingles array<long>",
    )


def _word_weights(items: DataFrame, n_items: int) -> np.ndarray:
    """Return the SimHash weight for each of the ``_WEIGHT_BUCKETS`` buckets. Words in fewer items weigh more."""
    counts = (
        items.select(F.explode(F.array_distinct("slots")).alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    item_freqs = np.bincount(
        counts["slot"].to_numpy(), counts["count"].to_numpy(), _WEIGHT_BUCKETS
    )
    return np.ceil(
        _MAX_WORD_WEIGHT * (1 - np.log1p(item_freqs) / np.log(n_items + 2))
    ).astype(np.uint8)


def _collect_part_columns(df: DataFrame, part: int, *columns: str) -> list[list]:
    return [
        column.to_pylist()
        for column in df.filter(F.col("part") == part)
        .select(*columns)
        .toArrow()
        .columns
    ]


def _stride(window_size: int) -> int:
    return max(1, window_size // 4)


def _candidate_bucket_size(n_words: np.ndarray | int) -> np.ndarray:
    """Return the start-position bucket size in words. Verifying once per bucket keeps cost linear in item length."""
    return np.maximum(1, n_words // 16)


def _window_size(n_words: int, settings: MatchSettings) -> int:
    """Return the largest size in the geometric series for which some window must fit in the shortest valid match."""
    min_match_length = (
        math.ceil(settings.threshold * (n_words - settings.width + 1))
        + settings.width
        - 1
    )
    size = settings.width
    while (next_size := math.ceil(size * _WINDOW_GROWTH_FACTOR)) + _stride(
        next_size
    ) - 1 <= min_match_length:
        size = next_size
    return size


class BenchmarkIndex:
    """An index of window fingerprints and weighted shingles for a subset of benchmark items."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: list[str],
        freqs: BenchmarkFrequencies,
        settings: MatchSettings,
    ):
        words = Words(pa.array(texts, pa.string()), lower=True, separators=_SEPARATORS)
        self._item_ids = item_ids
        self._lengths = words.counts
        self._settings = settings

        hashes, counts = words.shingles(settings.width)
        self._shingles = [
            freqs.weigh(shingles)
            for shingles in np.split(hashes, counts_to_offsets(counts)[1:-1])
        ]
        self._word_weights = freqs.word_weights

        sizes = np.array(
            [_window_size(length, settings) for length in words.counts.tolist()],
            np.int64,
        )
        hasher = self._hasher(words.hashes, int(sizes.max(initial=1)))
        self._windows = {}
        for size in np.unique(sizes[counts > 0]).tolist():
            n_windows = np.where(
                (sizes == size) & (counts > 0), words.counts - size + 1, 0
            )
            items = segment_ids(n_windows)
            positions = concat_ranges(0, n_windows)
            fingerprints = hasher.fingerprints(words.offsets[items] + positions, size)
            deduped = run_offsets(
                items,
                positions // _candidate_bucket_size(words.counts[items]),
                fingerprints,
            )[:-1]
            self._windows[size] = (
                HammingIndex(fingerprints[deduped], settings.radius),
                items[deduped],
                positions[deduped],
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best match for each benchmark item it contains."""
        words = Words(texts, lower=True, separators=_SEPARATORS)
        best = [{} for _ in range(len(texts))]
        for doc_idx, item_idx, start in sorted(set(self._candidates(words))):
            match = self._verify(words, doc_idx, item_idx, start)
            if match and (
                item_idx not in best[doc_idx]
                or match["similarity"] > best[doc_idx][item_idx]["similarity"]
            ):
                best[doc_idx][item_idx] = match
        return pa.array(
            [list(doc_matches.values()) for doc_matches in best],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _hasher(self, hashes: np.ndarray, max_window: int) -> WindowHasher:
        return WindowHasher(hashes, self._word_weights.take(_slots(hashes)), max_window)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, estimated start word) for each window within the Hamming radius."""
        max_window = max(self._windows, default=1)
        starts = {}
        for size in self._windows:
            n_windows = np.maximum((words.counts - size) // _stride(size) + 1, 0)
            starts[size] = concat_ranges(words.offsets[:-1], n_windows, _stride(size))
        batch_size = max(_WORDS_PER_BATCH, max_window)
        for offset in range(0, len(words.hashes), batch_size):
            hasher = self._hasher(
                words.hashes[offset : offset + batch_size + max_window], max_window
            )
            for size, (index, items, positions) in self._windows.items():
                window_starts = starts[size][
                    slice(*np.searchsorted(starts[size], [offset, offset + batch_size]))
                ]
                queries, hits = index.search(
                    hasher.fingerprints(window_starts - offset, size)
                ).T
                docs = (
                    np.searchsorted(words.offsets, window_starts[queries], "right") - 1
                )
                item_starts = window_starts[queries] - positions[hits]
                item_starts -= (
                    item_starts - words.offsets[docs]
                ) % _candidate_bucket_size(self._lengths[items[hits]])
                yield from zip(
                    docs.tolist(), items[hits].tolist(), item_starts.tolist()
                )

    def _verify(
        self, words: Words, doc_idx: int, item_idx: int, start: int
    ) -> dict | None:
        """Verify the candidate at ``start``, padded by a quarter of the item length per side to allow insertions."""
        width = self._settings.width
        length = self._lengths[item_idx]
        weights = self._shingles[item_idx]
        margin = length // 4 + _candidate_bucket_size(length) - 1
        lo = max(start - margin, words.offsets[doc_idx])
        hi = min(start + length + margin, words.offsets[doc_idx + 1])
        shingles = window_hashes(words.hashes[lo:hi], width).tolist()
        similarity = math.fsum(
            weights[shingle] for shingle in weights.keys() & shingles
        ) / math.fsum(weights.values())
        if round(similarity, 12) < self._settings.threshold:
            return None
        matched = [lo + i for i, shingle in enumerate(shingles) if shingle in weights]
        span = (
            np.array([words.starts[matched[0]], words.ends[matched[-1] + width - 1]])
            - words.text_offsets[doc_idx]
        )
        return dict(
            item_id=self._item_ids[item_idx],
            similarity=similarity,
            start=span[0],
            end=span[1],
        )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WEIGHT_BUCKETS - 1)
