"""Corpus-wide exact substring deduplication at word level, using one FM-index per shard.

A *window* is a fixed number of consecutive words in a document. It is a repeat if the same words also start earlier,
either in a document with a smaller ID or in the same document. Repeats are detected on the input, before any removal.

Sharding is content-based, so no text has to be sent to every shard. A window's key is its minimum shingle hash (its
minimizer), which identical windows share; adjacent windows with the same key form a *passage*. Passages whose key
occurs more than once are deduplicated and sent to that key's shard, which indexes them and queries the index in
corpus order. Hashes are only used for partitioning: repeats are confirmed by comparing the words themselves.

Null texts have no words. Texts shorter than a window are left unchanged, as are rows with a null ``doc_id``, which
cannot be ordered. Rows that share a ``doc_id`` count once; see ``deduplicate_by_id``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    to_string_array,
    split_segments,
    counts_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
)
from quartercast.llm.documents import select_id_and_text, deduplicate_by_id, split_words
from quartercast.llm.fm_index import FMIndex
from quartercast.llm.tasks import BATCH_BYTES, map_documents
from quartercast.llm.words import Words
from quartercast.llm.workspace import Workspace, workspace
from quartercast.sources.scratch import materialize


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for substring deduplication. ``window`` is the minimum length of a repeat, in words.

    A shard holds about ``shard_words`` words. A key with more than ``hot_passages`` passages would cause data skew,
    so its windows are partitioned individually. These two settings do not affect the result.
    """

    window: int = 20
    shard_words: int = 300_000
    hot_passages: int = 5_000

    def __post_init__(self):
        if min(self.window, self.shard_words, self.hot_passages) < 1:
            raise ValueError(f"sizes must be positive: {self}")


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, repeated ``spans``, their word count ``n_removed`` and remaining ``text``.

    A span has zero-based ``start`` and exclusive ``end`` word offsets. Spans are never overlapping or adjacent.
    Removing a span also removes its trailing whitespace; all other whitespace is preserved.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    stripped = _strip_repeated_spans(docs, settings)
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return stripped.select("doc_id", "spans", n_removed.alias("n_removed"), "text")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeated spans from the texts in ``docs``, dropping documents whose words are all removed."""
    rows = deduplicate_by_id(docs).select(F.struct("*").alias("row"))
    metadata = (
        F.col("row").withField("text", F.lit(None).cast("string")).alias("others")
    )
    stripped = _strip_repeated_spans(
        rows.select("row.doc_id", "row.text", metadata), settings
    )
    retained = stripped.filter(
        (F.size("spans") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return retained.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _strip_repeated_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    spans = _find_repeated_spans(
        select_id_and_text(docs).filter(F.isnotnull("doc_id")), settings
    )
    docs_with_spans = docs.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    # Mark the UDF as non-deterministic so that a downstream filter on the text does not evaluate it twice.
    remove_spans_udf = F.arrow_udf(_remove_spans, "string").asNondeterministic()
    return docs_with_spans.withColumn("text", remove_spans_udf("text", "spans"))


def _find_repeated_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains a repeat."""
    with workspace(docs.sparkSession, "repeats") as work:
        candidates = _find_candidate_passages(work, docs, settings)
        passages = work.save(
            _deduplicate_passages(docs.join(candidates, "doc_id"), settings)
        )
        n_words = (
            passages.agg(F.sum(F.col("n_windows") + (settings.window - 1))).first()[0]
            or 0
        )
        shards = passages.withColumn(
            "shard", F.pmod("key", F.lit(n_words // settings.shard_words + 1))
        )

        def search_shard(shard: pa.Table) -> pa.Table:
            return _find_first_occurrences(shard, settings.window)

        first_occurrences = (
            shards.drop("key")
            .groupBy("shard")
            .applyInArrow(search_shard, "doc_id long, start int, n_windows int")
        )
        candidate_runs = candidates.select("doc_id", F.inline("passages")).select(
            *first_occurrences.columns
        )
        return materialize(
            _compute_covered_spans(candidate_runs, first_occurrences, settings.window)
        )


def _extract_passages(batch: pa.RecordBatch, window: int) -> dict:
    """Split texts into passages. A passage with its key at several positions may repeat itself, so it has weight 2."""
    words = Words(batch["text"])
    shingle_width = max(1, 2 * window // 5)
    shingles_per_window = window - shingle_width + 1
    shingles, n_shingles = words.shingles(shingle_width)
    # Pack the position into the low 32 bits so that the minimum also gives the argmin, with ties going to the leftmost.
    rolling_min = (shingles << np.uint64(32)) | np.arange(
        len(shingles), dtype=np.uint64
    )
    n_covered = 1
    while n_covered < shingles_per_window:
        step = min(n_covered, shingles_per_window - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered = n_covered + step
    n_windows = np.maximum(words.counts - window + 1, 0)
    min_positions = rolling_min[
        concat_ranges(counts_to_offsets(n_shingles)[:-1], n_windows)
    ].astype(np.uint32)
    keys = shingles[min_positions]
    text_ids = segment_ids(n_windows)
    bounds = split_segments(run_offsets(text_ids, keys), shingles_per_window)
    first, last = bounds[:-1], bounds[1:] - 1
    return dict(
        doc_id=batch["doc_id"].take(text_ids[first]),
        start=(first - counts_to_offsets(n_windows)[text_ids[first]]).astype(np.int32),
        n_windows=np.diff(bounds).astype(np.int32),
        key=splitmix64(keys[first]).view(np.int64),
        weight=(min_positions[first] != min_positions[last]).astype(np.int32) + 1,
    )


def _find_candidate_passages(
    work: Workspace, docs: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Return each document's ``passages`` whose key occurs more than once. No other window can have a duplicate."""
    schema = "doc_id long, start int, n_windows int, key long, weight int"
    with workspace(docs.sparkSession, "passages") as inner_work:
        passages = inner_work.save(
            map_documents(
                docs, lambda batch: _extract_passages(batch, settings.window), schema
            )
        )
        repeated = inner_work.with_groups(
            passages, "key", F.col("total") > 1, total=F.sum("weight")
        )
        passage = F.struct(
            "start",
            "n_windows",
            "key",
            (F.col("total") > settings.hot_passages).alias("hot"),
        )
        by_document = repeated.repartition("doc_id").groupBy("doc_id")
        return work.save(by_document.agg(F.collect_list(passage).alias("passages")))


def _deduplicate_passages(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the key, text and earliest position of each distinct candidate passage."""
    start, is_hot = F.col("start"), F.col("hot")
    passages = docs.select("doc_id", split_words("text").alias("words"), "passages")
    passages = passages.select("doc_id", "words", F.inline("passages"))
    starts = F.sequence(
        start, F.when(is_hot, start + F.col("n_windows") - 1).otherwise(start)
    )
    n_windows = F.when(is_hot, 1).otherwise(F.col("n_windows"))
    exploded = passages.withColumn("start", F.explode(starts)).withColumn(
        "n_windows", n_windows
    )
    text = F.concat_ws(
        " ", F.slice("words", start + 1, F.col("n_windows") + (settings.window - 1))
    )
    key = F.when(is_hot, F.xxhash64("text")).otherwise(F.col("key"))
    keyed = exploded.withColumn("text", text).withColumn("key", key)
    earliest = keyed.groupBy("key", "n_windows", "text").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return earliest.select("key", "n_windows", "text", "place.*")


def _find_first_occurrences(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows in a shard that are not repeats, meaning they have no earlier exact match."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids, starts, n_windows = (
        shard[name].to_numpy() for name in ("doc_id", "start", "n_windows")
    )
    words = pc.split_pattern(shard["text"].combine_chunks(), " ").flatten()
    symbols = words.dictionary_encode().indices.to_numpy()
    offsets = counts_to_offsets(n_windows + (window - 1))

    lengths, rows = FMIndex(symbols, offsets, window).matching_statistics(
        symbols, offsets, min_count=2
    )
    positions = concat_ranges(offsets[:-1], n_windows)
    is_repeat = lengths[positions] >= window
    matched = np.flatnonzero(is_repeat)
    is_repeat[matched[np.unique(rows[positions[matched]], return_index=True)[1]]] = (
        False
    )

    passage_ids = segment_ids(n_windows)
    bounds = run_offsets(passage_ids, is_repeat)
    runs = np.flatnonzero(~is_repeat[bounds[:-1]])
    return pa.table(
        {
            "doc_id": doc_ids[passage_ids[bounds[runs]]],
            "start": concat_ranges(starts, n_windows)[bounds[runs]].astype(np.int32),
            "n_windows": np.diff(bounds)[runs].astype(np.int32),
        }
    )


def _compute_covered_spans(
    candidate_runs: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return the word spans covered by candidate windows that are not first occurrences.

    A run of such windows starts or ends at each boundary that occurs an odd number of times across the two inputs.
    """
    endpoints = F.explode(F.array("start", F.col("start") + F.col("n_windows"))).alias(
        "edge"
    )
    edge_counts = (
        candidate_runs.union(first_occurrences)
        .repartition("doc_id")
        .select("doc_id", endpoints)
        .groupBy("doc_id", "edge")
        .count()
    )
    edges = edge_counts.filter(F.col("count") % 2 == 1).groupBy("doc_id")
    edges = edges.agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def is_span_boundary(_: Column, index: Column) -> Column:
        next_start = index + index % 2
        gap = F.get("edges", next_start) - F.get("edges", next_start - 1)
        return F.coalesce(gap >= window, F.lit(True))

    def make_span(index: Column) -> Column:
        return F.struct(
            F.get("edges", index).alias("start"),
            (F.get("edges", index + 1) + (window - 1)).alias("end"),
        )

    merged = edges.withColumn("edges", F.filter("edges", is_span_boundary))
    start_indices = F.sequence(F.lit(0), F.size("edges") - 1, F.lit(2))
    return merged.select("doc_id", F.transform(start_indices, make_span).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text."""
    texts = texts.cast(pa.string())
    has_spans = pc.greater(spans.value_lengths(), 0)
    affected_texts, spans, results = (
        texts.filter(has_spans),
        spans.filter(has_spans),
        [texts[:0]],
    )
    for chunk in batch_slices(pc.binary_length(affected_texts).to_numpy(), BATCH_BYTES):
        words = Words(affected_texts[chunk])
        text_ids = segment_ids(spans[chunk].value_lengths().to_numpy())
        start, end = (
            words.offsets[text_ids] + field.to_numpy()
            for field in spans[chunk].flatten().flatten()
        )
        line_feeds = words.text_offsets[1:] - 1
        byte_end = np.minimum(
            np.append(words.starts, len(words.data))[end], line_feeds[text_ids]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[line_feeds] = keep_mask[
            concat_ranges(words.starts[start], byte_end - words.starts[start])
        ] = False
        results.append(
            to_string_array(
                words.data[keep_mask],
                counts_to_offsets(segment_sums(keep_mask, words.text_offsets)),
            )
        )
    return pc.replace_with_mask(texts, has_spans, pa.concat_arrays(results))
