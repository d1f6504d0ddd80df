"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into equivalence classes, each represented by its smallest id.
2. Apply a prefix filter, which prunes most documents because they have too many unique shingles to match any other.
3. Assign the remaining candidates to blocks by their rarest shingles, so that any two similar documents share a block.
4. Split blocks into tiles of bounded size. Each task indexes the sets in a tile and searches them with DivideSkip.

A shingle set holds the 64-bit hashes of a text's distinct shingles after ASCII lowercasing. A text shorter than the
shingle width yields one shingle of all its words. Null or blank texts have empty sets and never match, nor do rows
with a null ``doc_id``. Rows are deduplicated by ``doc_id``; see ``deduplicate_by_id``.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    to_list_array,
    from_list_array,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from quartercast.llm.components import connected_components
from quartercast.llm.divide_skip import InvertedIndex
from quartercast.llm.documents import select_id_and_text, deduplicate_by_id, exclude_ids
from quartercast.llm.tasks import map_documents
from quartercast.llm.words import Words
from quartercast.llm.workspace import Workspace, skew_join_groups, workspace
from quartercast.sources.scratch import materialize

# Step 2 extends the standard prefix by one shingle for every this many shingles in the set.
_EXTRA_PREFIX = 10
_CELL_KEY = ("block", "tile", "query_tile")


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters: the shingle ``width`` in words and the minimum Jaccard similarity in ``percent``.

    ``tile_documents`` and ``tile_shingles`` are approximate limits on tile size. They do not affect the results.
    """

    width: int = 5
    percent: int = 80
    tile_documents: int = 128
    tile_shingles: int = 500_000

    def __post_init__(self):
        if (
            min(self.width, self.tile_documents, self.tile_shingles) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive, and percent from 1 to 100: {self}"
            )


class SimilarDocuments(NamedTuple):
    """Join result: ``members`` has doc_id, n_shingles and class_id; ``links`` has pairs with class_id < other_id."""

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarDocuments:
    """Return each document's equivalence class and all links between similar classes.

    The number of links is quadratic in the size of a near-duplicate group; ``near_duplicate_groups`` avoids
    enumerating them.
    """
    with workspace(docs.sparkSession, "jaccard") as ws:
        members, sets, blocks = _prepare_candidates(
            ws, deduplicate_by_id(select_id_and_text(docs)), settings
        )
        query_blocks = blocks.withColumns(
            {"component_id": F.col("doc_id"), "asks": F.col("leads")}
        )
        cells = _build_tile_pairs(ws, query_blocks, settings)
        links = (
            _search(cells, sets, _find_all_links, settings)
            .distinct()
            .toDF("class_id", "other_id")
        )
        return SimilarDocuments(materialize(members), materialize(links))


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (smallest id in the connected component) and class_id per document."""
    return _compute_groups(deduplicate_by_id(select_id_and_text(docs)), settings)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and all unmatched documents."""
    docs = deduplicate_by_id(docs)
    groups = _compute_groups(select_id_and_text(docs), settings)
    return exclude_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def _compute_groups(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute near-duplicate groups in two passes, keeping the cost linear in the size of a large group.

    The first pass searches within tiles and connects most of each group. The second is exhaustive: it queries one
    endpoint of every potentially missing link against all tiles in its block. Only intra-component links are skipped.
    """
    with workspace(docs.sparkSession, "jaccard") as ws:
        members, sets, blocks = _prepare_candidates(ws, docs, settings)
        initial_links = _search(
            _assign_candidate_tiles(ws, blocks, settings),
            sets,
            _find_component_links,
            settings,
        )
        components = connected_components(ws, initial_links)
        cells = _build_tile_pairs(
            ws, _find_unresolved_blocks(ws, blocks, components), settings
        )
        new_links = ws.save(_search(cells, sets, _find_component_links, settings))
        if not new_links.isEmpty():
            components = connected_components(ws, components.union(new_links))
        classes = members.groupBy("class_id").agg(F.count("*").alias("n_rows"))
        classes = classes.join(
            components.withColumnRenamed("doc_id", "class_id"), "class_id", "left"
        )
        joined_members = skew_join_groups(members, ws.save(classes), "class_id")
        all_members = joined_members.unionByName(
            members.filter(F.isnull("class_id")), allowMissingColumns=True
        )
        component_id = F.coalesce("component_id", "class_id").alias("component_id")
        return materialize(
            all_members.select("doc_id", "n_shingles", component_id, "class_id")
        )


def _prepare_candidates(
    ws: Workspace, docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's class, plus the shingle sets and blocks of the classes that pass the prefix filter."""
    summaries = ws.save(_summarize_documents(docs, settings))
    is_comparable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    grouped = ws.with_groups(
        summaries.filter(is_comparable), "digest", class_id=F.min("doc_id")
    )
    singletons = summaries.filter(~is_comparable).withColumn(
        "class_id", F.col("doc_id")
    )
    members = ws.save(grouped.drop("n_rows").unionByName(singletons).drop("digest"))

    representatives = members.filter(
        is_comparable & (F.col("doc_id") == F.col("class_id"))
    )
    with_counts = representatives.join(
        _count_unshared_shingles(docs, settings), "doc_id", "left"
    ).fillna(0, "n_unshared")
    candidate_ids = ws.save(
        with_counts.filter(F.col("n_unshared") <= F.col("max_unshared")).select(
            "doc_id"
        )
    )
    sets = ws.save(
        _build_document_shingles(
            docs.join(candidate_ids, "doc_id", "left_semi"), settings
        )
    )
    return (
        members.select("doc_id", "n_shingles", "class_id"),
        sets,
        _assign_blocks(ws, sets, settings),
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    hashes, counts = Words(texts, lower=True).shingles(width, keep_short=True)
    shingles = hashes.view(np.int64)
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = run_offsets(segment_ids(counts), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_prefix_bounds(
    sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's prefix length and the minimum overlap of that prefix with any similar set's prefix.

    At most ``size - min_overlap`` elements of a set are missing from a similar set, so their k-th common element
    is among its first ``size - min_overlap + k``. The similar set itself has at least ``min_overlap`` elements.
    """
    min_overlap = -(-sizes * percent // 100)
    return (
        np.minimum(sizes, sizes - min_overlap + 1 + sizes // _EXTRA_PREFIX),
        1 + min_overlap // _EXTRA_PREFIX,
    )


def _summarize_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def summarize_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = _shingle_sets(batch["text"], settings.width)
        prefix_len, min_shared = _compute_prefix_bounds(
            np.diff(offsets), settings.percent
        )
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        return dict(
            doc_id=batch["doc_id"],
            n_shingles=np.diff(offsets),
            digest=digests,
            max_unshared=prefix_len - min_shared,
        )

    return map_documents(
        docs,
        summarize_batch,
        "doc_id long, n_shingles long, digest binary, max_unshared long",
    )


def _count_unshared_shingles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Count the shingles in each document's prefix that appear in no other prefix."""

    def extract_prefixes(batch: pa.RecordBatch) -> dict:
        shingles, offsets = _shingle_sets(batch["text"], settings.width)
        prefix_len, _ = _compute_prefix_bounds(np.diff(offsets), settings.percent)
        return dict(
            doc_id=batch["doc_id"].take(segment_ids(prefix_len)),
            shingle=shingles[concat_ranges(offsets[:-1], prefix_len)],
        )

    postings = map_documents(docs, extract_prefixes, "doc_id long, shingle long")
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id")
    )
    return (
        doc_frequencies.filter(F.col("n_holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_unshared"))
    )


def _build_document_shingles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def extract_shingles(batch: pa.RecordBatch) -> dict:
        return dict(
            doc_id=batch["doc_id"],
            shingles=to_list_array(*_shingle_sets(batch["text"], settings.width)),
        )

    return map_documents(docs, extract_shingles, "doc_id long, shingles array<long>")


def _assign_blocks(ws: Workspace, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign documents to blocks using positional filtering.

    Returns block, doc_id, n_shingles, n_routes (how many shingles map the document to the block) and leads.

    With shingles ordered by ascending frequency, the position of the first shingle that two sets share bounds their
    overlap, and therefore the size of the matching set (``room``). A set is an *anchor* for a shingle (``leads``) if
    that bound is at least its own size, which always holds for the smaller of two similar sets. A shingle's block
    receives its anchors and any set whose bound admits the smallest anchor. This avoids comparing pages that share
    a template but fall just below the similarity threshold.

    A shingle's block id is the id of its anchor with the highest fraction of shared shingles (``typical``), so a
    near-duplicate group spans few blocks.
    """
    size = F.col("n_shingles")
    max_match_size = F.col("room")
    is_shared = F.col("n_rows") > 1
    postings = sets.select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"), "shingles"
    )
    postings = postings.select("doc_id", size, F.explode("shingles").alias("shingle"))
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("n_rows"), "shingle")
    max_overlap = F.row_number().over(doc_window).cast("long")
    n_shared = F.count("*").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = ws.with_groups(postings, "shingle", is_shared).withColumns(
        {
            "room": F.floor(max_overlap * (100 + settings.percent) / settings.percent)
            - size,
            "typical": n_shared / size,
        }
    )
    prefix_postings = ws.save(
        ranked.filter(max_match_size * 100 >= size * settings.percent).drop("n_rows")
    )
    is_anchor = max_match_size >= size
    block_postings = ws.with_groups(
        prefix_postings,
        "shingle",
        is_shared & F.isnotnull("smallest"),
        smallest=F.min(F.when(is_anchor, size)),
        block=F.max_by("doc_id", F.struct(is_anchor, "typical", "doc_id")),
    )
    members = block_postings.filter(max_match_size >= F.col("smallest")).groupBy(
        "block", "doc_id", size
    )
    return ws.save(
        members.agg(F.count("*").alias("n_routes"), F.bool_or(is_anchor).alias("leads"))
    )


def _tile_count(settings: JoinSettings, condition: Column, copies: int = 1) -> Column:
    """Return the number of tiles needed for the block members that match ``condition``.

    Each member is replicated to ``copies`` tiles, unless all of them fit in a single tile.
    """
    tiles_by_docs = F.count_if(condition) / settings.tile_documents
    min_tiles = F.greatest(
        tiles_by_docs,
        F.sum(F.when(condition, F.col("n_shingles"))) / settings.tile_shingles,
    )
    return F.least(
        F.count_if(condition),
        F.ceil(F.when(min_tiles > 1, min_tiles * copies).otherwise(min_tiles)),
    )


def _assign_tile(tiles: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(tiles))


def _all_tile_ids(tiles: str) -> Column:
    return F.sequence(F.lit(0), F.col(tiles) - 1)


def _assign_candidate_tiles(
    ws: Workspace, blocks: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each document to up to two tiles of the block that most of its shingles map to.

    The block's representative (``doc_id == block``) is replicated to all of its tiles.
    """
    is_representative = F.col("doc_id") == F.col("block")
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            is_representative, F.desc("n_routes"), "block"
        )
    )
    selected = ws.save(
        blocks.withColumn("rank", rank).filter(is_representative | (F.col("rank") == 1))
    )
    with_counts = ws.with_groups(
        selected,
        "block",
        F.col("n_rows") > 1,
        tiles=_tile_count(settings, F.lit(True), copies=2),
    )
    tile_ids = F.array_distinct(
        F.array(_assign_tile("tiles"), _assign_tile("tiles", seed=1))
    )
    tiled = with_counts.withColumn(
        "tile",
        F.explode(
            F.when(is_representative, _all_tile_ids("tiles")).otherwise(tile_ids)
        ),
    )
    return tiled.withColumns(
        {
            "query_tile": F.col("tile"),
            "component_id": F.col("doc_id"),
            "asks": F.lit(True),
        }
    )


def _find_unresolved_blocks(
    ws: Workspace, blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the blocks that span multiple components, with query documents flagged in ``asks``.

    The queries must cover at least one endpoint of every missing link. Either the anchors (``leads``) or the
    documents outside the largest component are sufficient, so the smaller of these two sets is used.
    """
    labelled = blocks.join(components, "doc_id", "left")
    labelled = ws.save(
        labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    component_stats = labelled.groupBy("block", "component_id").agg(
        F.count("*").alias("n"), F.count_if("leads").alias("leading")
    )
    block_stats = component_stats.groupBy("block").agg(
        F.sum("n").alias("n_rows"),
        F.sum("leading").alias("leading"),
        F.max(F.struct("n", "component_id")).alias("largest"),
    )
    n_outside = F.col("n_rows") - F.col("largest.n")
    is_outside = F.col("component_id") != F.col("largest.component_id")
    unresolved = skew_join_groups(
        labelled, ws.save(block_stats.filter(n_outside > 0)), "block"
    )
    is_query = F.when(F.col("leading") < n_outside, F.col("leads")).otherwise(
        is_outside
    )
    return ws.save(
        unresolved.select(
            "block", "doc_id", "n_shingles", "component_id", is_query.alias("asks")
        )
    )


def _build_tile_pairs(
    ws: Workspace, blocks: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign documents to cells, one cell for each pair of index tile and query tile within a block."""
    tile_counts = {
        "tiles": _tile_count(settings, F.lit(True)),
        "query_tiles": _tile_count(settings, F.col("asks")),
    }
    with_counts = ws.with_groups(blocks, "block", **tile_counts)

    def make_cell(tile: Column, query_tile: Column, is_query: bool) -> Column:
        return F.struct(
            tile.alias("tile"),
            query_tile.alias("query_tile"),
            F.lit(is_query).alias("asks"),
        )

    index_cells = F.transform(
        _all_tile_ids("query_tiles"),
        lambda query_tile: make_cell(_assign_tile("tiles"), query_tile, False),
    )
    query_cells = F.transform(
        _all_tile_ids("tiles"),
        lambda tile: make_cell(tile, _assign_tile("query_tiles"), True),
    )
    cells = F.when(F.col("asks"), F.concat(index_cells, query_cells)).otherwise(
        index_cells
    )
    return with_counts.select("block", "doc_id", "component_id", F.inline(cells))


LinkFinder = Callable[
    [InvertedIndex, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]
]


def _search(
    cells: DataFrame, sets: DataFrame, find: LinkFinder, settings: JoinSettings
) -> DataFrame:
    """Join shingle sets to their cells, build an inverted index per cell and return the links from ``find``."""

    def search_cell(cell: pa.Table) -> pa.Table:
        index = InvertedIndex(*from_list_array(cell["shingles"].combine_chunks()))
        queries = np.flatnonzero(cell["asks"].to_numpy())
        low, high = find(
            index, cell["component_id"].to_numpy(), queries, settings.percent
        )
        return pa.table({"low": low, "high": high})

    assignments = (
        cells.repartition("doc_id")
        .groupBy("doc_id", "component_id", *_CELL_KEY)
        .agg(F.max("asks").alias("asks"))
    )
    return (
        assignments.join(sets, "doc_id")
        .groupBy(*_CELL_KEY)
        .applyInArrow(search_cell, "low long, high long")
    )


def _find_all_links(
    index: InvertedIndex, ids: np.ndarray, queries: np.ndarray, percent: int
):
    """Return all links from ``queries`` to larger sets, or to sets of equal size with a greater id."""
    rank = np.argsort(np.lexsort((ids, index.sizes)))
    matches_per_query = [
        ids[index.search(query, percent, rank > rank[query])] for query in queries
    ]
    query_ids = np.repeat(ids[queries], [len(matches) for matches in matches_per_query])
    match_ids = np.concatenate([ids[:0], *matches_per_query])
    return np.minimum(query_ids, match_ids), np.maximum(query_ids, match_ids)


def _find_component_links(
    index: InvertedIndex, components: np.ndarray, queries: np.ndarray, percent: int
):
    """Merge the ``components`` linked by ``queries``; return the new (smallest) and old ids wherever they differ."""
    labels = components.copy()
    sorted_queries = queries[
        np.argsort(-index.shared[queries] / index.sizes[queries], kind="stable")
    ]
    for query in sorted_queries:
        # A link can be found from either endpoint, so one component can be skipped when every set is a query.
        in_first_component = (
            query != sorted_queries[0] and labels[query] == labels[sorted_queries[0]]
        )
        if in_first_component and len(queries) == len(labels):
            continue
        matches = index.search(query, percent, labels != labels[query])
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[query])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = labels != components
    return labels[changed], components[changed]
