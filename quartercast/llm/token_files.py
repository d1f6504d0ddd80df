"""Store token IDs as Parquet list columns, laid out for predicate pushdown and column pruning.

The output directory holds two tables. ``tokens`` has one file per shard and one row per document, sorted by
``doc_id`` within and across files, with the document's offsets in its shard. ``shards`` has one row per file with its
global token offset; it is written last, so output without it is incomplete. Row groups and pages have a configured
size, and Parquet page indexes let a filter on ``doc_id`` or on an offset skip all non-matching pages.

Null texts are treated as empty. Every row is written: rows with a null ``doc_id`` sort last, and rows that share a
``doc_id`` are ordered by a hash of their text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quartercast.llm.arrays import (
    to_list_array,
    from_list_array,
    from_string_array,
    counts_to_offsets,
)
from quartercast.llm.documents import select_id_and_text
from quartercast.llm.tasks import rebatch_by_bytes, ship_library
from quartercast.llm.tokenizer_file import (
    ENCODING_BATCH_BYTES,
    CachedWordEncoder,
    broadcast_tokenizer,
)

_TOKENS_SCHEMA = (
    "doc_id long, shard long, shard_start long, shard_end long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard long, n_documents long, first_doc_id long, last_doc_id long, ids_before long, ids_through long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet settings: ``dictionary`` or ``delta`` encoding, target row group and page sizes, and compression."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    compression: str = "snappy"

    def __post_init__(self):
        if (
            self.encoding not in ("dictionary", "delta")
            or not 0 < self.page_bytes <= self.row_group_bytes
        ):
            raise ValueError(
                f"the encoding must be dictionary or delta, and a page must fit a row group: {self}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer. Version 2 delta-encodes integers that have no dictionary."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
        }


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> CachedWordEncoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = {
        token_id: token.content
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {token_id: len(token.encode()) for token_id, token in added_tokens.items()}
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode_words(words: list[str]) -> pa.ListArray:
        # The tokenizer is fastest without offset tracking, so recover word boundaries from token byte lengths.
        (encoded,) = tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        word_offsets = from_string_array(pa.array(words))[1]
        return to_list_array(
            ids, np.searchsorted(counts_to_offsets(token_bytes[ids]), word_offsets)
        )

    return CachedWordEncoder(encode_words, list(added_tokens.values()))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Encode each text with ``tokenizers``, append ``end_id``, and write the result to the new directory ``path``."""
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in rebatch_by_bytes(batches, "text", ENCODING_BATCH_BYTES):
            ids, offsets = from_list_array(
                _get_encoder(tokenizer.value).encode(batch["text"])
            )
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), TaskContext.get().partitionId()),
                    "shard_start": shard_offset + offsets[:-1],
                    "shard_end": shard_offset + offsets[1:],
                    "token_ids": to_list_array(ids, offsets),
                }
            )
            shard_offset += len(ids)

    # Shuffle before encoding: texts are smaller than their token IDs and cheap to sample for range partitioning.
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    shards = _read_table(spark, path, "tokens").groupBy("shard")
    shards = shards.agg(
        F.count("*").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.max("shard_end").alias("n_ids"),
    )
    running_total = F.sum("n_ids").over(Window.orderBy("shard"))
    shard_index = shards.withColumns(
        {"ids_before": running_total - F.col("n_ids"), "ids_through": running_total}
    )
    shard_index.drop("n_ids").write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's doc_id, start (global token offset), n_tokens and token_ids, including the end token.

    Filters on ``doc_id`` are pushed down to the files, and ``token_ids`` is only read if selected.
    """
    return _with_global_offsets(
        _read_table(spark, path, "tokens"), _read_table(spark, path, "shards")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token IDs at global offsets ``[start, end)``, with the same schema as ``read_token_files``.

    The first and last documents are trimmed to the range. Only pages that overlap the range are read.
    """
    shards = _read_table(spark, path, "shards").filter(
        (F.col("ids_through") > start) & (F.col("ids_before") < end)
    )
    first, last = shards.agg(
        *(agg_fn(F.struct("shard", "ids_before")) for agg_fn in (F.min, F.max))
    ).first()
    in_range, shard = F.lit(False), F.col("shard")
    if first and start < end:
        after_start = (shard > first.shard) | (
            F.col("shard_end") > start - first.ids_before
        )
        before_end = (shard < last.shard) | (
            F.col("shard_start") < end - last.ids_before
        )
        in_range = shard.between(first.shard, last.shard) & after_start & before_end
    clipped_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - clipped_start
    ids = F.slice(
        "token_ids",
        (clipped_start - F.col("start") + 1).cast("int"),
        length.cast("int"),
    )
    documents = _with_global_offsets(
        _read_table(spark, path, "tokens").filter(in_range), shards
    )
    return documents.select(
        "doc_id",
        clipped_start.alias("start"),
        length.alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(
        {"tokens": _TOKENS_SCHEMA, "shards": _SHARDS_SCHEMA}[name]
    ).parquet(f"{path}/{name}")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    """Convert shard offsets to global offsets. The broadcast table holds only two numbers per write task."""
    start = F.col("ids_before") + F.col("shard_start")
    n_tokens = F.col("shard_end") - F.col("shard_start")
    joined = tokens.join(F.broadcast(shards.select("shard", "ids_before")), "shard")
    return joined.select(
        "doc_id", start.alias("start"), n_tokens.alias("n_tokens"), "token_ids"
    )
