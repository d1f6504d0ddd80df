"""Load a folder of delivered CSV files as the ``feed_files`` and ``feed_lines`` tables.

Spark's CSV reader applies one header to all files. Reading them as text preserves each file's own header and
allows large files to be split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast.schemas import BIGINT
from quartercast.sources.scratch import save_table, create_scratch_folder
from quartercast.sources.tables import BATCH_BYTES, stream_reader

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FILE_SPLIT_KEYS = ["path", "part_start"]


def read_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the files under ``folder`` with their headers, and their numbered data lines.

    A file's sender is the name of its parent folder, its arrival time is its modification time, and its ID
    is a hash of its path. Zero-byte files have no header and are omitted.
    """
    raw_lines = _with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
    return split_headers_and_lines(raw_lines, create_scratch_folder(spark, "lines"))


def stream_deliveries(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of files arriving under ``folder``, in micro-batches for ``split_headers_and_lines``."""
    return _with_file_metadata(
        stream_reader(spark, batch_bytes).text(folder, recursiveFileLookup=True)
    )


def split_headers_and_lines(
    raw_lines: DataFrame, staging_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Number the lines of each file and separate the headers from the data lines.

    ``raw_lines`` must be a scan of whole files. Both results read from a copy written to ``staging_folder``.
    """
    # Row IDs are consecutive within a file split, which is read by a single task.
    staged = save_table(
        raw_lines.withColumn("row_id", F.monotonically_increasing_id()),
        f"{staging_folder}/text",
    )
    numbered_lines = staged.join(
        _compute_line_offsets(staged), _FILE_SPLIT_KEYS
    ).withColumns(
        {"file_id": F.xxhash64("path"), "line_no": F.col("row_id") + F.col("offset")}
    )
    path_parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    files = numbered_lines.filter(F.col("line_no") == 1).select(
        "file_id",
        F.element_at(path_parts, -2).alias("sender"),
        F.element_at(path_parts, -1).alias("file_name"),
        "arrived_at",
        F.ltrim("line_text", F.lit(_BYTE_ORDER_MARK)).alias("header_line"),
        F.lit(None).cast(BIGINT).alias("declared_rows"),
    )
    return files, numbered_lines.filter(F.col("line_no") > 1).select(
        "file_id", "line_no", "line_text"
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("part_start"),
        F.col("value").alias("line_text"),
    )


def _compute_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset that converts row IDs to line numbers for each file split."""
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("path").orderBy("part_start")
    ) - F.col("lines")
    return (
        lines.groupBy(*_FILE_SPLIT_KEYS)
        .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select(
            *_FILE_SPLIT_KEYS,
            (preceding_line_count + 1 - F.col("first_id")).alias("offset"),
        )
    )
