"""Parsing and auditing of CSV deliveries, given as a table of files with headers and a table of numbered lines.

The file table grows with the data, and a single file may hold much of that data. To handle this skew, each header
is replicated to its file's blocks of line numbers, and the join key is file and block. Spark broadcasts the
headers if their measured size is small, and otherwise distributes a large file's lines across many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quartercast.functions import csv_text
from quartercast.operators.skew import WindowColumns, with_window_columns
from quartercast.schemas import FEED_SCHEMA, STRING
from quartercast.sources.scratch import materialize

LINES_PER_BLOCK = 50_000

MAX_COLUMNS = 1_000

# Columns added by ``parse_lines`` and its stored tables. Sender columns that collide with these get a prefix.
_RESERVED_COLUMNS = ("file_id", "line_no", "reason", "line_text", "table")
_SENDER_COLUMN_PREFIX = "sender:"

# Bit flags for the types a field can be parsed as, narrowest first.
_TYPE_BITS = {"integer": 1, "double": 2, "date": 4, "timestamp": 8}


def join_file_headers(
    files: DataFrame, lines: DataFrame, **file_columns: Column
) -> DataFrame:
    """Join each line to its ``header_line`` and ``file_columns``, and add the ``reason`` to skip it, if any.

    ``lines_before`` is the number of the file's lines in all blocks preceding the line's ``block``.
    """
    lines = lines.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    file_window = Window.partitionBy("file_id").orderBy("block")
    blocks = (
        lines.groupBy("file_id", "block")
        .count()
        .select(
            "file_id",
            "block",
            (F.sum("count").over(file_window) - F.col("count")).alias("lines_before"),
        )
        .join(
            files.select("file_id", "header_line").withColumns(file_columns), "file_id"
        )
    )
    text = F.col("line_text")
    skip_reason = (
        F.when(F.isnull("header_line"), "no_file")
        .when(text == "", "empty_line")
        .when(text == F.col("header_line"), "repeated_header")
        .when(~csv_text.has_valid_quoting(text), "broken_quoting")
    )
    return lines.join(blocks, ["file_id", "block"], "left").withColumn(
        "reason", skip_reason
    )


def build_delivery_schema(
    files: DataFrame, column_types: Mapping[str, DataType]
) -> StructType:
    """Build a schema of the feed columns followed by any extra columns named in a header or ``column_types``.

    Extra column names are lowercased, and their type defaults to string.
    """
    header_names = (
        files.select(F.explode(csv_text.parse_header_names("header_line")))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(header_names) > MAX_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_COLUMNS} columns; do all files begin with a header?"
        )
    types_by_name = {name: STRING for (name,) in header_names if name} | {
        name.lower(): dtype for name, dtype in column_types.items()
    }
    return StructType(
        [
            *FEED_SCHEMA,
            *(
                StructField(name, types_by_name[name])
                for name in sorted(types_by_name.keys() - FEED_SCHEMA.names)
            ),
        ]
    )


def parse_lines(
    files: DataFrame, lines: DataFrame, schema: StructType = FEED_SCHEMA
) -> DataFrame:
    """Parse each line into the typed columns of ``schema`` using its file's header. Skipped lines get a ``reason``.

    Header matching is case-insensitive. Missing, empty and unparseable fields are null; extra fields are ignored.
    """
    header_names = csv_text.parse_header_names("header_line")
    field_indices = F.array(
        *(F.array_position(header_names, name).cast("int") - 1 for name in schema.names)
    )
    fields = F.when(F.isnull("reason"), csv_text.split_fields(F.col("line_text")))
    temp_names = [f"field_{i}" for i in range(len(schema))]
    output_names = (
        _SENDER_COLUMN_PREFIX + name if name in _RESERVED_COLUMNS else name
        for name in schema.names
    )
    typed_columns = (
        csv_text.to_type(F.col(name), field.dataType)
        for name, field in zip(temp_names, schema)
    )
    return (
        join_file_headers(files, lines, places=field_indices)
        .withColumn("fields", fields)
        .withColumns(
            {
                name: F.get("fields", F.col("places")[i])
                for i, name in enumerate(temp_names)
            }
        )
        .withColumns({name: csv_text.unquote_field(F.col(name)) for name in temp_names})
        .select("file_id", "line_no", *typed_columns, "reason", "line_text")
        .toDF("file_id", "line_no", *output_names, "reason", "line_text")
    )


def infer_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, as CSV schema inference would."""
    text, type_bits = F.col("text"), _TYPE_BITS
    type_mask = (
        F.when(csv_text.is_integer(text), type_bits["integer"] | type_bits["double"])
        .when(csv_text.is_decimal(text), type_bits["double"])
        .when(
            csv_text.to_date(text).isNotNull(),
            type_bits["date"] | type_bits["timestamp"],
        )
        .when(csv_text.to_utc_timestamp(text).isNotNull(), type_bits["timestamp"])
        .when(text.isNotNull(), 0)
    )
    column_stats = (
        join_file_headers(files, lines)
        .filter(F.isnull("reason"))
        .select(
            "file_id",
            F.posexplode(csv_text.split_fields(F.col("line_text"))).alias(
                "place", "field"
            ),
        )
        .withColumn("text", csv_text.unquote_field(F.col("field")))
        .groupBy("file_id", "place")
        .agg(
            F.bit_and(type_mask).alias("fitting"), F.count(text).alias("filled_fields")
        )
    )
    candidate_types = [
        F.when(F.col("fitting").bitwiseAND(bit) > 0, name)
        for name, bit in type_bits.items()
    ]
    return (
        files.select(
            "file_id",
            F.posexplode(F.split("header_line", ",")).alias("place", "column_name"),
        )
        .join(column_stats, ["file_id", "place"], "left")
        .select(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.coalesce("filled_fields", F.lit(0)).alias("filled_fields"),
        )
    )


def audit_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's missing record count and the earlier file it duplicates, if any.

    A file's content fingerprint sums 240 bits of each line's SHA-256, computed over the line's position and
    text. The sums can be aggregated block by block, so a whole file is never collected in one task.
    """
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    position = F.col("lines_before") + F.row_number().over(block_window)
    digest_chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28)")
        for start in (1, 16, 31, 46)
    ]
    is_record = ~F.col("line_text").isin("", F.col("header_line"))
    fingerprints = (
        join_file_headers(files, lines)
        .withColumn("digest", F.sha2(F.concat_ws(":", position, "line_text"), 256))
        .groupBy("file_id")
        .agg(
            F.count_if(is_record).alias("received_rows"),
            F.array(*map(F.sum, digest_chunks)).alias("content"),
        )
    )
    file_stats = materialize(
        files.join(fingerprints, "file_id", "left").fillna({"received_rows": 0})
    )
    earliest_file_id = F.min_by("file_id", F.struct("arrived_at", "file_id"))
    duplicate_window = WindowColumns(
        ["sender", "header_line", "content"], overall={"earliest": earliest_file_id}
    )
    is_duplicate = F.isnotnull("content") & (F.col("earliest") != F.col("file_id"))
    return with_window_columns(file_stats, duplicate_window).select(
        "file_id",
        "received_rows",
        (F.col("declared_rows") - F.col("received_rows")).alias("missing_rows"),
        F.when(is_duplicate, F.col("earliest")).alias("duplicate_of"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return deliveries whose columns differ from those of the sender's previous file, ignoring case."""
    sender_window = WindowColumns(
        ["sender"],
        ["arrived_at", "file_id"],
        previous={
            "previous_file_id": F.col("file_id"),
            "previous_header": F.col("header_line"),
        },
    )
    new_names = csv_text.parse_header_names("header_line")
    old_names = csv_text.parse_header_names("previous_header")
    return (
        with_window_columns(
            files.select("file_id", "sender", "arrived_at", "header_line"),
            sender_window,
        )
        .filter(new_names != old_names)
        .select(
            "file_id",
            "sender",
            "previous_file_id",
            F.array_join(F.sort_array(F.array_except(new_names, old_names)), ",").alias(
                "added"
            ),
            F.array_join(F.sort_array(F.array_except(old_names, new_names)), ",").alias(
                "removed"
            ),
            (
                F.array_intersect(new_names, old_names)
                != F.array_intersect(old_names, new_names)
            ).alias("reordered"),
        )
    )
