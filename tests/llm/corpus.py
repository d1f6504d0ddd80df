"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "one two\nthree\n",
    "É é ß \u00a0no\u00a0break\u2028here 漢字 🙂 nul\x00byte \x1c\x85",
    "x" * 70_000 + " tail",
    "la " * 200,
    "same line\n\nsame line\n same line\n \n \nsame line",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "w" + "".join("aeioulmnrs"[int(digit)] for digit in str(word_id * 7))
        for word_id in word_ids
    ]


def replace_random_words(original: list[str], seed: int, edits: int) -> list[str]:
    """Return a copy of ``original`` with ``edits`` random word substitutions. Positions may repeat."""
    rng, edited = random.Random(seed), list(original)
    for _ in range(edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(4)}"
    return edited


def table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(doc_id=doc_id, text=text) for doc_id, text in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame with three partitions from (doc_id, text) pairs."""
    return spark.createDataFrame(table(rows)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    names = "row count n_rows spans others counts kept key component_id unwanted_id host features a.b".split()
    return df.select(*(F.lit(name).alias(name) for name in names), "*")


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_texts(tables_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{tables_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def assert_columns_match_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the leading columns of ``result_df`` match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(sql)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(result_df.select(expected.columns), expected.fetchall())
