"""Corpus DataFrame helpers shared by the operators, and the table reader used by the built-in queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.words import WORD_PATTERN
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(tables_dir, table_name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by ``doc_id``, keeping the row with the longest text.

    Ties are broken by the greatest text, then the greatest row cast to string. Rows with null ``doc_id`` are all kept.
    """
    id_counts = docs.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = id_counts.filter(F.col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    sort_key = F.struct(F.length("row.text"), "row.text", F.col("row").cast("string"))
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return exclude_ids(docs, duplicate_ids).unionByName(deduplicated)


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving column order."""
    excluded_ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids, F.col("doc_id") == excluded_ids["unwanted_id"], "left_anti"
    )
