"""Convert raw documents to token ids: quality filtering, deduplication, decontamination and BPE encoding.

Each stage takes the Spark session, the previous stage's output and the tables directory. All stages except the last
return the ``documents`` schema. Each result is materialized as Parquet in the shared directory, so losing an executor
recomputes at most part of one stage. See each operator's module for how it handles edge cases.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --tables TABLES --output OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.bpe import encode_documents
from quartercast.llm.decontamination import drop_contaminated
from quartercast.llm.documents import read_corpus_table
from quartercast.llm.jaccard_join import drop_near_duplicates
from quartercast.llm.quality_rules import drop_low_quality
from quartercast.llm.substring_dedup import remove_repeats
from quartercast.session import session_builder
from quartercast.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or very short text."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of twenty or more words and recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(deduplicated_df.schema["n_chars"].dataType)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its doc_id, n_tokens and token_ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids, as Parquet"
    )
    options = parser.parse_args(argv)
    run(session_builder("corpus-pipeline").getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
