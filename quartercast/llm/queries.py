"""Predefined corpus reports. Most take a Spark session and a table directory and return one row per document.

Large values such as texts and token IDs are reported as digests so that runs are easy to compare.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.arrays import from_list_array
from quartercast.llm.bpe import encode_and_decode
from quartercast.llm.chat import format_conversations, extract_loss_text, parse_turns
from quartercast.llm.decontamination import find_contamination
from quartercast.llm.documents import read_corpus_table, split_words
from quartercast.llm.jaccard_join import JoinSettings, near_duplicate_groups
from quartercast.llm.language_model import score_texts, train_language_model
from quartercast.llm.quality_classifier import score_quality, train_quality_classifier
from quartercast.llm.quality_rules import evaluate_quality
from quartercast.llm.substring_dedup import find_repeats
from quartercast.llm.token_files import read_token_files, write_token_files
from quartercast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from quartercast.sources.scratch import create_scratch_folder

NEAR_DUPLICATE_SETTINGS = JoinSettings(width=4, percent=85)
QUALITY_SCORE_THRESHOLD = 0.7
SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def close_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by Jaccard similarity >= 85% on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, tables_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )


def benchmark_quotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report benchmark contamination: which documents match which benchmark items, and where."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page using ``SITE_RULES``, falling back to a model trained on the labelled URLs."""
    return classify_urls(pages, SITE_RULES, train_url_model(labelled_urls))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weakly supervised quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_corpus_table(spark, tables_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    round_trip = encode_and_decode(read_corpus_table(spark, tables_dir, "documents"))
    digests = (
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    return round_trip.select("doc_id", "n_tokens", *digests)


def chat_read_back(turns: DataFrame) -> DataFrame:
    """Format conversations, then report the turns and loss text parsed back from the result.

    SHA-256 digests of separate parts cannot be combined, so each conversation must be in a single row.
    """
    formatted = format_conversations(turns, turns_per_part=None)
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "learned": extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's likelihood under hidden Markov and unigram models trained on six of seven folds."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_holdout = _is_holdout(folds=7)
    model = train_language_model(docs.filter(~is_holdout))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", is_holdout, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that repeat an earlier 20-word window, and hash the remaining words."""
    deduplicated = find_repeats(
        read_corpus_table(spark, tables_dir, "documents")
    ).withColumn("kept", split_words("text"))
    n_words = (F.size("kept") + F.col("n_removed")).alias("n_words")
    return deduplicated.select(
        "doc_id",
        n_words,
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the labels from three of four folds."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_holdout = _is_holdout(folds=4)
    model = train_quality_classifier(
        docs, read_corpus_table(spark, tables_dir, "labels").filter(~is_holdout)
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(docs, model).select("doc_id", is_holdout, "score", predicted)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_files(read_corpus_table(spark, tables_dir, "documents"), path)
    checksum = F.arrow_udf(_compute_checksums, "long")("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def _is_holdout(folds: int) -> Column:
    """Flag one of ``folds`` hash buckets of ``doc_id`` as the holdout set. Null IDs are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _compute_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each token ID list, serialized as little-endian unsigned 32-bit integers."""
    ids, offsets = from_list_array(lists)
    return pa.array(
        [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.int64(),
    )
