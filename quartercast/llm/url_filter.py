"""Allow or block URLs by rule, falling back to logistic regression on character n-grams when no rule matches.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The
path runs from there up to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``, in which case
the prediction depends only on the model's intercept. Rows are classified independently, in the JVM, with no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.sources.scratch import create_scratch_folder

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or any(
            letter in _ASCII_UPPERCASE for letter in self.host
        ):
            raise ValueError(
                f"a rule must {ALLOW} or {BLOCK}, and name its host in lower case: {self}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


def train_url_model(
    labelled: DataFrame,
    path: str | None = None,
    *,
    n_features: int = 1 << 16,
    reg_param: float = 1e-4,
) -> PipelineModel | None:
    """Fit the model to all rows of ``labelled`` (url, blocked), hashing the n-grams into ``n_features`` buckets.

    The model is saved for ``PipelineModel.load`` at ``path``, which must not exist, or by default in a scratch folder.
    Unlabelled rows are skipped, and duplicates are weighted by their count. Return None if no row has a label.
    """
    examples = labelled.groupBy(
        "url", F.col("blocked").cast("boolean").cast("double").alias("label")
    ).count()
    examples = _with_ngrams(_with_host_and_path(examples.filter(F.isnotnull("label"))))
    if examples.isEmpty():
        return None
    stages = [
        HashingTF(
            inputCol="grams", outputCol="hashed", numFeatures=n_features, binary=True
        ),
        Normalizer(inputCol="hashed", outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    # Save and reload to drop the fitted model's session reference, which Spark cannot always serialize for tasks.
    path = path or f"{create_scratch_folder(labelled.sparkSession, 'url-model')}/model"
    Pipeline(stages=stages).fit(examples).save(path)
    return PipelineModel.load(path)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    model: PipelineModel | None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and block_probability for each row of ``pages`` (page_id, url).

    The longest matching rule applies, with block rules winning ties. If no rule matches, a URL is blocked when its
    probability is at least ``threshold``. Without a model, the probability is null and unmatched URLs are allowed.
    """
    classified = _with_verdict(pages.select("page_id", "url"), rules, model, threshold)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def drop_blocked(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    model: PipelineModel | None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``pages`` that ``classify_urls`` allows."""
    classified = _with_verdict(
        pages.select("url", F.struct("*").alias("row")), rules, model, threshold
    )
    return classified.filter(F.col("verdict") == ALLOW).select("row.*")


def _with_verdict(
    df: DataFrame,
    rules: Iterable[UrlRule],
    model: PipelineModel | None,
    threshold: float,
) -> DataFrame:
    df = _with_host_and_path(df)
    probability = F.lit(None).cast("double")
    if model is not None:
        df = model.transform(_with_ngrams(df))
        probability = vector_to_array("probability")[1]
    df = df.withColumns(
        {"block_probability": probability, "best": _best_matching_rule(rules)}
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return df.withColumns(
        {
            "rule": F.col("best.name"),
            "verdict": F.coalesce("best.verdict", model_verdict),
        }
    )


def _best_matching_rule(rules: Iterable[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return F.coalesce(
        *map(match_rule, rules_by_priority),
        F.lit(None).cast("struct<name string, verdict string>"),
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
            "path": path,
        }
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add host and path n-grams, normalizing digits to 0. The path is uppercased to distinguish it from the host."""
    parts = (
        F.concat(F.lit("."), "host", F.lit(".")),
        F.translate("path", _ASCII_UPPERCASE.lower(), _ASCII_UPPERCASE),
    )
    ngrams = (
        F.regexp_extract_all(
            F.translate(part, "123456789", "0" * 9), F.lit(f"(?s)(?=(.{{{size}}})).")
        )
        for part in parts
        for size in NGRAM_SIZES
    )
    return df.withColumn("grams", F.concat(*ngrams))
