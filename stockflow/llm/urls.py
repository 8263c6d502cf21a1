"""URL filters: host and path rules, and a character n-gram classifier for all other URLs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import TooFewLabels, ascii_lower

# Host: after the first "://" up to "/", "?", "#" or the end. Path: from there up to "?" or "#".
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null URL and for one without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, else null.

    ``rules`` maps ``<host>/<path prefix>`` to a verdict. A rule fits its host and every
    subdomain of it, where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """All character n-grams of ``^host$`` and of the path, told apart by a prefix."""
    def grams(text: Column, mark: str, n: int) -> Column:
        # a look-ahead matches at every position, so the grams overlap
        found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))
        return F.transform(found, lambda g: F.concat(F.lit(mark), g))

    marked = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*(grams(t, m, n) for n in sizes for t, m in ((marked, "h"), (path, "p"))))


def train_url_classifier(
    labelled: DataFrame, url: str = "url", label: str = "blocked", features: int = 1 << 14, max_rows: int = 20_000
) -> PipelineModel:
    """Logistic regression on hashed n-grams of host and path.

    ``labelled`` is a small table: ``url`` and ``label`` (1: block, 0: allow). Rows with a null
    label are left out, and of a larger table the ``max_rows`` URLs of smallest hash are used.
    Both classes get the same total weight, since blocked URLs are rare. Raises ``TooFewLabels`` if
    there are no rows of one of them.
    """
    rows = labelled.select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")).where("label is not null")
    rows = rows.orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)
    rows = rows.select("label", url_grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams")).cache()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if set(counts) != {0.0, 1.0}:
        rows.unpersist()
        raise TooFewLabels("the labelled URLs must hold both blocked and allowed ones")
    total = sum(counts.values())
    weight = F.when(F.col("label") == 1, total / counts[1.0]).otherwise(total / counts[0.0])
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="vector", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="vector", weightCol="weight", regParam=0.01, maxIter=50),
    ]).fit(rows.withColumn("weight", weight))
    rows.unpersist()
    return model


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], model: PipelineModel | None, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Judge every row's URL by the longest matching rule, else by the classifier.

    Returns one row per input row: ``key``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` (a rule's own, else ``block`` from a probability of 0.5 on, else ``allow``) and
    ``block_probability``. A null or malformed URL has empty host and path and is judged by the
    classifier's prior. Repeated rows are judged alike. Without a model, URLs that no rule fits are
    allowed and every probability is null.
    """
    host, path = F.col("host"), F.col("path")
    rows = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.select(F.col(key).alias("key"), host, path, matching_rule(host, path, rules).alias("rule"), url_grams(host, path).alias("grams"))
    if model is None:
        scored = rows.withColumn("p", F.lit(None).cast("double"))
    else:
        scored = model.transform(rows).withColumn("p", vector_to_array("probability")[1])
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    by_model = F.when(F.col("p") >= 0.5, "block").otherwise("allow")
    return scored.select(
        F.col("key").alias(key), host, path, "rule", F.coalesce(verdicts, by_model).alias("verdict"), F.col("p").alias("block_probability")
    )
