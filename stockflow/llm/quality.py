"""Quality classifier: ordinal regression of graded ratings on hashed words.

One weight per hashed word, shared by all grades, and ordered thresholds between them:
``P(grade > k) = sigmoid(score - threshold[k])``, where a text's score sums the weights of its
distinct words. A document is selected by the probability of the grades that are good enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stockflow.llm.common import TooFewLabels, saved, table

#: Letters, digits and runs of other signs are words of their own.
WORD = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
BITS = 20
REMEMBERED = 1_000_000


STEM = 5


def place(feature: str) -> int:
    return crc32(feature.encode()) & ((1 << BITS) - 1)


class HashedWords(dict):
    """Places of each distinct word in the weight vector: its own, and that of its first letters,
    which inflected forms share."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = places = place(word), place("^" + word[:STEM])
        return places


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray


def hashed_words(texts: Iterator[pd.Series]) -> Iterator[list[set[int]]]:
    """For each text the places of its distinct words, their stems, and how often words repeat at once."""
    places, split = HashedWords().__getitem__, regex.compile(WORD).findall
    for batch in texts:
        sets = []
        for text in batch:
            words = split(text.lower()) if text else []
            found = set(chain.from_iterable(map(places, set(words))))
            if words:
                found.add(place(f"repeats {10 * sum(map(eq, words, words[1:])) // len(words)}"))
            sets.append(found)
        yield sets


@F.pandas_udf(ArrayType(IntegerType()))
def word_places(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for sets in hashed_words(texts):
        yield pd.Series([np.fromiter(s, np.int32, len(s)) for s in sets])


def fit_ordinal(places: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-5, steps: int = 300) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps scaled per weight (Adam) on the log-likelihood.

    ``places`` holds the places of each text's telling words; ``penalty`` shrinks their weights.
    """
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    used, column = np.unique(np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64), return_inverse=True)
    top = int(grades.max())
    share = 1 / len(grades)
    # thresholds are a first one and positive gaps, so they stay in order
    values = np.concatenate([np.zeros(len(used)), [-1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[len(used) + 1:])
        thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(row, values[column], minlength=len(places))
        tails = np.column_stack([np.ones(len(grades)), sigmoid(scores[:, None] - thresholds), np.zeros(len(grades))])
        slopes = tails * (1 - tails)
        i = np.arange(len(grades))
        likely = np.maximum(tails[i, grades] - tails[i, grades + 1], 1e-12)
        by_score = share * (slopes[i, grades] - slopes[i, grades + 1]) / likely
        by_threshold = np.zeros((len(grades), top + 2))
        by_threshold[i, grades] -= share * slopes[i, grades] / likely
        by_threshold[i, grades + 1] += share * slopes[i, grades + 1] / likely
        by_threshold = by_threshold[:, 1: top + 1].sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.concatenate([
            np.bincount(column, by_score[row], minlength=len(used)) - penalty * values[: len(used)], [later[0]], later[1:] * gaps,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = values[: len(used)]
    return OrdinalModel(weights, values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1:]))]))


def train_quality(
    docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", max_rows: int = 20_000,
    least_texts: int = 5, least_shift: float = 6.0,
) -> OrdinalModel:
    """Fit the model on rated documents.

    ``ratings`` holds ``key`` and ``grade``, 0 for the worst. Of more than ``max_rows`` ratings those
    whose keys have the smallest hashes are used; ratings with a null in either column are left out.

    Most words say nothing about the grade, and their chance weights would add up in long texts. So a
    word counts only if ``least_texts`` rated texts hold it and their mean grade is off by
    ``least_shift`` standard errors. Spark counts that; only the telling words reach the driver.

    Raises ``TooFewLabels`` if the rated documents are not of at least two grades.
    """
    rated = ratings.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).where("key is not null and grade is not null")
    rated = rated.orderBy(F.xxhash64("key"), "key", "grade").limit(max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(rated), "key")
    rows = saved(rows.select("grade", word_places("text").alias("places")), "rated-words")
    mean, spread = rows.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if not spread:
        raise TooFewLabels("the ratings must hold documents of at least two grades")
    words = rows.select("grade", F.explode("places").alias("place")).groupBy("place").agg(F.count("*").alias("n"), F.sum("grade").alias("sum"))
    shift = F.abs(F.col("sum") - F.col("n") * mean) / (spread * F.sqrt("n"))
    telling = words.where((F.col("n") >= least_texts) & (shift >= least_shift)).select("place").collect()
    constant = F.split(F.lit(",".join(str(r["place"]) for r in telling) or "-1"), ",").cast("array<int>")
    found = rows.select("grade", F.array_intersect("places", constant).alias("places")).toPandas()
    return fit_ordinal(list(found["places"]), found["grade"].to_numpy(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel | None, text: str = "text", good: int | None = None, least: float = 0.5) -> DataFrame:
    """The documents with a struct column ``rating``: ``expected_grade``, ``good_probability``, ``kept``.

    ``good_probability`` is that of a grade of ``good`` (by default the highest) or more, and
    ``kept`` tells whether it is at least ``least``. Null and empty texts have no words; the
    thresholds alone rate them. A column of the input that is named ``rating`` is replaced. Without a
    model every document is kept, with null for the two numbers.
    """
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.withColumn("rating", F.struct(unknown.alias("expected_grade"), unknown.alias("good_probability"), F.lit(True).alias("kept")))
    # plain arrays, which executors can read without this package
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    good = len(model.thresholds) if good is None else good

    @F.pandas_udf("expected_grade double, good_probability double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, thresholds = shared.value
        for sets in hashed_words(texts):
            scores = np.array([weights[np.fromiter(s, np.int64, len(s))].sum(dtype=np.float64) for s in sets])
            tails = sigmoid(scores[:, None] - thresholds)  # P(grade > k) for each grade k but the highest
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "good_probability": tails[:, good - 1]})

    rating = rate(F.col(text))
    return docs.withColumn("rating", rating).withColumn("rating", F.col("rating").withField("kept", F.col("rating.good_probability") >= least))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from the two ratings of a document: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> OrdinalModel | None:
    """The model that the table ``labels`` gives; none where it rates no two documents differently."""
    try:
        return train_quality(docs, graded_labels(table(spark, data_dir, "labels")))
    except TooFewLabels:
        return None


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability that it is good, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    model = train_on_labels(spark, docs, data_dir)
    return grade_documents(docs.select("doc_id", "text"), model).select("doc_id", "rating.*")
