"""From raw documents to token ids: rate, deduplicate, mask secrets, mix sources, tokenize.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes it to the
shared checkpoint folder and reads it back as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.bpe import encode, read_ranks
from stockflow.llm.common import saved, table
from stockflow.llm.mixing import mix_tempered
from stockflow.llm.quality import grade_documents, train_on_labels
from stockflow.llm.secrets import labelled_tokens, mask_secrets, scan_secrets, train_markov_ratio
from stockflow.llm.simhash import keep_one_of_each


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or of low quality than good."""
    model = train_on_labels(spark, docs, data_dir)
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))  # whatever the columns are called
    return grade_documents(rows, model).where("rating.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts; every document stays."""
    ratios = train_markov_ratio(labelled_tokens(docs))
    rows = docs.select(F.struct("text", F.struct(*docs.columns).alias("row")).alias("doc"), "text")
    found = scan_secrets(rows, ratios, key="doc").select("doc.row", mask_secrets(F.col("doc.text"), F.col("spans")).alias("masked"), F.size("spans").alias("n"))
    n_chars = F.when(F.col("n") > 0, F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("masked"), "n_chars": n_chars}
    return found.select(*(changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of a mix that raises small sources."""
    return mix_tempered(docs).orderBy("place").select("row.*")


def positions(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Those columns of ``docs``, read from files that Spark wrote in order, with each row's ``position``.

    Spark reads large files first, so the order of the rows as read says nothing.
    """
    docs = docs.select(*columns, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"))
    files = docs.groupBy("file").agg(F.count("*").alias("rows"))
    in_order = Window.orderBy(F.regexp_extract("file", r"^part-(\d+)", 1).cast("long"), "file")
    before = F.coalesce(F.sum("rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = docs.join(F.broadcast(files.select("file", before.alias("before"))), "file")
    return placed.withColumn("position", F.col("before") + F.col("index")).drop("file", "index", "before")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, as 32-bit little-endian integers, and its position in the mix."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = positions(docs, ["doc_id", "lang", "source", "text"]).select("position", "doc_id", "lang", "source", encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select("position", "doc_id", "lang", "source", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
