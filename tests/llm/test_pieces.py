"""SentencePiece ids and texts against the sentencepiece library. All texts are made up for the tests."""

import codecs
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys(model_file):
    library, ours, rng = SentencePieceProcessor(model_file=model_file), pieces.Pieces(model_file), random.Random(1)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(261, library.get_piece_size())]
    texts = ["".join(rng.choices(rng.choice(["abo w", "ood we", "▁ =", "\t\n 019b", "東京 の試é☃"]), k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(rng.choices(names, k=rng.randint(1, 8))) for _ in range(2000)]
    # endless words, and merges that let better ones arise again and again
    texts += [" " * 50_001 + "x", "o" * 50_000, "wood" * 12_500, "".join(rng.choices("abcdefgh+/0123", k=50_000)), "東京試驗" * 10_000]
    for text in texts:
        assert ours.ids_of(text) == library.encode(text), text[:80]


def test_any_ids_decode_as_in_the_library(model_file):
    library, ours, rng = SentencePieceProcessor(model_file=model_file), pieces.Pieces(model_file), random.Random(2)
    codecs.register_error("one-by-one", pieces.replace_byte)
    for _ in range(3000):
        ids = [rng.randrange(library.get_piece_size() if rng.random() < 0.6 else 262) for _ in range(rng.randint(0, 8))]
        assert ours.decode(ids) == library.decode(ids), ids


def test_columns_of_odd_texts(spark, model_file):
    library, ours = SentencePieceProcessor(model_file=model_file), pieces.Pieces(model_file)
    texts = [None, "", " ", "  two  spaces ", "é 中 😀 \x00", "<s> </s> <0x0A>", "a b c d " * 20_000, "same", "same"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    done = rows.select("doc_id", pieces.encode(F.col("text"), ours).alias("found"))
    for r in done.select("doc_id", "found", pieces.decode(F.col("found"), ours).alias("back")).collect():
        text = texts[r["doc_id"]] or ""
        assert r["found"] == library.encode(text) and r["back"] == text
    assert done.limit(0).count() == 0
