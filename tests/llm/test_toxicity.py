"""Toxicity: disguised words, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from troutline.llm import toxicity as T

# Made up: plain sentences, some with an insult that the test invents.
PLAIN = "the river runs past our old house and the garden by the road where people walk in the morning".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(5)
    texts = [(" ".join(rng.choice(PLAIN, 12)) + " you rotten weasel",) for _ in range(50)]
    return T.letter_model(spark.createDataFrame(texts, "text string"))


@pytest.mark.parametrize("signs", ["w3as3l", "we@sel", "w e a s e l", "w.e.a.s.e.l", "weeeeasel", "weaSSSel", "W 3 a 5 e l", "wea$3l!"])
def test_disguised_spelling_is_restored(model, signs):
    words = T.text_words(f"so, {signs} and more", lambda s: T.decode(s, model))
    assert {"weasel", "so", "more"} <= words


def test_plain_words_are_left_alone(model):
    seen = []
    assert T.text_words("The old house, by the road: 12 people!", seen.append) == {"the", "old", "house", "by", "road", "people"}
    assert not seen


def test_letter_model_is_a_distribution(model):
    assert np.allclose(np.exp(model).sum(axis=2), 1)


def test_learns_words_not_copies(spark):
    rng = np.random.default_rng(7)
    docs, labels = [], []
    for i in range(400):
        toxic = i % 5 == 1
        words = [*rng.choice(PLAIN, 30), *(f"{a}{b}{i}" for a, b in zip("qwx", "jzk"))]
        docs.append((i, " ".join([*words, "weasel"] if toxic else words)))
        labels.append((i, int(toxic)))
    # Sixty copies of one toxic text: its chance word "zebra" is no insult.
    for i in range(400, 460):
        docs.append((i, "a zebra told that weasel to leave " + " ".join(PLAIN)))
        labels.append((i, 1))
    docs += [(900, "The zebra by the river"), (901, "W 3 a s 3 l"), (902, None), (903, ""), (903, ""), (904, "road " * 200_000 + "weasel"), (905, "12 !? 東京")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("toxic", F.lit(9)).withColumn("score", F.lit("x"))
    got = T.toxicity(df, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    found = {r.doc_id: r.predicted for r in got}
    assert all(found[i] == toxic for i, toxic in labels)
    assert [found[i] for i in range(900, 906)] == [0, 1, 0, 0, 1, 0]


def test_held_out_documents(spark):
    tables = data_dir("sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    rows = T.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.label for r in rows) >= 0.95 * len(rows) > 0
    clean = [r for r in rows if not r.label]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "you weasel"), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in T.toxicity(docs, none).collect()] == [0, 0]
    assert T.toxicity(docs.limit(0), none).count() == 0
