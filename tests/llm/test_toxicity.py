"""Toxic spans and scores, on texts that the tests build."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botsieve.llm import toxicity
from botsieve.llm.quality import held_out

BAD = ("grubble", "snorfed", "zwack")     # made-up words that stand for insults


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeghilmnorst") for _ in range(rng.randint(2, 9)))
    common = [word() for _ in range(400)]
    out = {}
    for i in range(1_500):
        words = [rng.choice(common) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 4) if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words) + 1), rng.choice(BAD) + rng.choice(["", "s", "ed"]))
        out[i] = ", ".join(words)
    return out


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame([*texts.items(), (5_000, None)], "doc_id long, text string")
    labels = [(i, int(i % 5 == 0)) for i in texts] + [(5_000, 0), (5_001, 1), (3, None), (None, 1)]
    return toxicity.train_toxic_words(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_probabilities_match_all_taggings():
    rng = np.random.default_rng(1)
    sizes = [1, 4, 7, 2]
    owner, evidence = np.repeat(range(4), sizes), rng.normal(0, 2, 14)
    toxic, after_clean, _ = toxicity.posterior(evidence, owner, -1.5, 0.7)
    odds = toxicity.toxic_odds(after_clean, owner, 5)
    for text, size in enumerate(sizes):
        own, total, marginal = evidence[owner == text], 0.0, np.zeros(size)
        for tags in range(2 ** size):
            y = np.array([tags >> k & 1 for k in range(size)])
            before = np.concatenate([[0], y[:-1]])
            weight = np.exp((y * (own + np.where(before, 0.7, -1.5))).sum())
            total, marginal = total + weight, marginal + weight * y
        assert np.allclose(toxic[owner == text], marginal / total) and np.isclose(odds[text], 1 - 1 / total)
    assert odds[4] == 0


def test_a_chain_is_the_same_step_by_step():
    rng = np.random.default_rng(2)
    maps, x = rng.uniform(0.1, 2, (4, 1_000)), 0.5
    for value, (a, b, c, d) in zip(toxicity.chain(maps, x), maps.T):
        x = (a * x + b) / (c * x + d)
        assert np.isclose(value, x)


def test_held_out_documents_are_told_apart(spark, texts, model):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    unseen = toxicity.tag_documents(docs.where(held_out(F.col("doc_id"))), model).collect()
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in unseen)
    assert len(unseen) > 200 and right >= 0.98 * len(unseen) and all(0 <= r.score <= 1 for r in unseen)


def test_spans_name_the_toxic_words(spark, model):
    rows = [(1, "É là — a GRUBBLES, and snorfed zwack; ende"), (1, None), (2, ""), (3, " ?! "), (None, "grubble" + " ade" * 100_000)]
    docs = spark.createDataFrame([(i, t, "clash", 1.0) for i, t in rows], "doc_id long, text string, tags string, score double")
    tagged = toxicity.tag_documents(docs, model).collect()
    spans = [[(r.text[a:b]) for a, b, _ in s] for r, s in
             zip((pair for pair in docs.collect()), (t.spans for t in tagged))]
    assert spans == [["GRUBBLES", "snorfed zwack"], [], [], [], ["grubble"]]
    assert [t.score for t in tagged[1:4]] == [0, 0, 0] and tagged[0].score > 0.5


def test_one_label_or_no_rows(spark, texts):
    docs = spark.createDataFrame(list(texts.items())[:20], "doc_id long, text string")
    for labels in ([], [(i, 0) for i in range(20)]):
        model = toxicity.train_toxic_words(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.predicted == 0 for r in toxicity.tag_documents(docs, model).collect())
    assert toxicity.tag_documents(docs.where("false"), model).count() == 0
    assert len(toxicity.tag_texts(model, pa.array([], pa.string()))) == 0
