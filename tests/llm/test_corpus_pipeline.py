"""Each stage of the corpus pipeline, on documents that the tests build: nulls, repeated rows, clashing columns, no rows."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm import corpus

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, lines string, row string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    texts = corpus.made_up_texts()
    texts |= {i: "$$$ ### " * rng.randint(5, 60) for i in range(200, 300)}      # poor documents
    texts[400] = texts[20] + " " + texts[300 - 270]
    return texts


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(not 200 <= i < 300)) for i in texts] + [(None, 1), (999, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(path, "labels.parquet"))
    items = [(1, " ".join(texts[25].split()[:40])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "s", len(t or ""), "clash", "clash", None) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:5] + rows[-3:] + [(None, None, None, None, None, None, None, None)], DOCS).repartition(3)


def _ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_keep_their_columns_and_survive_no_rows(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name
        if name != "packing":
            assert stage(spark, docs, folder).schema.names == docs.schema.names, name


def test_poor_documents_go(spark, docs, texts, folder):
    kept = _ids(corpus_pipeline.keep_good_quality(spark, docs, folder))
    assert not kept & set(range(200, 300)) and set(range(10, 40)) <= kept


def test_repeated_lines_go_once(spark, docs, texts, folder):
    cut = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert "Many documents share" in cut[60].text and "Many documents share" not in cut[61].text
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.doc_id in texts and r.text != (texts[r.doc_id] or ""))


def test_near_copies_leave_one(spark, docs, texts, folder):
    kept = _ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder))
    assert kept & set(range(40, 52)) == {40}                # copies with up to eleven changed words
    assert {1, 2, 3, *range(10, 40), None} <= kept


def test_leaks_go(spark, docs, texts, folder):
    assert _ids(docs) - _ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == {25}


def test_packing_takes_every_row(spark, docs, texts, folder):
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    firsts = pieces.where("start = 0")
    assert firsts.count() == docs.count() and _ids(firsts) == _ids(docs)


def test_whole_run(spark, docs, folder):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    kept = _ids(corpus_pipeline.run(spark, folder))
    assert not kept & {25, 250} and {10, 20, 30} <= kept
