"""Classifier, packing, decontamination, licence scan and neighbour search on rows that the tests build."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm.decontamination import drop_leaked, edit_distance_within, find_leaks
from botsieve.llm.licenses import NOTICES, find_notices, license_templates
from botsieve.llm.neighbours import nearest_neighbours
from botsieve.llm.packing import Limits, WordTokenizer, pack_examples
from botsieve.llm.quality import held_out, score_documents, train_quality_model
from tests.llm import corpus

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = {i: " ".join(word() + ("$$$" if i % 3 == 0 else "") for _ in range(60)) for i in range(600)}
    docs = spark.createDataFrame([*texts.items(), (1_000, None), (1_001, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts] + [(1_002, None), (1_000, 0)], "doc_id long, quality int")
    scored = score_documents(docs, train_quality_model(docs, labels)).withColumn("held", held_out(F.col("doc_id"))).collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.held and r.doc_id < 1_000]
    assert unseen and all(r.predicted == (r.doc_id % 3 > 0) for r in unseen)


def test_classifier_without_labels_answers_one_half(spark):
    docs, none = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], "doc_id long, quality int")
    assert score_documents(docs, train_quality_model(docs, none)).first().score == 0.5


def test_words_get_the_ids_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    texts = ["", "  ", "a²b x² naïve éa İstanbul ΑΣ ΣΑΣ ß ǅ", "it's don't 's x's. l'eau", "a<|endoftext|>b c\td\r\ne",
             "١٢٣ abc١ 中文字 한국어 ひらがな", "x\u0338 \u226e a\u226e \u2260", "Ⅷ ʰ ª _a_ a_b a__. b...,!?; c'", "A" * 5000 + "."]
    texts += [" ".join(texts), " ".join(f"w{'abcdefghij'[i % 10] * (i // 10)}" for i in range(300))]
    whole = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        got = WordTokenizer(file.read()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == \
        [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_packing_is_a_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer, texts, limits = Tokenizer.from_file(vocabulary), corpus.made_up_texts(), Limits(512, 6, 300)
    docs = spark.createDataFrame([(i, t, "Say this: ") for i, t in texts.items()], DOCS + ", prompt string").repartition(3)
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in pack_examples(docs, vocabulary, limits, prompt_col="prompt").collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    prompt = tokenizer.encode("Say this: ", add_special_tokens=False).ids
    for i, text in texts.items():
        expected = prompt + tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.token_ids for r in parts), "<u4").tolist() == expected
        assert all(r.doc_tokens == len(expected) for r in parts)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert sum(r.length for r in parts) <= 512 and len(parts) <= 6
        assert sum(r.length - max(0, min(r.length, len(prompt) - r.start)) for r in parts) <= 300


def test_edit_distance_within_a_text():
    rng = random.Random(1)
    for _ in range(200):
        pattern, text = (bytes(rng.choice(b"abc") for _ in range(n)) for n in (rng.randint(1, 12), rng.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for p in pattern:
            last, row = row, [row[0] + 1]
            for k, t in enumerate(text):
                row.append(min(last[k] + (p != t), last[k + 1] + 1, row[k] + 1))
        bits = {b: sum(1 << k for k, p in enumerate(pattern) if p == b) for b in pattern}
        assert edit_distance_within(bits, len(pattern), text) == min(row)


def test_leaks_survive_small_edits(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = {i: prose(30) for i in range(20)}
    edited = items[3].replace(items[3].split()[10], "xyz").upper()
    texts = {1: prose(200), 2: prose(50) + "\n" + items[7] + "; " + prose(9), 3: prose(40) + edited + prose(80), 4: None,
             5: " ".join(items[9].split()[:15]), 6: items[7] + items[8], 7: ""}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "the")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(2, 7), (3, 3), (6, 7), (6, 8)} and found[2, 7] == 0 < found[3, 3]
    assert sorted(r.doc_id for r in drop_leaked(docs, benchmark).collect()) == [1, 4, 5, 7]
    assert find_leaks(docs, benchmark.where("false")).count() == 0 and drop_leaked(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("rate", [0.08, 0.2])
def test_leaks_use_the_whole_error_budget(spark, rate):
    rng = random.Random(4)
    items = {n: "".join(rng.choice("etaoinshr") for _ in range(n)) for n in (13, 25, 66, 100, 301)}
    texts = {}
    for n, item in items.items():
        for more in (0, 1):     # the last edit allowed, and one too many
            edits = int(rate * n) + more
            places = {(2 * k + 1) * n // (2 * edits) for k in range(edits)}
            texts[2 * n + more] = "xx " + "".join("z" if k in places else c for k, c in enumerate(item)) + " yy"
    found = find_leaks(spark.createDataFrame(list(texts.items()), DOCS),
                       spark.createDataFrame(list(items.items()), "item_id long, text string"), rate).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(2 * n, n, int(rate * n)) for n in items}


def test_short_items_are_found_as_whole_words(spark):
    texts = {1: "It opened in Paris, 1889.", 2: "Parisian 1889", 3: "comparis 1889", 4: "paris 1889", 5: "\u4ed6\u53bb\u5317\u4eac\u4e86",
             6: "paris 18", 7: "89"}
    items = [(1, "Paris 1889"), (2, "\u5317\u4eac"), (3, "?!")]
    found = find_leaks(spark.createDataFrame(list(texts.items()), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.distance) for r in found.collect()} == {(1, 1, 0), (4, 1, 0), (5, 2, 0)}


def test_licence_notices(spark):
    texts = {1: "Some text.\nReleased under the MIT license!\nMore text.", 2: "Licensed under the Apache License, Version 2.0.",
             3: "A licence to ask many questions under the sun", 4: None, 5: "", 6: "license",
             7: "This work is licensed under\nthe GNU General Public License, version 3."}
    templates = spark.createDataFrame([*NOTICES, ("none", None)], "license_id string, text string")
    found = find_notices(spark.createDataFrame(list(texts.items()), DOCS), templates).collect()
    assert {(r.doc_id, r.line_no, r.license_id) for r in found if r.dice == 1} == {
        (1, 2, "MIT"), (2, 1, "Apache-2.0"), (7, 0, "GPL-3.0")}
    assert {r.doc_id for r in found} == {1, 2, 7}


def test_licence_notices_of_rows_without_an_id(spark):
    texts = [(None, f"{text}") for _, text in NOTICES[:3]] + [(None, NOTICES[0][1])]
    found = find_notices(spark.createDataFrame(texts, DOCS), spark.createDataFrame(NOTICES, "license_id string, text string")).collect()
    assert sorted(r.license_id for r in found) == sorted(i for i, _ in NOTICES[:3])


def test_limits_below_one_are_refused():
    with pytest.raises(ValueError):
        Limits(segments=0)


def test_licence_notices_in_boxes_and_indented(spark):
    texts = {1: "/*" + "Licensed under the MIT License".center(76) + "*/", 2: " " * 2000 + "Licensed under the MIT License",
             3: "Licensed   under   the" + " ." * 60 + "   MIT   License"}
    templates = spark.createDataFrame(NOTICES, "license_id string, text string")
    found = find_notices(spark.createDataFrame(list(texts.items()), DOCS), templates).collect()
    assert sorted((r.doc_id, r.line_no, r.license_id, r.dice) for r in found) == [(i, 1, "MIT", 1.0) for i in texts]


def test_licence_notices_inside_longer_texts(spark):
    text = ("Permission to copy this made-up program is granted to every reader.\nThe reader keeps this notice in all copies.\n"
            "The authors give no warranty and answer for no damage.")
    mit, apache = "Licensed under the MIT License", "Licensed under the Apache License, Version 2.0"
    prose = "It rained for days and nobody went out to the old harbour. " * 3
    texts = {1: f"Copyright 2020 Foo. {apache}. See the LICENSE file for details.", 2: f"{prose}\n{text}\n{prose}",
             3: f"{prose}{mit}. {prose}{apache}. {mit}.", 4: "\n".join(f"C {line}" for line in [prose, *text.split("\n")]),
             5: "\n".join([prose, *[f"{mit} since {year}" for year in range(50)]]), 6: "The toy license is short", 7: "x\n Toy license.\n"}
    templates = spark.createDataFrame([*NOTICES, ("made-up", text), ("toy", "Toy License")], "license_id string, text string")
    found = sorted((r.doc_id, r.line_no, r.license_id, r.dice) for r in
                   find_notices(spark.createDataFrame(list(texts.items()), DOCS), templates).collect())
    assert [r for r in found if r[0] not in (4, 5)] == [
        (1, 1, "Apache-2.0", 1.0), (2, 2, "made-up", 1.0), (3, 1, "Apache-2.0", 1.0), (3, 1, "MIT", 1.0), (3, 1, "MIT", 1.0),
        (7, 2, "toy", 1.0)]
    assert [r[:3] for r in found if r[0] == 4] == [(4, 2, "made-up")]
    assert [r for r in found if r[0] == 5] == [(5, i + 2, "MIT", 1.0) for i in range(50)]


def test_licence_texts_titles_and_tags(spark):
    prose = "It rained for days and nobody went out to the old harbour."
    templates = license_templates()
    full = {i: max((t for j, t in templates if j == i), key=len) for i in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "AGPL-3.0")}
    lines = {"MIT": "The MIT License (MIT)", "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
             "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.", "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-or-later"}
    cases = [*full.items(), *lines.items()]
    docs = spark.createDataFrame([(k, f"{prose}\n{text}\n{prose}") for k, (_, text) in enumerate(cases)], DOCS)
    found = find_notices(docs, spark.createDataFrame(templates, "license_id string, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.license_id, r.dice) for r in found) == [(k, 2, i, 1.0) for k, (i, _) in enumerate(cases)]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1_500, 16)) * rng.uniform(0.2, 3, (1_500, 1))
    vectors[100:400] = vectors[100]     # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2_000, None), (2_020, [0.0] * 16), (2_040, [float("nan")] * 16), (2_060, [None] * 16), (2_080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    answers = collections.defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("rank").collect():
        answers[r.query_id].append((r.vec_id, r.score))
    found = total = 0
    for q in range(0, 1_500, 20):
        scores = vectors @ vectors[q]
        best = [int(i) for i in np.lexsort((np.arange(1_500), -scores)) if i != q][:10]
        assert len(answers[q]) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in answers[q])
        found, total = found + len({i for i, _ in answers[q]} & set(best)), total + 10
    assert len(answers) == 75 and found >= 0.9 * total


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    result = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in result] == [(0, 1, 1, 0.0), (0, 2, 2, -1.0)]
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
