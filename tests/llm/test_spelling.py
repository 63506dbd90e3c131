"""Spelling variants against a comparison of all pairs, on words that the tests build."""

import collections
import random
import re

import pytest

from botsieve.llm.spelling import count_words, group_variants, near_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(counts: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_forms_match_all_pairs(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))) for _ in range(500)}
    words |= {"a" * n for n in range(7, 13)} | {"x" * 3_000, "x" * 3_001, "x" * 1_500 + "y" + "x" * 1_500}
    counts = {w: rng.choice([2, 3, 25, 30, 400, 5_000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in group_variants(table).collect()} == brute_force(counts)


def test_words_of_texts(spark):
    texts = ["Colours of COLOURS, colours; colour-colour colour", None, "", "Überfluß überfluß 1234567 ÜBERFLUSS überfluß",
             "colours " * 60 + "colourz colourz ıcolour", "æðelinga æðelinga÷ æðelinga÷ short"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    counts = collections.Counter()
    for t in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n > 1}
    assert dict(map(tuple, count_words(docs).collect())) == counts
    assert {tuple(r) for r in spelling_variants(docs).collect()} == brute_force(counts)
    assert spelling_variants(docs.where("false")).count() == 0


def test_chains_of_forms_end_at_the_last(spark):
    words = [("a" * 7 + "b" * k + "c" * (9 - k), 2 * 10 ** k) for k in range(10)]
    result = group_variants(spark.createDataFrame(words, "word string, n long")).collect()
    assert {r.root for r in result} == {words[-1][0]} and sum(r.form is None for r in result) == 1


def test_ratio_below_two_is_refused(spark):
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([("abcdefg", 2)], "word string, n long"), 1)


def test_near_words_are_listed_once_each_way(spark):
    table = spark.createDataFrame([("aabbccd", 2), ("aabbbccd", 5), ("aabbccc", 2)], "word string, n long")
    assert sorted((r.word, r.near, r.near_n) for r in near_words(table).collect()) == [
        ("aabbbccd", "aabbccd", 2), ("aabbccc", "aabbccd", 2), ("aabbccd", "aabbbccd", 5), ("aabbccd", "aabbccc", 2)]
