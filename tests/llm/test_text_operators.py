"""Operators on documents against brute-force versions, on a small corpus that the tests build."""

import collections
import re
import zlib

import pytest

from botsieve.llm.line_dedup import drop_shared_lines
from botsieve.llm.near_dedup import near_duplicate_groups
from botsieve.llm.sharding import shard_documents
from botsieve.llm.substring_dedup import drop_repeated_passages
from botsieve.llm.suffix_dedup import drop_repeated_strings
from tests.llm import corpus

WORD = re.compile("[^\x20\x09-\x0D]+")
BLANK = "\x20\x09\x0a\x0b\x0c\x0d"


def folded(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    return corpus.made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(corpus.rows(texts), corpus.SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], corpus.SCHEMA)


def test_shared_lines_go_except_in_the_first_document(docs, texts):
    held = collections.defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            held[folded(line.strip(BLANK))].add(i)
    result = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert set(result) == set(texts)
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(k := folded(x.strip(BLANK))) < 10 or len(held[k]) < 2 or min(held[k]) == i]
        assert (result[i].text, *result[i].lines) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (result[i].id, result[i].row) == ("clash", "clash")


def test_lines_count_documents_not_rows(spark):
    rows = [(1, "a line seen once"), (1, "a line seen once"), (None, "a line seen once"), (2, "another line")]
    result = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in result) == sorted(t for _, t in rows)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, words):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(folded(t or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    component = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = component[i], component[j]
                component = {k: min(a, b) if c in (a, b) else c for k, c in component.items()}
    result = {r.doc_id: r for r in near_duplicate_groups(docs, shingle_words=words).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in result.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def test_passages_of_earlier_documents_go(docs, texts):
    size, first = 50, {}
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k:k + size]), i)
    result = {r.doc_id: r for r in drop_repeated_passages(docs, size).collect()}
    for i, w in words.items():
        gone = {k + d for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for d in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (result[i].text, result[i].n_words, result[i].n_removed) == (kept, len(w), len(gone))


def test_strings_that_start_earlier_go(docs, texts):
    size, seen = 100, set()
    result = {r.doc_id: r for r in drop_repeated_strings(docs, size).collect()}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - size + 1):
            if raw[k:k + size] in seen:
                gone[k:k + size] = b"\1" * size
            seen.add(raw[k:k + size])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        r = result[i]
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == (
            kept, len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_shards_are_even_and_gapless(spark, texts):
    many = {i: f"text {i} " * (i % 7) for i in range(3_000)}
    many |= {3_000 + i: "one text that is copied very often" for i in range(1_500)} | {9_000: None}
    result = shard_documents(spark.createDataFrame(corpus.rows(many), corpus.SCHEMA), 8).collect()
    sizes = collections.Counter()
    slots = collections.defaultdict(list)
    for r in result:
        assert r.size == len((many[r.doc_id] or "").encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(result) == len(many) and len(sizes) == 8
    assert max(sizes.values()) - min(sizes.values()) < 0.06 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_of_a_text_share_a_shard(spark):
    texts = {i: f"text {i} " * (i % 7 + 1) for i in range(4_000)}
    shard_bytes = sum(len(t) + 16 for t in texts.values()) / 8 * 1.45
    for group, percent in enumerate((5, 15, 30, 55, 66, 80, 95)):    # copies that together weigh this much of a shard
        text = f"copied text number {group}, which is quite long"
        texts |= {10_000 * (group + 1) + k: text for k in range(int(shard_bytes * percent / 100 / (len(text) + 16)))}
    docs = spark.createDataFrame(corpus.rows(texts), corpus.SCHEMA).repartition(6)
    shards, sizes, slots = collections.defaultdict(set), collections.Counter(), collections.defaultdict(list)
    for r in shard_documents(docs, 8).collect():
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        shards[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_lines_of_a_table_with_a_column_of_that_name(spark):
    rows = [(1, "a line seen twice", "old"), (2, "a line seen twice", "old")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    assert sorted((r.doc_id, r.text, r.lines.n_dropped) for r in drop_shared_lines(table).collect()) == [
        (1, "a line seen twice", 0), (2, "", 1)]
    kept = drop_shared_lines(table, report="cut").collect()
    assert {r.lines for r in kept} == {"old"} and sum(r.cut.n_dropped for r in kept) == 1


@pytest.mark.parametrize("operator", [drop_shared_lines, near_duplicate_groups, drop_repeated_passages,
                                      drop_repeated_strings, shard_documents])
def test_empty_table(empty, operator):
    assert operator(empty).count() == 0
