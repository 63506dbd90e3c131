"""Groups spelling variants: words that differ from a far more frequent word by one character.

A word is the multiset of its letters, a binary vector over (letter, occurrence). One edit
changes at most two entries, and it leaves one half of the word as it is. So the vector is
partitioned by the halves, and for the half that may have changed all ways to leave out
one letter are enumerated. Words with a signature in common are joined and verified. The
signatures are exact: every pair of words one edit apart shares one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb
from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

HELD_WORDS = 300_000    # distinct words that a task counts before it passes them on
_CHARS = 1 << 20        # characters of words that get signatures at a time

_SAME, _SHORTER, _LONGER = 0, 1, 2      # a signature for words of equal length, or one side of a pair a character apart


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Words of whole texts with their number of occurrences: word, n.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. Shorter and rarer words are left out. Null texts have no words.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:   # bytes.lower changes ASCII letters only
                    counts.update(run.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return (docs.select(F.col(text_col).alias("body")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, role and key of every signature of the words (see the module's docstring)."""
    length = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letter = tb.mixed(codes + np.uint64(1))
    bag = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letter)])     # sums ignore the letters' order
    text = tb.prefix_sums(letter, 0)
    end = np.cumsum(length)
    start = end - length
    owner = np.repeat(np.arange(len(words)), length)
    at = np.arange(len(codes))
    found = []

    def add(word: np.ndarray, role: int, kept: tuple, changed: tuple, without: np.ndarray | int) -> None:
        side = np.uint64(0x5851F42D4C957F2D) * (kept[0] > changed[0]).astype(np.uint64)
        rest = bag[changed[1]] - bag[changed[0]] - without
        found.append((word, np.full(len(word), role), tb.mixed(tb.span_hashes(text, *kept, 0) + tb.mixed(rest ^ side))))

    for role, split in ((_SAME, length // 2), (_LONGER, (length - 1) // 2)):
        middle = start + split              # the first half ends here
        again = middle + (role == _LONGER)  # the second half starts here, past a letter that may be the added one
        late = at >= middle[owner]
        w = owner[late]
        add(w, role, (start[w], middle[w]), (middle[w], end[w]), letter[late])
        early = at < again[owner]
        w = owner[early]
        add(w, role, (again[w], end[w]), (start[w], again[w]), letter[early])
    middle, every = start + length // 2, np.arange(len(words))
    add(every, _SHORTER, (start, middle), (middle, end), np.uint64(0))
    add(every, _SHORTER, (middle, end), (start, middle), np.uint64(0))
    word, role, key = (np.concatenate(c) for c in zip(*found))
    key = key ^ np.uint64(0x9E3779B97F4A7C15) * (role == _SAME).astype(np.uint64)
    order = np.lexsort((key, role, word))   # a letter that a half holds twice gives the same signature twice
    word, role, key = word[order], role[order], key[order]
    new = np.ones(len(word), bool)
    new[1:] = (np.diff(word) > 0) | (np.diff(role) > 0) | (key[1:] != key[:-1])
    return word[new], role[new], key[new]


def _with_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = batch.column(0).to_pylist(), batch.column(1)
        ends = np.cumsum([len(w) for w in words])
        at = 0
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _CHARS, "right")))
            word, role, key = signatures(words[at:to])
            word = pa.array(word + at)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(role, pa.int32()),
                                              batch.column(0).take(word), counts.take(word)], ["key", "role", "word", "n"])
            at = to


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced character apart, in both directions: word, near, near_n."""
    signed = counts.select("word", "n").mapInArrow(_with_signatures, "key long, role int, word string, n long")
    a, b = signed.where(F.col("role") != _LONGER).alias("a"), signed.where(F.col("role") != _SHORTER).alias("b")
    same = (F.col("a.role") == _SAME) & (F.col("b.role") == _SAME) & (F.col("a.word") < F.col("b.word"))
    apart = (F.col("a.role") == _SHORTER) & (F.col("b.role") == _LONGER)
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (same | apart))
             .where(F.levenshtein("a.word", "b.word", 1) == 1)
             .select(F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                             F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
                     .alias("both")))
    return pairs.select(F.inline("both")).distinct()    # a letter added beside an equal one leaves both halves intact


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last word reached by following forms. Each pass doubles the steps taken."""
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        ways = cut_lineage(ways, "roots")
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(ahead, "root", "left_semi").isEmpty():
            return ways
        ways = ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Find each word's usual form among the words one character away.

    ``counts`` holds distinct words and their counts (word, n). Returns word, form (the near
    word of largest count, the smaller word at a tie, if it is at least ``times`` as
    frequent; else null), root (the last word reached by following forms; the word itself
    without one), n, n_near (number of near words) and form_n (the form's count).
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counts = cut_lineage(counts.select("word", "n"), "words")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"),
                                                  F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    frequent = -F.col("best.minus") >= F.lit(times) * F.col("n")
    words = cut_lineage(counts.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus")).alias("form_n")), "forms")
    return (words.join(_roots(words.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of whole texts with their usual forms (see ``count_words`` and ``group_variants``)."""
    return group_variants(count_words(docs, text_col))


def variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the landed documents."""
    return spelling_variants(read_table(spark, folder, "documents"))
