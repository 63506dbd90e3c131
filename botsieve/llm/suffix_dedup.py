"""Removes long byte strings that occur earlier in the corpus, by a depth-limited radix sort of suffixes.

Suffixes are told apart only through their first ``window`` bytes, digit by digit. A group
of one can't repeat and leaves after the digit that set it apart; suffixes still equal
after the last digit are exactly the repeated windows.

1. The first digit is the smallest gram (by hash) among a suffix's first bytes. It is the
   same for a run of neighbouring suffixes, so a run travels as one entry.
2. The second digit is all the text a run covers. Equal runs repeat suffix by suffix;
   only the first of them stays.
3. Runs that share the first digit but not the second are taken apart, and their suffixes
   compared through the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import repeats as rp
from botsieve.llm import textbytes as tb
from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

_RUN = np.dtype([("text", "<u8"), ("count", "<u2")])
_RUN_UNIT = 1 << 32     # runs are few enough for a slice to be one unit


def _bytes_of(texts: pa.Array) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    data, offsets = tb.text_bytes(texts)
    for i, j in tb.slices(offsets):
        yield (i, j), offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]


def byte_windows(size: int):
    """Per slice of texts: its range, the first byte of each text, and the hash of ``size`` bytes from each byte on."""
    def hashes(texts: pa.Array) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        for part, first, data in _bytes_of(texts):
            found = np.zeros(len(data), np.uint64)
            begin = np.arange(max(0, len(data) - size + 1))
            found[:len(begin)] = tb.span_hashes(tb.prefix_sums(tb.SYMBOLS[0][data], 0), begin, begin + size, 0)
            yield part, first, found
    return hashes


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    to_end = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(to_end[:len(values) - size + 1], from_start[size - 1:len(values)])


def suffix_runs(data: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one first digit: start, count, digit, and hash of the text they cover."""
    if len(data) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    begin = np.arange(len(data) - gram + 1)
    grams = tb.span_hashes(tb.prefix_sums(tb.SYMBOLS[0][data], 0), begin, begin + gram, 0)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)     # of equal grams, the first
    least = (sliding_least(ranked, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(least), bool)
    for end in first[1:]:
        inside[max(0, end - window + 1):end] = False
    at = np.flatnonzero(inside)
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(least[at], prepend=-1) != 0))
    count = np.diff(np.append(new, len(at)))
    start = at[new]
    covered = tb.span_hashes(tb.prefix_sums(tb.SYMBOLS[1][data], 1), start, start + count - 1 + window, 1)
    return start, count, grams[least[start]], covered


def _sorted_by_digits(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """The first two passes: settled spans repeat an earlier run, open ones are yet to be taken apart."""
    buckets = rp.destinations(texts.sparkSession)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array(batch["id"])
            for (i, j), first, data in _bytes_of(batch["body"]):
                where = rp.Directory(ids[i:j], first[:-1])
                start, count, digit, covered = suffix_runs(data, first, window, gram)
                owner, place = where.locate(start)
                repeats, head = rp.later(owner, place, False, covered, digit)
                if repeats.any():
                    yield rp.passed_on(owner[repeats], place[repeats], count[repeats], int(i) % buckets)
                more = np.empty(head.sum(), _RUN)
                more["text"], more["count"] = covered[head], count[head]
                yield from rp.routed(buckets, where, start[head], digit[head], "<u4", more, _RUN_UNIT)

    def split(table: pa.Table) -> Iterator[tuple]:
        entries = rp.Gathered(table, "<u4", _RUN, _RUN_UNIT)
        ids, places = entries.locate()
        count = entries.more["count"].astype(np.int64)
        repeats, head = rp.later(ids, places, False, entries.more["text"], entries.key)
        yield True, ids[repeats], places[repeats], count[repeats]
        _, digit, many = np.unique(entries.key[head], return_inverse=True, return_counts=True)
        apart = np.flatnonzero(head)[many[digit] > 1]
        yield False, ids[apart], places[apart], count[apart]

    return rp.dealt(texts.mapInArrow(runs, rp.ROUTED), buckets, split)


def _without_bytes(window: int):
    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, packed in zip(texts, spans):
            raw = (text.as_py() or "").encode()
            if packed.is_valid:
                gone = rp.spans_mask(packed.as_py(), len(raw), window)
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            else:
                kept, runs = raw, 0
            rows.append((kept, len(raw), len(raw) - len(kept), runs))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3))],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])
    return cut


def drop_repeated_strings(docs: DataFrame, window: int = 100, gram: int = 32,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or before in the same document. Strings lie
    within one document and are judged on the input, not on what is left. Returns the id,
    kept (the remaining bytes), n_bytes (before), n_removed and n_spans, the number of
    maximal removed runs. Ids are whole numbers.

    A null text is empty. Of rows that repeat an id, the places in all are compared as if
    in one document. Rows without an id are left out. An empty table gives an empty table.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).where("id is not null")
    sorted_ = cut_lineage(_sorted_by_digits(texts, window, gram), "suffixes")
    found = rp.repeated_spans(texts, sorted_.where("not settled"), window, False, byte_windows(window))
    spans = rp.by_text(sorted_.where("settled").unionByName(found))
    cut = texts.join(spans, "id", "left").select("id", _without_bytes(window)("body", "spans").alias("cut"))
    return cut.select(F.col("id").alias(id_col), "cut.*")


def string_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 100 bytes or more that occur earlier in the corpus."""
    cut = drop_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
