"""Removes passages of many words that a document shares with an earlier one.

Any window of 2 * b words in an earlier document holds one of its blocks of b words that
start at multiples of b. So only these fixed blocks are indexed, and every window of b
words of every document is looked up among them. A hit is an anchor: the long windows
around it are compared whole, and all those found in an earlier document together are the
maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import repeats as rp
from botsieve.llm import textbytes as tb
from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

_WORD = re.compile(rb"[^ \t-\r]+")
FREQUENT = 16       # a block this frequent in one slice of texts is a hit without a look at the index


def word_windows(size: int):
    """Per slice of texts: its range, the first word of each text, and the hash of ``size`` words from each word on."""
    def hashes(texts: pa.Array) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        data, offsets = tb.text_bytes(texts)
        for i, j in tb.slices(offsets):
            part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            starts, ends, owner = tb.words(part, at)
            word = tb.span_hashes(tb.prefix_sums(tb.SYMBOLS[0][part], 0), starts, ends, 0)
            found = np.zeros(len(word), np.uint64)
            begin = np.arange(max(0, len(word) - size + 1))
            found[:len(begin)] = tb.span_hashes(tb.prefix_sums(word, 1), begin, begin + size, 1)
            yield (i, j), np.searchsorted(owner, np.arange(j - i + 1)), found
    return hashes


def _anchors(texts: DataFrame, block: int, window: int) -> DataFrame:
    """Spans of window starts around every block of words that a text shares with an indexed block."""
    buckets, block_hashes = rp.destinations(texts.sparkSession), word_windows(block)

    def spans(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = np.maximum(0, places - (window - block))
        return ids, first, places - first + 1

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array(batch["id"])
            for (i, j), first, hashes in block_hashes(batch["body"]):
                where = rp.Directory(ids[i:j], first[:-1])
                inside = np.ones(len(hashes), bool)
                for a, b in zip(first, first[1:]):
                    inside[max(a, b - block + 1):b] = False
                at = np.flatnonzero(inside)
                key = hashes[at]
                owner, place = where.locate(at)
                indexed = place % block == 0
                kinds, one, kind, many = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                frequent = many[kind] >= FREQUENT
                if frequent.any():      # settled here; one of them stands for all in the index
                    yield rp.passed_on(*spans(owner[frequent], place[frequent]), int(i) % buckets)
                    stands = one[many >= FREQUENT]
                    indexed[stands] = True
                    frequent[stands] = False
                key = (key & ~np.uint64(1)) | indexed.astype(np.uint64)
                yield from rp.routed(buckets, where, at[~frequent], key[~frequent], "<u4")

    def look_up(table: pa.Table) -> Iterator[tuple]:
        windows = rp.Gathered(table, "<u4")
        value = windows.key >> np.uint32(1)
        index = np.unique(value[(windows.key & np.uint32(1)) == 1])
        if len(index):
            entry = np.minimum(np.searchsorted(index, value), len(index) - 1)
            hit = index[entry] == value
            hit &= np.bincount(entry[hit], minlength=len(index))[entry] > 1     # not the indexed block alone
            yield False, *spans(*windows.locate(np.flatnonzero(hit)))

    return rp.dealt(texts.mapInArrow(probes, rp.ROUTED), buckets, look_up)


def _without_words(window: int):
    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, packed in zip(texts, spans):
            words = _WORD.findall((text.as_py() or "").encode())
            total.append(len(words))
            if packed.is_valid:
                gone = rp.spans_mask(packed.as_py(), len(words), window)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])
    return cut


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur in a document of smaller id.

    Words are runs without white space, compared unchanged. Windows are judged on the
    input, not on what is left. Returns the id, the text with its remaining words joined
    by one blank, n_words (before) and n_removed. Ids are whole numbers.

    A null text has no words and comes back empty. Rows that repeat an id don't repeat
    each other. Rows without an id are left out. An empty table gives an empty table.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).where("id is not null")
    anchors = cut_lineage(_anchors(texts, window // 2, window), "anchors")
    found = rp.repeated_spans(texts, anchors, window, True, word_windows(window))
    cut = texts.join(rp.by_text(found), "id", "left").select("id", _without_words(window)("body", "spans").alias("cut"))
    return cut.select(F.col("id").alias(id_col), "cut.text", "cut.n_words", "cut.n_removed")


def passage_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier document has."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
