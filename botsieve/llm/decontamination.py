"""Finds benchmark items in documents, allowing for small edits.

Texts are compared by their letters and digits in lower case. An item may differ from
the passage by some edits, its error budget. Cut into one piece more than that budget,
at least one piece must occur unchanged, so a scan for the pieces' first bytes finds every
candidate; Myers' bit-parallel edit distance then decides. Very short items must occur as
whole words, unchanged. Documents are scanned where
they lie, without a shuffle. The items go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb
from botsieve.sources.tables import read_table

PIECE_BYTES = 12        # so much of a piece is looked up, or all of a shorter one
BLOCK_BYTES = 8 << 20   # item text that one pass over the documents looks for
_FILTER_BITS = 22

_INK = np.zeros(256, bool)
_INK[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def squeezed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of all texts in lower case, end to end, where each text starts, and where each byte stood."""
    data, offsets = tb.text_bytes(pc.utf8_lower(texts))
    kept = np.flatnonzero(_INK[data])
    return data[kept], np.searchsorted(kept, offsets), kept


def word_edges(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Whether a word may start or end before each byte of squeezed texts, and after the last.

    Characters of three bytes or more, and those that start with 0xC2, are punctuation or mostly
    of scripts without blanks, so there is an edge on both sides of them.
    """
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    edges[1:-1] |= np.diff(kept) > 1
    for width, wide in ((2, data == 0xC2), (3, (data >= 0xE0) & (data < 0xF0)), (4, data >= 0xF0)):
        edges[:-1] |= wide
        edges[width:] |= wide[:max(len(data) + 1 - width, 0)]
    return edges


def edit_distance_within(pattern: dict[int, int], size: int, text: bytes) -> int:
    """Smallest edit distance between the pattern and any part of ``text`` (Myers' algorithm).

    ``pattern`` has, by byte, the bits of the places where that byte stands.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size
    for byte in text:
        same = pattern.get(byte, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        more = down | (~(horizontal | up) & full)
        less = up & horizontal
        if more & top:
            score += 1
        elif less & top:
            score -= 1
            best = min(best, score)
        more, less = (more << 1) & full, (less << 1) & full
        up = less | (~(vertical | more) & full)
        down = more & vertical
    return best


class ItemIndex:
    """The pieces of a block of items, ready to be looked up in documents."""

    def __init__(self, ids: list, texts: pa.Array, error_rate: float):
        if not 0 <= error_rate < 1:
            raise ValueError(f"error_rate must be at least 0 and below 1, not {error_rate}")
        data, offsets, _ = squeezed(texts)
        self.ids, self.items, self.budgets = [], [], []
        pieces: dict[int, list[tuple[int, int, int]]] = {}     # by gram length: item, place in it, place in data
        for number, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            size = b - a
            if size == 0:
                continue
            budget = int(error_rate * size) if size >= PIECE_BYTES else 0
            length = min(PIECE_BYTES, size // (budget + 1))
            starts = [k * size // (budget + 1) for k in range(budget + 1)]
            pieces.setdefault(length, []).extend((len(self.ids), start, a + start) for start in starts)
            self.ids.append(ids[number])
            self.items.append(data[a:b].tobytes())
            self.budgets.append(budget)
        self.sizes = np.array([len(item) for item in self.items], np.int64)
        self.any_short = bool((self.sizes < PIECE_BYTES).any())
        self.tables = []
        sums = tb.prefix_sums(tb.SYMBOLS[0][data], 0)
        for length, rows in sorted(pieces.items()):
            owner, place, at = np.array(rows, np.int64).T
            found = _grams(sums, length)[at]
            order = np.argsort(found, kind="stable")
            marked = np.zeros(1 << _FILTER_BITS, bool)
            marked[found >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables.append((length, marked, found[order], owner[order], place[order]))
        self.patterns: dict[int, dict[int, int]] = {}

    def _pattern(self, item: int) -> dict[int, int]:
        if item not in self.patterns:
            bits: dict[int, int] = {}
            for k, byte in enumerate(self.items[item]):
                bits[byte] = bits.get(byte, 0) | 1 << k
            self.patterns[item] = bits
        return self.patterns[item]

    @staticmethod
    def _hits(grams: np.ndarray, marked: np.ndarray, known: np.ndarray, owner: np.ndarray,
              place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where known grams occur, of which item, and where that item would start."""
        at = np.flatnonzero(marked[grams >> np.uint64(64 - _FILTER_BITS)])
        first, last = (np.searchsorted(known, grams[at], side) for side in ("left", "right"))
        many = last - first
        piece = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        at = np.repeat(at, many)
        piece = piece.astype(np.int64)
        return at, owner[piece], at - place[piece]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text, item, distance) for every item that a text holds within its error budget."""
        data, offsets, kept = squeezed(texts)
        sums = tb.prefix_sums(tb.SYMBOLS[0][data], 0)
        hits = [self._hits(_grams(sums, length), *table) for length, *table in self.tables]
        if not hits:
            return
        at, item, shift = (np.concatenate(column) for column in zip(*hits))
        if self.any_short:
            edges, size = word_edges(data, offsets, kept), self.sizes[item]
            whole = (size >= PIECE_BYTES) | (edges[at] & edges[np.minimum(at + size, len(data))])
            at, item, shift = at[whole], item[whole], shift[whole]
        text = np.searchsorted(offsets, at, "right") - 1
        order = np.lexsort((shift, item, text))
        text, item, shift = text[order].tolist(), item[order].tolist(), shift[order].tolist()
        k = 0
        while k < len(text):
            t, i, best, end = text[k], item[k], None, k
            size, budget = len(self.items[i]), self.budgets[i]
            while end < len(text) and text[end] == t and item[end] == i:
                low = high = shift[end]     # passages that overlap are compared together
                while end < len(text) and text[end] == t and item[end] == i and shift[end] - high <= 2 * budget:
                    high = shift[end]
                    end += 1
                if best == 0:
                    continue
                a, b = max(int(offsets[t]), low - budget), min(int(offsets[t + 1]), high + size + budget)
                if b - a < size - budget:
                    continue
                window = data[a:b].tobytes()
                found = 0 if self.items[i] in window else edit_distance_within(self._pattern(i), size, window)
                best = found if best is None else min(best, found)
            if best is not None and best <= budget:
                yield t, i, best
            k = end


def _grams(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every place on, from the bytes' prefix sums."""
    if len(sums) <= length:
        return np.zeros(0, np.uint64)
    return (sums[length:] - sums[:-length]) * tb.powers(len(sums), 0)[1][:len(sums) - length]


def item_blocks(items: DataFrame, id_col: str, text_col: str, error_rate: float) -> Iterator[tuple[ItemIndex, pa.DataType]]:
    """The items in blocks of about BLOCK_BYTES of text."""
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("body is not null")
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block).toArrow().combine_chunks()
        bodies = part["body"].combine_chunks() if len(part) else pa.array([], pa.string())
        yield ItemIndex(part["id"].to_pylist(), bodies, error_rate), part.schema.field("id").type


def leaked_items(index: ItemIndex, id_type: pa.DataType, id_sql: str):
    """Column function: the items of ``index`` that a text holds, with their edit distance."""
    kind = pa.struct([("item_id", id_type), ("distance", pa.int32())])

    @F.arrow_udf(f"array<struct<item_id: {id_sql}, distance: int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        _, offsets = tb.text_bytes(texts)
        for i, j in tb.slices(offsets):
            for text, item, distance in index.search(texts.slice(i, j - i)):
                rows[i + text].append({"item_id": index.ids[item], "distance": distance})
        return pa.array(rows, pa.list_(kind))
    return leaks


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.08, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item found in it: the ids and the edit distance.

    An item of n bytes of letters and digits may differ by ``error_rate * n`` of them, rounded
    down. Items of fewer than 12 such bytes are found where they occur unchanged as whole
    words; items without any are never found. Null texts hold nothing; repeated documents or items give repeated rows. Without items or
    documents the result is empty.
    """
    id_sql = items.schema[item_id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    found = None
    for index, id_type in item_blocks(items, item_id_col, item_text_col, error_rate):
        part = rows.select("id", F.inline(leaked_items(index, id_type, id_sql)("body")))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.where("false").select("id", F.lit(None).cast(id_sql).alias("item_id"), F.lit(0).alias("distance"))
    return found.withColumnRenamed("id", id_col)


def drop_leaked(docs: DataFrame, items: DataFrame, error_rate: float = 0.08, text_col: str = "text",
                item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that hold none of the items (see ``find_leaks``)."""
    id_sql = items.schema[item_id_col].dataType.simpleString()
    for index, id_type in item_blocks(items, item_id_col, item_text_col, error_rate):
        docs = docs.where(F.size(leaked_items(index, id_type, id_sql)(docs[text_col])) == 0)
    return docs


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how closely."""
    return find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                      read_table(spark, folder, "benchmark"))
