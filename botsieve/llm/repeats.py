"""Finds windows of symbols (bytes or words) whose content occurs earlier in a corpus.

Shared by the two operators that remove repeated passages. Both first narrow the corpus
to spans that may repeat, then ``repeated_spans`` decides for every window in them.

Windows travel in packed form. A task cuts its texts into units, and for each unit and
destination writes one row with the hashes and places of all windows that go there.
Equal windows within a unit are settled before the shuffle, so a passage found in a third
of all documents arrives once per unit at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb

UNIT = 1 << 16      # symbols of a unit, so that places take 16 bits
ROUTED = "bucket int, ids binary, shifts binary, at binary, key binary, more binary"
SPANS = "home int, settled boolean, ids binary, starts binary, counts binary"


class Directory:
    """Which text, and which place in it, a symbol of a slice of texts belongs to."""

    def __init__(self, ids: np.ndarray, first: np.ndarray):
        self.ids, self.first = ids, first   # first symbol of each text

    def locate(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = np.searchsorted(self.first, at, "right") - 1
        return self.ids[text], at - self.first[text]


def destinations(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spans_mask(spans: bytes | None, size: int, reach: int) -> np.ndarray:
    """Which of ``size`` symbols the spans of one text cover, when each start reaches ``reach`` symbols."""
    change = np.zeros(size + reach + 1, np.int32)
    pairs = np.frombuffer(spans or b"", "<u4").reshape(-1, 2).astype(np.int64)
    np.add.at(change, pairs[:, 0], 1)
    np.add.at(change, np.minimum(pairs.sum(1) + reach - 1, size + reach), -1)
    return np.cumsum(change)[:size] > 0


def routed(buckets: int, where: Directory, at: np.ndarray, key: np.ndarray, key_type: str = "<u8",
           more: np.ndarray | None = None, unit: int = UNIT) -> Iterator[pa.RecordBatch]:
    """Rows for the symbols at ``at`` (ascending), dealt out by the upper bits of ``key``.

    ``key_type`` is what of the key travels, from its lowest bits on; ``more`` has further values.
    """
    target = ((key >> np.uint64(44)) % np.uint64(buckets)).astype(np.int32)
    edge = np.searchsorted(at, np.arange(0, (at[-1] if len(at) else 0) + unit + 1, unit))
    for number, (i, j) in enumerate(zip(edge, edge[1:])):
        if i == j:
            continue
        base = number * unit
        a = np.searchsorted(where.first, at[i], "right") - 1
        b = np.searchsorted(where.first, at[j - 1], "right")
        ids, shifts = where.ids[a:b].tobytes(), (base - where.first[a:b]).tobytes()
        order = np.argsort(target[i:j], kind="stable")
        cut = np.searchsorted(target[i:j][order], np.arange(buckets + 1))
        columns = [(at[i:j][order] - base).astype(_places(unit)), key[i:j][order].astype(key_type)]
        columns += [] if more is None else [more[i:j][order]]
        full = np.flatnonzero(np.diff(cut))
        packed = [pa.array([v[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary()) for v in columns]
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()), pa.array([ids] * len(full), pa.binary()), pa.array([shifts] * len(full), pa.binary()),
            *packed, *[pa.nulls(len(full), pa.binary())] * (more is None)], schema=pa.schema(_ROUTED))


def _places(unit: int) -> str:
    return "<u2" if unit <= UNIT else "<u4"


_ROUTED = [("bucket", pa.int32()), *[(n, pa.binary()) for n in ("ids", "shifts", "at", "key", "more")]]


def passed_on(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, bucket: int) -> pa.RecordBatch:
    """Spans [start, start + count) known before the shuffle, sent along with the windows. They have no shifts."""
    columns = [ids.astype("<i8").tobytes(), None, starts.astype("<u4").tobytes(), counts.astype("<u4").tobytes(), None]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *[pa.array([c], pa.binary()) for c in columns]],
                                      schema=pa.schema(_ROUTED))


def _sent_home(buckets: int, settled: bool, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each destination of texts, with the spans of all texts that go there."""
    home = (tb.mixed(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((starts, ids, home))
    cut = np.searchsorted(home[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cut))
    columns = [ids[order].astype("<i8"), starts[order].astype("<u4"), counts[order].astype("<u4")]
    return pa.RecordBatch.from_arrays([
        pa.array(full, pa.int32()), pa.array([settled] * len(full), pa.bool_()),
        *[pa.array([c[cut[k]:cut[k + 1]].tobytes() for k in full], pa.binary()) for c in columns]],
        ["home", "settled", "ids", "starts", "counts"])


def by_text(spans: DataFrame) -> DataFrame:
    """Spans gathered by text: id, and its spans as pairs of 32-bit start and count, touching ones joined."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, starts, counts = (np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in
                               (("ids", "<i8"), ("starts", "<u4"), ("counts", "<u4")))
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order].astype(np.int64)
        ends = starts + counts[order]
        text = np.ones(len(ids), bool)
        text[1:] = ids[1:] != ids[:-1]
        new = text.copy()
        new[1:] |= starts[1:] > ends[:-1]
        first = np.flatnonzero(new)
        pairs = np.column_stack([starts[first], np.maximum.reduceat(ends, first) - starts[first]]).astype("<u4")
        edge = np.append(np.flatnonzero(text[first]), len(first))
        yield pa.RecordBatch.from_arrays([pa.array(ids[text], pa.int64()), pa.array(
            [pairs[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary())], ["id", "spans"])

    return spans.repartitionById(destinations(spans.sparkSession), F.col("home")).mapInArrow(merge, "id long, spans binary")


class Gathered:
    """The windows of routed rows: their keys and further values, and where they stand."""

    def __init__(self, table: pa.Table, key_type: str = "<u8", more_type: object = None, unit: int = UNIT):
        def joined(name: str, kind: object) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        def sizes(name: str, width: int) -> np.ndarray:
            return pc.binary_length(table[name]).to_numpy() // width

        self.key = joined("key", key_type)
        self.more = joined("more", more_type) if more_type else None
        rows = np.arange(len(table), dtype=np.int64) << 34
        self._at, self._row = joined("at", _places(unit)), np.repeat(rows, sizes("key", self.key.itemsize))
        self._ids, self._shifts = joined("ids", "<i8"), joined("shifts", "<i8")
        self._edges = np.repeat(rows, sizes("ids", 8)) + np.maximum(0, -self._shifts)

    def locate(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Id and place in its text of the chosen windows."""
        at = self._at[chosen].astype(np.int64)
        text = np.searchsorted(self._edges, self._row[chosen] + at, "right") - 1
        return self._ids[text], at + self._shifts[text]


def dealt(rows: DataFrame, buckets: int,
          work: Callable[[pa.Table], Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]]) -> DataFrame:
    """Bring routed rows to their buckets; ``work`` turns a bucket's rows into (settled, ids, starts, counts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            known = pc.is_null(batch["shifts"])
            held.append(batch.filter(pc.invert(known)))
            for row in batch.filter(known).to_pylist():
                yield _sent_home(buckets, True, np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["at"], "<u4"),
                                 np.frombuffer(row["key"], "<u4"))
        if sum(map(len, held)):
            for found in work(pa.Table.from_batches(held)):
                yield _sent_home(buckets, *found)
    return rows.repartitionById(buckets, F.col("bucket")).mapInArrow(run, SPANS)


def later(ids: np.ndarray, places: np.ndarray, across: bool, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows repeat an earlier one with the same keys, and which are the first with theirs.

    Earlier means a smaller id, or, unless ``across`` texts only, also a smaller place in the same text.
    """
    order = np.lexsort((places, ids, *keys))
    new = np.zeros(len(ids), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    repeats, first = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    repeats[order] = ids[order] > ids[order][start] if across else ~new
    first[order] = new
    return repeats, first


def repeated_spans(texts: DataFrame, open_spans: DataFrame, window: int, across: bool,
                   window_hashes: Callable[[pa.Array], Iterator[tuple]]) -> DataFrame:
    """Decide for every window that starts in an open span whether its content occurs earlier.

    ``texts`` has id and body. ``window_hashes`` yields, per
    slice of texts, their range, the first symbol of each, and the hash of each window.
    With ``across``, only other texts count. Returns settled spans of window starts.
    """
    buckets = destinations(texts.sparkSession)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = np.array(batch["id"]), batch["spans"]
            for (i, j), first, hashes in window_hashes(batch["body"]):
                where = Directory(ids[i:j], first[:-1])
                wanted = np.concatenate([spans_mask(spans[k].as_py(), int(b - a), 1) for k, a, b in zip(range(i, j), first, first[1:])])
                for k, (a, b) in enumerate(zip(first, first[1:])):
                    wanted[max(a, b - window + 1):b] = False
                at = np.flatnonzero(wanted)
                key = hashes[at]
                owner, place = where.locate(at)
                repeats, head = later(owner, place, across, key)
                if repeats.any():
                    yield passed_on(owner[repeats], place[repeats], np.ones(repeats.sum()), int(i) % buckets)
                left = ~repeats if across else head
                yield from routed(buckets, where, at[left], key[left])

    def decide(table: pa.Table) -> Iterator[tuple]:
        windows = Gathered(table)
        ids, places = windows.locate()
        repeats, _ = later(ids, places, across, windows.key)
        yield True, ids[repeats], places[repeats], np.ones(repeats.sum())

    return dealt(texts.join(by_text(open_spans), "id").mapInArrow(windows, ROUTED), buckets, decide)
