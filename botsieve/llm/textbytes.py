"""Numpy helpers over the UTF-8 bytes of a batch of texts.

Texts of a batch lie end to end in one byte array, as Arrow stores them. Spans of that
array (words, lines, windows) get 64-bit hashes from prefix sums, so a pass costs a few
vectorised steps whatever the number of spans. Callers go through a batch in slices of
whole texts (``slices``) to keep the temporary arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: The white space that parts words: \x20 and \x09-\x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_U = np.uint64
_BASES = (_U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _symbols(family: int) -> np.ndarray:
    return np.random.default_rng(family + 1).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)


SYMBOLS = (_symbols(0), _symbols(1))


def folded(symbols: np.ndarray) -> np.ndarray:
    """The symbol table under which A-Z hash like a-z."""
    table = symbols.copy()
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


FOLDED = tuple(folded(s) for s in SYMBOLS)


def powers(n: int, family: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the family's base modulo 2**64, and their inverses."""
    held = _powers.get(family)
    if held is None or len(held[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        base = _BASES[family]
        up = np.full(size, base, np.uint64)
        down = np.full(size, pow(int(base), -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        held = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size <= 4 * SLICE_BYTES:  # what a rare giant text needs is not kept
            _powers[family] = held
    return held


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts (one entry more than texts).

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes together, or one longer text."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(n, max(start + 1, end))
        yield start, end
        start = end


def prefix_sums(values: np.ndarray, family: int) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), family)[0][:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int) -> np.ndarray:
    """Hashes of the spans [start, end); equal contents have equal hashes wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), family)[1][starts])


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a run of bytes without those that part words (white space)."""
    inside = ~between[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    edges = offsets[(offsets >= 0) & (offsets <= len(data))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[edges] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def windows_inside(owner: np.ndarray, size: int) -> np.ndarray:
    """First positions of the windows of ``size`` symbols that stay in one text."""
    if len(owner) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:])


def list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column with ``counts[i]`` consecutive values in row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def digests(first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Two families of 64-bit hashes as 16-byte binary values."""
    pairs = np.empty((len(first), 2), np.uint64)
    pairs[:, 0], pairs[:, 1] = first, second
    offsets = np.arange(len(first) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(pairs)])
