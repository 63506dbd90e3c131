"""Drops lines that several documents share.

Lines become 16-byte digests of their normalised form, one per document and distinct
line. Counting documents per digest combines before the shuffle, so a line found in a
third of all documents costs one partial row per task. Only digests of shared lines go
back to the documents that hold them, and only there are lines removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import textbytes as tb
from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Start, end and text of each line; which lines are long enough to be compared; their digests."""
    breaks = np.flatnonzero(data == 0x0A)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    owners = np.concatenate([np.arange(len(offsets) - 1), owner])
    order = np.lexsort((starts, owners))
    starts, owners = starts[order], owners[order]
    ends = ends[np.lexsort((ends, np.concatenate([owner, np.arange(len(offsets) - 1)])))]
    ink = np.flatnonzero(~tb.SPACE[data])
    if len(ink) == 0:
        none = np.zeros(0, np.int64)
        return starts, ends, owners, none, none.view(np.uint64), none.view(np.uint64)
    first = np.searchsorted(ink, starts)
    last = np.searchsorted(ink, ends) - 1
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    full = np.flatnonzero(first <= last)
    a, b = ink[first[full]], ink[last[full]] + 1
    long = points[b] - points[a] >= min_chars
    full, a, b = full[long], a[long], b[long]
    keys = [tb.span_hashes(tb.prefix_sums(tb.FOLDED[f][data], f), a, b, f) for f in (0, 1)]
    return starts, ends, owners, full, *keys


def line_digests(min_chars: int):
    """Column function: the digests of a text's distinct normalised lines of ``min_chars`` or more."""
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        data, offsets = tb.text_bytes(texts)
        found, counts = [], []
        for i, j in tb.slices(offsets):
            part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            _, _, owners, full, one, two = _line_keys(part, at, min_chars)
            order = np.lexsort((two, one, owners[full]))
            text, one, two = owners[full][order], one[order], two[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            found.append(tb.digests(one[new], two[new]))
            counts.append(np.bincount(text[new], minlength=j - i))
        if not found:
            return pa.array([[]] * len(texts), pa.list_(pa.binary()))
        return tb.list_array(pa.concat_arrays(found), np.concatenate(counts))
    return keys


def without_lines(min_chars: int):
    """Column function of (text, digests): the text without the lines that have these digests."""
    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out, total, dropped = [], [], []
        for text, digests in zip(texts, gone):
            raw = (text.as_py() or "").encode()
            n = raw.count(b"\n") + 1
            total.append(n)
            listed = digests.as_py()
            if not listed:
                out.append(raw.decode())
                dropped.append(0)
                continue
            data = np.frombuffer(raw, np.uint8)
            starts, ends, _, full, one, two = _line_keys(data, np.array([0, len(data)]), min_chars)
            listed = set(listed)
            keys = tb.digests(one, two).to_pylist()
            drop = {int(at) for at, key in zip(full, keys) if key in listed}
            out.append(b"\n".join(raw[starts[k]:ends[k]] for k in range(n) if k not in drop).decode())
            dropped.append(len(drop))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])
    return cut


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10,
                      id_col: str = "doc_id", text_col: str = "text", report: str = "lines") -> DataFrame:
    """Remove lines held by ``min_documents`` documents or more, except in the smallest id.

    Lines are compared with white space stripped at both ends and A-Z in lower case;
    lines of fewer than ``min_chars`` characters always stay. The result has all columns
    of ``docs``, the text without its dropped lines, and a struct named by ``report`` with
    n_lines (before dropping) and n_dropped. A column of that name is replaced.

    A null text counts as one empty line and comes back empty. Rows that repeat an id
    are one document when documents are counted. Rows without an id keep all lines.
    An empty table gives an empty table.
    """
    held = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("id is not null")
    lines = held.select("id", F.explode(line_digests(min_chars)("body")).alias("key"))
    shared = cut_lineage(
        lines.groupBy("key").agg(F.min("id").alias("keeper"), F.count_distinct("id").alias("n"))
        .where(F.col("n") >= min_documents).select("key", "keeper"), "shared-lines")
    gone = (lines.join(shared, "key").where(F.col("id") > F.col("keeper"))
            .groupBy("id").agg(F.collect_set("key").alias("digests")))
    packed = docs.select(F.col(id_col).alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    cut = (packed.join(gone, "id", "left")
           .select("row", without_lines(min_chars)(F.col(f"row.{text_col}"), "digests").alias("cut")))
    return cut.select(
        *[F.col("cut.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != report],
        F.struct("cut.n_lines", "cut.n_dropped").alias(report))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after shared lines are dropped: line counts and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
