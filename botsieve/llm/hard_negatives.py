"""Mines hard negatives: rows of another label that lie almost as near to an anchor as its positives.

Anchors meet all rows block by block. A block passes on only what can matter: first its
best positives of each anchor, then, once an anchor's positives are known, the best
negatives inside the score window that each positive opens. A shuffle with a secondary
sort brings an anchor's scores to one task in falling order. That task reads them as a
stream: a positive opens its window, and negatives go out to all open windows. No anchor's
scores are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

BLOCK_NUMBERS = 1 << 19     # vector components of a block: 4 MB
_TOGETHER = 1 << 21         # scores that a task holds at a time
_MOST = 2 ** 63 - 1


def whole_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """One row per vector: every component becomes floor(scale * x). Shorter vectors end in zeros."""
    lengths = np.array(column.value_lengths().fill_null(0))
    numbers = np.array(column.flatten(), np.float64)
    with np.errstate(over="ignore"):
        numbers = np.nan_to_num(np.floor(numbers * scale))      # beyond a double's range: the largest double
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = numbers
    return out


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, one row per anchor; those beyond 64 bits become the nearest such number."""
    width = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :width], anchors[:, :width]
    if float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * width < 2 ** 53:
        return (anchors @ rows.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(anchors) @ exact(rows).T, -_MOST, _MOST).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest allowed scores, highest first and earlier positions first at ties."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _met(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, answer) -> DataFrame:
    """Let every block of anchors meet every block of rows: ``answer(rows, anchors)`` gives what one pair finds."""
    def found(some: pa.Table, asked: pa.Table) -> pa.Table:
        parts = answer(some, asked) if len(some) and len(asked) else []
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["anchor_id", "score", "id"])

    pair = F.struct(F.col("rows_of"), F.col("anchors_of"))
    some = rows.withColumn("anchors_of", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))).withColumn("pair", pair)
    # fresh aliases: Spark can't tell apart columns that both sides took from one table
    asked = (anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
             .withColumn("anchors_of", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int"))
             .withColumn("rows_of", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))).withColumn("pair", pair))
    return some.groupBy("pair").cogroup(asked.groupBy("pair")).applyInArrow(found, "anchor_id long, score long, id long")


def _scored(rows: pa.Table, anchors: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor of a pair of blocks: its place, all rows' ids, whether they share its label, and their scores."""
    rows = rows.sort_by("id")
    ids, labels = np.array(rows["id"]), np.array(rows["label"])
    vectors = whole_vectors(rows["vector"].combine_chunks(), scale)
    asked, own = whole_vectors(anchors["vector"].combine_chunks(), scale), np.array(anchors["label"])
    step = max(1, _TOGETHER // len(ids))
    for at in range(0, len(own), step):
        for k, scores in enumerate(inner_products(vectors, asked[at:at + step]), at):
            yield k, ids, labels == own[k], scores


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that score almost as high.

    Components become whole numbers, floor(scale * x), and a row's score is its inner
    product with the anchor. An anchor's positives are its first ``positives`` other rows of
    the same label: highest score first, ties to the smaller id. For each of them come the
    first ``negatives`` rows of other labels that score at most as high and at least
    ``least_percent`` percent of it. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector or with a null or non-finite component take no part.
    Missing components of shorter vectors count as 0. Scores beyond 64 bits become the nearest
    64-bit number. Ids are expected once each: repeated rows are candidates as often as they
    occur but never answer an anchor of their id, and of several anchors with one id the
    smallest (label, vector) asks.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = (rows.where("id is not null and label is not null and vector is not null")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    size = rows.agg(F.sum(F.size("vector") + 1), F.sum(F.when(F.col("asks"), F.size("vector") + 1))).first()
    row_blocks, anchor_blocks = (-(-(n or 1) // BLOCK_NUMBERS) for n in size)
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    rows = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int").alias("rows_of"))

    def nearest_positives(some: pa.Table, asked: pa.Table) -> list[tuple]:
        own, found = np.array(asked["id"]), []
        for k, ids, same, scores in _scored(some, asked, scale):
            at = best(scores, same & (ids != own[k]), positives)
            found.append((np.full(len(at), own[k]), scores[at], ids[at]))
        return found

    def negatives_in_windows(some: pa.Table, asked: pa.Table) -> list[tuple]:
        own, windows, found = np.array(asked["id"]), asked["windows"].to_pylist(), []
        for k, ids, same, scores in _scored(some, asked, scale):
            least = min(lowest(high) for high in windows[k])
            left = np.flatnonzero(~same & (scores >= least) & (scores <= max(windows[k])))
            inside = [best(scores[left], (scores[left] >= lowest(high)) & (scores[left] <= high), negatives) for high in windows[k]]
            at = left[np.unique(np.concatenate(inside))]
            found.append((np.full(len(at), own[k]), scores[at], ids[at]))
        return found

    def lowest(high: int) -> int:
        """The least whole number of ``least_percent`` percent of a score."""
        return -(-least_percent * high // 100)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for own, score, negative, near in zip(*(c.to_pylist() for c in batch.columns)):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([near, score, lowest(score), 0])
                    continue
                for window in windows:
                    if window[3] < negatives and score >= window[2]:
                        window[3] += 1
                        out.append((own, window[0], window[3], near, window[1], score))
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, r)) for r in out], result)

    result = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                        ("positive_score", pa.int64()), ("negative_score", pa.int64())])
    order = F.struct((-F.col("score")).alias("minus"), "id")
    opened = (_met(rows, anchors, row_blocks, anchor_blocks, nearest_positives)
              .groupBy("anchor_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, positives).alias("best")))
    opened = cut_lineage(opened, "positives")   # a few for each anchor and block of rows
    asking = anchors.join(opened.select(F.col("anchor_id").alias("id"), F.transform("best", lambda b: -b["minus"]).alias("windows")), "id")
    found = _met(rows, asking, row_blocks, anchor_blocks, negatives_in_windows).withColumn("negative", F.lit(True))
    windows = opened.select("anchor_id", F.inline("best")).select("anchor_id", (-F.col("minus")).alias("score"),
                                                                   F.lit(False).alias("negative"), "id")
    # at equal scores the positive comes first, so that its window is open
    return (windows.unionByName(found).repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
            .mapInArrow(emit, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth of the landed embeddings."""
    return mine_hard_negatives(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
