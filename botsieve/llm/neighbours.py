"""Nearest neighbours by inner product, with collision-counting hashing.

Vectors are indexed in blocks. A block projects them on random lines, each a sorted array.
A query opens a window around its own projection in every array and widens all windows
step by step; vectors found in enough windows are compared exactly. The search ends when
the neighbours found are nearer than the windows' radius. Each block answers for all
queries, and the best answers of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.sources.tables import read_table

BLOCK_VECTORS = 16_384
QUERY_BLOCK = 50_000    # queries sent to the tasks at a time
LINES = 64              # projections
WIDEN = 1.1             # growth of the windows from step to step
_DEVIATIONS = 1.6       # how far below its expected collisions a near vector may fall


class ProjectionIndex:
    """Sorted projections of a block of vectors on random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.sqrt((vectors ** 2).sum(1))
        self.scale = norms.max()
        # one more coordinate gives all vectors the same length: the largest inner product is then the nearest
        rest = np.sqrt(np.maximum(0, 1 - (norms / self.scale) ** 2))
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
        projected = np.column_stack([vectors / self.scale, rest]) @ self.lines
        order = projected.argsort(0)
        self.sorted = np.take_along_axis(projected, order, 0).T.copy()
        self.rank = np.empty(projected.T.shape, np.uint16)
        np.put_along_axis(self.rank, order.T, np.arange(len(ids), dtype=np.uint16)[None, :], 1)
        inside = 0.6827     # chance that a vector at the radius lies in a window
        self.needed = int(LINES * inside - _DEVIATIONS * np.sqrt(LINES * inside * (1 - inside)))

    def _colliding(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Which vectors lie within ``radius`` of the query on enough lines."""
        low = np.array([np.searchsorted(s, c - radius, "left") for s, c in zip(self.sorted, centre)])
        high = np.array([np.searchsorted(s, c + radius, "right") for s, c in zip(self.sorted, centre)])
        # a rank below the window wraps round to a large number
        met = (self.rank - low.astype(np.uint16)[:, None]) < np.minimum(high - low, 65_535).astype(np.uint16)[:, None]
        return met.view(np.uint8).sum(0, dtype=np.uint8) >= self.needed

    def search(self, own: int, query: np.ndarray, k: int, radius: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Ids and inner products of the k nearest vectors other than ``own``, and the last radius."""
        length = np.sqrt((query ** 2).sum())
        centre = (query / length) @ self.lines[:-1]
        k = min(k, int((self.ids != own).sum()))
        while True:
            found = np.flatnonzero(self._colliding(centre, radius))
            found = found[self.ids[found] != own]
            if len(found) >= k:
                score = (self.vectors @ query)[found] if 4 * len(found) > len(self.ids) else self.vectors[found] @ query
                least = np.partition(score, len(score) - k)[len(score) - k] if k else 0.0
                distance = np.sqrt(max(0.0, 2 - 2 * least / (length * self.scale)))
                if distance <= radius or len(found) == len(self.ids) - 1:
                    break
            elif radius > 2 * WIDEN * np.abs(self.sorted).max() + 2:
                break
            radius *= WIDEN
        keep = np.flatnonzero(score >= least)
        keep = keep[np.lexsort((self.ids[found[keep]], -score[keep]))][:k]
        return self.ids[found[keep]], score[keep], radius


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for each query row, other than itself.

    Returns query_id, rank (from 1), the id and score, the inner product in double
    precision; ties go to the smaller id. Fewer rows than k are all returned.

    Vectors that are null or zero, hold null or non-finite components or don't have the
    most common length take no part. Repeated rows are candidates as often as they occur,
    but a row with the query's id never answers it.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where("id is not null").where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("query").alias("queries")).orderBy(F.desc("n"), "length").first()
    schema = "query_id long, id long, score double"
    if lengths is None or not lengths["queries"]:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows = rows.where(F.size("vector") == lengths["length"])
    blocks, query_blocks = -(-lengths["n"] // BLOCK_VECTORS), -(-lengths["queries"] // QUERY_BLOCK)
    spread, found = rows.select("id", "vector").repartition(blocks), None
    for part in range(query_blocks):
        table = rows.where("query").where(F.pmod(F.xxhash64("id"), F.lit(query_blocks)) == part).select("id", "vector").toArrow()
        asked = vectors.sparkSession.sparkContext.broadcast(
            (np.array(table["id"]), _matrix(table["vector"].combine_chunks())))      # about QUERY_BLOCK vectors

        def answers(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if len(b)]
            if not held:
                return
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, vectors = np.array(rows["id"]), _matrix(rows["vector"].combine_chunks())
            for at in range(0, len(ids), 4 * BLOCK_VECTORS - 1):    # ranks fit 16 bits
                index = ProjectionIndex(ids[at:at + 4 * BLOCK_VECTORS - 1], vectors[at:at + 4 * BLOCK_VECTORS - 1])
                best, radius = [], 0.5
                for own, query in zip(*asked.value):
                    near, score, last = index.search(own, query, k, radius)
                    radius = max(0.05, last / WIDEN ** 2)   # the next query starts near where this one ended
                    best.append((np.full(len(near), own), near, score))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*best)], ["query_id", "id", "score"])

        some = spread.mapInArrow(answers, schema)
        found = some if found is None else found.unionByName(some)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
