"""Splits documents into shards of near equal size by sampled splitters.

Records are ordered by a hash of their text, copies of one text side by side. A sample
that favours large records gives splitters at equal shares of all bytes; ranges that turn
out overfull are sampled again and divided further. Sizes are then summed range by range,
so each record knows how many bytes lie before it, and that decides its shard. Heavy texts
get their shards first, so that all their copies stay together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

OVERHEAD_BYTES = 16     # what a record takes besides its text
SAMPLES_PER_RANGE = 32
HEAVY = 0.01            # share of a shard from which a text, with its copies, is placed before the others
_FIRST = -(1 << 63)


def _range_number(splitters: list[tuple[int, int]]):
    """Column function of (hash, order): the number of splitters at or below a record."""
    hashes = np.array([h for h, _ in splitters], np.int64)
    orders = np.array([o for _, o in splitters], np.int64)

    @F.arrow_udf("int")
    def number(hash_: pa.Array, order: pa.Array) -> pa.Array:
        h, o = np.array(hash_), np.array(order)
        low, high = np.searchsorted(hashes, h, "left"), np.searchsorted(hashes, h, "right")
        for value in np.unique(h[low < high]):      # texts on which a splitter lies
            rows = np.flatnonzero(h == value)
            a, b = low[rows[0]], high[rows[0]]
            low[rows] = a + np.searchsorted(orders[a:b], o[rows], "right")
        return pa.array(low, pa.int32())
    return number


def _splitters(records: DataFrame, parts: int, size: int) -> list[tuple[int, int]]:
    """Up to ``parts - 1`` splitters at equal shares of the records' ``size`` bytes, from a bounded sample."""
    chance = F.col("size") * (parts * SAMPLES_PER_RANGE / max(size, 1))
    draw = F.pmod(F.xxhash64("order", "hash", F.lit(parts)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sorted((r[0], r[1]) for r in records.where(draw < chance).select("hash", "order").collect())
    return sorted({sample[k * len(sample) // parts] for k in range(1, parts)}) if sample else []


def _whole_texts(splitters: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Move a text's first splitter in front of all its copies."""
    seen: set[int] = set()
    moved = []
    for hash_, order in splitters:
        moved.append((hash_, order) if hash_ in seen else (hash_, _FIRST))
        seen.add(hash_)
    return moved


def _place(heavy: list[tuple[int, int, int]], shards: int, total: int) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Give each heavy text, heaviest first, to the shard with most room left.

    ``heavy`` holds (hash, bytes, rows). Returns (hash, shard, rows of heavy texts before it in
    that shard), and where each shard's share of the light texts' bytes ends.
    """
    room, rows, placed = np.full(shards, total / shards), np.zeros(shards, int), []
    for hash_, size, count in sorted(heavy, key=lambda g: (-g[1], g[0])):
        shard = int(room.argmax())
        placed.append((hash_, shard, int(rows[shard])))
        room[shard] -= size
        rows[shard] += count
    room = np.maximum(room, 0)
    light = total - sum(size for _, size, _ in heavy)
    return placed, np.cumsum(room) * (light / room.sum() if room.sum() else 1)


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` shards of near equal bytes.

    Returns the id, size (bytes of the text and 16 more), text_crc32, shard, and slot, the
    row's gapless place in its shard. Copies of a text share a shard unless together they
    weigh more than a whole one. Texts that weigh more than a hundredth of a shard, copies
    included, are placed first, and the others fill up what room these leave.

    A null text has no bytes. Repeated rows each get a place of their own, and so do rows
    without an id. Ids are whole numbers. An empty table gives an empty table.
    """
    spark, body = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    records = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(body).alias("hash"), F.crc32(body).alias("text_crc32"),
        (F.octet_length(body) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST + 1)).alias("order")), "records")
    total = records.agg(F.sum("size")).first()[0] or 0
    texts = records.groupBy("hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    heavy, ends = _place([tuple(r) for r in texts.where(    # at most 100 texts a shard
        (F.col("bytes") > HEAVY * total / shards) & ((F.col("rows") == 1) | (F.col("bytes") <= total / shards))).collect()], shards, total)
    own = F.broadcast(spark.createDataFrame(heavy, "hash long, own_shard int, rows_ahead long"))
    records = records.join(own, "hash", "left").withColumn("light", F.col("own_shard").isNull().cast("long"))
    ranges = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    splitters = _whole_texts(_splitters(records, ranges, total))
    while True:
        placed = records.withColumn("range", _range_number(splitters)("hash", "order"))
        weights = {r["range"]: r for r in placed.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.sum(F.col("size") * F.col("light")).alias("light_bytes"),
            F.sum("light").alias("light_rows")).collect()}
        full = [k for k, r in weights.items() if r["bytes"] > 3 * total / ranges and r["rows"] > 1000]
        more = set(splitters)
        for k in full:
            inside = placed.where(F.col("range") == k)
            more |= set(_splitters(inside, int(weights[k]["bytes"] * ranges / total) + 1, weights[k]["bytes"]))
        if len(more) == len(splitters):
            break
        splitters = sorted(more)
    before, starts = np.zeros(3, int), []
    for k in sorted(weights):
        starts.append((k, *before.tolist()))
        before += [weights[k][c] for c in ("light_bytes", "light_rows", "rows")]
    offsets = F.broadcast(spark.createDataFrame(starts, "range int, bytes_before long, light_before long, rows_before long"))  # a row a range
    in_order = Window.partitionBy("range").orderBy("hash", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_text = Window.partitionBy("range", "hash")
    at = (placed.join(offsets, "range").withColumn("end", F.sum(F.col("size") * F.col("light")).over(in_order) + F.col("bytes_before"))
          .withColumn("light_row", F.sum("light").over(in_order) + F.col("light_before"))
          .withColumn("row", F.count("*").over(in_order) + F.col("rows_before"))
          .withColumn("copies_end", F.max("end").over(of_text)).withColumn("copies", F.sum("size").over(of_text)))

    @F.arrow_udf("int")
    def light_shard(middle: pa.Array) -> pa.Array:
        return pa.array(np.minimum(np.searchsorted(ends, np.array(middle), "right"), shards - 1), pa.int32())

    alone = F.col("copies") > HEAVY * total / shards        # copies that outweigh a shard are dealt one by one
    middle = F.when(alone, F.col("end") - F.col("size") / 2).otherwise(F.col("copies_end") - F.col("copies") / 2)
    sharded = cut_lineage(at.select("id", "hash", "size", "text_crc32", "light", "light_row", "row", "rows_ahead",
                                    F.coalesce("own_shard", light_shard(middle)).alias("shard")), "sharded")
    lights = sharded.where("light = 1").groupBy("shard").agg(F.min("light_row").alias("first_light"), F.count("*").alias("lights"))
    first = sharded.where("light = 0").groupBy("hash").agg(F.min("row").alias("first"))
    slot = F.when(F.col("light") == 1, F.col("light_row") - F.col("first_light")).otherwise(
        F.coalesce("lights", F.lit(0)) + F.col("rows_ahead") + F.col("row") - F.col("first"))
    return (sharded.join(F.broadcast(lights), "shard", "left").join(F.broadcast(first), "hash", "left")     # a row a shard or heavy text
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents into a folder for each shard, in the order of their slots."""
    (docs.join(assigned.select(id_col, "shard", "slot"), id_col).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
