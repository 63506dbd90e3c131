"""Traffic reports: per-key activity lines, time-bucket totals and top-k rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOPK_SALTS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", salt_on: str | None = None,
                    salts: int = TOPK_SALTS) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, with their rank.

    Ranked in two steps so a group with very many rows is never sorted in one
    task: rows are first ranked within (group, hash(salt_on) mod ``salts``) and
    only each slice's first ``k`` go on to the final ranking, which sees at
    most ``k * salts`` rows per group. ``order`` must be a total order (ties
    broken by a unique column) so both steps agree.
    """
    if salt_on is not None:
        salted = df.withColumn("_slice", F.pmod(F.xxhash64(salt_on), F.lit(salts)))
        local = Window.partitionBy(*group, "_slice").orderBy(*order)
        df = (salted.withColumn("_local_rank", F.row_number().over(local))
              .where(F.col("_local_rank") <= k).drop("_slice", "_local_rank"))
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole DataFrame under a total order, ranked.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own first ``k`` and only those are merged.
    """
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
