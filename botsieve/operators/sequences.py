"""Order-dependent operators over each address's events, split by time.

A window partitioned by address alone would send all events of a busy
address to one task. Both operators here partition by (address, time bucket)
instead and fetch what a bucket needs from the buckets before it:

* ``with_recent_previous`` -- each row's predecessor in (time, tiebreak) order, if it is
  at most ``max_gap`` earlier: rows in the last ``max_gap`` of a bucket are also copied into
  the next bucket, so one pass per bucket finds them.
* ``trailing_counts`` -- sums and distinct counts over the preceding ``span`` (closed range
  [t - span, t]), by a sweep line over each bucket.

Times are whole numbers in one unit; none is too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.timebuckets import step_number


def trailing_counts(df: DataFrame, key: str, time_col: str, member: str, sums: list[str], span: int,
                    bucket: int) -> DataFrame:
    """Per ``key`` and time t with a row: ``sums`` and the distinct ``member`` values (n_members) over [t - span, t].

    A sweep line: every row counts from its time until ``span`` later. For the members, the
    overlapping spans of one value merge into one first. What counts at a time is then a
    running sum of starts minus ends, so no set of members is ever built. Spans that reach
    into the next bucket count there from its start. ``bucket`` must exceed ``span``;
    no time is too large.
    """
    if bucket <= span:
        raise ValueError("bucket must be wider than span")
    t = F.col(time_col)
    own, until = step_number(t, bucket), F.coalesce(F.try_add(t, F.lit(span).cast("bigint")), F.lit(2 ** 63 - 1))
    here = F.struct(own.alias("_b"), t.alias("_from"), F.lit(True).alias("_own"))
    ahead = F.struct((own + 1).alias("_b"), ((own + 1) * bucket).alias("_from"), F.lit(False).alias("_own"))
    spans = (df.groupBy(key, time_col, member).agg(*[F.sum(c).alias(c) for c in sums])
             .select(key, member, *sums, until.alias("_until"),
                     F.inline(F.when(step_number(until, bucket) > own, F.array(here, ahead)).otherwise(F.array(here))))
             .repartition(key, "_b"))       # both windows below keep this partitioning
    of_member = Window.partitionBy(key, "_b", member).orderBy("_from", "_until")
    first = F.coalesce(F.col("_from") > F.lag("_until").over(of_member), F.lit(True))
    last = F.coalesce(F.lead("_from").over(of_member) > F.col("_until"), F.lit(True))
    marked = spans.select("*", first.cast("bigint").alias("_starts"), last.cast("bigint").alias("_ends"))
    start = F.struct(F.col("_from").alias("_t"), "_own", *sums, F.col("_starts").alias("n_members"))
    end = F.struct((F.col("_until") + 1).alias("_t"), F.lit(False).alias("_own"), *[(-F.col(c)).alias(c) for c in sums],
                   (-F.col("_ends")).alias("n_members"))
    ends_here = (F.col("_until") < F.lit(2 ** 63 - 1)) & (step_number("_until", bucket) == F.col("_b"))
    changes = marked.select(key, "_b", F.inline(F.when(ends_here, F.array(start, end)).otherwise(F.array(start))))
    so_far = Window.partitionBy(key, "_b").orderBy("_t")     # a range: all changes of one second count together
    return (changes.select(key, F.col("_t").alias(time_col), "_b", "_own",
                           *[F.sum(c).over(so_far).alias(c) for c in (*sums, "n_members")])
            .where("_own").drop("_own").distinct().drop("_b"))


def with_recent_previous(df: DataFrame, key: str, time_col: str, tiebreak: str, value_cols: list[str],
                         max_gap: int, bucket: int) -> DataFrame:
    """Add ``prev_<time_col>`` and ``prev_<value>`` for each row whose predecessor
    (in (time, tiebreak) order within ``key``) is at most ``max_gap`` earlier;
    both are null otherwise. ``bucket`` must exceed ``max_gap``.

    A predecessor within ``max_gap`` lies in the row's own bucket or in the last
    ``max_gap`` of the bucket before, and those rows are copied forward. Only
    a bucket's own rows are emitted.
    """
    if bucket <= max_gap:
        raise ValueError("bucket must be wider than max_gap")
    own = step_number(time_col, bucket)
    nxt = F.coalesce(step_number(F.try_add(F.col(time_col), F.lit(max_gap).cast("bigint")), bucket), own)
    copies = df.select("*", own.alias("_own_b"), F.explode(F.array_distinct(F.array(own, nxt))).alias("_b"))
    order = Window.partitionBy(key, "_b").orderBy(time_col, tiebreak)
    prev_cols = [time_col] + value_cols
    out = copies.select("*", *[F.lag(c).over(order).alias(f"prev_{c}") for c in prev_cols])
    recent = F.col(f"prev_{time_col}").isNotNull() & (F.col(time_col) - F.col(f"prev_{time_col}") <= F.lit(max_gap))
    out = out.where(F.col("_b") == F.col("_own_b"))
    for c in prev_cols:
        out = out.withColumn(f"prev_{c}", F.when(recent, F.col(f"prev_{c}")))
    return out.drop("_b", "_own_b")
