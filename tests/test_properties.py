"""Properties the jobs must keep whatever the data and its partitioning."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT
from botsieve.operators.blocklist import if_absent_listings, refresh_listings
from botsieve.operators.windows import event_time_profiles, sliding_profiles
from botsieve.plans import blocklist, profiles
from botsieve.sources.tables import detections, events


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t.startswith("timestamp") else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_profile_merge_is_associative_and_idempotent(spark, odd):
    parts = profiles.profile_elements(spark.read.parquet(os.path.join(odd, "ip_profiles.parquet")).distinct())
    whole = (parts.groupBy("ip").agg(F.sort_array(F.collect_set("category_id")).alias("categories"),
                                     F.sum("clicks").alias("clicks"), F.sum("views").alias("views")))
    # merge per shard-like split of seconds first, then merge the partial results
    halves = (parts.groupBy("ip", (F.col("unix_time") % 2).alias("half"))
              .agg(F.collect_set("category_id").alias("categories"), F.sum("clicks").alias("clicks"),
                   F.sum("views").alias("views")))
    # explode the partial sets again, keeping each partial's counters on one row
    first = Window.partitionBy("ip", "half").orderBy("c")
    again = (halves.select("ip", "half", "clicks", "views", F.explode_outer("categories").alias("c"))
             .withColumn("k", F.row_number().over(first))
             .select("ip", "c", F.when(F.col("k") == 1, F.col("clicks")).otherwise(0).alias("clicks"),
                     F.when(F.col("k") == 1, F.col("views")).otherwise(0).alias("views"))
             .groupBy("ip").agg(F.sort_array(F.collect_set("c")).alias("categories"),
                                F.sum("clicks").alias("clicks"), F.sum("views").alias("views")))
    assert _rows(whole) == _rows(again)
    assert _rows(whole.select("ip", "categories", "clicks", "views")) == \
        _rows(profiles.merge_profiles(spark, odd))


def test_windows_ignore_partitioning(spark, odd):
    ev = events(spark, odd)
    a = event_time_profiles(ev.repartition(3))
    b = event_time_profiles(ev.repartition(11, "category_id"))
    assert _rows(a) == _rows(b)


def test_windows_of_windows_merge_like_events(spark):
    rows = [("a", t, t % 9, t % 2) for t in range(0, 2000, 7)]
    df = (spark.createDataFrame(rows, "ip string, unix_time bigint, category_id bigint, clicks bigint")
          .withColumn("views", 1 - F.col("clicks")))
    per_second = (df.groupBy("ip", "unix_time").agg(F.collect_set("category_id").alias("category_id"),
                                                    F.sum("clicks").alias("clicks"), F.sum("views").alias("views")))
    direct = sliding_profiles(df, "unix_time", 600, 60)
    merged = sliding_profiles(per_second, "unix_time", 600, 60, categories_are_sets=True)
    assert _rows(direct) == _rows(merged)


def _overlaps(listings):
    by_ip = {}
    for r in listings.select("ip", F.unix_micros("listed_at").alias("s"),
                             F.unix_micros("expires_at").alias("e")).collect():
        by_ip.setdefault(r.ip, []).append((r.s, r.e))
    for spans in by_ip.values():
        spans.sort()
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            if s2 < e1:
                return True
    return False


def test_listings_of_one_ip_never_overlap(spark, odd):
    det = detections(spark, odd)
    assert not _overlaps(refresh_listings(det, DEFAULT))
    assert not _overlaps(if_absent_listings(det, DEFAULT))
    assert not _overlaps(blocklist.merge_detections_into_blocklist(spark, odd))


def test_labels_keep_the_event_count(spark, odd):
    labelled = blocklist.label_events(spark, odd)
    assert labelled.count() == events(spark, odd).count()
    assert labelled.select("event_id").distinct().count() == labelled.count()
    assert labelled.where("is_bot").count() > 0
