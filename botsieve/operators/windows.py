"""Sliding-window activity profiles.

A profile is (clicks, views, set of categories). Windows of ``size`` slide by
``slide``, so every event lies in size/slide windows. Rather than copying each
event into all of its windows, events are first combined into panes -- the
widest aligned buckets whose members share the same windows ("no pane, no
gain", Li et al., SIGMOD Record 2005). A sweep over the sorted panes of an
address then gives the totals of its windows, which are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT, DetectionConfig
from botsieve.functions.timebuckets import floor_to, pane_width, window_starts_of_pane

TIMESTAMP_SECONDS = 9_223_372_000_000       # timestamps count microseconds in 64 bits
STRETCH = 60                                # windows lengths of time that one group of sorted panes covers


def merged_categories(sets: Column | str) -> Column:
    """Aggregate: the sorted union of category arrays (nulls and null elements dropped)."""
    sets = F.col(sets) if isinstance(sets, str) else sets
    merged = F.array_distinct(F.flatten(F.collect_list(sets)))
    return F.sort_array(F.array_compact(merged))


def pane_profiles(df: DataFrame, time_col: str, size: int, slide: int, keys: tuple[str, ...] = ("ip",),
                  category_col: str = "category_id", clicks_col: str = "clicks", views_col: str = "views",
                  categories_are_sets: bool = False) -> DataFrame:
    """Per key and pane: pane_start, clicks, views and the distinct categories. A ``time_col`` of
    that name holds starts of panes already."""
    categories = merged_categories(category_col) if categories_are_sets else F.collect_set(category_col)
    pane = F.col(time_col) if time_col == "pane_start" else floor_to(time_col, pane_width(size, slide)).alias("pane_start")
    return (df.groupBy(*keys, pane)
            .agg(F.sum(clicks_col).alias("clicks"), F.sum(views_col).alias("views"), categories.alias("categories")))


def profiles_of_panes(panes: DataFrame, size: int, slide: int, keys: tuple[str, ...] = ("ip",),
                      only: DataFrame | None = None) -> DataFrame:
    """Per key and window: the merged profile of its panes. ``only`` names the windows
    wanted (``keys`` and window_start); a pane may come in several rows."""
    starts = window_starts_of_pane("pane_start", pane_width(size, slide), size, slide)
    spread = panes.select(*keys, F.explode(starts).alias("window_start"), "clicks", "views", "categories")
    if only is not None:
        spread = spread.join(only, [*keys, "window_start"], "left_semi")
    return (spread.groupBy(*keys, "window_start")
            .agg(F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
                 merged_categories("categories").alias("categories")))


def by_stretch(panes: DataFrame, size: int, slide: int, keys: tuple[str, ...], partitions: int | None = None) -> DataFrame:
    """Panes dealt by key and ``_stretch``, the stretch of time in which windows start. Panes that
    also lie in windows of the stretch before are copied there."""
    stretch = STRETCH * size // slide * slide
    first = F.col("pane_start") + (pane_width(size, slide) - size + slide - 1)
    stretches = F.array_distinct(F.array(floor_to(floor_to(first, slide), stretch), floor_to("pane_start", stretch)))
    return panes.select("*", F.explode(stretches).alias("_stretch")).repartition(
        *([partitions] if partitions else []), *keys, "_stretch")


def sliding_totals(panes: DataFrame, size: int, slide: int, keys: tuple[str, ...], sums: tuple[str, ...],
                   sets: str | None = None, above: int | None = None, partitions: int | None = None) -> DataFrame:
    """Per key and window with a pane: window_start, the totals of ``sums`` and the sorted union of ``sets``.

    A pane may come in several rows. With ``above``, only windows whose first total exceeds it come out. ``partitions`` is for large tables.

    A sweep line: a pane counts from the first window start that reaches it to the last one.
    Totals are running sums of what starts minus what ends, and hold for all windows up to the next change.
    """
    pane, stretch = pane_width(size, slide), STRETCH * size // slide * slide
    dealt = by_stretch(panes.select(*keys, "pane_start", *sums, *([sets] if sets else [])), size, slide, keys, partitions)

    starts = F.col("_panes") > 0
    changes = dealt.select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("_panes")).select(
        *keys, "_stretch", "_panes", (F.col("pane_start") + F.when(starts, pane - size).otherwise(pane)).alias("_at"),
        *[(F.col("_panes") * F.coalesce(F.col(c), F.lit(0))).alias(c) for c in sums],
        *[F.when(F.col(c).isNull(), 0).otherwise(F.col("_panes")).alias(f"_some_{c}") for c in sums],
        *([F.when(starts, F.col(sets)).alias(sets)] if sets else []))
    in_order = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, 0)
    levels = changes.select(*keys, "_stretch", "_at", F.lead("_at").over(in_order).alias("_next"),
                            *[F.sum(c).over(so_far).alias(c) for c in ("_panes", *sums, *(f"_some_{c}" for c in sums))],
                            *([F.collect_list(sets).over(in_order.rangeBetween(pane - size, 0)).alias(sets)] if sets else []))
    start_from = floor_to(F.greatest("_at", "_stretch") + (slide - 1), slide)
    start_to = floor_to(F.least(F.col("_next"), F.col("_stretch") + stretch) - 1, slide)
    levels = levels.where((F.col("_panes") > 0) & (start_from <= start_to))
    if above is not None:
        levels = levels.where(F.col(sums[0]) > above)
    # null where all are, as SUM has it
    return levels.select(*keys, F.explode(F.sequence(start_from, start_to, F.lit(slide).cast("bigint"))).alias("window_start"),
                         *[F.when(F.col(f"_some_{c}") > 0, F.col(c)).alias(c) for c in sums],
                         *([F.sort_array(F.array_distinct(F.flatten(sets))).alias(sets)] if sets else []))


def sliding_profiles(df: DataFrame, time_col: str, size: int, slide: int,
                     keys: tuple[str, ...] = ("ip",), category_col: str = "category_id",
                     clicks_col: str = "clicks", views_col: str = "views",
                     categories_are_sets: bool = False, partitions: int | None = None) -> DataFrame:
    """Per key and window: clicks, views and the sorted distinct categories.

    ``time_col`` is a whole number in the unit of ``size`` and ``slide``.
    Returns ``keys``, window_start (same unit), clicks, views, categories.
    When ``categories_are_sets`` the category column already holds arrays
    (partial profiles); otherwise it holds one category per row.
    """
    panes = pane_profiles(df, time_col, size, slide, keys, category_col, clicks_col, views_col, categories_are_sets)
    return sliding_totals(panes, size, slide, keys, ("clicks", "views"), "categories", partitions=partitions)


def within_timestamps(seconds: str) -> Column:
    """Whether a timestamp can hold the windows around an epoch second."""
    return F.col(seconds).between(-TIMESTAMP_SECONDS, TIMESTAMP_SECONDS)


def event_pane(config: DetectionConfig = DEFAULT) -> Column:
    """The pane of an event's time, null at times beyond any timestamp: these lie in no window."""
    return F.when(within_timestamps("unix_time"), floor_to("unix_time", pane_width(config.window_seconds, config.slide_seconds)))


def with_window_times(profiles: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Profiles of windows that start at epoch seconds, with their bounds as timestamps."""
    return profiles.select(
        "ip",
        F.timestamp_seconds("window_start").alias("window_start"),
        F.timestamp_seconds(F.col("window_start") + F.lit(config.window_seconds)).alias("window_end"),
        "clicks", "views", "categories")


def event_time_profiles(events: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Per ip and event-time window (unix_time seconds): the profile, with window bounds
    as timestamps. Events at times beyond any timestamp lie in no window."""
    timed = events.where(within_timestamps("unix_time"))
    return with_window_times(sliding_profiles(timed, "unix_time", config.window_seconds, config.slide_seconds), config)


def micros_profiles(events: DataFrame, micros_col: str, config: DetectionConfig = DEFAULT,
                    partitions: int | None = None) -> DataFrame:
    """Per ip and window over a microsecond time column (arrival time, or a number
    read as milliseconds)."""
    size = config.window_seconds * 1_000_000
    slide = config.slide_seconds * 1_000_000
    prof = sliding_profiles(events, micros_col, size, slide, partitions=partitions)
    return prof.select(
        "ip",
        F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros(F.col("window_start") + F.lit(size)).alias("window_end"),
        "clicks", "views", "categories")


def arrival_time_profiles(events: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Per ip and arrival-time window: events placed by ``arrival_time`` to the microsecond."""
    return micros_profiles(events.withColumn("arrival_us", F.unix_micros("arrival_time")),
                           "arrival_us", config)


def millisecond_profiles(events: DataFrame, config: DetectionConfig = DEFAULT) -> DataFrame:
    """Per ip and window when unix_time is read as milliseconds, as a reader that
    takes epoch numbers for milliseconds places events."""
    time_us = F.try_multiply(F.col("unix_time"), F.lit(1000).cast("bigint"))
    return micros_profiles(events.withColumn("time_us", time_us).where(F.col("time_us").isNotNull()),
                           "time_us", config)
