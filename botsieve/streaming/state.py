"""Keyed history state on a stream: each address's last 10 minutes, evicted when idle.

Per address the state keeps per-second buckets (second, clicks, views,
categories) of the last ``window_seconds`` -- never individual events -- so
its size is bounded by the window, not by the address's traffic. For every
second in which new events arrive the function emits the profile over
[s - window, s] and the verdict, as the batch job ``state_history`` does. An
event-time timeout removes the state once the watermark passes the last
event by the window length.

Only this operator runs Python: ``applyInPandasWithState`` hands each
address's rows of a micro-batch to the function as Arrow-backed pandas frames.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from botsieve.config import DEFAULT, DetectionConfig

OUTPUT_SCHEMA = "ip string, unix_time bigint, clicks bigint, views bigint, n_categories bigint, is_bot boolean"
STATE_SCHEMA = "seconds array<bigint>, clicks array<bigint>, views array<bigint>, categories array<array<bigint>>"


def _verdict(clicks: int, views: int, n: int, config: DetectionConfig) -> bool:
    return (clicks + views > config.max_requests
            or clicks // max(views, 1) > config.max_ratio
            or n > config.max_categories)


def history_function(config: DetectionConfig = DEFAULT):
    span = config.window_seconds

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (ip,) = key
        if state.hasTimedOut:
            state.remove()
            return
        buckets: dict[int, list] = {}
        if state.exists:
            seconds, clicks, views, cats = state.get
            for s, c, v, k in zip(seconds, clicks, views, cats):
                buckets[int(s)] = [int(c), int(v), set(int(x) for x in k)]
        new_seconds = set()
        for pdf in batches:
            for s, c, cat in zip(pdf["unix_time"], pdf["clicks"], pdf["category_id"]):
                b = buckets.setdefault(int(s), [0, 0, set()])
                b[0] += int(c)
                b[1] += 1 - int(c)
                b[2].add(int(cat))
                new_seconds.add(int(s))
        rows = []
        ordered = sorted(buckets)
        for s in sorted(new_seconds):
            clicks = views = 0
            cats: set[int] = set()
            for t in ordered:
                if s - span <= t <= s:
                    clicks += buckets[t][0]
                    views += buckets[t][1]
                    cats |= buckets[t][2]
            rows.append((ip, s, clicks, views, len(cats), _verdict(clicks, views, len(cats), config)))
        latest = ordered[-1] if ordered else None
        if latest is not None:
            kept = [t for t in ordered if t >= latest - span]
            state.update((kept, [buckets[t][0] for t in kept], [buckets[t][1] for t in kept],
                          [sorted(buckets[t][2]) for t in kept]))
            state.setTimeoutTimestamp(max((latest + span) * 1000, state.getCurrentWatermarkMs()) + 1)
        if rows:
            yield pd.DataFrame(rows, columns=["ip", "unix_time", "clicks", "views", "n_categories", "is_bot"])

    return step


def keyed_history(events: DataFrame, config: DetectionConfig = DEFAULT,
                  watermark: str = "10 minutes") -> DataFrame:
    """Streaming: per (ip, second with new events) the trailing-window profile and verdict.

    ``events`` needs ip, unix_time, category_id and clicks.
    """
    timed = events.withColumn("event_time", F.timestamp_seconds("unix_time")).withWatermark("event_time", watermark)
    return (timed.groupBy("ip")
            .applyInPandasWithState(history_function(config), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


PAIR_SCHEMA = "ip string, unix_time bigint, event_id bigint, from_category bigint, to_category bigint"
PAIR_STATE_SCHEMA = ("last_time bigint, last_id bigint, last_category bigint, "
                     "pending_times array<bigint>, pending_ids array<bigint>, pending_categories array<bigint>")


def transition_function(max_gap: int = DEFAULT.window_seconds):
    """Per address: hold events until the watermark passes them, then emit each
    final event's move from the previous event when at most ``max_gap`` apart.

    Events are final once their time is at or below the watermark (no earlier
    event can still be accepted), so the pairs do not depend on how events
    were split into micro-batches. State is the last final event plus the
    events still above the watermark.
    """
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (ip,) = key
        last = None
        pending: list[tuple[int, int, int]] = []
        if state.exists:
            lt, li, lc, pt, pi, pc = state.get
            if lt is not None:
                last = (int(lt), int(li), int(lc))
            pending = [(int(t), int(i), int(c)) for t, i, c in zip(pt, pi, pc)]
        for pdf in batches:
            pending.extend(zip(pdf["unix_time"].astype("int64"), pdf["event_id"].astype("int64"),
                               pdf["category_id"].astype("int64")))
        watermark_s = state.getCurrentWatermarkMs() // 1000
        if state.hasTimedOut:
            watermark_s = max([t for t, _, _ in pending], default=watermark_s)
        pending.sort()
        final = [e for e in pending if e[0] <= watermark_s]
        pending = [e for e in pending if e[0] > watermark_s]
        rows = []
        for event in final:
            if last is not None and event[0] - last[0] <= max_gap:
                rows.append((ip, event[0], event[1], last[2], event[2]))
            last = event
        stale = last is None or last[0] + max_gap < watermark_s
        if not pending and stale:
            state.remove()
        else:
            lt, li, lc = last if last is not None else (None, None, None)
            state.update((lt, li, lc, [e[0] for e in pending], [e[1] for e in pending], [e[2] for e in pending]))
            horizon = max([e[0] for e in pending], default=last[0] if last else 0) + max_gap
            state.setTimeoutTimestamp(max(horizon * 1000, state.getCurrentWatermarkMs()) + 1)
        if rows:
            yield pd.DataFrame(rows, columns=["ip", "unix_time", "event_id", "from_category", "to_category"])

    return step


def transition_stream(events: DataFrame, watermark: str = "10 minutes",
                      max_gap: int = DEFAULT.window_seconds) -> DataFrame:
    """Streaming: consecutive-event category moves per address, in append mode.

    ``events`` needs ip, unix_time, event_id and category_id. The windowed
    counts of the emitted pairs are a batch aggregation over the stored pairs
    (as ``transitions`` computes them), since a stream cannot order events.
    """
    timed = events.withColumn("event_time", F.timestamp_seconds("unix_time")).withWatermark("event_time", watermark)
    return (timed.select("ip", "unix_time", "event_id", "category_id", "event_time").groupBy("ip")
            .applyInPandasWithState(transition_function(max_gap), PAIR_SCHEMA, PAIR_STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
