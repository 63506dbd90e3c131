"""Integer time arithmetic for aligned buckets and sliding windows.

Times are whole numbers in one unit (seconds or microseconds). Buckets and
windows are aligned to multiples of their width since the epoch and half-open.
``pmod`` keeps the alignment right for negative times, where ``div`` would
round toward zero.
"""

from __future__ import annotations

import datetime as dt
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: The last epoch second that a timestamp can hold: it counts microseconds in 64 bits.
LAST_SECOND = 9_223_372_036_854


def instant(seconds: Column | str) -> Column:
    """The timestamp of an epoch second, null where no timestamp can hold it."""
    seconds = _col(seconds)
    return F.when(seconds.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def floor_to(t: Column | str, width: int) -> Column:
    """Start of the aligned bucket of ``width`` holding ``t``."""
    t = _col(t)
    return t - F.pmod(t, F.lit(width).cast("bigint"))


def step_number(t: Column | str, width: int) -> Column:
    """Number of the aligned bucket of ``width`` holding ``t``, right for every 64-bit time."""
    t, width = _col(t), F.lit(width).cast("bigint")
    return F.call_function("div", t, width) - (t % width < 0).cast("bigint")


def pane_width(size: int, slide: int) -> int:
    """Widest bucket whose members all share the same sliding windows."""
    return gcd(size, slide)


def window_starts_of_pane(pane_start: Column | str, pane: int, size: int, slide: int) -> Column:
    """Starts of every window [s, s + size), s a multiple of ``slide``, that holds
    the pane [pane_start, pane_start + pane). ``pane`` must divide size and slide."""
    p = _col(pane_start)
    last = floor_to(p, slide)
    # the first start s with s + size >= p + pane, i.e. the ceiling of p + pane - size
    first = floor_to(p + F.lit(pane - size + slide - 1), slide)
    return F.sequence(first, last, F.lit(slide).cast("bigint"))


def window_starts(t: Column | str, size: int, slide: int) -> Column:
    """Starts of every window [s, s + size), s a multiple of ``slide``, holding ``t``."""
    return window_starts_of_pane(t, 1, size, slide)


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``YYYY-MM-DD HH:MM:SS`` read as UTC, whatever the session time zone."""
    when = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    micros = int(when.timestamp()) * 1_000_000 + when.microsecond
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
