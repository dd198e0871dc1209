"""Sliding event-time windows.

Windows are epoch-aligned and half-open: a row with time t is in
[start, start + length) for every start that is a multiple of the slide,
so with 30-minute windows sliding by 5 minutes each row lands in six.

Windows begin and end where slides do. So aggregates are first made once per
slide (a pane), and each window then merges its panes: only summaries are
multiplied, never trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sliding:
    length: str = "30 minutes"
    slide: str = "5 minutes"

    @property
    def slide_micros(self) -> int:
        return _micros(self.slide)

    @property
    def slides(self) -> int:
        """Windows that hold a row, if the slide divides the length."""
        return _micros(self.length) // _micros(self.slide)


ARCHIVE_WINDOWS = Sliding("30 minutes", "5 minutes")
# A feed replayed 60 times faster carries 30 minutes of trip time in 30 seconds.
FEED_WINDOWS = Sliding("30 seconds", "5 seconds")
DAY_WINDOWS = Sliding("1 day", "1 day")


def with_window(df: DataFrame, time_col: str, spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    """Add a ``window`` struct (start, end); one output row per window of a row."""
    return df.withColumn("window", F.window(F.col(time_col), spec.length, spec.slide))


def _micros(interval: str) -> int:
    n, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
             "day": 86400, "days": 86400}[unit]
    return int(n) * scale * 1_000_000


def slot_number(time_col: str, spec: Sliding = ARCHIVE_WINDOWS) -> Column:
    """Number of the slide that holds a time, counted from the epoch."""
    time, slide = f"unix_micros(`{time_col}`)", _micros(spec.slide)
    return F.expr(f"({time} - pmod({time}, {slide})) div {slide}")


def over_windows(panes: DataFrame, spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    """Rows with a ``slot``, once per window that holds it: flat ``window_start`` and ``window_end`` instead of ``slot``."""
    first = F.explode(F.sequence(F.col("slot") - (spec.slides - 1), F.col("slot")))
    return (panes.withColumn("_first", first)
            .withColumns({"window_start": slot_time("_first", spec), "window_end": slot_time(F.col("_first") + spec.slides, spec)})
            .drop("slot", "_first"))


def slot_time(slot: Column | str, spec: Sliding = ARCHIVE_WINDOWS) -> Column:
    """Time at which a slide begins."""
    return F.timestamp_micros((F.col(slot) if isinstance(slot, str) else slot).cast("bigint") * _micros(spec.slide))


def with_window_bounds(df: DataFrame, time_col: str, spec: Sliding = ARCHIVE_WINDOWS) -> DataFrame:
    """Add flat ``window_start`` and ``window_end`` columns, one row per window.

    Batch form: the slot of the time is computed once per row and the windows
    are generated from it, so an expensive time expression (such as a parse)
    is not repeated for each window.
    """
    slide, length = _micros(spec.slide), _micros(spec.length)
    if length % slide:
        return (with_window(df, time_col, spec)
                .withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")})
                .drop("window"))
    per_row = length // slide
    slotted = df.withColumn("_slot", slot_number(time_col, spec))
    exploded = slotted.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))))
    start = (F.col("_slot") - F.col("_k")) * slide
    return (exploded.withColumns({"window_start": F.timestamp_micros(start),
                                  "window_end": F.timestamp_micros(start + length)})
            .drop("_slot", "_k"))


WINDOW_KEYS = ["window_start", "window_end"]
