"""Replay time arithmetic.

A replayed feed compresses trip time by ``speed`` towards an origin t0:
t' = t0 + (t - t0) / speed, in whole milliseconds with the quotient truncated
towards zero, then cut down to the whole second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SPEED = 60


def truncated_div(num: Column, den: int) -> Column:
    """Integer division truncating towards zero (Java long semantics)."""
    q = F.floor(F.abs(num) / F.lit(den)).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def rescale_time(t: Column, t0: Column, speed: int = DEFAULT_SPEED) -> Column:
    """Compress ``t`` towards ``t0`` by ``speed``; result in whole seconds."""
    ms = F.unix_millis(t0) + truncated_div(F.unix_millis(t) - F.unix_millis(t0), speed)
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)).cast("long"))


def replay_gap_ms(t: Column, previous: Column, speed: int = DEFAULT_SPEED) -> Column:
    """Pause before a trip: drop-off gap to the previous trip / speed, in ms;
    0 for the first trip and for a negative gap."""
    gap = truncated_div(F.unix_millis(t) - F.unix_millis(previous), speed)
    return F.when(previous.isNull(), F.lit(0).cast("long")).otherwise(F.greatest(gap, F.lit(0).cast("long")))
