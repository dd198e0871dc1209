"""Ordered scans without a single-task window.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
These helpers split the order into contiguous buckets: the ordered work runs
per bucket in parallel, a per-bucket summary (one row per bucket) carries
state across bucket borders, and a join brings it back. The bucket summary
is small (rows / bucket size), so its own window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20
STRETCHES = 64


def with_numeric_bucket(df: DataFrame, key: Column, target_rows: int = DEFAULT_BUCKET_ROWS,
                        name: str = "_bucket") -> DataFrame:
    """Add a bucket number that is monotone in the numeric ``key``.

    The keys are first cut into stretches of about equally many rows, whose
    borders are read from ``df`` at once, and each stretch into buckets of equal
    width and about ``target_rows`` rows. So a key far off the others moves the
    buckets of its own stretch only. Null keys are in the first bucket.
    """
    shares = [i / STRETCHES for i in range(STRETCHES + 1)]
    rows, borders = df.agg(F.count(key), F.percentile_approx(key, shares, 10_000)).first()
    if not rows:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    borders, pieces = F.lit(sorted(set(borders))), -(-rows // (STRETCHES * target_rows))
    stretch = F.greatest(F.size(F.filter(borders, lambda b: b <= key)) - 1, F.lit(0))
    low = F.get(borders, stretch)
    width = F.coalesce(F.get(borders, stretch + 1) - low, F.lit(1)).cast("double")
    piece = F.least(F.greatest(F.floor((key - low) * pieces / width), F.lit(0)), F.lit(pieces - 1))
    return df.withColumn(name, stretch.cast("bigint") * pieces + (piece if pieces > 1 else 0))


def running_max_before(df: DataFrame, partition: Sequence[str], order: Sequence[Column], value: str,
                       bucket: str, out: str) -> DataFrame:
    """``out`` = max of ``value`` over the rows before this one (same partition,
    in ``order``); NULL for the first row. ``bucket`` must be monotone in order."""
    w_in = (Window.partitionBy(*partition, bucket).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = df.withColumn("_in_max", F.max(value).over(w_in))
    per_bucket = df.groupBy(*partition, bucket).agg(F.max(value).alias("_b_max"))
    w_b = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_prev_max", F.max("_b_max").over(w_b)).drop("_b_max")
    return (rows.join(per_bucket, [*partition, bucket], "left")
            .withColumn(out, F.greatest("_in_max", "_prev_max"))
            .drop("_in_max", "_prev_max"))


def previous_value(df: DataFrame, partition: Sequence[str], order: Sequence[Column], value: str,
                   bucket: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row in ``order`` (NULL for the first)."""
    w_in = Window.partitionBy(*partition, bucket).orderBy(*order)
    rows = (df.withColumn("_lag", F.lag(value).over(w_in))
            .withColumn("_first", F.row_number().over(w_in) == 1))
    order_key = F.struct(*order)
    per_bucket = df.groupBy(*partition, bucket).agg(F.max_by(value, order_key).alias("_last"))
    per_bucket = (per_bucket.withColumn("_prev_last", F.lag("_last").over(
        Window.partitionBy(*partition).orderBy(bucket))).drop("_last"))
    return (rows.join(per_bucket, [*partition, bucket], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_prev_last")).otherwise(F.col("_lag")))
            .drop("_lag", "_first", "_prev_last"))


def dense_sequence(df: DataFrame, partition: Sequence[str], order: Sequence[Column], bucket: str,
                   out: str) -> DataFrame:
    """``out`` = 1-based position of the row in ``order`` (per partition)."""
    w_in = Window.partitionBy(*partition, bucket).orderBy(*order)
    rows = df.withColumn("_rn", F.row_number().over(w_in))
    per_bucket = df.groupBy(*partition, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(w_b), F.lit(0)))
                  .drop("_n"))
    return (rows.join(per_bucket, [*partition, bucket], "left")
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_rn", "_offset"))
