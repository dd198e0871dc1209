"""Queries over raw trip lines (``trip_lines``): parsing, quarantine, file
quality, order checks, the feed origin and progress, and the two ranked
queries straight from lines.

Every line falls in exactly one class: ``short`` (4 characters or fewer,
dropped), ``rejected`` (fails a check, quarantined with a reason) or
``accepted`` (a trip).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import lines as L
from cabflow.operators import ordering
from cabflow.plans import archive
from cabflow.session import use_utc
from cabflow.sources.tables import read_table

LINE_KEYS = ["file_name", "line_no"]


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "trip_lines")


def classify(df: DataFrame, line_col: str = "line", with_reason: bool = False) -> DataFrame:
    """Add the 17 typed fields and ``line_class`` (and ``reason`` on request).

    Acceptance is one anchored regular expression over the whole line plus
    the date and int-range checks, so the parse stays small enough for
    whole-stage code generation; only the fields a query reads are cast.
    """
    split = df.withColumn("_fields", L.split_fields(F.col(line_col)))
    # The typed fields come out of a one-row generator: filters on them (such
    # as the grid test downstream) then stay above it instead of being
    # rewritten into one expression holding every parse, and each field is
    # parsed once per line.
    typed_struct = F.struct(*[v.alias(k) for k, v in L.typed_fields(F.col("_fields")).items()])
    typed = split.select("*", F.inline(F.array(typed_struct)))
    short = L.is_short(F.col(line_col))
    accepted = ~short & L.has_line_shape(F.col(line_col)) & L.values_ok()
    out = typed.withColumn("line_class", F.when(short, F.lit("short"))
                           .when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")))
    if with_reason:
        out = out.withColumn("reason", F.when(F.col("line_class") == "rejected",
                                              L.reject_reason(F.col("_fields"))))
    return out.drop("_fields")


def accepted_trips(df: DataFrame, line_col: str = "line") -> DataFrame:
    return classify(df, line_col).where(F.col("line_class") == "accepted")


def parse_trips_from(df: DataFrame) -> DataFrame:
    return accepted_trips(df).select(*LINE_KEYS, *L.TRIP_FIELDS)


def parse_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that pass every check, as the 17 typed trip fields."""
    return parse_trips_from(raw_lines(spark, folder))


def trip_rejects_from(df: DataFrame) -> DataFrame:
    return (classify(df, with_reason=True).where(F.col("line_class") == "rejected")
            .select(*LINE_KEYS, "line", "reason"))


def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: lines longer than 4 characters that fail parsing, with a reason."""
    return trip_rejects_from(raw_lines(spark, folder))


def drop_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines longer than 4 characters, unchanged."""
    return raw_lines(spark, folder).where(~L.is_short(F.col("line"))).select(*LINE_KEYS, "line")


def line_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, short, rejected and accepted lines, and repeated accepted lines.

    Repeats are counted as accepted lines minus distinct accepted texts, via a
    pre-aggregation on (file, text) so a large file spreads over many tasks.
    """
    c = classify(raw_lines(spark, folder))
    per_text = c.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("line_class") == "short").alias("s"),
        F.count_if(F.col("line_class") == "rejected").alias("r"),
        F.count_if(F.col("line_class") == "accepted").alias("a"))
    return per_text.groupBy("file_name").agg(
        F.sum("n").alias("lines"), F.sum("s").alias("short_lines"), F.sum("r").alias("rejected_lines"),
        F.sum("a").alias("accepted_lines"),
        F.sum(F.greatest(F.col("a") - 1, F.lit(0))).alias("repeated_lines"))


def out_of_order_lines(spark: SparkSession, folder: str,
                       bucket_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Accepted lines whose drop-off is earlier than the latest one before them
    in the same file, and by how many whole seconds."""
    acc = accepted_trips(raw_lines(spark, folder)).select(*LINE_KEYS, "dropoff_datetime")
    acc = acc.withColumn("_bucket", F.floor((F.col("line_no") - 1) / bucket_rows))
    scanned = ordering.running_max_before(acc, ["file_name"], [F.col("line_no")], "dropoff_datetime",
                                          "_bucket", "_latest_before")
    return (scanned.where(F.col("dropoff_datetime") < F.col("_latest_before"))
            .select(*LINE_KEYS, "dropoff_datetime",
                    (F.unix_micros("_latest_before") - F.unix_micros("dropoff_datetime")).alias("_us"))
            .withColumn("behind_secs", F.floor(F.col("_us") / 1000000).cast("long")).drop("_us"))


def feed_anchor_from(trips: DataFrame) -> DataFrame:
    order = F.struct("file_name", "line_no")
    first = trips.agg(F.min_by(F.struct(*LINE_KEYS, "pickup_datetime", "dropoff_datetime"), order).alias("a"))
    return first.where(F.col("a").isNotNull()).select("a.*")


def feed_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid trip in (file, line) order: the time origin of a replayed feed."""
    return feed_anchor_from(accepted_trips(raw_lines(spark, folder)))


def feed_progress_from(trips: DataFrame) -> DataFrame:
    order = F.struct("file_name", "line_no")
    return trips.agg(F.count(F.lit(1)).alias("trips_sent"),
                     F.min_by("dropoff_datetime", order).alias("first_dropoff"),
                     F.max_by("dropoff_datetime", order).alias("last_dropoff"))


def feed_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Trips a feed of the raw files sends, and the first and last drop-off in feed order."""
    return feed_progress_from(accepted_trips(raw_lines(spark, folder)))


LINE_BITS = 34  # room for 17 billion lines a file and 500 million files


def with_line_order(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``line_order``, a long that sorts like (file_name, line_no).

    The files of the ``raw`` lines are numbered in name order, which parses no
    line, so the representative-trip aggregates keep a fixed-width key and stay
    hash-based.
    """
    files = raw.select("file_name").distinct()
    files = files.withColumn("_file_ord", F.row_number().over(Window.orderBy("file_name")) - 1)
    return (trips.join(files, "file_name")
            .withColumn("line_order", F.shiftleft(F.col("_file_ord").cast("long"), LINE_BITS) + F.col("line_no"))
            .drop("_file_ord"))


def frequent_routes_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 routes per sliding window straight from raw lines."""
    trips = with_line_order(parse_trips(spark, folder), raw_lines(spark, folder))
    return archive.frequent_routes_from(trips, rep_order="line_order")


def profitable_areas_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 profitable cells per sliding window straight from raw lines."""
    trips = with_line_order(parse_trips(spark, folder), raw_lines(spark, folder))
    return archive.profitable_areas_from(trips, rep_order="line_order")
