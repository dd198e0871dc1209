"""Ingest of gzip trip files stored as byte slices into a typed trip table.

Every ingest adds its lines under a run of its own and then lists the files it
read. Readers take each file from the last run that lists it. So a file that
is sent again replaces its earlier rows, accepted and rejected, and an ingest
that stops half-way changes nothing.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.lines import TRIP_FIELDS
from cabflow.plans import lines as line_plans
from cabflow.session import run_folder, use_utc
from cabflow.sources.gzip_parts import gzip_lines_from
from cabflow.sources.tables import read_table


def run_ingest(spark: SparkSession, parts: DataFrame, path: str) -> None:
    """Decode the files of ``parts`` once and add their accepted and rejected lines to the trip table at ``path``."""
    use_utc(spark)
    run = f"run=r{time.time_ns():020d}"
    classified = line_plans.classify(gzip_lines_from(parts), with_reason=True)
    (classified.where(F.col("line_class").isin("accepted", "rejected"))
     .select("file_name", "line_no", "line_class", *TRIP_FIELDS, "reason",
             F.when(F.col("line_class") == "rejected", F.col("line")).alias("line"))
     .write.parquet(os.path.join(path, "lines", run)))
    parts.select("file_name").distinct().write.parquet(os.path.join(path, "files", run))


def _current(spark: SparkSession, path: str, line_class: str) -> DataFrame:
    last = spark.read.parquet(os.path.join(path, "files")).groupBy("file_name").agg(F.max("run").alias("run"))
    stored = spark.read.parquet(os.path.join(path, "lines")).where(F.col("line_class") == line_class)
    return stored.join(last, ["file_name", "run"])


def ingested_trips(spark: SparkSession, path: str) -> DataFrame:
    """Accepted trips of the table at ``path``, each file as last ingested."""
    return _current(spark, path, "accepted").select("file_name", "line_no", *TRIP_FIELDS)


def ingested_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines of the table at ``path`` with the reason, each file as last ingested."""
    return _current(spark, path, "rejected").select("file_name", "line_no", "line", "reason")


def ingest_trip_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Ingest the sliced gzip files into the trip table at ``path`` (by default a new one); return its trips."""
    path = path or run_folder(spark, "trip_table")
    run_ingest(spark, read_table(spark, folder, "trip_file_parts"), path)
    return ingested_trips(spark, path)
