"""Parquet table access by name."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes
    filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def subfolders(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist; with ``complete`` only tables whose writing has ended."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return []
    found = [entry.getPath() for entry in files.listStatus(location) if entry.isDirectory()]
    if complete:
        found = [folder for folder in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
    return sorted(folder.getName() for folder in found)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder in ``path``, unless an earlier call did so to the end; return the folder that is whole.

    What a stopped call has left stays there, and is not read.
    """
    whole = subfolders(spark, path, complete=True)
    if whole:
        return os.path.join(path, whole[0])
    folder = os.path.join(path, f"attempt={len(subfolders(spark, path))}")
    write(folder)
    return folder
