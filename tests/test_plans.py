"""Plans stay in the JVM: no Python UDFs, no un-partitioned windows over trips,
filters and column pruning reach the Parquet scan."""

import os

from cabflow.plans import archive, fleet, lines, messages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan):
    """The operator feeding each single-partition exchange."""
    rows = plan.splitlines()
    return [rows[i + 1].strip() for i, row in enumerate(rows) if "Exchange SinglePartition" in row]


def test_no_python_and_partitioned_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in [archive.frequent_routes(spark, folder), archive.profitable_areas(spark, folder),
               messages.message_key_counts(spark, folder)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "SinglePartition" not in plan
    # Lines are ordered by a per-file ordinal; the only single-task step is
    # numbering the distinct file names (one row per file), never the trips.
    plan = _plan(lines.frequent_routes_from_files(spark, folder))
    assert "EvalPython" not in plan
    inputs = _single_partition_inputs(plan)
    assert inputs and all(i.startswith("+- HashAggregate(keys=[file_name") and "functions=[]" in i for i in inputs)


def _formatted(spark, df):
    return spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = _formatted(spark, archive.frequent_routes(spark, folder))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "fare_amount" not in read_schema and "medallion" not in read_schema


def test_taxis_are_followed_before_rows_are_made_for_windows(spark, data_root):
    plan = _plan(fleet.idle_taxis(spark, os.path.join(data_root, "sf0.001")))  # the last step comes first
    assert plan.index("Generate explode") < plan.index("hashpartitioning(medallion")
