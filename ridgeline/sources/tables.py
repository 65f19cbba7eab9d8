"""Parquet table access.

Tables live as ``<folder>/<name>.parquet``. Reading through ``spark.read.parquet``
keeps Catalyst in charge: later ``select``/``where`` calls are pruned and pushed
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.session import scratch_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write a result table to ``<out>/<name>`` and return what was read back.

    ``out`` is a folder without a table of that name, by default a new one under the
    shared checkpoint folder. A re-run therefore never adds to an earlier run's table,
    and nothing that exists is removed.
    """
    spark = df.sparkSession
    path = f"{(out or scratch_path(spark, 'tables')).rstrip('/')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
