"""Reading the raw tables of the notice service, the web site and the box office.

Every table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Jobs select the columns they need right after the read so that Parquet column
pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table; ``columns`` prunes the scan to what the job uses."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df
