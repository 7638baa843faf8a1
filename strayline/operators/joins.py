"""Collecting small control tables with a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame

def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small control table (word list, bounds, centroids) with a size check."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must stay a small control table")
    return rows
