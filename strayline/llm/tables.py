"""Reading, storing and splitting shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.session import work_path


def read_table(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Everything downstream starts from the written files: nothing before them is
    computed twice, and a lost executor costs no more than a re-read.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Let Spark delete the shuffle files of each job that runs in this context when it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A row's fold, fixed by its id alone; a null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def whole_runs(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup batches of sorted rows so that rows with equal keys are never parted.

    Yields the rows and the number of each row's run, counted from 0.
    """
    held = None
    for batch in chain(batches, [None]):
        rows = held if batch is None else batch if held is None or not len(held) else pd.concat([held, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        values = [rows[k].to_numpy() for k in keys]
        new = np.logical_or.reduce([v[1:] != v[:-1] for v in values]) if len(rows) > 1 else np.zeros(0, bool)
        runs = np.append(0, np.cumsum(new))
        whole = len(rows) if batch is None else int(np.searchsorted(runs, runs[-1]))
        held = rows.iloc[whole:]
        if whole:
            yield rows.iloc[:whole], runs[:whole]
