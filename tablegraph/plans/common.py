"""Helpers shared by the named jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import list_dir, path_exists
from ..tables import read_table


class Inputs:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table (cuts lineage)."""
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def finished(spark: SparkSession, folder: str) -> str | None:
    """The complete attempt to write the table of ``folder``, if there is one."""
    done = [a for a in list_dir(spark, folder) if path_exists(spark, f"{folder}/{a}/_SUCCESS")]
    return f"{folder}/{done[0]}" if done else None


def write_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table of ``folder``: what an earlier run wrote to its end, else a new attempt
    with the rows of ``make()``. Attempts that were stopped are left alone and not read."""
    path = finished(spark, folder)
    if path is None:
        path = f"{folder}/attempt-{uuid.uuid4().hex[:8]}"
        make().write.parquet(path, compression="zstd")
    return spark.read.parquet(path)
