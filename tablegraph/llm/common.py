"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return. ``bytes.split()`` splits UTF-8 text the same way.
WORD = r"[^\x20\x09-\x0D]+"


class Scratch:
    """Tables of one run in the shared folder, written to cut lineage.

    A written table survives the loss of any executor, and is read again from
    shared storage instead of being computed twice.
    """

    #: Lists that note every scratch folder made while they stand here.
    noted: ClassVar[list[list[Scratch]]] = []

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)
        self.count = 0
        for made in self.noted:
            made.append(self)

    def write(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        self.count += 1
        path = f"{self.path}/t{self.count}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder that this object made, once nothing reads its tables any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratches() -> Iterator[list[Scratch]]:
    """The scratch folders that are made inside the ``with`` block."""
    made: list[Scratch] = []
    Scratch.noted.append(made)
    try:
        yield made
    finally:
        Scratch.noted.remove(made)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
    pa.default_memory_pool().release_unused()  # Python workers live on after the task


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to small Arrow batches of ``df`` inside the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(fn, slices(batches, 2000))

    return df.mapInArrow(run, schema)


def text_bytes(df: DataFrame, column: str) -> F.Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(df[column], F.lit("")).cast("binary")


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never sent to every task: a table that grows with the
    corpus would pass through Spark's driver whole."""
    return df.hint("merge")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it; case doesn't matter."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
