"""Streaming jobs over the landed tables read as file streams.

Each job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off; batch sinks are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ntriples as N
from ..functions.dates import sale_date
from ..functions.numbers import half_even_bigint
from ..operators.keys import row_hash
from ..operators.triples import TRIPLE_COLUMNS
from ..plans.common import finished, write_once
from ..plans.sales import CURRENT_COLUMNS, STATUS_RANK, sale_id, status_code, winners
from ..session import list_dir, new_run_dir
from ..tables import SCHEMAS, table_path

LATENESS_MONTHS = 7  # a month's sales count as on time until the first day of month + 7 months


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a landed table: its folder of part files, or, when the table is
    a single file, its parent folder filtered to that file name."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _batches(spark: SparkSession, folder: str) -> list[str]:
    """Names of the micro-batches written to their end below ``folder``, in order."""
    return [b for b in list_dir(spark, folder) if finished(spark, f"{folder}/{b}")]


def _read(spark: SparkSession, folder: str, batches: list[str]) -> DataFrame:
    return spark.read.parquet(*[finished(spark, f"{folder}/{b}") for b in batches])


class CurrentStateSink:
    """foreachBatch sink for the current-state stream: each micro-batch carries the ids
    whose winning row changed in it (update mode of the streaming aggregation) and is
    written once under its batch id. ``current`` merges the batches since the last
    version of the table into a new version."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.changes, self.versions = spark, f"{out_dir}/changes", f"{out_dir}/versions"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_once(self.spark, f"{self.changes}/b{batch_id:09d}", lambda: batch)

    def current(self) -> DataFrame:
        """The current-state table: the winning row per id, deletes left out."""
        old = _batches(self.spark, self.versions)[-1:]
        new = [b for b in _batches(self.spark, self.changes) if not old or b > old[0]]
        if new:
            rows = _read(self.spark, self.changes, new)
            if old:
                rows = rows.unionByName(_read(self.spark, self.versions, old))
            table = write_once(self.spark, f"{self.versions}/{new[-1]}", lambda: winners(rows.drop("_rank"), ["_id"]))
        elif old:
            table = _read(self.spark, self.versions, old)
        else:
            none = self.spark.createDataFrame([], SCHEMAS["price_paid_raw"])
            table = winners(none.withColumn("_id", sale_id()), ["_id"])
        return table.where(F.col("_rank") != STATUS_RANK["D"]).select(
            F.col("_id").alias("transaction_id"), half_even_bigint(F.col("price")).alias("price"),
            *[F.col(c) for c in CURRENT_COLUMNS[2:]])


def stream_current_state_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consume sale rows as a stream and keep the current state of every sale.

    The winning row per id is a streaming aggregation: its state lives in the
    checkpointed state store, partitioned by id, so each micro-batch costs in
    proportion to its own rows, not to the table. With the ``run_dir`` of an earlier
    call the stream goes on where that one ended."""
    run = run_dir or new_run_dir(spark, "stream_current_state")
    sink = CurrentStateSink(spark, f"{run}/table")
    rows = _stream(spark, data_dir, "price_paid_raw").withColumn("_id", sale_id())
    q = (winners(rows, ["_id"]).writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.current()


class MonthlyCountsSink:
    """foreachBatch sink over the complete per-month aggregate: keeps the latest totals
    and appends each month once to the closed-month log when it closes.

    The closed months of a batch are written before its totals; a batch repeated after
    a stop writes whichever of the two is missing."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.totals, self.closed = spark, f"{out_dir}/totals", f"{out_dir}/closed"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"b{batch_id:09d}"
        write_once(self.spark, f"{self.closed}/{name}", lambda: self._closing(batch))
        write_once(self.spark, f"{self.totals}/{name}", lambda: batch)

    def _closing(self, batch: DataFrame) -> DataFrame:
        """Months past their allowance at the latest load so far, and not closed before."""
        seen = batch.agg(F.max("last_load")).first()[0]
        ends = F.add_months(F.to_date(F.concat("month", F.lit("-01"))), LATENESS_MONTHS)
        closing = batch.where(ends <= F.lit(seen).cast("date")).select("month", "sales", "too_late")
        before = _batches(self.spark, self.closed)
        return closing.join(_read(self.spark, self.closed, before), "month", "left_anti") if before else closing

    def latest(self) -> DataFrame:
        last = _batches(self.spark, self.totals)[-1:]
        if not last:
            return self.spark.createDataFrame([], "month string, sales bigint, too_late bigint")
        return _read(self.spark, self.totals, last).select("month", "sales", "too_late")


def stream_monthly_sales_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Count on-time and too-late sales per transfer month from a stream of sale rows.

    Repeated rows are known by a digest, so the state holds no whole rows. With the
    ``run_dir`` of an earlier call the stream goes on where that one ended."""
    run = run_dir or new_run_dir(spark, "stream_monthly_counts")
    raw = _stream(spark, data_dir, "price_paid_raw")
    rows = (raw.where(status_code() == "A")
            .select(sale_date(F.col("date_of_transfer")).alias("_d"), "ingested_at",
                    F.unhex(row_hash(raw.columns)).alias("_row"))
            .where(F.col("_d").isNotNull()).dropDuplicates(["_row"]))
    month_start = F.trunc("_d", "month")
    on_time = F.col("ingested_at") < F.add_months(month_start, LATENESS_MONTHS).cast("timestamp")
    agg = rows.groupBy(F.date_format("_d", "yyyy-MM").alias("month")).agg(
        F.count_if(on_time).alias("sales"), F.count_if(~on_time).alias("too_late"),
        F.max("ingested_at").alias("last_load"))
    sink = MonthlyCountsSink(spark, f"{run}/out")
    q = (agg.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.latest()


def stream_graph_triples(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load saved graph lines as a stream: new distinct triples are appended to the triple
    table, malformed lines to a quarantine. With the ``run_dir`` of an earlier call both
    go on where that one ended."""
    run = run_dir or new_run_dir(spark, "stream_graph_triples")
    lines = _stream(spark, data_dir, "graph_lines").withColumn("kind", N.line_kind(F.col("line")))
    cols = N.parse_columns(F.col("line"))
    triples = lines.where(F.col("kind") == "triple").select(*[cols[c].alias(c) for c in TRIPLE_COLUMNS]) \
        .dropDuplicates(TRIPLE_COLUMNS)
    bad = lines.where(F.col("kind") == "malformed").select("file", "line_id", "line")
    q1 = (triples.writeStream.format("parquet").option("path", f"{run}/triples")
          .option("checkpointLocation", f"{run}/checkpoint_triples").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", f"{run}/quarantine")
          .option("checkpointLocation", f"{run}/checkpoint_quarantine").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{run}/triples")

