"""Incremental merge of monthly sale files into a current-state table.

Files are applied in ascending name order. A ledger records every applied
file with what it changed, so a rerun skips applied files and a stopped run
restarts at the first unapplied one. All pending files are merged in one job:
per (file, id) the within-file winner is found by partial aggregation, and a
window over each id's files (at most one row per file) says whether the id
was present before each file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import list_dir, new_run_dir, path_exists
from .common import Inputs
from .sales import CURRENT_COLUMNS, STATUS_RANK, sale_id, winners
from ..functions.numbers import half_even_bigint

LEDGER_SCHEMA = "ingest_file string, inserted bigint, updated bigint, deleted bigint, ignored bigint"


class MonthlyMerge:
    """Current-state table under ``state_dir`` with its ledger of applied files."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _versions(self) -> list[str]:
        """Versions whose ledger is complete. It is written after the state, so a merge
        that stopped between the two never happened."""
        return [v for v in list_dir(self.spark, f"{self.state_dir}/ledger")
                if path_exists(self.spark, f"{self.state_dir}/ledger/{v}/_SUCCESS")]

    def ledger(self) -> DataFrame:
        parts = self._versions()
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.parquet(*[f"{self.state_dir}/ledger/{p}" for p in parts])

    def state(self) -> DataFrame | None:
        """Latest state: one row per id (tombstones excluded), raw columns + _id."""
        v = self._versions()
        return self.spark.read.parquet(f"{self.state_dir}/state/{v[-1]}") if v else None

    def apply(self, raw: DataFrame) -> DataFrame:
        """Apply every file of ``raw`` not yet in the ledger; return their ledger rows."""
        applied = self.ledger().select("ingest_file")
        pending = raw.join(applied, "ingest_file", "left_anti").withColumn("_id", sale_id())
        per_file = winners(pending, ["ingest_file", "_id"])
        old = self.state()
        if old is not None:
            per_file = per_file.join(old.select("_id", F.lit(True).alias("_in_state")), "_id", "left")
        else:
            per_file = per_file.withColumn("_in_state", F.lit(False))
        w = Window.partitionBy("_id").orderBy("ingest_file")
        prev = F.lag("_rank").over(w)
        present = F.when(prev.isNull(), F.coalesce(F.col("_in_state"), F.lit(False))).otherwise(prev != STATUS_RANK["D"])
        steps = per_file.withColumn("_present", present) \
            .withColumn("_last", F.lead("_rank").over(w).isNull()).cache()
        live = F.col("_rank") != STATUS_RANK["D"]
        report = steps.groupBy("ingest_file").agg(
            F.count_if(~F.col("_present") & live).alias("inserted"),
            F.count_if(F.col("_present") & live).alias("updated"),
            F.count_if(F.col("_present") & ~live).alias("deleted"),
            F.count_if(~F.col("_present") & ~live).alias("ignored"))
        report = report.cache()
        if report.limit(1).count() == 0:
            steps.unpersist()
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        last = steps.where(F.col("_last")).select(*raw.columns, "_id", "_rank")
        kept_old = old.join(last.select("_id"), "_id", "left_anti") if old is not None else None
        new_rows = last.where(live).drop("_rank")
        new_state = new_rows if kept_old is None else kept_old.unionByName(new_rows)
        tag = uuid.uuid4().hex[:8]
        version = f"v{len(self._versions()):06d}-{tag}"
        new_state.write.parquet(f"{self.state_dir}/state/{version}")
        report.write.parquet(f"{self.state_dir}/ledger/{version}")
        steps.unpersist()
        return self.spark.read.parquet(f"{self.state_dir}/ledger/{version}")

    def current(self) -> DataFrame:
        """The current-state table in the output layout."""
        st = self.state()
        if st is None:
            return self.spark.createDataFrame([], "transaction_id string, price bigint, date_of_transfer string, "
                                                  "postcode string, property_type string, old_new string, "
                                                  "duration string, town_city string, record_status string, "
                                                  "ingested_at timestamp")
        return st.select(F.col("_id").alias("transaction_id"), half_even_bigint(F.col("price")).alias("price"),
                         *[F.col(c) for c in CURRENT_COLUMNS[2:]])


def incremental_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every monthly file, in name order, into an initially empty current-state
    table and report per file the ids inserted, updated, deleted and ignored."""
    merge = MonthlyMerge(spark, new_run_dir(spark, "incremental_monthly_merge"))
    merge.apply(Inputs(spark, data_dir).price_paid_raw)
    return merge.ledger()
