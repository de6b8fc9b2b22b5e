"""Current-state tables: the streaming upsert agrees with the batch job, and the monthly
merge ledger accounts for every (file, id) it applied."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablegraph.plans import merge, sales
from tablegraph.plans.common import Inputs
from tablegraph.streaming import jobs

from .conftest import rows_of


def test_stream_upsert_equals_batch_current_state(spark, data_dir):
    batch = sales.price_paid_current_state(spark, data_dir)
    stream = jobs.stream_current_state_upsert(spark, data_dir)
    assert rows_of(stream, batch.columns) == rows_of(batch)


def test_monthly_merge_ledger_covers_every_file_and_id(spark, data_dir):
    ledger = merge.incremental_monthly_merge(spark, data_dir)
    raw = Inputs(spark, data_dir).price_paid_raw
    valid = raw.where(sales.status_code().isin("A", "C", "D"))
    pairs = valid.select("ingest_file", sales.sale_id().alias("_id")).distinct()
    want = {r["ingest_file"]: r["n"] for r in pairs.groupBy("ingest_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["ingest_file"]: r["inserted"] + r["updated"] + r["deleted"] + r["ignored"] for r in ledger.collect()}
    assert got == want


def test_stream_upsert_over_several_batches(spark, data_dir, tmp_path):
    """Split the sale rows into several files so the stream applies them in several
    micro-batches; the result must not depend on the split."""
    folder = str(tmp_path / "landed")
    Inputs(spark, data_dir).price_paid_raw.repartition(5).write.parquet(f"{folder}/price_paid_raw.parquet")
    batch = sales.price_paid_current_state(spark, folder)
    stream = jobs.stream_current_state_upsert(spark, folder)
    assert rows_of(stream, batch.columns) == rows_of(batch)
