"""Jobs that stop between two writes and run again give the result of an unbroken run."""

from __future__ import annotations

import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from tablegraph import ontology as O
from tablegraph.operators.triples import TRIPLE_COLUMNS
from tablegraph.plans import graph, merge, sales
from tablegraph.plans.common import Inputs
from tablegraph.streaming import jobs
from tablegraph.tables import SCHEMAS, table_path

from .conftest import rows_of


def _undo(folder: Path, pattern: str) -> None:
    """Make finished writes look stopped: take away their last marks."""
    marks = [m for m in folder.glob(pattern) if m.is_file()]
    assert marks
    for mark in marks:
        mark.unlink()
        mark.with_name(f".{mark.name}.crc").unlink(missing_ok=True)


def _sales(spark):
    """Made-up sale rows: in three monthly files, ids are added, changed, deleted and missed."""
    rows = [("a", "100", "A", "f1", 1), ("b", "200", "A", "f1", 1), ("b", "210", "C", "f2", 2), ("c", "1", "D", "f2", 2),
            ("a", "100", "D", "f3", 3), ("d", "400", "A", "f3", 3), ("d", "400", "A", "f3", 3)]
    full = [{"transaction_id": i, "price": price, "record_status": status, "ingest_file": file,
             "date_of_transfer": f"2020-0{month}-01", "ingested_at": None} for i, price, status, file, month in rows]
    df = spark.createDataFrame(full, SCHEMAS["price_paid_raw"])
    return df.withColumn("ingested_at", F.to_timestamp(F.concat("date_of_transfer", F.lit(" 12:00:00"))))


def test_merge_counts_and_restart_between_state_and_ledger(spark, tmp_path):
    raw = _sales(spark)
    job = merge.MonthlyMerge(spark, str(tmp_path))
    want = [("f1", 2, 0, 0, 0), ("f2", 0, 1, 0, 1), ("f3", 1, 0, 1, 0)]
    assert rows_of(job.apply(raw)) == want
    assert job.apply(raw).isEmpty()
    _undo(tmp_path, "ledger/*/_SUCCESS")
    assert rows_of(job.apply(raw)) == want
    assert rows_of(job.current(), ["transaction_id", "price"]) == [("B", 210), ("D", 400)]


def test_streams_restart_inside_a_batch(spark, tmp_path):
    landed, state, counts = (str(tmp_path / x) for x in ("landed", "state", "counts"))
    raw = _sales(spark)
    raw.where("ingest_file < 'f3'").write.parquet(table_path(landed, "price_paid_raw"))
    jobs.stream_current_state_upsert(spark, landed, state)
    jobs.stream_monthly_sales_counts(spark, landed, counts)
    for run, table in ((state, "table/changes"), (state, "table/versions"), (counts, "out/totals")):
        _undo(Path(run), f"{table}/*/*/_SUCCESS")
    for run in (state, counts):
        _undo(Path(run), "checkpoint/commits/[0-9]*")
    raw.where("ingest_file = 'f3'").write.mode("append").parquet(table_path(landed, "price_paid_raw"))
    got = jobs.stream_current_state_upsert(spark, landed, state)
    assert rows_of(got) == rows_of(sales.current_state_of(raw))
    assert rows_of(jobs.stream_current_state_upsert(spark, landed, state)) == rows_of(got)
    got = jobs.stream_monthly_sales_counts(spark, landed, counts)
    assert rows_of(got) == [("2020-01", 2, 0), ("2020-03", 1, 0)]


def test_graph_build_leaves_out_a_bad_source_and_goes_on(spark, data_dir, tmp_path):
    landed, out = tmp_path / "landed", str(tmp_path / "graph")
    landed.mkdir()
    for name in ("place_names", "sheet_lines", "rate_pages"):
        os.symlink(table_path(data_dir, name), landed / f"{name}.parquet")
    Inputs(spark, data_dir).price_paid_raw.limit(200).write.parquet(table_path(str(landed), "price_paid_raw"))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("spc_school_characteristics_x.csv", "time_period,la_name\n201920,Leeds\n")  # lacks the count
    archives = spark.createDataFrame([(1, "x.zip", packed.getvalue())], SCHEMAS["school_archives"])
    archives.write.parquet(table_path(str(landed), "school_archives"))

    first = rows_of(graph.build_graph(spark, str(landed), out))
    assert len(set(first)) == len(first)
    _undo(Path(out), "graph-*/*/_SUCCESS")
    _undo(Path(out), "ntriples-*/*/_SUCCESS")
    assert rows_of(graph.build_graph(spark, str(landed), out)) == first
    saved = max(Path(out).glob("ntriples-*/*/_SUCCESS")).parent
    lines = graph.read_ntriples(spark, f"{saved}/source=*")
    assert rows_of(lines, TRIPLE_COLUMNS) == first
    assert {x.name for x in saved.glob("source=*")} == {f"source={s}" for s in ("schema", *O.SOURCES) if s != "school_count"}
