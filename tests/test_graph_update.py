"""The monthly graph update against a replay of its changes and a direct mapping of the last state."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablegraph import ontology as O
from tablegraph.operators import triples as TR
from tablegraph.operators.places import location_gate
from tablegraph.plans import graph_update, merge
from tablegraph.plans.common import Inputs
from tablegraph.sources.price_paid import tidy_price_paid
from tablegraph.tables import SCHEMAS

from .conftest import rows_of

Y0 = 2007


def replay(changes):
    """The graph after all changes in file order; a change that has no effect is an error."""
    graph = set()
    for r in sorted(changes.collect(), key=lambda r: (r.ingest_file, r.change == "add")):
        triple = tuple(r)[2:]
        assert (triple in graph) == (r.change == "remove")
        (graph.add if r.change == "add" else graph.remove)(triple)
    return graph


def test_changes_lead_to_the_last_state(spark, data_dir, tmp_path):
    tables = Inputs(spark, data_dir)
    raw, places = tables.price_paid_raw, tables.place_names
    state = merge.MonthlyMerge(spark, str(tmp_path / "state"))
    state.apply(raw)
    kept, _ = location_gate(tidy_price_paid(state.state()), places)
    want = TR.explode_triples(TR.map_rows(kept, O.MAPPINGS["price_paid"], Y0)).where(
        F.col("s").startswith(O.PROP + "Property/")).distinct()
    want = {tuple(r) for r in want.collect()}

    once = graph_update.SalesGraph(spark, str(tmp_path / "once"))
    once.apply(raw, places, Y0)
    assert replay(once.changes()) == want == {tuple(r)[1:] for r in once.graph().collect()}

    middle = sorted(r[0] for r in raw.select("ingest_file").distinct().collect())
    middle = middle[len(middle) // 2]
    twice = graph_update.SalesGraph(spark, str(tmp_path / "twice"))
    twice.apply(raw.where(F.col("ingest_file") < middle), places, Y0)
    part = twice.changes().count()
    # a stop before the list of files is written: the update never happened
    for mark in (tmp_path / "twice/files").glob("*/*_SUCCESS*"):
        mark.unlink()
    assert twice.changes().isEmpty()
    twice.apply(raw.where(F.col("ingest_file") < middle), places, Y0)
    assert twice.changes().count() == part
    twice.apply(raw, places, Y0)
    assert rows_of(twice.changes()) == rows_of(once.changes())
    twice.apply(raw, places, Y0)
    assert rows_of(twice.changes()) == rows_of(once.changes())


def test_updates_with_odd_rows_and_their_saved_tables(spark, tmp_path):
    """Made-up sales: added, repeated, changed, deleted, deleted without being there, with a missing place or date."""
    def sales(*rows):
        names = ("transaction_id", "price", "record_status", "ingest_file", "town_city", "date_of_transfer")
        full = [dict(zip(names, r, strict=True)) for r in rows]
        raw = spark.createDataFrame([{c: r.get(c) for c in SCHEMAS["price_paid_raw"].names} for r in full], SCHEMAS["price_paid_raw"])
        return raw.withColumn("ingested_at", F.lit("2020-01-01").cast("timestamp"))

    day = "2020-01-01"
    first = sales(("{a}", "1", "A", "f1", "Leeds", day), ("{A} ", "1", "A", "f1", "Leeds", day), ("{b}", "2", "A", "f1", "Leeds", day),
                  ("{c}", "3", "A", "f1", None, day), ("{d}", "4", "D", "f1", "Leeds", day), ("{e}", "5", "A", "f1", "Leeds", day))
    second = sales(("{b}", "7", "C", "f2", "Leeds", day), ("{b}", "8", "C", "f3", "Leeds", day), ("{e}", "5", "D", "f3", "Leeds", None),
                   ("{f}", "6", "A", "f3", "Leeds", ""))
    places = spark.createDataFrame([(0, "leeds")], SCHEMAS["place_names"])
    saved = graph_update.SalesGraph(spark, str(tmp_path / "graph"))
    saved.apply(first, places, Y0)
    saved.apply(second, places, Y0)
    price = O.PROP + "price"
    changes = saved.changes().where(F.col("p") == price).select("ingest_file", "change", F.substring_index("s", "/", -1), "o")
    assert rows_of(changes) == [("f1", "add", "a", "1"), ("f1", "add", "b", "2"), ("f1", "add", "e", "5"), ("f2", "add", "b", "7"),
                                ("f2", "remove", "b", "2"), ("f3", "add", "b", "8"), ("f3", "remove", "b", "7"), ("f3", "remove", "e", "5")]
    assert replay(saved.changes()) == {tuple(r)[1:] for r in saved.graph().collect()}
    # only what the triples need is saved of the mapped rows
    mapped = spark.read.parquet(f"{saved.folder}/mapped/*").columns
    assert not {"s", "mapped", "fail_field", "fail_value", "fail_reason"} & set(mapped)
    # the second update compares only the sales it touches
    compared = spark.read.parquet(f"{saved.folder}/versions/v000001-*").select("sale").distinct()
    assert rows_of(compared) == [("{B}",), ("{E}",)]
