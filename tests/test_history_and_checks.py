"""Sale history, sale chains, price estimates, the market panel, the place audit and graph checks."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablegraph import ontology as O
from tablegraph.plans import graph, graph_checks, history, mapping, panel, sales, valuation
from tablegraph.plans.common import Inputs
from tablegraph.tables import PRICE_PAID_TEXT_COLUMNS, SCHEMAS

from .conftest import rows_of


def sale_rows(spark, rows):
    """Raw sale rows from dicts; other columns get one common value."""
    base = dict.fromkeys(PRICE_PAID_TEXT_COLUMNS, "x") | {"price": "100", "record_status": "A", "saon": None,
                                                          "date_of_transfer": "2020-01-01", "town_city": "York"}
    full = [base | {"ingested_at": datetime.datetime(2020, 1, 1)} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in SCHEMAS["price_paid_raw"].names) for r in full], SCHEMAS["price_paid_raw"])


def test_last_versions_are_the_current_state(spark, data_dir):
    versions = history.current_state_history(spark, data_dir)
    current = sales.price_paid_current_state(spark, data_dir)
    last = versions.where("replaced_by is null and upper(trim(record_status)) <> 'D'")
    assert rows_of(last, current.columns) == rows_of(current)


def test_versions_in_load_order(spark):
    later = datetime.datetime(2020, 2, 1)
    raw = sale_rows(spark, [
        {"transaction_id": "a", "price": "2", "record_status": "D"}, {"transaction_id": "A ", "price": "2", "record_status": "D"},
        {"transaction_id": "a", "price": "3"}, {"transaction_id": "A", "price": "20"},
        {"transaction_id": "a", "price": None, "record_status": "c", "ingested_at": later}, {"transaction_id": "a", "record_status": "?"}])
    got = history.sale_versions(raw).orderBy("version").collect()
    assert [(r.version, r.price, r.record_status, r.replaced_by) for r in got] == [
        (1, 20, "A", "A"), (2, 3, "A", "D"), (3, 2, "D", "C"), (4, None, "c", None)]
    assert [r.replaced_at for r in got][2:] == [later, None]


def test_spelling_of_the_id_does_not_choose_the_winner(spark):
    raw = sale_rows(spark, [{"transaction_id": "a", "price": "1"}, {"transaction_id": "A", "price": "2"}])
    assert [r.price for r in sales.current_state_of(raw).collect()] == [2]


def test_sale_chains(spark):
    raw = sale_rows(spark, [
        {"transaction_id": "1", "paon": "4", "price": "0"},
        {"transaction_id": "2", "paon": " 4", "street": "X ", "town_city": "city of york", "date_of_transfer": "2020-01-11", "price": "50"},
        {"transaction_id": "3", "paon": "4", "date_of_transfer": "2020-01-12 00:00", "price": "75"},
        {"transaction_id": "4", "paon": "4", "saon": "flat 1"}, {"transaction_id": "5", "paon": "NA"}, {"transaction_id": "6", "street": " "}])
    got = {r.transaction_id: (r.sale_no, r.previous_id, r.days_held, r.price_change) for r in history.sale_chains(raw).collect()}
    assert got == {"1": (1, None, None, None), "2": (2, "1", 10, None), "3": (3, "2", 1, 0.5), "4": (1, None, None, None)}


def test_price_estimates_equal_least_squares(spark, tmp_path):
    r = random.Random(4)
    rows = [(str(i), r.randrange(1, 900), r.choice("abcdef"), r.randrange(2000, 2005), r.choice(["d", "S", None, ""]),
             r.choice("YN"), "F") for i in range(300)]
    table = spark.createDataFrame(rows, "transaction_id string, price bigint, town string, year int, "
                                        "property_type string, old_new string, duration string")
    keys = [[(k, str(v or "").upper()) for k, v in enumerate(row[2:])] for row in rows]
    levels = sorted({k for row in keys for k in row})
    x = np.array([[1.0, *(k in row for k in levels)] for row in keys])
    y = np.log([row[1] for row in rows])
    want = np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0])
    got = {e.transaction_id: e for e in valuation.price_estimates(table, str(tmp_path / "out")).collect()}
    assert len(got) == 300
    for row, price in zip(rows, want):
        assert math.isclose(got[row[0]].expected_price, price, rel_tol=1e-7)
    none = valuation.price_estimates(table.where("false"), str(tmp_path / "none"))
    assert none.count() == 0


def test_place_audit(spark, data_dir):
    audit = mapping.place_dictionary_audit(spark, data_dir).collect()
    places = sorted((r.position, r.name) for r in Inputs(spark, data_dir).place_names.collect())
    gated = {r.location_name: r["count"] for r in mapping.location_gate(spark, data_dir).groupBy("location_name").count().collect()}
    assert len(audit) == len(places) and sum(r.matched_rows for r in audit) == sum(gated.values())
    for r in audit:
        shadow = next((n for p, n in places if p < r.position and n.lower() in r.name.lower()), None)
        assert r.shadowed_by == shadow
        assert r.matched_rows == (0 if shadow else gated.get(r.name.lower(), 0))


def test_rate_in_force(spark):
    months = spark.createDataFrame([("2020-01",), ("2020-03",), ("2020-05",)], "month string")
    rates = spark.createDataFrame([("2020-02-03", 1.0), ("2020-02-03", 2.0), ("2020-05-31", 3.0), ("2020-03-01", None), (None, 9.0)],
                                  "date string, rate double")
    got = dict(map(tuple, panel.in_force(months, rates, F.col("date"), "r").collect()))
    assert {m: got[m] for m in ("2020-01", "2020-03", "2020-05")} == {"2020-01": None, "2020-03": 2.0, "2020-05": 3.0}


def test_panel_counts_every_matched_sale_once(spark, data_dir):
    rows = panel.location_market_panel(spark, data_dir)
    assert rows.count() == rows.select("location", "month").distinct().count()
    gate = mapping.match_places(sales.current_sales(spark, data_dir).withColumn("t", F.lower("town_city")), "t",
                                Inputs(spark, data_dir).place_names)
    assert rows.agg(F.sum("sales")).first()[0] == gate.where("matched is not null").count()


def test_file_summary_adds_up(spark, data_dir):
    total = graph_checks.graph_lines_by_file_summary(spark, data_dir).groupBy().sum().first()
    assert total["sum(lines)"] == sum(total[f"sum({c})"] for c in ("valid", "malformed", "comments", "blank"))
    assert total["sum(lines)"] == Inputs(spark, data_dir).graph_lines.count()
    assert total["sum(valid)"] == graph.parse_ntriples_lines(spark, data_dir).count()


@pytest.fixture
def small_graph(spark):
    rows = [("h", O.RDF_TYPE, O.PROP + "Property", "iri"), ("h", O.PROP + "price", "5", "literal"), ("h", O.PROP + "price", "n", "iri"),
            ("h", O.PROP + "soldAt", "t", "iri"), ("x", O.PROP + "soldAt", "u", "iri"), ("h", O.PROP + "soldAt", "2", "literal"),
            ("h", "http://other/p", "1", "literal"), ("h", O.PROP + "propertyType", "flat", "literal")]
    return spark.createDataFrame([(*r, None) for r in rows], "s string, p string, o string, o_kind string, o_datatype string")


def test_ontology_violations(spark, small_graph):
    classes = spark.createDataFrame([("h", O.PROP + "Property"), ("t", O.TIME + "Year"), ("t", O.TIME + "TimePoint")], "s string, class string")
    found = graph_checks.ontology_violations(small_graph, classes)
    assert sorted((r.s, r.o, r.check) for r in found.collect()) == [
        ("h", "1", "undeclared"), ("h", "2", "kind"), ("h", "n", "kind"), ("x", "u", "domain"), ("x", "u", "range")]
