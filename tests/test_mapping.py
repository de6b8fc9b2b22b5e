"""Date harmonisation and the common earliest year, checked source by source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablegraph import ontology as O
from tablegraph.functions.dates import label_year, with_date_label
from tablegraph.plans import mapping
from tablegraph.plans.ingest import tidy_table


@pytest.fixture(scope="module")
def per_source(spark, data_dir):
    out = {}
    for s, forms in O.SOURCE_DATE_FORMATS.items():
        d = tidy_table(spark, data_dir, s).select(F.col("date").alias("raw")).where("raw IS NOT NULL").distinct()
        d = with_date_label(d, "raw", forms, "parsed")
        out[s] = {(r["raw"], r["parsed"]) for r in d.collect()}
    return out


def test_parse_dates_multi_uses_each_sources_forms(spark, data_dir, per_source):
    want = per_source
    got = {}
    for r in mapping.parse_dates_multi(spark, data_dir).collect():
        got.setdefault(r["source"], set()).add((r["raw"], r["parsed"]))
    assert {s: got.get(s, set()) for s in want} == want


def test_common_earliest_year_is_latest_of_minima(spark, data_dir, per_source):
    per = per_source
    minima = {}
    for s, pairs in per.items():
        years = [int(p[:4]) for _, p in pairs if p is not None]
        minima[s] = min(years) if years else None
    got = {r["source"]: r["earliest_year"] for r in mapping.common_earliest_year(spark, data_dir).collect()}
    assert {s: got[s] for s in minima} == minima
    assert got["all"] == max(v for v in minima.values() if v is not None)


TIDY_COLUMNS = ["transaction_id", "price", "date", "postcode", "property_type", "old_new", "freehold_leasehold",
                "address_1", "address_2", "street", "location_name", "transaction_category", "transaction_status"]


def _sale(spark, **values):
    # a made-up tidy sale row for the test; unset fields are null
    row = {c: None for c in TIDY_COLUMNS}
    row.update(values)
    schema = ", ".join(f"{c} {'bigint' if c == 'price' else 'string'}" for c in TIDY_COLUMNS)
    return spark.createDataFrame([tuple(row[c] for c in TIDY_COLUMNS)], schema)


def _triples(spark, df, y0=2015, mode="prefix"):
    from tablegraph.operators import triples as TR
    mapping_ = O.MAPPINGS["price_paid"]
    mapped = TR.map_rows(df, mapping_, y0, mode)
    return {(r["p"].rsplit("#", 1)[-1], r["o"]) for r in TR.explode_triples(mapped, mapping_).collect()
            if r["s"].endswith("/ab-1")}, mapped.collect()[0]


def test_prefix_emission_stops_at_the_first_failing_field(spark):
    df = _sale(spark, transaction_id="{ab-1}", price=250000, date="2019-1-5", postcode="ab1 2cd",
               property_type="q", old_new="n", location_name="kingsmere")
    got, row = _triples(spark, df)
    preds = {p for p, _ in got}
    assert ("type", O.PROP + "Property") in got
    assert ("price", "250000") in got and ("postcode", "ab1 2cd") in got
    assert ("date", O.TIME + "FullDate/2019-01-05") in got
    assert "propertyType" not in preds and "oldNew" not in preds and "hasLocation" not in preds
    assert (row["fail_field"], row["fail_value"], row["fail_reason"]) == ("property_type", "q", "invalid_value")


def test_date_before_common_year_stops_and_atomic_emits_nothing(spark):
    df = _sale(spark, transaction_id="{ab-1}", price=1, date="2001-02-03", property_type="d")
    got, row = _triples(spark, df, y0=2015)
    assert {p for p, _ in got} == {"type", "transactionId", "price"}
    assert row["fail_reason"] == "before_common_year"
    atomic, _ = _triples(spark, df, y0=2015, mode="atomic")
    assert atomic == set()


def test_full_row_maps_every_field(spark):
    df = _sale(spark, transaction_id="{ab-1}", price=1, date="2019-01-05", postcode="x", property_type="f",
               old_new="y", freehold_leasehold="l", transaction_category="b", transaction_status="c",
               address_1="12", address_2=None, location_name="bryn côch")
    got, row = _triples(spark, df)
    assert row["mapped"] is True
    assert ("propertyType", "flats/maisonettes") in got and ("oldNew", "newly built") in got
    assert ("tenure", "leasehold") in got and ("transactionCategory", "non-standard transaction") in got
    assert ("transactionStatus", "c") in got and ("address1", "12") in got
    assert "address2" not in {p for p, _ in got}
    assert ("hasLocation", O.LOC + "Location/bryn_côch") in got


def test_rows_without_id_date_or_known_code(spark):
    """Made-up sales: each stops at its first failing field, and a missing value fails nothing."""
    from tablegraph.operators import triples as TR
    good = {"transaction_id": "{ab-1}", "price": 1, "date": "2019-01-05", "property_type": "d", "transaction_status": "a"}
    odd = [{}, {"transaction_id": None, "date": "x"}, {"date": None}, {"date": "2019-02-30"}, {"date": ""}, {"transaction_status": "d"},
           {"property_type": ""}, {"location_name": ""}, {"price": None, "property_type": None}]
    rows = [_sale(spark, **(good | change)) for change in odd]
    first = [(None, None, None), ("transaction_id", None, "missing_key"), (None, None, None), ("date", "2019-02-30", "bad_date"),
             ("date", "", "bad_date"), ("transaction_status", "d", "invalid_value"), ("property_type", "", "invalid_value"),
             ("location_name", "", "empty_name"), (None, None, None)]
    # type, id, price, node of the date (2), date, property type, status
    emitted = {"prefix": [8, 0, 5, 3, 3, 7, 6, 8, 6], "atomic": [8, 0, 5, 0, 0, 0, 0, 0, 6]}
    for mode, counts in emitted.items():
        for row, failure, n in zip(rows, first, counts, strict=True):
            mapped = TR.map_rows(row, O.MAPPINGS["price_paid"], 2015, mode)
            got = mapped.first()
            assert (got.fail_field, got.fail_value, got.fail_reason) == failure
            assert got.mapped == (failure[2] is None)
            assert TR.explode_triples(mapped).count() == n


def test_location_gate_takes_first_contained_entry(spark, data_dir):
    from tablegraph.plans.common import Inputs
    entries = [r["name"].lower() for r in Inputs(spark, data_dir).place_names.orderBy("position").collect()
               if r["name"] is not None]
    tidy = tidy_table(spark, data_dir, "price_paid")
    want = []
    for r in tidy.select("transaction_id", "location_name").collect():
        name = r["location_name"]
        if name is None:
            continue
        if name.endswith(" ua"):
            name = name[:-3]
        hit = next((e for e in entries if e in name.lower()), None)
        if hit is not None:
            want.append((r["transaction_id"], hit))
    got = [(r["transaction_id"], r["location_name"])
           for r in mapping.location_gate(spark, data_dir).select("transaction_id", "location_name").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
