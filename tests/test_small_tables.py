"""Jobs over small made-up tables, compared with results worked out by hand or in plain Python."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest

from tablegraph import ontology as O
from tablegraph.functions.ntriples import to_line
from tablegraph.plans import graph, ingest, mapping, sales
from tablegraph.sources import pages
from tablegraph.streaming import jobs
from tablegraph.tables import SCHEMAS, table_path

from .conftest import duck_rows, rows_of

P, HOUSE, ECON = "http://example.org/property#", "http://example.org/housing#", "http://example.org/economic#"


@pytest.fixture(scope="module")
def sold(spark, data_dir, tmp_path_factory):
    """Made-up sales: one a quarter in Leeds, growing by 5% a year, and two in York."""
    folder = tmp_path_factory.mktemp("landed")
    rows = []
    for i in range(40):
        day = datetime(2005 + i // 4, 1 + 3 * (i % 4), 1)
        years = (day - datetime(1995, 1, 1)).days / 365.25
        rows.append(("City of Leeds ", "d" if i % 4 else "F", day, 1e8 * 1.05 ** years))
    rows += [("York", "T", datetime(2005, 1, 1), 7.0), ("York", "T", datetime(2006, 1, 1), 9.0)]
    spark.createDataFrame(
        [{"transaction_id": str(i), "town_city": town, "property_type": kind, "record_status": "A",
          "date_of_transfer": f"{day:%Y-%m-%d}", "price": f"{price:.0f}"} for i, (town, kind, day, price)
         in enumerate(rows)], SCHEMAS["price_paid_raw"]).write.parquet(table_path(str(folder), "price_paid_raw"))
    for name in ("sheet_lines", "rate_pages"):
        os.symlink(table_path(data_dir, name), folder / f"{name}.parquet")
    return str(folder), rows


def test_trend_finds_the_growth_and_leaves_out_small_towns(spark, sold):
    (row,) = sales.price_trend_by_town(spark, sold[0]).collect()
    assert (row["town"], row["n"]) == ("LEEDS", 40)
    assert row["slope"] == pytest.approx(math.log(1.05)) and row["growth"] == pytest.approx(0.05)
    assert row["intercept"] == pytest.approx(math.log(1e8))


def test_quartiles_per_type_and_year(spark, sold):
    got = {(r["property_type"], r["year"]): (r["p25"], r["p50"], r["p75"])
           for r in sales.approx_price_quantiles(spark, sold[0]).collect()}
    want = {}
    for _, kind, day, price in sold[1]:
        want.setdefault((kind.upper(), day.year), []).append(round(price))
    assert set(got) == set(want)
    for key, prices in want.items():
        prices.sort()
        assert got[key] == tuple(prices[math.ceil(q * len(prices)) - 1] for q in (0.25, 0.5, 0.75))


def _day(text: str) -> datetime | None:
    try:
        return datetime.strptime(text, "%d %b %y")
    except ValueError:  # no such day
        return None


def test_yearly_sales_next_to_rates(spark, sold):
    landed, rows = sold
    prices = {}
    for *_, day, price in rows:
        prices.setdefault(day.year, []).append(round(price))
    bank = [(day, r["rate"]) for r in ingest.tidy_table(spark, landed, "boe_rate").collect()
            if r["rate"] is not None and (day := _day(r["date"]))]
    jobless = {r["date"].strip(): r["unemployment_rate"]
               for r in ingest.tidy_table(spark, landed, "unemployment").collect()}
    for job, rate in ((sales.price_vs_bank_rate_by_year,
                       lambda y: max((x for x in bank if x[0].year <= y), default=(None, None))[1]),
                      (sales.unemployment_vs_sales_by_year, lambda y: jobless.get(str(y)))):
        got = {r[0]: tuple(r)[1:] for r in job(spark, landed).collect()}
        assert set(got) == set(prices)
        for year, p in prices.items():
            assert got[year] == (len(p), pytest.approx(sum(p) / len(p)), pytest.approx(rate(year)))


@pytest.fixture(scope="module")
def typed_graph(spark, tmp_path_factory):
    """Made-up graph lines: sales at typed and untyped places, an indicator, and a class of its own."""
    folder = str(tmp_path_factory.mktemp("graph"))
    triples = [
        ("e:1", P + "hasLocation", "e:leeds", "iri"), ("e:1", P + "price", "5", "literal"),
        ("e:1", P + "price", "6", "literal"), ("e:2", P + "hasLocation", "e:leeds", "iri"),
        ("e:3", P + "hasLocation", "e:nowhere", "iri"), ("e:leeds", O.RDF_TYPE, "e:City", "iri"),
        ("e:leeds", O.RDF_TYPE, "e:Place", "iri"), ("e:City", O.RDFS_SUBCLASS_OF, "e:Place", "iri"),
        ("e:Place", O.RDFS_SUBCLASS_OF, "e:Thing", "iri"), ("e:i", O.RDF_TYPE, HOUSE + "HousingMarketIndicator", "iri"),
    ]
    df = spark.createDataFrame([(*t, None) for t in triples + triples[:3]],
                               "s string, p string, o string, o_kind string, o_datatype string")
    lines = df.selectExpr("monotonically_increasing_id() AS line_id", "'a.nt' AS file", "*")
    lines.select("line_id", "file", to_line(*[lines[c] for c in df.columns]).alias("line")) \
        .write.parquet(table_path(folder, "graph_lines"))
    return folder, {t[:3] for t in triples}


def test_types_follow_declared_and_given_subclasses(spark, typed_graph):
    want = [("e:i", HOUSE + "HousingMarketIndicator", True), ("e:i", ECON + "LocalEconomicIndicator", False),
            ("e:i", ECON + "EconomicIndicator", False), ("e:leeds", "e:City", True), ("e:leeds", "e:Place", True),
            ("e:leeds", "e:Thing", False)]
    assert rows_of(graph.type_inference_closure(spark, typed_graph[0])) == sorted(want, key=repr)


def test_streamed_graph_is_distinct_and_not_loaded_twice(spark, typed_graph, tmp_path):
    landed, triples = typed_graph
    for _ in range(2):
        got = jobs.stream_graph_triples(spark, landed, str(tmp_path))
        assert rows_of(got, ["s", "p", "o"]) == sorted(triples, key=repr)


def test_links_are_found_by_their_text(spark):
    html = ('<a data-href="/no" HREF="/data/x.zip">All <b>Data</b></a><a href="/later">all data</a>'
            '<a name="x">rates</a><a href="http://e.org/r.xlsx">Rates</a>')
    sources = [("a", "u", "all data", "a.csv", "link"), ("b", "u", "RATES", "b.csv", "link"),
               ("c", "u", "missing", "c.csv", "link"), ("d", "gone", "all", "d.csv", "link"),
               ("e", "u", "all data", "e.csv", "table")]
    registry = spark.createDataFrame(
        [{"name": n, "url": u, "link_text": text, "output_file": out, "parser": parser, "base_url": "http://b.org"}
         for n, u, text, out, parser in sources], SCHEMAS["source_registry"])
    page = spark.createDataFrame([(1, "u", None, html)], SCHEMAS["rate_pages"])
    assert rows_of(pages.download_links(registry, page)) == [
        ("a", "a.csv", "/data/x.zip", "http://b.org/data/x.zip"),
        ("b", "b.csv", "http://e.org/r.xlsx", "http://e.org/r.xlsx"), ("c", "c.csv", None, None),
        ("d", "d.csv", None, None)]


def test_sale_iris_drop_braces(spark, data_dir, duck):
    want = duck_rows(duck, f"""
        SELECT DISTINCT transaction_id, '{P}Property/' || regexp_replace(transaction_id, '[{{}}]', '', 'g')
        FROM ({ingest.INGEST_PRICE_PAID_SQL}) WHERE transaction_id IS NOT NULL""")
    assert rows_of(mapping.entity_iri(spark, data_dir)) == want


def test_kept_sheet_lines(spark, data_dir):
    keep = {"additional_dwellings": lambda i: i > 4, "mortgage_rate": lambda i: i in (24, 25),
            "unemployment": lambda i: i >= 8}
    rows = ingest.sheet_line_index(spark, data_dir).collect()
    assert rows and {r["sheet"] for r in rows} == set(keep)
    for r in rows:
        assert r["idx"] == r["line_no"] - 1 >= 0 and r["kept"] == keep[r["sheet"]](r["idx"])


def test_time_nodes_of_every_label(spark, data_dir):
    kinds = {4: ("Year", "year", "gYear"), 7: ("YearMonth", "yearMonth", "gYearMonth"), 10: ("FullDate", "date", "date"),
             9: ("AcademicYear", None, None)}
    want = set()
    for (label,) in mapping.parse_dates_multi(spark, data_dir).select("parsed").distinct().collect():
        if label is not None and len(label) in kinds:
            kind, prop, xsd = kinds[len(label)]
            node = f"{O.TIME}{kind}/{label}"
            want.add((node, O.RDF_TYPE, O.TIME + kind, "iri", None))
            if prop:
                want.add((node, O.TIME + prop, label, "literal", f"http://www.w3.org/2001/XMLSchema#{xsd}"))
    assert rows_of(mapping.time_node_triples(spark, data_dir)) == sorted(want, key=repr)
