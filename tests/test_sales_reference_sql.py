"""Sale-record jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import pytest

from tablegraph.plans import ingest, sales

from .conftest import duck_rows, rows_of

CASES = {
    "repeated_load_audit": (sales.repeated_load_audit, sales.REPEATED_LOAD_AUDIT_SQL),
    "town_name_variants": (sales.town_name_variants, sales.TOWN_NAME_VARIANTS_SQL),
    "half_even_price_cast": (sales.half_even_price_cast, sales.HALF_EVEN_PRICE_CAST_SQL),
    "late_arrivals_by_month": (sales.late_arrivals_by_month, sales.LATE_ARRIVALS_BY_MONTH_SQL),
    "price_paid_current_state": (sales.price_paid_current_state, sales.PRICE_PAID_CURRENT_STATE_SQL),
    "na_token_cells": (sales.na_token_cells, sales.NA_TOKEN_CELLS_SQL),
    "price_stats_by_town_year": (sales.price_stats_by_town_year, sales.PRICE_STATS_BY_TOWN_YEAR_SQL),
    "ingest_price_paid": (ingest.ingest_price_paid, ingest.INGEST_PRICE_PAID_SQL),
}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, duck, name):
    job, sql = CASES[name]
    got = job(spark, data_dir)
    want = duck.execute(sql)
    columns = [d[0] for d in want.description]
    want_rows = sorted((tuple(r) for r in want.fetchall()), key=repr)
    got_rows = rows_of(got, columns)
    if name == "price_paid_current_state":
        # timestamps come back naive from both engines; compare their text
        got_rows = sorted((tuple(str(v) if hasattr(v, "isoformat") else v for v in r) for r in got_rows), key=repr)
        want_rows = sorted((tuple(str(v) if hasattr(v, "isoformat") else v for v in r) for r in want_rows), key=repr)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


def test_price_stats_match_brute_force(spark, data_dir, duck):
    """Median and mean per town and year against a direct computation over current sales."""
    got = {(r["town"], r["year"]): r for r in sales.price_stats_by_town_year(spark, data_dir).collect()}
    cur = sales.current_sales(spark, data_dir).where("town IS NOT NULL").select("town", "year", "price").toPandas()
    want = cur.groupby(["town", "year"])["price"].agg(["count", "mean", "median"])
    assert len(got) == len(want)
    for (town, year), w in want.iterrows():
        g = got[(town, int(year))]
        assert g["sales"] == w["count"]
        assert math.isclose(g["mean_price"], w["mean"], rel_tol=1e-9)
        assert math.isclose(g["median_price"], w["median"], rel_tol=1e-9)


def test_approx_distinct_postcodes_close_to_exact(spark, data_dir, duck):
    got = {r["town"]: r["postcodes"] for r in sales.approx_distinct_postcodes_by_town(spark, data_dir).collect()}
    exact = dict(duck.execute("""
        SELECT trim(regexp_replace(upper(trim(town_city)), '^CITY OF ', '')) AS town,
               count(DISTINCT trim(regexp_replace(upper(postcode), '\\s+', ' ', 'g'))) AS n
        FROM price_paid_raw
        WHERE town_city IS NOT NULL AND postcode IS NOT NULL
          AND trim(regexp_replace(upper(postcode), '\\s+', ' ', 'g')) <> ''
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for town, n in exact.items():
        if n < 100:
            assert got[town] == n, town
    close = sum(abs(got[t] - n) <= 0.05 * n for t, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_outliers_are_ten_times_off_their_town_year_median(spark, data_dir):
    stats = {(r["town"], r["year"]): r["median_price"] for r in sales.price_stats_by_town_year(spark, data_dir).collect()}
    cur = sales.current_sales(spark, data_dir).where("town IS NOT NULL").select(
        "transaction_id", "town", "year", "price").collect()
    want = {r["transaction_id"] for r in cur
            if r["price"] >= 10 * stats[(r["town"], r["year"])] or r["price"] <= stats[(r["town"], r["year"])] / 10}
    got = {r["transaction_id"] for r in sales.price_outliers(spark, data_dir).collect()}
    assert got == want


def test_validation_quarantine_matches_direct_checks(spark, data_dir):
    import datetime
    import re
    from decimal import Decimal, InvalidOperation

    from tablegraph.plans.common import Inputs

    def up(v):
        return None if v is None else v.strip().upper()

    def number_at_least_one(v):
        try:
            return v is not None and Decimal(v) >= 1
        except InvalidOperation:
            return False

    def real_date(v):
        m = v is not None and re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})( 00:00)?", v)
        if not m:
            return False
        try:
            return datetime.date(int(m[1]), int(m[2]), int(m[3])) is not None
        except ValueError:
            return False

    hexd = "[0-9A-F]"
    id_pattern = rf"\{{{hexd}{{8}}-{hexd}{{4}}-{hexd}{{4}}-{hexd}{{4}}-{hexd}{{12}}\}}"
    checks = [
        ("id_format", "transaction_id", lambda v: v is not None and re.fullmatch(id_pattern, v) is not None),
        ("price", "price", number_at_least_one),
        ("date", "date_of_transfer", real_date),
        ("property_type", "property_type", lambda v: v in ("D", "S", "T", "F", "O")),
        ("old_new", "old_new", lambda v: v in ("Y", "N")),
        ("duration", "duration", lambda v: v in ("F", "L")),
        ("ppd_category", "ppd_category", lambda v: v in ("A", "B")),
        ("record_status", "record_status", lambda v: v in ("A", "C", "D")),
        ("town", "town_city", lambda v: v is not None and len(v) > 0),
    ]
    want = []
    for r in Inputs(spark, data_dir).price_paid_raw.collect():
        for name, column, ok in checks:
            if not ok(up(r[column])):
                want.append((r["transaction_id"], r["ingest_file"], name, r[column]))
    got = [tuple(r) for r in sales.sales_validation_quarantine(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
