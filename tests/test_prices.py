"""Price index, town segments and damaged archives on small made-up rows."""

from __future__ import annotations

import io
import math
import zipfile

import pytest

from tablegraph.plans import sales
from tablegraph.sources import archives
from tablegraph.tables import SCHEMAS


def test_price_index_returns_the_growth_of_resold_houses(spark):
    rows = []
    for house in range(20):
        for year in (2000, 2003, 2004):
            if (house + year) % 3:  # each house misses some years
                rows.append(("Leeds", str(house), "High St", year, 1000 * (house + 1) * 1.1 ** (year - 2000)))
    rows += [("York", "1", "High St", 2004, 5.0), ("Leeds", "", "High St", 2000, 9e6), ("York", "NA", "High St", 2004, 1.0),
             ("Leeds", "", "High St", 2003, 1.0)]  # another town, and no house: no resales
    raw = spark.createDataFrame([
        {"transaction_id": str(i), "town_city": town, "paon": house, "street": street, "record_status": "A",
         "date_of_transfer": f"{year}-05-01", "price": f"{price:.0f}"} for i, (town, house, street, year, price)
        in enumerate(rows)], SCHEMAS["price_paid_raw"])
    index = sales._solve_index(spark, sales.resale_growth(sales.current_addresses(raw)).collect()).collect()
    assert [r["year"] for r in index] == [2000, 2003, 2004]
    for r in index:
        assert r["index"] == pytest.approx(100 * 1.1 ** (r["year"] - 2000), rel=2e-3)


def test_every_town_is_returned_and_small_ones_have_no_segment(spark):
    rows = [(f"t{town}", float(i % 10), math.log(100_000) + (town % 2) * 2 + 0.01 * (i % 10))
            for town in range(6) for i in range(40)] + [("small", 1.0, 3.0)]
    got = {r["town"]: r for r in sales.price_segments(spark.createDataFrame(rows, "town string, t double, y double"),
                                                      2).collect()}
    assert len(got) == 7 and got["small"]["segment"] is None and got["small"]["n"] == 1
    assert {got[f"t{i}"]["segment"] for i in (0, 2, 4)} != {got[f"t{i}"]["segment"] for i in (1, 3, 5)}


def test_no_row_of_a_damaged_archive_is_used(spark):
    text = "time_period,la_name,number_of_schools\n" + "".join(f"201920,Town {i},{i}\n" for i in range(60_000))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("spc_school_characteristics_x.csv", text)
    sound = packed.getvalue()
    middle = len(sound) * 3 // 4
    damaged = sound[:middle] + bytes(40) + sound[middle + 40:]
    df = spark.createDataFrame([(1, "sound", sound), (2, "damaged", damaged), (3, "no zip", b"x"), (4, "null", None)],
                               SCHEMAS["school_archives"])
    assert archives.school_counts(df).count() == 60_000
    assert sorted(r["path"] for r in archives.archive_report(df).collect()) == ["damaged", "no zip", "null"]
