"""Column functions on small built rows, including the odd values landed files carry."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablegraph import ontology as O
from tablegraph.functions.csvline import csv_cells
from tablegraph.functions.dates import parse_date, parse_form, sale_date
from tablegraph.functions.iris import sanitise
from tablegraph.functions.ntriples import escape, unescape
from tablegraph.functions.numbers import half_even_bigint
from tablegraph.functions.nulls import clean_text
from tablegraph.operators.places import _joined_match, match_places


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_half_even_cast(spark):
    cases = {"250000.5": 250000, "250001.5": 250002, "250000.0": 250000, "  12 ": 12, "nan": None,
             "N/A": None, "": None, "-": None, "abc": None, "1e40": None, None: None, "99": 99}
    df = _one_col(spark, list(cases)).select("v", half_even_bigint(F.col("v")).alias("p"))
    got = {r["v"]: r["p"] for r in df.collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw


def test_clean_text_nulls_tokens_and_lowers(spark):
    df = _one_col(spark, ["KINGSMERE", "NULL", "n/a", "", None, "MiXeD"]).select(clean_text(F.col("v")).alias("c"))
    assert [r["c"] for r in df.collect()] == ["kingsmere", None, None, None, None, "mixed"]


def test_parse_date_forms_in_order(spark):
    rows = ["1971", "2002.0", "1971 FEB", "1971 feb", "1971 Q3", "1999 Q5", "2001 Sept", " 2019 ", None, "x"]
    df = _one_col(spark, rows).select("v", parse_date(F.col("v"), O.SOURCE_DATE_FORMATS["unemployment"]).alias("d"))
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got["1971"] == "1971"
    assert got["2002.0"] == "2002"
    assert got["1971 FEB"] == "1971-02" and got["1971 feb"] == "1971-02"
    assert got["1971 Q3"] == "1971-07"
    assert got["1999 Q5"] is None and got["2001 Sept"] is None and got["x"] is None
    assert got[" 2019 "] is None
    assert got[None] is None


def test_bank_rate_and_sale_dates(spark):
    df = _one_col(spark, ["04 Aug 16", "4 Aug 69", "31 Feb 19", "n/a"]).select(
        "v", parse_date(F.col("v"), O.SOURCE_DATE_FORMATS["boe_rate"]).alias("d"))
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got == {"04 Aug 16": "2016-08-04", "4 Aug 69": "1969-08-04", "31 Feb 19": None, "n/a": None}
    sale = ["2019-01-15", "2019-1-5", "2019-01-15 00:00", "2019-02-30", "31/01/2019", "20190115", "unknown", None]
    df = _one_col(spark, sale).select("v", sale_date(F.col("v")).cast("string").alias("d"))
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got["2019-01-15"] == "2019-01-15" and got["2019-1-5"] == "2019-01-05"
    assert got["2019-01-15 00:00"] == "2019-01-15"
    assert all(got[k] is None for k in ["2019-02-30", "31/01/2019", "20190115", "unknown", None])


def _places(spark):
    # dictionary order decides: 'ford' comes before 'oakford'
    return spark.createDataFrame([(0, "ham"), (1, "ford"), (2, "oakford"), (3, "kingsmere"), (4, "bryn côch")],
                                 "position int, name string")


NAMES = ["oakford", "city of oakford", "kingsmere ua", "KINGSMERE", "nowhere", None, "hampton ford", "bryn côch"]


def test_first_and_longest_match(spark):
    names = _one_col(spark, NAMES, "location_name")
    first = {r["location_name"]: r["m"] for r in match_places(names, "location_name", _places(spark), "m").collect()}
    assert first["oakford"] == "ford" and first["city of oakford"] == "ford"
    assert first["kingsmere ua"] == "kingsmere" and first["KINGSMERE"] == "kingsmere"
    assert first["hampton ford"] == "ham"
    assert first["nowhere"] is None and first[None] is None
    assert first["bryn côch"] == "bryn côch"
    longest = {r["location_name"]: r["m"]
               for r in match_places(names, "location_name", _places(spark), "m", longest=True).collect()}
    assert longest["oakford"] == "oakford" and longest["hampton ford"] == "ford"


def test_join_match_equals_inline_match(spark):
    """The equi-join path used for large dictionaries gives the same answers as the inline one."""
    names = _one_col(spark, NAMES, "location_name")
    from tablegraph.functions.places import clean_location
    for longest in (False, True):
        inline = match_places(names, "location_name", _places(spark), "m", longest=longest)
        joined = _joined_match(names, clean_location(F.col("location_name")), _places(spark), "m", longest)
        a = sorted((r["location_name"] or "", r["m"] or "") for r in inline.collect())
        b = sorted((r["location_name"] or "", r["m"] or "") for r in joined.collect())
        assert a == b


def test_read_monthly_files_keeps_first_line_and_text(spark, tmp_path):
    from tablegraph.sources.price_paid import MONTHLY_FILE_COLUMNS, read_monthly_files
    # made-up sale lines for the test, in the published column order without a header
    lines = [
        '"{0A1B2C3D-0000-0000-0000-000000000001}","250000","2019-01-15 00:00","AB1 2CD","D","N","F","12","",'
        '"HIGH STREET","","KINGSMERE","KINGSMERE","KINGSMERE","A","A"',
        '"{0A1B2C3D-0000-0000-0000-000000000002}","00120000.50","2019-1-5","","F","Y","L","FLAT 1, THE MILL","2",'
        '"MILL LANE","","CITY OF OAKFORD","OAKFORD","OAKSHIRE","B","C"',
    ]
    folder = tmp_path / "monthly"
    folder.mkdir()
    (folder / "pp-monthly-2019-01.csv").write_text("\n".join(lines) + "\n")
    df = read_monthly_files(spark, str(folder))
    rows = df.orderBy("transaction_id").collect()
    assert len(rows) == 2
    assert df.columns == [*MONTHLY_FILE_COLUMNS, "ingest_file", "ingested_at"]
    assert rows[0]["price"] == "250000" and rows[1]["price"] == "00120000.50"
    assert rows[1]["paon"] == "FLAT 1, THE MILL" and rows[1]["postcode"] is None
    assert {r["ingest_file"] for r in rows} == {"pp-monthly-2019-01.csv"}
    assert all(r["ingested_at"] is not None for r in rows)


def test_surrogate_keys_repeat_on_rerun_and_keep_copies_apart(spark):
    from tablegraph.operators.keys import with_surrogate_key
    # made-up indicator rows for the test: exact copies, a null and an empty text
    rows = [("a", "2019", 1.0), ("a", "2019", 1.0), ("a", "2019", 1.0), ("b", None, 2.0), ("b", "", 2.0),
            (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "place string, date string, value double").repartition(3)
    first = sorted(r["row_key"] for r in with_surrogate_key(df, "Indicator").collect())
    second = sorted(r["row_key"] for r in with_surrogate_key(df.repartition(2), "Indicator").collect())
    assert len(set(first)) == len(rows)
    assert first == second
    assert all(k.startswith("Indicator_") and len(k) == len("Indicator_") + 32 for k in first)


def test_long_literals_and_carriage_returns_parse(spark, tmp_path):
    from tablegraph.plans.graph import read_ntriples, write_ntriples

    rows = [("http://e/s", "http://e/p", text, "literal", None) for text in ("x" * 1_000_000 + "\\", "a\rb\n\"c\"")]
    triples = spark.createDataFrame(rows, "s string, p string, o string, o_kind string, o_datatype string")
    write_ntriples(triples, str(tmp_path / "graph"))
    assert {r.o for r in read_ntriples(spark, str(tmp_path / "graph")).collect()} == {r[2] for r in rows}


def test_prices_and_links_at_the_edges(spark):
    from tablegraph.functions.html import HREF
    from tablegraph.functions.numbers import half_even_bigint

    row = spark.range(1).select(half_even_bigint(F.lit("1.4999999")).alias("price"), F.regexp_extract(
        F.lit('<a data-href="no" href="yes">'), HREF, 1).alias("link")).first()
    assert (row.price, row.link) == (1, "yes")


def test_academic_years_start_with_four_digits(spark):
    rows = spark.createDataFrame([("201516",), ("2015/16",), (" 201516",), ("+20151",), (None,)], "s string")
    assert [r[0] for r in rows.select(parse_form(F.col("s"), O.ACADEMIC_YEAR)).collect()] == ["2015", "2015", None, None, None]


def test_sheet_line_of_very_many_quoted_cells(spark):
    cells = [f"{i},000" for i in range(20_000)]
    line = ",".join(f'"{c}"' for c in cells)
    assert _one_col(spark, [line]).select(csv_cells(F.col("v")).alias("c")).first().c == cells


def test_literals_keep_every_character(spark):
    texts = ["a\u0000b", "\\b \\n \\", "\\\\t\t\n\"", "\u0000\\\\\u0000", "b\\"]
    back = _one_col(spark, texts).select("v", unescape(escape(F.col("v"))).alias("u")).collect()
    assert [r.u for r in back] == texts
    assert _one_col(spark, [r'\\n\n\\\"\\b']).select(unescape(F.col("v")).alias("u")).first().u == '\\n\n\\"\\b'


def test_sheet_cells_with_quotes(spark):
    lines = {"": [""], ",": ["", ""], 'a,"b,c",d': ["a", "b,c", "d"], '"say ""x, y""",': ['say "x, y"', ""], ' a ,,"",b': [" a ", "", "", "b"]}
    rows = _one_col(spark, list(lines)).select("v", csv_cells(F.col("v")).alias("c")).collect()
    assert {r.v: r.c for r in rows} == lines


def test_names_that_are_safe_in_an_iri(spark):
    names = {"st. helens": "st__helens", "7 oaks": "_7_oaks", "ynys môn": "ynys_môn", "a-b_c": "a-b_c", "": None, None: None}
    rows = _one_col(spark, list(names)).select("v", sanitise(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == names


def test_dates_read_their_text_once(spark):
    """Each mention of the column in the expression is one more evaluation for every row."""
    for date in (sale_date(F.col("sold")), parse_form(F.col("sold"), O.YYYY_M_D)):
        assert str(date).count("sold") == 1
    texts = ["2019-2-5", " 2019-02-05 00:00\n", "0000-01-01", "2019-02-30", "2019-2-5 01:00", "12019-2-5", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, sold string")
    found = df.select("i", sale_date(F.col("sold")).cast("string").alias("d")).orderBy("i").collect()
    assert [r.d for r in found] == ["2019-02-05", "2019-02-05", None, None, None, None, None]
