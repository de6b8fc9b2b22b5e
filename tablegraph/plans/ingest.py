"""Ingest jobs: landed inputs -> the six tidy tables, plus source checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import NA_TOKENS
from ..sources import archives, pages, price_paid, sheets
from ..session import new_run_dir
from .common import Inputs, write_once, write_parquet

# declared tidy schemas: (column, type) in order
TIDY_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "price_paid": list(price_paid.TIDY_TYPES.items()),
    "additional_dwellings": [("location_name", "string"), ("date", "string"), ("additional_dwellings", "bigint")],
    "boe_rate": [("date", "string"), ("rate", "double")],
    "mortgage_rate": [("rate_type", "string"), ("date", "string"), ("rate", "double")],
    "school_count": [("date", "string"), ("location_name", "string"), ("school_count", "bigint")],
    "unemployment": [("date", "string"), ("unemployment_rate", "double")],
}


# NA tokens as an SQL list, for the reference SQL below
_NA_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _tidy_sale_column_sql(dst: str, src: str) -> str:
    value = (f"TRY_CAST(round_even(TRY_CAST({src} AS DECIMAL(38,6)), 0) AS BIGINT)" if dst == "price"
             else f"lower({src})")
    return f"CASE WHEN {src} IN ({_NA_SQL}) THEN NULL ELSE {value} END AS {dst}"


# Reference SQL (DuckDB dialect) of the tidy sales table: NA tokens to null, text
# lower-cased, price rounded half to even, rows without a location or date dropped.
INGEST_PRICE_PAID_SQL = (
    "SELECT " + ",\n       ".join(_tidy_sale_column_sql(d, s) for d, s in price_paid.TIDY_FROM_RAW)
    + "\nFROM price_paid_raw\nWHERE town_city IS NOT NULL AND date_of_transfer IS NOT NULL"
    + f"\n  AND town_city NOT IN ({_NA_SQL}) AND date_of_transfer NOT IN ({_NA_SQL})"
)


def tidy_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """The tidy table of one source, as a lazy DataFrame (nothing written)."""
    if source not in TIDY_SCHEMAS:
        raise ValueError(f"no tidy job for source {source!r}")
    return _tidy_with_text(spark, data_dir, source).select(*[c for c, _ in TIDY_SCHEMAS[source]])


def written_tidy_tables(spark: SparkSession, data_dir: str, folder: str,
                        sources: list[str] | None = None) -> dict[str, DataFrame]:
    """Each source's tidy table written once under ``folder`` and read back.

    Jobs that need a source's tidy rows more than once (the common earliest year
    reads every source's dates, the mapping reads its rows) read the written table
    instead of re-running the cleaning. A table already complete in ``folder`` is
    reused, so a stopped job restarts without cleaning it again."""
    out = {}
    for source in sources or list(TIDY_SCHEMAS):
        def clean(source: str = source) -> DataFrame:
            df = tidy_table(spark, data_dir, source)
            check_schema(df, source)
            return df

        out[source] = write_once(spark, f"{folder.rstrip('/')}/{source}", clean)
    return out


def _write_tidy(spark: SparkSession, df: DataFrame, source: str) -> DataFrame:
    check_schema(df, source)
    run = new_run_dir(spark, f"ingest_{source}")
    return write_parquet(df, f"{run}/{source}")


def check_schema(df: DataFrame, source: str) -> None:
    """Raise when a declared tidy column is missing or has another type."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c, _ in TIDY_SCHEMAS[source] if c not in have]
    if missing:
        raise ValueError(f"tidy {source} lacks mapped columns: {missing}")
    wrong = [(c, have[c], t) for c, t in TIDY_SCHEMAS[source] if have[c] != t]
    if wrong:
        raise ValueError(f"tidy {source} has columns of the wrong type: {wrong}")


def ingest_price_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sale rows into the tidy sales table, write it, and report
    how many rows were read and how many were dropped for a missing location or date."""
    obs = Observation("ingest_price_paid")
    df = price_paid.tidy_price_paid(Inputs(spark, data_dir).price_paid_raw, obs)
    out = _write_tidy(spark, df.select(*[c for c, _ in TIDY_SCHEMAS["price_paid"]]), "price_paid")
    m = obs.get
    print(f"price_paid: read {m['rows_read']} rows, dropped {m['rows_dropped']} without location or date")
    return out


def ingest_additional_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide net-additional-dwellings sheet into (location_name, date, additional_dwellings)."""
    return _write_tidy(spark, tidy_table(spark, data_dir, "additional_dwellings"), "additional_dwellings")


def ingest_mortgage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two quoted mortgage-rate rows into quarterly (rate_type, date, rate)."""
    return _write_tidy(spark, tidy_table(spark, data_dir, "mortgage_rate"), "mortgage_rate")


def ingest_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the unemployment series into (date, unemployment_rate); dates stay text."""
    return _write_tidy(spark, tidy_table(spark, data_dir, "unemployment"), "unemployment")


def ingest_school_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each landed archive's school-characteristics member into (date, location_name,
    school_count); archives without a sound member of that kind are written to a report."""
    report = f"{new_run_dir(spark, 'school_archives')}/problems"
    bad = write_parquet(archives.archive_report(Inputs(spark, data_dir).school_archives), report)
    print(f"school_count: {bad.count()} unreadable archives, listed in {report}")
    return _write_tidy(spark, tidy_table(spark, data_dir, "school_count"), "school_count")


def ingest_boe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bank-rate history table of the fetched pages into (date, rate)."""
    return _write_tidy(spark, tidy_table(spark, data_dir, "boe_rate"), "boe_rate")


def tidy_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tidy table and declared column: whether it is present with its declared type,
    and cast_failures, the source cells holding a value (not null, not an NA token) that
    became null in a typed column. A missing mapped column fails the job."""
    parts = []
    for source, decl in TIDY_SCHEMAS.items():
        full = _tidy_with_text(spark, data_dir, source)
        check_schema(full.select(*[c for c, _ in decl]), source)
        have = {f.name: f.dataType.simpleString() for f in full.schema.fields}
        aggs = [F.count_if(F.col(f"{c}__text").isNotNull() & F.col(c).isNull()).alias(c)
                if f"{c}__text" in have else F.lit(0).cast("bigint").alias(c) for c, _ in decl]
        counts = full.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(t).alias("type"),
                                  F.lit(have.get(c) == t).alias("present"),
                                  F.col(c).cast("bigint").alias("cast_failures")) for c, t in decl])
        parts.append(counts.select(F.lit(source).alias("source"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tidy_with_text(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    builders = {
        "price_paid": lambda: price_paid.tidy_price_paid(i.price_paid_raw),
        "additional_dwellings": lambda: sheets.dwellings_long(i.sheet_lines),
        "mortgage_rate": lambda: sheets.mortgage_long(i.sheet_lines),
        "unemployment": lambda: sheets.unemployment_rows(i.sheet_lines),
        "school_count": lambda: archives.school_counts(i.school_archives),
        "boe_rate": lambda: pages.bank_rate_rows(i.rate_pages),
    }
    return builders[source]()


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared source: whether its tidy job could read its landed data, and how
    many rows it gave. A source without a tidy job or without landed data fails."""
    registry = Inputs(spark, data_dir).source_registry.select("name", "output_file").collect()
    counts: dict[str, tuple[int, str | None]] = {}
    for name in sorted({r["name"] for r in registry}):
        if name not in TIDY_SCHEMAS:
            counts[name] = (0, f"no tidy job for source '{name}'")
            continue
        try:
            n = tidy_table(spark, data_dir, name).count()
            counts[name] = (n, None if n > 0 else "tidy job gave no rows")
        except Exception as e:  # a failing source is reported, the audit goes on
            counts[name] = (0, f"{type(e).__name__}: {str(e).splitlines()[0][:300]}")
    rows = [(r["name"], r["output_file"], counts[r["name"]][1] is None, counts[r["name"]][0], counts[r["name"]][1])
            for r in registry]
    ok = sum(1 for r in rows if r[2])
    print(f"source_audit: {ok} of {len(rows)} declared sources read successfully")
    return spark.createDataFrame(rows, "name string, output_file string, success boolean, rows bigint, error string")


def discover_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 'link' source: the first anchor whose text contains its link text, resolved."""
    i = Inputs(spark, data_dir)
    return pages.download_links(i.source_registry, i.rate_pages)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body row of every table of every fetched page, with the table's header."""
    return pages.table_rows(Inputs(spark, data_dir).rate_pages)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every landed archive, flagging the one the school-count job reads."""
    return archives.members(Inputs(spark, data_dir).school_archives)


def quarter_column_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-month labels of the mortgage sheet's value columns."""
    return sheets.quarter_labels(Inputs(spark, data_dir).sheet_lines)


def sheet_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-row index of each sheet line and whether the positional trims keep it."""
    return sheets.line_index(Inputs(spark, data_dir).sheet_lines)
