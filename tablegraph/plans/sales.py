"""Sales analytics over the raw sale rows: current state, load audits and price statistics."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ontology as O
from ..functions.dates import parse_date, sale_date, strip_text
from ..functions.nulls import clean_text, is_na_token
from ..functions.numbers import half_even_bigint
from ..operators.places import location_gate as gate_rows
from ..operators.places import match_places
from ..operators.stats import group_median, least_squares_line
from ..session import new_run_dir
from ..tables import PRICE_PAID_TEXT_COLUMNS
from .common import Inputs, write_parquet
from .ingest import tidy_table

STATUS_RANK = {"A": 1, "C": 2, "D": 3}  # tie order on equal load time: delete, change, addition
CURRENT_COLUMNS = ["transaction_id", "price", "date_of_transfer", "postcode", "property_type", "old_new",
                   "duration", "town_city", "record_status", "ingested_at"]
TREND_MIN_SALES = 30
TREND_ORIGIN = "1995-01-01"
OUTLIER_FACTOR = 10.0


# Reference SQL (DuckDB dialect) over the landed tables, stating what some of the
# jobs below return; the tests compare the jobs with it.
NA_TOKENS_SQL_LIST = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                      "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

REPEATED_LOAD_AUDIT_SQL = """
SELECT ingest_file, sum(k) AS rows, count(*) AS distinct_rows, sum(k) - count(*) AS repeated
FROM (SELECT *, count(*) AS k FROM price_paid_raw GROUP BY ALL) GROUP BY ingest_file
"""

TOWN_NAME_VARIANTS_SQL = """
SELECT trim(regexp_replace(upper(trim(town_city)), '^CITY OF ', '')) AS town, town_city AS variant,
       count(*) AS rows
FROM price_paid_raw WHERE town_city IS NOT NULL GROUP BY 1, 2
"""

HALF_EVEN_PRICE_CAST_SQL = f"""
SELECT price AS raw,
       CASE WHEN price IN ({NA_TOKENS_SQL_LIST}) THEN NULL
            ELSE TRY_CAST(round_even(TRY_CAST(price AS DECIMAL(38,6)), 0) AS BIGINT) END AS price,
       count(*) AS rows
FROM price_paid_raw WHERE price IS NOT NULL GROUP BY price
"""

PRICE_PAID_CURRENT_STATE_SQL = """
WITH r AS (
  SELECT *, upper(trim(transaction_id)) AS id,
         CASE upper(trim(record_status)) WHEN 'A' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3 END AS rk
  FROM price_paid_raw WHERE upper(trim(record_status)) IN ('A', 'C', 'D')),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, rk DESC, ingest_file DESC,
    price DESC NULLS LAST, date_of_transfer DESC NULLS LAST, postcode DESC NULLS LAST,
    property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST, paon DESC NULLS LAST,
    saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST, town_city DESC NULLS LAST,
    district DESC NULLS LAST, county DESC NULLS LAST, ppd_category DESC NULLS LAST,
    record_status DESC NULLS LAST) AS rn FROM r)
SELECT id AS transaction_id,
       TRY_CAST(round_even(TRY_CAST(price AS DECIMAL(38,6)), 0) AS BIGINT) AS price,
       date_of_transfer, postcode, property_type, old_new, duration, town_city, record_status, ingested_at
FROM w WHERE rn = 1 AND rk <> 3
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH r AS (
  SELECT ingested_at, trim(date_of_transfer) AS t FROM price_paid_raw),
d AS (
  SELECT ingested_at,
         CASE WHEN regexp_matches(t, '^\\d{4}-\\d{1,2}-\\d{1,2}( 00:00)?$')
              AND TRY_CAST(split_part(t, '-', 1) AS INT) >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(t, '-', 1) AS INT),
                                   TRY_CAST(split_part(t, '-', 2) AS INT),
                                   TRY_CAST(split_part(split_part(t, ' ', 1), '-', 3) AS INT)) AS DATE) END AS d
  FROM r)
SELECT strftime(ingested_at, '%Y-%m') AS load_month, count(*) AS rows, count(*) - count(d) AS unparsed,
       count(*) FILTER (WHERE (year(ingested_at) * 12 + month(ingested_at)) - (year(d) * 12 + month(d)) >= 6) AS late,
       CAST(max((year(ingested_at) * 12 + month(ingested_at)) - (year(d) * 12 + month(d))) AS INT) AS max_lag_months
FROM d GROUP BY 1
"""

PRICE_STATS_BY_TOWN_YEAR_SQL = f"""
WITH cur AS ({PRICE_PAID_CURRENT_STATE_SQL}),
d AS (
  SELECT price, trim(regexp_replace(upper(trim(town_city)), '^CITY OF ', '')) AS town, trim(date_of_transfer) AS t
  FROM cur WHERE price IS NOT NULL AND town_city IS NOT NULL),
p AS (
  SELECT price, town,
         CASE WHEN regexp_matches(t, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}( 00:00)?$')
              AND TRY_CAST(split_part(t, '-', 1) AS INT) >= 1
              THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(t, '-', 1) AS INT),
                                   TRY_CAST(split_part(t, '-', 2) AS INT),
                                   TRY_CAST(split_part(split_part(t, ' ', 1), '-', 3) AS INT)) AS DATE) END AS d
  FROM d)
SELECT town, CAST(year(d) AS INT) AS year, count(*) AS sales, avg(price) AS mean_price,
       CAST(median(price) AS DOUBLE) AS median_price
FROM p WHERE d IS NOT NULL GROUP BY 1, 2
"""

NA_TOKEN_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IN ({NA_TOKENS_SQL_LIST})) AS tokens, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({NA_TOKENS_SQL_LIST})) AS kept FROM price_paid_raw"
    for c in PRICE_PAID_TEXT_COLUMNS)


def sale_id(c=None):
    return F.upper(F.trim(F.col("transaction_id") if c is None else c))


def status_code():
    return F.upper(F.trim(F.col("record_status")))


def town(c=None):
    """Town key: trimmed, upper-cased, a leading 'CITY OF ' removed."""
    t = F.upper(F.trim(F.col("town_city") if c is None else c))
    return F.trim(F.regexp_replace(t, r"^CITY OF ", ""))


def status_rank():
    rank = F.lit(None).cast("int")
    for code, r in STATUS_RANK.items():
        rank = F.when(status_code() == code, F.lit(r)).otherwise(rank)
    return rank


def winners(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the winning row among rows with status A, C or D: latest ingested_at,
    then D over C over A, then the greater ingest_file, then (so that a rerun always
    picks the same row) the greater remaining values in column order; how the id is
    spelt comes last. One partial aggregation."""
    rows = raw.where(status_code().isin(*STATUS_RANK)).withColumn("_rank", status_rank())
    first = ["ingested_at", "_rank", "ingest_file"]
    rest = [c for c in raw.columns if c not in keys and c not in first]
    order = F.struct(*first, *sorted(rest, key=lambda c: c == "transaction_id"))
    values = [F.col("_w")[c].alias(c) for c in [*(c for c in raw.columns if c not in keys), "_rank"]]
    return rows.groupBy(*keys).agg(F.max(order).alias("_w")).select(*keys, *values)


def current_state_of(raw: DataFrame) -> DataFrame:
    """Current record per sale id after additions, changes and deletes."""
    w = winners(raw.withColumn("_id", sale_id()), ["_id"])
    return w.where(F.col("_rank") != STATUS_RANK["D"]).select(
        F.col("_id").alias("transaction_id"), half_even_bigint(F.col("price")).alias("price"),
        *[F.col(c) for c in CURRENT_COLUMNS[2:]])


def price_paid_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply additions, changes and deletes; write and return the current-state table."""
    cur = current_state_of(Inputs(spark, data_dir).price_paid_raw)
    return write_parquet(cur, f"{new_run_dir(spark, 'price_paid_current_state')}/current")


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with a price and a parseable transfer date: + town, date, year."""
    cur = current_state_of(Inputs(spark, data_dir).price_paid_raw)
    d = sale_date(F.col("date_of_transfer"))
    return (cur.withColumn("date", d).where(F.col("price").isNotNull() & F.col("date").isNotNull())
            .withColumn("year", F.year("date")).withColumn("town", town()))


def priced_towns(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """(transaction_id, town, year, price) of the current sales with a town, written for several uses."""
    s = current_sales(spark, data_dir).where(F.col("town").isNotNull())
    return write_parquet(s.select("transaction_id", "town", "year", "price"), f"{new_run_dir(spark, job)}/sales")


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows, distinct rows over all columns, and repeated rows."""
    raw = Inputs(spark, data_dir).price_paid_raw
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_k"))
    return copies.groupBy("ingest_file").agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
        .select("ingest_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month: rows, unparsed transfer dates, rows 6+ months late, greatest lag."""
    raw = Inputs(spark, data_dir).price_paid_raw.withColumn("date", sale_date(F.col("date_of_transfer")))
    lag = (F.year("ingested_at") * 12 + F.month("ingested_at")) - (F.year("date") * 12 + F.month("date"))
    return raw.groupBy(F.date_format("ingested_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("date").isNull()).alias("unparsed"),
        F.count_if(lag >= 6).alias("late"), F.max(lag).cast("int").alias("max_lag_months"))


def town_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each town in the raw rows with their row counts."""
    raw = Inputs(spark, data_dir).price_paid_raw.where(F.col("town_city").isNotNull())
    return raw.groupBy(town().alias("town"), F.col("town_city").alias("variant")).agg(F.count(F.lit(1)).alias("rows"))


def price_stats_by_town_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, mean and exact median price per town and year over current sales."""
    s = priced_towns(spark, data_dir, "price_stats_by_town_year")
    stats = s.groupBy("town", "year").agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("mean_price"))
    med = group_median(s, ["town", "year"], "price", "median_price")
    return stats.join(med, ["town", "year"]).select("town", F.col("year").cast("int").alias("year"), "sales",
                                                     "mean_price", "median_price")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales priced at least ten times above or below their town-year median."""
    s = priced_towns(spark, data_dir, "price_outliers")
    med = group_median(s, ["town", "year"], "price", "median_price")
    price, median = F.col("price"), F.col("median_price")
    far = (price >= median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR <= median)
    j = s.join(med, ["town", "year"]).withColumn("ratio", F.try_divide(price, median))
    return j.where(far & (price != median)).select(
        "transaction_id", "town", F.col("year").cast("int").alias("year"), "price", "median_price", "ratio")


def approx_distinct_postcodes_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postcodes per town (HyperLogLog++, 1% relative error); towns
    estimated below 200 are counted exactly, so small counts are exact."""
    raw = Inputs(spark, data_dir).price_paid_raw
    pc = F.trim(F.regexp_replace(F.upper("postcode"), r"\s+", " "))
    rows = raw.where(F.col("town_city").isNotNull() & F.col("postcode").isNotNull()) \
        .select(town().alias("town"), pc.alias("pc")).where(F.col("pc") != "")
    est = rows.groupBy("town").agg(F.approx_count_distinct("pc", rsd=0.01).alias("estimate"))
    small = est.where(F.col("estimate") < 200).select("town")
    exact = rows.join(small, "town", "left_semi").distinct().groupBy("town").agg(F.count(F.lit(1)).alias("exact"))
    return est.join(exact, "town", "left").select(
        "town", F.coalesce("exact", "estimate").cast("bigint").alias("postcodes"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per property type and year over current sales."""
    s = current_sales(spark, data_dir).withColumn("pt", F.upper(F.trim("property_type"))).where(
        F.col("pt").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], 10000)
    return s.groupBy(F.col("pt").alias("property_type"), F.col("year").cast("int").alias("year")).agg(q.alias("q")) \
        .select("property_type", "year", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))


def _trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = current_sales(spark, data_dir).where(F.col("town").isNotNull() & (F.col("price") > 0))
    t = F.datediff("date", F.lit(TREND_ORIGIN).cast("date")) / 365.25
    return s.select("town", t.alias("t"), F.log("price").alias("y"))


def price_trend_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of ln(price) on years since 1995 per town with 30+ sales."""
    fit = least_squares_line(_trend_rows(spark, data_dir), ["town"], "t", "y")
    return fit.where(F.col("n") >= TREND_MIN_SALES).select(
        "town", "n", "slope", "intercept", (F.exp("slope") - 1).alias("growth"))


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly repeat-sales price index (first year = 100) over current sales."""
    return _solve_index(spark, resale_growth(current_addresses(Inputs(spark, data_dir).price_paid_raw)).collect())


def current_addresses(raw: DataFrame) -> DataFrame:
    """Current sales with a price above zero, a date and a full address.

    A property is its town, street, house and flat; the flat may be missing, and a
    postcode is not needed, since the same house is often loaded with and without one."""
    w = winners(raw.withColumn("_id", sale_id()), ["_id"]).where(F.col("_rank") != STATUS_RANK["D"])

    def part(name: str):
        text = F.trim(clean_text(F.col(name)))
        return F.when(text != "", text)

    return (w.select(F.col("_id").alias("transaction_id"), town(part("town_city")).alias("town"),
                     part("street").alias("street"), part("paon").alias("house"),
                     F.coalesce(part("saon"), F.lit("")).alias("flat"),
                     half_even_bigint(F.col("price")).alias("price"), sale_date(F.col("date_of_transfer")).alias("date"))
            .where("price > 0").dropna(subset=["town", "street", "house", "date"]))


def resale_growth(sales: DataFrame) -> DataFrame:
    """(y0, y1, n, sy): resales by year of the previous sale and of the resale, with
    their number and the sum of their log price ratios.

    Resales within one year say nothing about growth between years, so the first and
    last sale of a property in each year are enough. They are found by partial
    aggregation, and the window sees one row per property and year."""
    sale = F.struct("date", "transaction_id", F.log("price").alias("y"))
    home = ["town", "street", "house", "flat"]
    years = sales.groupBy(*home, F.year("date").alias("y1")).agg(F.min(sale).alias("first"), F.max(sale).alias("last"))
    w = Window.partitionBy(*home).orderBy("y1")
    pairs = years.select(F.lag("y1").over(w).alias("y0"), "y1",
                         (F.col("first.y") - F.lag("last.y").over(w)).alias("growth")).where("y0 is not null")
    return pairs.groupBy("y0", "y1").agg(F.count(F.lit(1)).alias("n"), F.sum("growth").alias("sy"))


def _solve_index(spark: SparkSession, cells) -> DataFrame:
    """Regress log price ratios on year dummies (+1 resale year, -1 previous year); the
    normal equations are a years x years system."""
    years = sorted({r["y0"] for r in cells} | {r["y1"] for r in cells})
    schema = "year int, index double, pairs bigint"
    if len(years) < 2:
        return spark.createDataFrame([], schema)
    pos = {y: i for i, y in enumerate(years)}
    k = len(years)
    xtx, xty, pairs = np.zeros((k, k)), np.zeros(k), np.zeros(k, dtype=np.int64)
    for r in cells:
        i, j, n, sy = pos[r["y0"]], pos[r["y1"]], r["n"], r["sy"]
        xtx[i, i] += n
        xtx[j, j] += n
        xtx[i, j] -= n
        xtx[j, i] -= n
        xty[j] += sy
        xty[i] -= sy
        pairs[j] += n
    # base year fixed at log index 0: drop its row and column
    beta = np.zeros(k)
    sol, *_ = np.linalg.lstsq(xtx[1:, 1:], xty[1:], rcond=None)
    beta[1:] = sol
    rows = [(y, float(100.0 * math.exp(beta[pos[y]])), int(pairs[pos[y]])) for y in years]
    return spark.createDataFrame(rows, schema)


def region_price_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Towns grouped by k-means on (mean log price, yearly growth) of their current sales.

    Growth is too uncertain under 30 sales: such towns are returned without a segment."""
    return price_segments(_trend_rows(spark, data_dir), k)


def price_segments(rows: DataFrame, k: int) -> DataFrame:
    """(town, n, log_price, growth, segment) from sales as (town, t in years, y = log price)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    fit = least_squares_line(rows, ["town"], "t", "y").select(
        "town", "n", F.col("mean").alias("log_price"), (F.exp("slope") - 1).alias("growth"))
    towns = write_parquet(fit, f"{new_run_dir(rows.sparkSession, 'price_segments')}/towns")
    sure = (F.col("n") >= TREND_MIN_SALES) & F.col("growth").isNotNull()
    known = towns.where(sure)
    rest = towns.where(~sure).withColumn("segment", F.lit(None).cast("int"))
    if known.isEmpty():
        return rest
    vec = VectorAssembler(inputCols=["log_price", "growth"], outputCol="raw").transform(known)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=7, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(*towns.columns, F.col("segment").cast("int")).unionByName(rest)


def _sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_sales(spark, data_dir).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"))


def price_vs_bank_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales and average price with the bank rate in force at each year end."""
    sales = _sales_by_year(spark, data_dir)
    boe = tidy_table(spark, data_dir, "boe_rate")
    d = parse_date(F.col("date"), [O.DD_MMM_YY]).cast("date")
    rates = boe.select(d.alias("d"), "rate").where(F.col("d").isNotNull() & F.col("rate").isNotNull())
    last_in_year = rates.groupBy(F.year("d").alias("year")).agg(
        F.max_by("rate", F.struct("d", "rate")).alias("year_end_rate"))
    # one row per calendar year on each side: the carry-forward window is over years only
    years = sales.select("year", F.lit(None).cast("double").alias("year_end_rate")) \
        .unionByName(last_in_year).groupBy("year").agg(F.max("year_end_rate").alias("year_end_rate"))
    carried = years.withColumn("bank_rate", F.last("year_end_rate", ignorenulls=True).over(
        Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return sales.join(carried.select("year", "bank_rate"), "year", "left").select("year", "sales", "avg_price",
                                                                                  "bank_rate")


def unemployment_vs_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales and average price with the yearly unemployment rate."""
    sales = _sales_by_year(spark, data_dir)
    u = tidy_table(spark, data_dir, "unemployment").withColumn("d", strip_text(F.col("date")))
    rates = u.where(F.col("d").rlike(r"^\d{4}$")).groupBy(F.col("d").cast("int").alias("year")).agg(
        F.avg("unemployment_rate").alias("unemployment_rate"))
    return sales.join(rates, "year", "left").select("year", "sales", "avg_price", "unemployment_rate")


def dwellings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net additional dwellings per dictionary location and year."""
    rows = match_places(tidy_table(spark, data_dir, "additional_dwellings"), "location_name",
                        Inputs(spark, data_dir).place_names, out="location")
    return rows.where(F.col("location").isNotNull()).groupBy("location", F.col("date").cast("int").alias("year")).agg(
        F.sum("additional_dwellings").alias("additional_dwellings"))


def dwellings_vs_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales per dictionary location next to net additional dwellings."""
    places = Inputs(spark, data_dir).place_names
    kept, _ = gate_rows(tidy_table(spark, data_dir, "price_paid"), places)
    d = parse_date(F.col("date"), [O.YYYY_M_D])
    sales = kept.where(F.col("price").isNotNull() & d.isNotNull()).groupBy(
        F.col("location_name").alias("location"), F.substring(d, 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"))
    return sales.join(dwellings_by_location(spark, data_dir), ["location", "year"]).select("location", "year", "sales", "avg_price",
                                                       "additional_dwellings")


VALIDATION_CHECKS = ["id_format", "price", "date", "property_type", "old_new", "duration", "ppd_category",
                     "record_status", "town"]


def validation_results(raw: DataFrame) -> DataFrame:
    """raw + ``failed``: array of (check, value) for every failed check of the row."""
    def up(c):
        return F.upper(F.trim(F.col(c)))

    hexd = "[0-9A-F]"
    id_ok = up("transaction_id").rlike(rf"^\{{{hexd}{{8}}-{hexd}{{4}}-{hexd}{{4}}-{hexd}{{4}}-{hexd}{{12}}\}}$")
    checks = [
        ("id_format", "transaction_id", id_ok),
        ("price", "price", up("price").rlike(r"^[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?$") & (up("price").try_cast("double") >= 1)),
        ("date", "date_of_transfer", sale_date(up("date_of_transfer")).isNotNull()),
        ("property_type", "property_type", up("property_type").isin("D", "S", "T", "F", "O")),
        ("old_new", "old_new", up("old_new").isin("Y", "N")),
        ("duration", "duration", up("duration").isin("F", "L")),
        ("ppd_category", "ppd_category", up("ppd_category").isin("A", "B")),
        ("record_status", "record_status", up("record_status").isin("A", "C", "D")),
        ("town", "town_city", F.length(up("town_city")) > 0),
    ]
    items = [F.when(~F.coalesce(ok, F.lit(False)), F.struct(F.lit(name).alias("check"), F.col(col).alias("value")))
             for name, col, ok in checks]
    # each check name appears once, so removing the null entries keeps every failure
    none = F.array(F.lit(None).cast("struct<check:string,value:string>"))
    return raw.withColumn("failed", F.array_except(F.array(*items), none))


def sales_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed check of every raw sale row; valid and quarantined rows are written."""
    checked = validation_results(Inputs(spark, data_dir).price_paid_raw)
    run = new_run_dir(spark, "sales_validation")
    write_parquet(checked.where(F.size("failed") == 0).drop("failed"), f"{run}/valid")
    q = checked.where(F.size("failed") > 0).select(*PRICE_PAID_TEXT_COLUMNS, "ingested_at",
                                                    F.explode("failed").alias("f"))
    q = write_parquet(q.select("*", F.col("f.check").alias("check"), F.col("f.value").alias("value")).drop("f"),
                      f"{run}/quarantine")
    return q.select("transaction_id", "ingest_file", "check", "value")


def na_token_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw text column: true nulls, NA-token cells and other cells."""
    raw = Inputs(spark, data_dir).price_paid_raw
    aggs = []
    for c in PRICE_PAID_TEXT_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), F.count_if(is_na_token(F.col(c))).alias(f"{c}__t"),
                 F.count(F.lit(1)).alias(f"{c}__all")]
    counts = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("nulls"),
                              F.col(f"{c}__t").alias("tokens"),
                              (F.col(f"{c}__all") - F.col(f"{c}__n") - F.col(f"{c}__t")).alias("kept"))
                     for c in PRICE_PAID_TEXT_COLUMNS])
    return counts.select(F.inline(rows))


def half_even_price_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw price text, its integer price and how many rows carry it."""
    raw = Inputs(spark, data_dir).price_paid_raw.where(F.col("price").isNotNull())
    return raw.groupBy(F.col("price").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw", half_even_bigint(F.col("raw")).alias("price"), "rows")

