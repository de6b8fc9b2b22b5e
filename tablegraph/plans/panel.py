"""The market panel: monthly sales per location beside every economic indicator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ontology as O
from ..functions.dates import parse_date, strip_text
from ..functions.nulls import clean_text
from ..operators.places import match_places
from ..session import new_run_dir
from .common import Inputs, write_parquet
from .ingest import tidy_table
from .sales import current_sales, dwellings_by_location


def in_force(months: DataFrame, rates: DataFrame, day: Column, name: str) -> DataFrame:
    """(month, name): the latest rate dated no later than each month; the greatest of one day.

    The window sees one row per calendar month, whatever the number of sales."""
    month = F.substring(day, 1, 7)
    last = rates.where(day.isNotNull() & F.col("rate").isNotNull()).groupBy(month.alias("month")).agg(
        F.max(F.struct(day.alias("day"), "rate"))["rate"].alias("rate"))
    all_months = months.join(last, "month", "full_outer")
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return all_months.select("month", F.last("rate", ignorenulls=True).over(until).alias(name))


def location_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per location and month with sales; indicators without a
    value are null and never drop or repeat a row."""
    places = Inputs(spark, data_dir).place_names
    sales = current_sales(spark, data_dir).withColumn("place", clean_text(F.col("town_city")))
    run = new_run_dir(spark, "location_market_panel")
    panel = write_parquet(
        match_places(sales, "place", places, out="location").where("location is not null")
        .groupBy("location", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price")), f"{run}/sales")
    months = panel.select("month").distinct()

    mortgage = tidy_table(spark, data_dir, "mortgage_rate")
    jobless = tidy_table(spark, data_dir, "unemployment").groupBy(
        parse_date(strip_text(F.col("date")), [O.YYYY_MMM]).alias("month")).agg(F.avg("unemployment_rate").alias("unemployment_rate"))
    national = [
        in_force(months, tidy_table(spark, data_dir, "boe_rate"), parse_date(F.col("date"), [O.DD_MMM_YY]), "bank_rate"),
        in_force(months, mortgage.where("rate_type = 'fixed rate'"), F.col("date"), "fixed_rate"),
        in_force(months, mortgage.where("rate_type = 'variable rate'"), F.col("date"), "variable_rate"), jobless]
    schools = match_places(tidy_table(spark, data_dir, "school_count"), "location_name", places, out="location")
    schools = schools.where("location is not null").groupBy(
        "location", parse_date(F.col("date"), [O.ACADEMIC_YEAR]).cast("int").alias("year")).agg(F.max("school_count").alias("schools"))

    panel = panel.withColumn("year", F.substring("month", 1, 4).cast("int"))
    for indicator in national:
        panel = panel.join(indicator, "month", "left")
    for indicator in (dwellings_by_location(spark, data_dir), schools):
        panel = panel.join(indicator, ["location", "year"], "left")
    return write_parquet(panel.select(
        "location", "month", "sales", "avg_price", "bank_rate", "fixed_rate", "variable_rate", "unemployment_rate",
        "additional_dwellings", "schools"), f"{run}/panel")
