"""Sales over time: every version of each sale, and the chain of sales of each address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import sale_date
from ..functions.nulls import null_if_na
from ..functions.numbers import half_even_bigint
from ..session import new_run_dir
from .common import Inputs, write_parquet
from .sales import STATUS_RANK, sale_id, status_code, status_rank, town, winners


def sale_versions(raw: DataFrame) -> DataFrame:
    """Every different row of each sale, numbered in load order, with the status and load
    time of the version that replaced it. The last version is the one that
    the current state goes by."""
    values = [c for c in raw.columns if c != "transaction_id"]
    rows = raw.where(status_code().isin(*STATUS_RANK)).select(sale_id().alias("transaction_id"), *values).distinct()
    rest = [c for c in values if c not in ("ingested_at", "ingest_file")]
    order = Window.partitionBy("transaction_id").orderBy("ingested_at", status_rank(), "ingest_file", *rest)
    return rows.select(
        "transaction_id", F.row_number().over(order).cast("bigint").alias("version"),
        half_even_bigint(F.col("price")).alias("price"), *[c for c in values if c != "price"],
        F.lead(status_code()).over(order).alias("replaced_by"), F.lead("ingested_at").over(order).alias("replaced_at"))


def current_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of all sales."""
    history = sale_versions(Inputs(spark, data_dir).price_paid_raw)
    return write_parquet(history, f"{new_run_dir(spark, 'current_state_history')}/history")


def address_part(text: Column) -> Column:
    """Upper-case address text with single spaces; blank text is missing."""
    tidy = F.upper(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.when(tidy != "", tidy)


HOME = ["town", "street", "paon", "saon"]


def addressed_sales(raw: DataFrame) -> DataFrame:
    """Current sales with a price, a date and a known address.

    An address is a town, street, house (paon) and flat (saon, which may be missing); the
    same house is often loaded with and without a postcode, so that is not compared."""
    now = winners(raw.withColumn("_id", sale_id()), ["_id"]).where(F.col("_rank") != STATUS_RANK["D"])
    home = {"town": address_part(town(null_if_na(F.col("town_city")))),
            **{c: address_part(null_if_na(F.col(c))) for c in ("street", "paon", "saon")}}
    return now.select(F.col("_id").alias("transaction_id"), sale_date(F.col("date_of_transfer")).alias("sale_date"),
                      half_even_bigint(F.col("price")).alias("price"), *[home[c].alias(c) for c in HOME]) \
        .dropna(subset=["sale_date", "price", "town", "street", "paon"])


def sale_chains(raw: DataFrame) -> DataFrame:
    """Current sales of known addresses, each with the sale before it at the same address."""
    sales = addressed_sales(raw)
    order = Window.partitionBy(*HOME).orderBy("sale_date", "transaction_id")
    before = F.lag("price").over(order)
    return sales.select(
        "transaction_id", "sale_date", "price", F.row_number().over(order).cast("bigint").alias("sale_no"),
        F.lag("transaction_id").over(order).alias("previous_id"),
        F.datediff("sale_date", F.lag("sale_date").over(order)).alias("days_held"),
        (F.try_divide(F.col("price").cast("double"), before) - 1).alias("price_change"))


def property_sale_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the previous sale of its address, the days between and the price change."""
    return sale_chains(Inputs(spark, data_dir).price_paid_raw)
