"""Sales by every combination of town, year, property type and tenure, from saved totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .common import write_once
from .sales import current_sales

DIMENSIONS = ["town", "year", "property_type", "tenure"]
#: Size of the price sketches: their ranks are off by less than 0.3% of a group's sales.
SKETCH = 1600


def sale_totals(sales: DataFrame) -> DataFrame:
    """Number, sum and sketch of the prices for each combination of all four dimensions.

    The three can be added up, so any coarser level comes from this table alone."""
    code = {c: F.coalesce(F.upper(F.trim(source)), F.lit("")) for c, source in (("property_type", "property_type"), ("tenure", "duration"))}
    rows = sales.where("town is not null").select("town", F.col("year").cast("int").alias("year"), *(v.alias(c) for c, v in code.items()), "price")
    return rows.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("price").cast("decimal(38,0)")).alias("total"),
        F.kll_sketch_agg_bigint("price", SKETCH).alias("prices"))


def roll_up(totals: DataFrame) -> DataFrame:
    """One row per combination of values of each subset of the dimensions; the others are null."""
    levels = totals.cube(*DIMENSIONS).agg(F.sum("sales").alias("sales"), F.sum("total").alias("total"),
                                          F.kll_merge_agg_bigint("prices", SKETCH).alias("prices"))
    # without any sale, the cube still has a row for the empty subset
    return levels.where("sales > 0").select(
        *DIMENSIONS, "sales", (F.col("total").cast("double") / F.col("sales")).alias("mean_price"),
        F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)).alias("median_price"))


def sales_cube(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sales, mean price and approximate median price at every level.

    The totals are saved in ``run_dir``; called again with it, this reads them and not the sales."""
    folder = run_dir or new_run_dir(spark, "sales_cube")
    return roll_up(write_once(spark, f"{folder}/totals", lambda: sale_totals(current_sales(spark, data_dir))))
