"""Expected prices from an additive model of town, year, type, age and tenure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .common import write_parquet
from .sales import current_sales

FACTORS = ["year", "property_type", "old_new", "duration"]


def fit_effects(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(town effects, effects of the other factors) by ordinary least squares.

    ``cells`` has one row per combination of town and FACTORS: n sales with y, the sum of
    their log prices. There may be any number of towns, so these are eliminated from the normal
    equations by sums in Spark. What is left has one equation per year and code, which is
    few, and is solved at once."""
    levels = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])
    each = cells.withColumn("levels", levels)
    towns = cells.groupBy("town").agg(F.sum("n").alias("town_n"), F.sum("y").alias("town_y"))
    by_town = each.select("town", "n", "y", F.explode("levels").alias("a")).groupBy("town", "a").agg(F.sum("n").alias("n"))
    by_town = by_town.join(towns, "town")
    seen = by_town.groupBy("town", "town_n").agg(F.collect_list(F.struct("a", "n")).alias("seen"))
    within = seen.select("town_n", F.explode("seen").alias("x"), "seen").select("town_n", "x", F.explode("seen").alias("z")) \
        .select(F.col("x.a").alias("a"), F.col("z.a").alias("b"), (-F.col("x.n") * F.col("z.n") / F.col("town_n")).alias("v"))
    pairs = each.select("n", F.explode("levels").alias("a"), "levels").select("a", F.explode("levels").alias("b"),
                                                                              F.col("n").cast("double").alias("v"))
    left = pairs.unionByName(within).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()
    right = each.select(F.explode("levels").alias("a"), "y", "n").unionByName(
        by_town.select("a", (-F.col("n") * F.col("town_y") / F.col("town_n")).alias("y"), F.lit(0).cast("bigint").alias("n"))) \
        .groupBy("a").agg(F.sum("y").alias("y"), F.sum("n").alias("n")).collect()

    place = {tuple(r.a): i for i, r in enumerate(right)}
    matrix = np.zeros((len(place), len(place)))
    for r in left:
        matrix[place[tuple(r.a)], place[tuple(r.b)]] = r.v
    scale = 1 / np.sqrt([r.n for r in right])
    effects = scale * np.linalg.lstsq(matrix * np.outer(scale, scale), scale * [r.y for r in right], rcond=1e-11)[0] \
        if place else []
    spark = cells.sparkSession
    others = spark.createDataFrame([(*k, float(effects[i])) for k, i in place.items()],
                                   "factor string, value string, effect double")
    known = by_town.select("town", "town_n", "town_y", "a.factor", "a.value", "n").join(F.broadcast(others), ["factor", "value"])
    of_towns = known.groupBy("town", "town_n", "town_y").agg(F.sum(F.col("n") * F.col("effect")).alias("explained")) \
        .select("town", ((F.col("town_y") - F.col("explained")) / F.col("town_n")).alias("effect"))
    return of_towns, others


def price_estimates(sales: DataFrame, out_dir: str) -> DataFrame:
    """(transaction_id, price, expected_price, ratio) of sales with a town and a price above 0;
    the fitted effects are saved below ``out_dir`` for later valuations."""
    codes = {c: F.coalesce(F.upper(F.trim(F.col(c).cast("string"))), F.lit("")) for c in FACTORS}
    sales = write_parquet(sales.select("transaction_id", "price", "town", *[v.alias(c) for c, v in codes.items()]),
                          f"{out_dir}/sales")
    cells = write_parquet(sales.groupBy("town", *FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("price")).alias("y")),
                          f"{out_dir}/cells")
    towns, others = fit_effects(cells)
    towns = write_parquet(towns, f"{out_dir}/effects/towns")
    others = write_parquet(others, f"{out_dir}/effects/others")
    fitted = sales.join(towns, "town").withColumnRenamed("effect", "fitted")
    for factor in FACTORS:
        level = others.where(F.col("factor") == factor).select(F.col("value").alias(factor), "effect")
        fitted = fitted.join(F.broadcast(level), factor).withColumn("fitted", F.col("fitted") + F.col("effect")).drop("effect")
    expected = F.exp("fitted")
    return fitted.select("transaction_id", "price", expected.alias("expected_price"), (F.col("price") / expected).alias("ratio"))


def sale_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current sale's expected price, to find prices that don't fit the property."""
    sales = current_sales(spark, data_dir).where("town is not null and price > 0")
    return price_estimates(sales, new_run_dir(spark, "sale_price_estimates"))
