"""Places of the sale rows: the areas they lie in, and the entries that misspelt names mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import null_if_na
from ..operators.places import location_gate
from ..operators.reach import reachable
from ..operators.spelling import closest_entries
from .common import Inputs
from .ingest import TIDY_SCHEMAS, tidy_table
from .sales import town

#: Address columns from the smallest area to the largest.
AREAS = ("locality", "town_city", "district", "county")


def area_links(raw: DataFrame) -> DataFrame:
    """(place, area): each place of a sale row and the next larger one that the row names."""
    names = [town(null_if_na(F.col(c))) for c in AREAS]
    rows = raw.select(*AREAS).distinct().select(F.array_compact(F.array(*(F.when(n != "", n) for n in names))).alias("places"))
    pairs = F.arrays_zip(F.slice("places", 1, F.size("places") - 1).alias("place"), F.slice("places", 2, F.size("places")).alias("area"))
    return rows.where(F.size("places") > 1).select(F.inline(pairs)).toDF("place", "area").distinct()


def place_area_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every larger area of each place, directly or through others, with the least number of links.

    Equal names are one place, whichever column they stand in. Links can run in circles; a
    place is not listed as its own area."""
    ways = reachable(area_links(Inputs(spark, data_dir).price_paid_raw))
    return ways.toDF("place", "area", "steps").where("place <> area")


def misspelt_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names that contain no dictionary place, with their rows and the place they may mean.

    Every tidy source with place names is read. The suggestion is at most two edits away."""
    places = Inputs(spark, data_dir).place_names
    sources = [s for s, columns in TIDY_SCHEMAS.items() if "location_name" in dict(columns)]
    counted = reduce(DataFrame.union, (
        tidy_table(spark, data_dir, s).groupBy(F.lit(s).alias("source"), "location_name").agg(F.count(F.lit(1)).alias("rows"))
        for s in sources))
    _, unknown = location_gate(counted, places)
    name = F.regexp_replace(F.lower(F.trim("location_name")), "^city of | ua$", "")
    unknown = unknown.groupBy("source", name.alias("name")).agg(F.sum("rows").alias("rows"))
    return unknown.join(closest_entries(unknown.select("name").distinct(), places), "name", "left").select(
        "source", "name", "rows", "suggestion", "edits")
