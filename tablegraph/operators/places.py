"""Match tidy place names against the ordered place dictionary.

Every distinct name is cut into its substrings of the lengths that occur in the
dictionary, these are joined to the entries, and the best entry per name is
written and joined back. Null and empty entries match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.places import clean_location
from ..session import new_run_dir


def contained_entries(names: DataFrame, place_names: DataFrame) -> DataFrame:
    """(_clean, entry, position) for every dictionary entry inside each lower-case name
    of ``names`` (column _clean, distinct)."""
    entries = (place_names.where(F.col("name").isNotNull() & (F.length("name") > 0))
               .select(F.lower("name").alias("entry"), "position"))
    lengths = entries.select(F.length("entry").alias("n")).distinct()
    # substrings of each distinct name, only of lengths some entry has
    cuts = (names.join(F.broadcast(lengths), F.length("_clean") >= F.col("n"))
            .select("_clean", "n", F.explode(F.sequence(F.lit(1), F.length("_clean") - F.col("n") + 1)).alias("at"))
            .select("_clean", F.substring("_clean", F.col("at"), F.col("n")).alias("entry")))
    return cuts.join(entries, "entry").select("_clean", "entry", "position").distinct()


def _joined_match(df: DataFrame, cleaned: Column, place_names: DataFrame, out: str, longest: bool) -> DataFrame:
    names = df.select(F.lower(cleaned).alias("_clean")).where(F.col("_clean").isNotNull()).distinct()
    hits = contained_entries(names, place_names)
    order = F.struct((-F.length("entry")).alias("len"), F.col("position")) if longest else F.col("position")
    best = hits.groupBy("_clean").agg(F.min_by("entry", order).alias(out))
    # once written, its size is known, and Spark shuffles the rows only if there are very many names
    path = new_run_dir(df.sparkSession, "matched_places")
    best.write.parquet(path)
    best = df.sparkSession.read.schema(best.schema).parquet(path)
    return df.withColumn("_clean", F.lower(cleaned)).join(best, "_clean", "left").drop("_clean")


def match_places(df: DataFrame, column: str, place_names: DataFrame, out: str = "matched",
                 longest: bool = False) -> DataFrame:
    """df + ``out``: the dictionary entry contained in clean(column), case-insensitively;
    the smallest position wins, or with ``longest`` the longest entry (ties by position)."""
    cleaned = clean_location(F.col(column))
    return _joined_match(df, cleaned, place_names, out, longest)


def location_gate(df: DataFrame, place_names: DataFrame, column: str = "location_name") -> tuple[DataFrame, DataFrame]:
    """(kept rows with ``column`` replaced by the matched entry, rows without a match)."""
    m = match_places(df, column, place_names, out="_matched")
    kept = m.where(F.col("_matched").isNotNull()).withColumn(column, F.col("_matched")).drop("_matched")
    rejected = m.where(F.col("_matched").isNull()).drop("_matched")
    return kept, rejected
