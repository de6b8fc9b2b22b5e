"""Dictionary entries within two edits of a name, found by joins on equality.

An edit adds, drops or replaces one character. Of two texts that are ``k`` edits apart,
both become the same text if up to ``k`` characters are dropped from each. So both
sides are spread to what is left after such drops, joined on it, and only the pairs
that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dropped(texts: Column) -> Column:
    """Each text with any one of its characters dropped."""
    return F.flatten(F.transform(texts, lambda t: F.transform(
        F.filter(F.sequence(F.lit(0), F.length(t) - 1), lambda _: F.length(t) > 0),
        lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t))))))


def _left_over(text: Column, edits: int) -> Column:
    every = last = F.array(text)
    for _ in range(edits):
        last = F.array_distinct(_dropped(last))
        every = F.array_union(every, last)
    return every


def closest_entries(names: DataFrame, entries: DataFrame, most_edits: int = 2) -> DataFrame:
    """(name, suggestion, edits): the entry that needs the fewest edits to become each name.

    ``names`` has the distinct column name, ``entries`` has position and name. Case
    doesn't matter; of equally close entries the smallest position wins. Names that no entry
    comes close to have no row. Null names, and null and empty entries, match nothing.
    """
    entries = entries.where("name <> ''").select("position", F.col("name").alias("suggestion"), F.lower("name").alias("entry"))
    longest = entries.agg(F.max(F.length("entry"))).first()[0] or 0
    # longer names are too far from every entry
    near = names.where(F.length("name") <= longest + most_edits).select("name", F.lower("name").alias("text"))
    near = near.withColumn("left", F.explode(_left_over(F.col("text"), most_edits)))
    met = near.join(entries.withColumn("left", F.explode(_left_over(F.col("entry"), most_edits))), "left")
    edits = F.levenshtein("text", "entry")
    best = met.where(edits <= most_edits).groupBy("name").agg(F.min(F.struct(edits.alias("edits"), "position", "suggestion")).alias("best"))
    return best.select("name", "best.suggestion", "best.edits")
