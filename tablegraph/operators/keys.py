"""Stable surrogate keys for rows without a natural key.

key = <class local name>_<hash of the row's values and its number among equal
rows>. Equal rows are counted and numbered 1..n, so reruns and other splits of
the input give the same keys, and copies stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "\u0000"
COPIES_AT_ONCE = 10_000


def row_hash(cols: list[str]) -> Column:
    """sha-256 over the values, nulls marked so that null and '' differ."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def with_surrogate_key(df: DataFrame, class_local_name: str, out: str = "row_key") -> DataFrame:
    """df + ``out`` = '<class>_<32 hex>' from all values and the number among equal rows.

    Copies are counted before the shuffle and numbered in two steps, so neither a
    task's input nor an array grows with a group of equal rows."""
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"), F.lit(COPIES_AT_ONCE).cast("bigint")))
    last = F.least(F.col("_first") + COPIES_AT_ONCE - 1, F.col("_copies"))
    numbered = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_first", first).withColumn("_copy", F.explode(F.sequence("_first", last))))
    digest = F.sha2(F.concat_ws("\u0001", row_hash(df.columns), F.col("_copy").cast("string")), 256)
    return numbered.select(*df.columns, F.concat(F.lit(class_local_name + "_"), F.substring(digest, 1, 32)).alias(out))
