"""Nodes that can be reached over links, however many it takes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def reachable(links: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """(start, end, steps): every pair of nodes with a way from one to the other.

    ``links`` has two columns, from and to; ``steps`` is the least number of links on
    a way. A node on a circle reaches itself. With ``starts``, a table of one column,
    only ways from these nodes are followed. Links with a null end and repeated links
    add nothing.

    Each round follows the links from the pairs found in the round before, and keeps
    what no earlier round has found. As pairs are found in order of their steps, each is
    followed once, and circles come to an end. A round is written before the next begins,
    so a lost executor costs no earlier round.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "reachable")
    links = links.toDF("end", "next").dropna().distinct()
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = links.toDF("start", "end")
    if starts is not None:
        found = found.join(starts.toDF("start").distinct(), "start", "left_semi")
    rounds: list[DataFrame] = []
    while True:
        path = f"{folder}/round{len(rounds) + 1}"
        found.write.parquet(path)
        latest = spark.read.schema(found.schema).parquet(path)
        rounds.append(latest.withColumn("steps", F.lit(len(rounds) + 1)))
        if latest.isEmpty():
            return reduce(DataFrame.union, rounds)
        known = reduce(DataFrame.union, rounds).select("start", "end")
        onward = latest.join(links, "end").select("start", F.col("next").alias("end")).distinct()
        found = onward.join(known, ["start", "end"], "left_anti")
