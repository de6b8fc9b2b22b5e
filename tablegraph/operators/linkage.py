"""Which known address a differently written one means, by record linkage with learnt weights.

Two addresses of a town are compared by street and by house. A street is written the
same, has the same letters in another order, is the same but for a shortened last word, or
differs. House (paon) and flat (saon) are the same, are the same words in other fields,
or differ. How much each of these outcomes counts is learnt by expectation-maximisation
from how often every combination occurs among all pairs of a town, without examples.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

PARTS = ["town", "street", "paon", "saon"]
STREET_KEYS = [[], ["letters"], ["short"], ["letters", "short"], ["letters", "short", "street"]]
HOUSE_KEYS = [[], ["unit"], ["unit", "paon", "saon"]]


def _with_keys(addresses: DataFrame) -> DataFrame:
    """Texts that are equal for two spellings of one street or house, written once for all that reads them."""
    keyed = addresses.select(*PARTS).distinct().withColumns({
        "letters": F.array_join(F.array_sort(F.split("street", "")), ""),
        "short": F.regexp_replace("street", r"(\S)\S*$", "$1"),
        "unit": F.trim(F.concat_ws(" ", "saon", "paon"))})
    path = new_run_dir(addresses.sparkSession, "addresses")
    keyed.write.parquet(path)
    return addresses.sparkSession.read.schema(keyed.schema).parquet(path)


def outcome_counts(written: DataFrame, known: DataFrame) -> np.ndarray:
    """Number of pairs in one town by outcome of street (same, letters, short, other) and house
    (same, words, other).

    No pair is formed: the pairs that agree in a key are the product of both sides' rows with
    it, and each outcome is a difference of such sums."""
    rows = written.withColumns({"a": F.lit(1), "b": F.lit(0)}).union(known.withColumns({"a": F.lit(0), "b": F.lit(1)}))
    columns = ["town", "letters", "short", "street", "unit", "paon", "saon"]
    sets = [["town", *s, *h] for s in STREET_KEYS for h in HOUSE_KEYS]
    groups = rows.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        F.grouping_id().alias("level"), (F.sum("a").cast("double") * F.sum("b")).alias("pairs"))
    found = {r.level: r.pairs for r in groups.groupBy("level").agg(F.sum("pairs").alias("pairs")).collect()}
    levels = [sum(1 << len(columns) - 1 - i for i, c in enumerate(columns) if c not in s) for s in sets]
    every, letters, short, both, same = np.array([found.get(level, 0.0) for level in levels]).reshape(5, 3)
    street = np.array([same, letters - same, short - both, every - letters - short + both])
    every, words, same = street.T
    return np.array([same, words - same, every - words]).T


def learn(counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Odds that a pair with each outcome is a match.

    Among matches and among other pairs, street and house agree or differ independently. The
    search for the shares that make the counts most likely starts from few matches, which mostly
    agree, and from the overall shares for the others, as nearly all pairs are different addresses."""
    total = counts.sum()
    if not total:
        return counts
    share, match = 1e-3, np.outer([0.7, 0.1, 0.1, 0.1], [0.7, 0.2, 0.1])
    other = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / total ** 2
    for _ in range(rounds):
        odds = share * match / np.maximum((1 - share) * other, 1e-300)
        matched = counts * odds / (1 + odds)
        share = matched.sum() / total
        match, other = (np.outer(n.sum(axis=1), n.sum(axis=0)) / max(n.sum(), 1e-300) ** 2 for n in (matched, counts - matched))
    return odds


def match_addresses(written: DataFrame, known: DataFrame, least: float = 0.5) -> DataFrame:
    """(town, street, paon, saon, match_street, match_paon, match_saon, probability), one row per
    different address of ``written``.

    Both tables have the four text columns, '' for a missing one; rows with a null among them
    are left out. The match is the likeliest address of ``known``, if its probability is
    above ``least``; otherwise the last four columns are null. As an address has one match at
    most, equally likely ones share the probability. Only addresses whose street and house agree
    in some way are compared, and these are found by equality."""
    written, known = (_with_keys(df.dropna(subset=PARTS)) for df in (written, known))
    odds = learn(outcome_counts(written, known))
    a, b = written.alias("a"), known.alias("b")
    same_house = (F.col("a.paon") == F.col("b.paon")) & (F.col("a.saon") == F.col("b.saon"))
    columns = [*(F.col(f"a.{c}").alias(c) for c in PARTS), *(F.col(f"b.{c}").alias(f"match_{c}") for c in PARTS[1:])]
    street = F.when(F.col("a.street") == F.col("b.street"), 0).when(F.col("a.letters") == F.col("b.letters"), 1).otherwise(2)
    place = street * 3 + F.when(same_house, 0).otherwise(1)
    weight = F.get(F.array(*(F.lit(float(o)) for o in odds.ravel())), place)
    scored = None
    for key in ("letters", "short"):
        met = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("town", "unit", key)])
        met = met.where("a.letters <> b.letters") if key == "short" else met  # the others are found by their letters
        met = met.select(*columns, weight.alias("odds"))
        scored = met if scored is None else scored.union(met)
    best = scored.groupBy(*PARTS).agg(F.sum("odds").alias("all"), F.max(F.struct(
        "odds", *(f"match_{c}" for c in PARTS[1:]))).alias("best"))
    best = best.select(*PARTS, "best.*", (F.col("best.odds") / (1 + F.col("all"))).alias("probability")).where(F.col("probability") > least)
    return written.select(*PARTS).join(best.drop("odds"), PARTS, "left")
