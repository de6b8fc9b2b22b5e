"""Basic graph patterns over a triple DataFrame (s, p, o, o_kind, o_datatype).

A star pattern (all patterns share the subject) reads the triples once and groups
them once by subject. Multi-valued predicates give every combination (bag
semantics). Aggregate cubes sum the numeric side per subject, so a subject with
many values never multiplies rows before the final group-by.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ontology as O
from .reach import reachable

PROPERTY_CLASS = O.PROP + "Property"


def is_typed(cls: str = PROPERTY_CLASS) -> Column:
    """Whether a triple states that its subject is a ``cls``."""
    return (F.col("p") == O.RDF_TYPE) & (F.col("o") == cls) & (F.col("o_kind") == "iri")


def typed_subjects(triples: DataFrame, cls: str = PROPERTY_CLASS) -> DataFrame:
    """Distinct subjects s with (s, rdf:type, cls)."""
    return triples.where(is_typed(cls)).select("s").distinct()


def star_values(triples: DataFrame, cls: str, columns: dict[str, str]) -> DataFrame:
    """Subjects of ``cls`` that have every predicate: (s, c1, c2, ...), each column an
    array of the predicate's objects."""
    typed = is_typed(cls)
    lists = [F.collect_list(F.when(F.col("p") == pred, F.col("o"))).alias(col) for col, pred in columns.items()]
    subjects = (triples.where(typed | F.col("p").isin(*columns.values())).groupBy("s")
                .agg(F.bool_or(typed).alias("_typed"), *lists).where("_typed").drop("_typed"))
    for col in columns:
        subjects = subjects.where(F.size(col) > 0)
    return subjects


def combinations(subjects: DataFrame, columns: list[str]) -> DataFrame:
    """One row per combination of the arrays' values."""
    for col in columns:
        subjects = subjects.withColumn(col, F.explode(col))
    return subjects


def grouped_price(triples: DataFrame, in_group: Column, value: Column, key: str) -> DataFrame:
    """Per ``key``: solutions (s, price, key) over every combination, and the mean of the
    numeric prices over them. ``in_group`` picks the triples that hold a key and
    ``value`` reads it."""
    typed, priced = is_typed(), F.col("p") == O.PROP + "price"
    number = F.when(priced, F.col("o").try_cast("double"))
    subjects = triples.where(typed | priced | in_group).groupBy("s").agg(
        F.bool_or(typed).alias("typed"), F.count_if(priced).alias("n"), F.count(number).alias("numbers"),
        F.sum(number).alias("total"), F.collect_list(F.when(in_group, value)).alias("keys"))
    solutions = subjects.where("typed and n > 0").select(F.explode("keys").alias(key), "n", "numbers", "total")
    return solutions.groupBy(key).agg(F.sum("n").cast("bigint").alias("count"),
                                      F.try_divide(F.sum("total"), F.sum("numbers")).alias("avg_price"))


class OneOrMore(NamedTuple):
    """In place of a pattern's predicate: a way over one or more triples of it."""

    predicate: str


def _is_variable(term: str) -> bool:
    return term.startswith("?")


def _ways(triples: DataFrame, subject: str, predicate: str, object_: str) -> DataFrame:
    """(s, p, o) for every way over ``predicate``; a fixed end is where the search begins."""
    links = triples.where((F.col("p") == predicate) & (F.col("o_kind") == "iri"))
    fixed = [t for t in (subject, object_) if not _is_variable(t)]
    start = triples.sparkSession.createDataFrame([(fixed[0],)], "node string") if fixed else None
    backward = bool(fixed) and _is_variable(subject)
    ways = reachable(links.select("o", "s") if backward else links.select("s", "o"), start)
    s, o = ("end", "start") if backward else ("start", "end")
    return ways.select(F.col(s).alias("s"), F.lit(predicate).alias("p"), F.col(o).alias("o"))


def bgp(triples: DataFrame, patterns: list[tuple[str, str | OneOrMore, str]], select: list[str] | None = None) -> DataFrame:
    """Solutions of a basic graph pattern as a DataFrame, one column per variable.

    Each pattern is (subject, predicate, object); a term starting with '?' is a
    variable, any other term is matched exactly against the triple text (an IRI
    without brackets, or a literal's text). Patterns are joined on their shared
    variables with bag semantics, as a pattern query over a graph returns them;
    patterns with no shared variable are rejected rather than cross-joined.
    A predicate ``OneOrMore(p)`` stands for a way of any length over triples of ``p``
    between IRIs, and gives each pair of its ends once.
    ``select`` picks and orders the variables, named with or without the '?'
    (default: all, first-seen order)."""
    if not patterns:
        raise ValueError("a graph pattern needs at least one triple pattern")
    frames, seen = [], []
    for pattern in patterns:
        df = triples
        if isinstance(pattern[1], OneOrMore):
            pattern = (pattern[0], pattern[1].predicate, pattern[2])
            df = _ways(triples, *pattern)
        names = {}
        for column, term in zip(("s", "p", "o"), pattern):
            if not _is_variable(term):
                df = df.where(F.col(column) == term)
            elif term in names:
                df = df.where(F.col(column) == F.col(names[term]))
            else:
                names[term] = column
        frames.append(df.select(*[F.col(c).alias(v[1:]) for v, c in names.items()]))
        seen += [v for v in names if v not in seen]
    out, bound = frames[0], set(frames[0].columns)
    pending = frames[1:]
    while pending:
        joinable = [f for f in pending if bound & set(f.columns)]
        if not joinable:
            raise ValueError("graph pattern is not connected; refusing a cross join")
        nxt = joinable[0]
        pending.remove(nxt)
        out = out.join(nxt, sorted(bound & set(nxt.columns)))
        bound |= set(nxt.columns)
    wanted = [v[1:] if _is_variable(v) else v for v in (select or seen)]
    return out.select(*wanted)
