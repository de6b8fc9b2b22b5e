"""IRIs of subjects and objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..ontology import NAMESPACES, RDF


def natural_iri(prefix: str, key: Column) -> Column:
    """Subject IRI from a natural key with its braces removed: '{ab-1}' -> prefix + 'ab-1'."""
    return F.concat(F.lit(prefix), F.translate(key, "{}", ""))


def sanitise(value: Column) -> Column:
    """IRI-safe local name: characters other than Unicode letters, digits, '_' and '-'
    become '_', and a leading digit gets a '_' prefix. Empty input gives null."""
    s = F.regexp_replace(value, r"[^\p{L}\p{N}_\-]", "_")
    s = F.when(s.rlike(r"^\p{Nd}"), F.concat(F.lit("_"), s)).otherwise(s)
    return F.when(F.length(value) > 0, s)


def object_iri(cls: str, value: Column) -> Column:
    """'<class IRI>/<sanitised value>', null when the value sanitises to nothing."""
    return F.concat(F.lit(cls + "/"), sanitise(value))


def prefixed(iri: Column) -> Column:
    """The IRI with a known leading namespace as its prefix: '...property#price' -> 'prop:price'."""
    short = iri
    for prefix, namespace in {**NAMESPACES, "rdf": RDF}.items():
        short = F.when(iri.startswith(namespace), F.concat(F.lit(f"{prefix}:"), F.substr(iri, F.lit(len(namespace) + 1)))) \
            .otherwise(short)
    return short
