"""Checks of the saved graph: broken files, and triples that the ontology does not allow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ontology as O
from ..session import new_run_dir
from ..sources.graph_lines import TRIPLE_COLUMNS, classify
from .common import Inputs, write_parquet
from .graph import distinct_triples, type_inference_closure


def graph_lines_by_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each saved file by class; a file with malformed lines was saved badly."""
    classes = {"valid": "triple", "malformed": "malformed", "comments": "comment", "blank": "blank"}
    return classify(Inputs(spark, data_dir).graph_lines).groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("kind") == kind).alias(c) for c, kind in classes.items()])


def ontology_violations(triples: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per triple and failed check, from distinct triples and the classes (s, class) of nodes.

    undeclared: the ontology has no such predicate. kind: a literal where it wants a node, or
    the reverse. domain, range: the subject or object lacks the class that an object property asks for."""
    ends = triples.sparkSession.createDataFrame([x[1:] for x in O.OBJECT_PROPERTIES], "p string, domain string, range string")
    own = ~F.coalesce(*[F.when(F.col("p").startswith(n), True) for n in (O.RDF, O.RDFS, O.OWL)], F.lit(False))
    rows = triples.where(own).join(F.broadcast(ends), "p", "left")
    subjects = classes.select("s", F.col("class").alias("domain"), F.lit(True).alias("domain_ok"))
    objects = classes.select(F.col("s").alias("o"), F.col("class").alias("range"), F.lit("iri").alias("o_kind"),
                             F.lit(True).alias("range_ok"))
    rows = rows.join(subjects, ["s", "domain"], "left").join(objects, ["o", "range", "o_kind"], "left")
    to_node, is_node = F.col("domain").isNotNull(), F.col("o_kind") == "iri"
    to_value = F.col("p").isin([iri for _, iri in O.DATA_PROPERTIES])
    failed = {"undeclared": ~to_node & ~to_value, "kind": (to_node & ~is_node) | (to_value & is_node),
              "domain": to_node & F.col("domain_ok").isNull(), "range": to_node & is_node & F.col("range_ok").isNull()}
    checks = F.array(*[F.when(bad, F.lit(name)) for name, bad in failed.items()])
    return rows.select(*TRIPLE_COLUMNS, F.explode(checks).alias("check")).where("check is not null")


def graph_ontology_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every triple of the saved graph that breaks the ontology, and report
    how many there are per check and predicate."""
    found = ontology_violations(distinct_triples(spark, data_dir), type_inference_closure(spark, data_dir))
    found = write_parquet(found, f"{new_run_dir(spark, 'graph_ontology_check')}/violations")
    found.groupBy("check", "p").count().orderBy("check", "p").show(1000, truncate=False)
    return found
