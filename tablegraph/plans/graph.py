"""Graph jobs: parse saved N-Triples lines, dedupe, round trip, profile, infer, build."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ontology as O
from ..functions import ntriples as N
from ..operators.triples import TRIPLE_COLUMNS, explode_triples, single_and_shared
from ..session import checkpoint_root, new_run_dir
from ..sources import graph_lines as GL
from .common import Inputs, finished, write_once, write_parquet
from .ingest import written_tidy_tables
from .mapping import common_year, rows_to_save, schema_triples, with_subjects


def parse_ntriples_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid saved lines as typed triples; malformed lines are written to a quarantine
    with their file and line_id, comments and blank lines give nothing."""
    lines = Inputs(spark, data_dir).graph_lines
    run = new_run_dir(spark, "parse_ntriples_lines")
    bad = write_parquet(GL.malformed_lines(lines), f"{run}/quarantine")
    print(f"parse_ntriples_lines: {bad.count()} malformed lines quarantined")
    return GL.parse_lines(lines).select("line_id", *TRIPLE_COLUMNS)


def distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of triples carried by the saved lines."""
    return GL.parse_lines(Inputs(spark, data_dir).graph_lines).select(*TRIPLE_COLUMNS).distinct()


def graph_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples with how many valid lines and distinct files carried each."""
    parsed = GL.parse_lines(Inputs(spark, data_dir).graph_lines)
    return parsed.groupBy(*TRIPLE_COLUMNS).agg(F.count(F.lit(1)).alias("lines"),
                                               F.count_distinct("file").alias("files"))


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Save triples as N-Triples text files (one line per triple)."""
    triples.select(N.to_line(*[F.col(c) for c in TRIPLE_COLUMNS]).alias("value")).write.text(path, lineSep="\n")


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Triples of N-Triples text files; raises when a line does not parse."""
    lines = spark.read.text(path, lineSep="\n").select(F.lit(0).cast("bigint").alias("line_id"),
                                                       F.lit(path).alias("file"), F.col("value").alias("line"))
    return GL.parse_lines(lines).select(*TRIPLE_COLUMNS)


def ntriples_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct triples as N-Triples and read them back; any difference fails the job."""
    run = new_run_dir(spark, "ntriples_round_trip")
    before = write_parquet(distinct_triples(spark, data_dir), f"{run}/before")
    write_ntriples(before, f"{run}/ntriples")
    after = read_ntriples(spark, f"{run}/ntriples")
    n_before, n_after = before.count(), after.count()
    lost = before.exceptAll(after).limit(1).count()
    gained = after.exceptAll(before).limit(1).count()
    if n_before != n_after or lost or gained:
        raise AssertionError(f"round trip changed the graph: {n_before} -> {n_after} triples")
    print(f"ntriples_round_trip: {n_before} triples written and read back unchanged")
    return after


def graph_namespaces_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate namespace: distinct predicates, and the graph's distinct triple count."""
    triples = distinct_triples(spark, data_dir)
    total = triples.count()
    ns = F.regexp_extract("p", r"^(.*[#/])", 1)
    return (triples.select("p").distinct().groupBy(ns.alias("namespace"))
            .agg(F.count(F.lit(1)).alias("predicates")).withColumn("triples", F.lit(total).cast("bigint")))


def class_closure(spark: SparkSession, triples: DataFrame) -> DataFrame:
    """(cls, ancestor) pairs of the subclass hierarchy, reflexive, to a fixed point.

    Edges come from the ontology and any rdfs:subClassOf triples; the loop joins
    the (small) class-edge table with itself until no new pair appears.
    """
    declared = spark.createDataFrame([(c, p) for _, c, p in O.SUBCLASSES], "cls string, parent string")
    found = triples.where((F.col("p") == O.RDFS_SUBCLASS_OF) & (F.col("o_kind") == "iri")) \
        .select(F.col("s").alias("cls"), F.col("o").alias("parent"))
    edges = declared.unionByName(found).distinct().cache()
    closure = edges.select("cls", F.col("parent").alias("ancestor"))
    size = closure.count()
    while True:
        step = closure.join(edges.withColumnRenamed("cls", "ancestor"), "ancestor") \
            .select("cls", F.col("parent").alias("ancestor"))
        nxt = closure.unionByName(step).distinct().checkpoint()
        n = nxt.count()
        if n == size:
            break
        closure, size = nxt, n
    return closure


def type_inference_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed subject with all classes implied by the subclass hierarchy."""
    checkpoint_root(spark)
    triples = distinct_triples(spark, data_dir)
    typed = triples.where((F.col("p") == O.RDF_TYPE) & (F.col("o_kind") == "iri")) \
        .select("s", F.col("o").alias("cls"))
    closure = class_closure(spark, triples)
    inferred = typed.join(closure, "cls").select("s", F.col("ancestor").alias("class"), F.lit(False).alias("direct"))
    direct = typed.select("s", F.col("cls").alias("class"), F.lit(True).alias("direct"))
    return direct.unionByName(inferred).groupBy("s", "class").agg(F.max("direct").alias("direct"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


SOURCE_JOBS_AT_ONCE = 4


def each_source(job: Callable[[str], DataFrame], sources: list[str]) -> dict[str, DataFrame]:
    """``job`` of every source, without those that fail; a failure is reported.

    The jobs are submitted together, so small sources share the cluster instead of
    waiting for each other."""

    def attempt(source: str) -> DataFrame | None:
        try:
            return job(source)
        except Exception as e:  # one bad source must not stop the others
            print(f"build_knowledge_graph: source {source} failed: {type(e).__name__}: {str(e)[:300]}")
            return None

    with ThreadPoolExecutor(max_workers=SOURCE_JOBS_AT_ONCE) as pool:
        found = dict(zip(sources, pool.map(attempt, sources)))
    return {source: df for source, df in found.items() if df is not None}


def build_graph(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the graph under ``out_dir``: the duplicate-free union of all sources' triples,
    as one Parquet table and as N-Triples per source (a shared triple belongs to the
    first source that has it, in schema-then-sources order).

    Each source is saved as its mapped rows, from which its triples are read: they take
    much less room than the triples, which the graph and its lines hold anyway.

    A source that fails is reported and left out. Called again with the same folder,
    a stopped build goes on from the tables that are complete, and a source that
    failed is tried again."""
    tidy = each_source(lambda s: written_tidy_tables(spark, data_dir, f"{out_dir}/tidy", [s])[s], O.SOURCES)
    y0 = common_year(spark, data_dir, tidy) if tidy else None
    # the common year decides which rows are mapped, so tables of another year are not reused
    rows = each_source(lambda s: write_once(spark, f"{out_dir}/sources-{y0}/{s}",
                                            lambda: rows_to_save(spark, data_dir, s, y0, tidy=tidy)[0]), list(tidy))
    version = "-".join([str(y0), "schema", *rows])
    graph = write_once(spark, f"{out_dir}/graph-{version}", lambda: united(schema_triples(spark, data_dir), rows))
    lines = f"{out_dir}/ntriples-{version}"
    if finished(spark, lines) is None:
        write_lines_by_source(graph, f"{lines}/attempt-{uuid.uuid4().hex[:8]}")
    return graph.select(*TRIPLE_COLUMNS)


def about_sales():
    """Whether a triple's subject is a sale; only the sales source has such triples."""
    return (F.col("source") == "price_paid") & F.col("s").startswith(O.MAPPINGS["price_paid"].subject_prefix)


def write_lines_by_source(graph: DataFrame, path: str) -> None:
    """Compressed N-Triples text in one folder per source. Sales go straight to theirs; the few
    other triples are sorted by source."""
    line = N.to_line(*[F.col(c) for c in TRIPLE_COLUMNS]).alias("value")
    sales = graph.where(about_sales())
    if not sales.isEmpty():
        sales.select(line).write.text(f"{path}/source=price_paid", compression="gzip", lineSep="\n")
    graph.where(~about_sales()).select(line, "source").write.mode("append").partitionBy("source") \
        .text(path, compression="gzip", lineSep="\n")


def united(schema: DataFrame, rows: dict[str, DataFrame]) -> DataFrame:
    """Distinct triples of the schema and of each source's saved rows, with the first source of
    each. Sales are subjects of their own source alone, so triples that occur once there are
    not compared; all others are compared once, within and between the sources."""
    singles, compared = [], [schema.withColumn("rank", F.lit(0))]
    for rank, (source, saved) in enumerate(rows.items(), 1):
        mapped, mapping = with_subjects(saved, source), O.MAPPINGS[source]
        if source == "price_paid":
            single, triples = single_and_shared(mapped, mapping)
            singles.append(single.withColumn("source", F.lit(source)))
        else:
            triples = explode_triples(mapped, mapping)
        compared.append(triples.withColumn("rank", F.lit(rank)))
    names = F.array(*[F.lit(s) for s in ("schema", *rows)])
    distinct = _union(compared).groupBy(*TRIPLE_COLUMNS).agg(F.min("rank").alias("rank"))
    return _union([distinct.select(*TRIPLE_COLUMNS, F.get(names, F.col("rank")).alias("source")), *singles])


def build_knowledge_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set union of the schema triples and every source's triples, written per source
    as N-Triples and as one combined table in a fresh run folder."""
    return build_graph(spark, data_dir, new_run_dir(spark, "build_knowledge_graph"))
