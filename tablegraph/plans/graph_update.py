"""Bring the saved sales graph up to date with monthly files, by changed triples only.

The graph folder holds versions of three tables: ``graph`` (triples of each sale's last
row), ``changes`` (triples added and removed per file) and ``files`` (what was applied).
``files`` is written last, so an update that stopped before its end never happened.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ontology as O
from ..operators import triples as TR
from ..operators.places import location_gate
from ..session import list_dir, new_run_dir, path_exists
from ..sources.price_paid import TIDY_FROM_RAW, tidy_price_paid
from .common import Inputs, write_parquet
from .mapping import common_year, with_subjects
from .sales import STATUS_RANK, sale_id, winners

MAPPING = O.MAPPINGS["price_paid"]
GRAPH_SCHEMA = "sale string, s string, p string, o string, o_kind string, o_datatype string"
CHANGE_SCHEMA = "ingest_file string, change string, s string, p string, o string, o_kind string, o_datatype string"


def triple_changes(triples: DataFrame) -> DataFrame:
    """Triples to add and remove per file, from the triples of successive rows of each sale.

    Each row of a sale has the file it came with (null for what the graph holds already) and the
    file that replaced it (``next_file``, null for the last). A triple that two successive rows
    share does not change."""
    over = Window.partitionBy("sale", *TR.TRIPLE_COLUMNS).orderBy("file")
    kept_from, kept_by = F.lag("next_file").over(over), F.lead("file").over(over)
    changes = F.array(
        F.when(F.col("file").isNotNull() & ~F.coalesce(kept_from == F.col("file"), F.lit(False)),
               F.struct(F.col("file").alias("ingest_file"), F.lit("add").alias("change"))),
        F.when(F.col("next_file").isNotNull() & ~F.coalesce(kept_by == F.col("next_file"), F.lit(False)),
               F.struct(F.col("next_file").alias("ingest_file"), F.lit("remove").alias("change"))))
    rows = triples.select(*TR.TRIPLE_COLUMNS, changes.alias("changes"))
    return rows.select(*TR.TRIPLE_COLUMNS, F.explode("changes").alias("c")).where("c is not null") \
        .select("c.*", *TR.TRIPLE_COLUMNS)


class SalesGraph:
    """The saved graph of all current sales below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _versions(self) -> list[str]:
        return [v for v in list_dir(self.spark, f"{self.folder}/files")
                if path_exists(self.spark, f"{self.folder}/files/{v}/_SUCCESS")]

    def _read(self, table: str, versions: list[str], schema: str) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{table}/{v}" for v in versions])

    def graph(self) -> DataFrame:
        """(sale, s, p, o, o_kind, o_datatype): the sale triples of the last state."""
        return self._read("graph", self._versions()[-1:], GRAPH_SCHEMA)

    def changes(self) -> DataFrame:
        """All changes so far, one row per file and triple."""
        return self._read("changes", self._versions(), CHANGE_SCHEMA)

    def apply(self, raw: DataFrame, places: DataFrame, y0: int | None) -> None:
        """Apply the files of ``raw`` that were not applied before, in name order."""
        done = self._read("files", self._versions(), "ingest_file string")
        pending = raw.join(F.broadcast(done), "ingest_file", "left_anti")
        version = f"v{len(self._versions()):06d}-{uuid.uuid4().hex[:8]}"
        # dealt out by sale once, for the choice within each file and for the order of files
        rows = winners(pending.withColumn("sale", sale_id()).repartition("sale"), ["sale", "ingest_file"])
        by_file = Window.partitionBy("sale").orderBy("ingest_file")
        old = self.graph()
        known = old.select("sale", F.lit(True).alias("known")).distinct()
        next_file, earlier = F.lead("ingest_file").over(by_file), F.lag("ingest_file").over(by_file)
        rows = rows.withColumns({"file": F.col("ingest_file"), "next_file": next_file, "earlier": earlier}).join(known, "sale", "left")
        # a sale that one file adds and nothing changes: all its triples are new
        rows = rows.withColumn("single", F.coalesce("next_file", "earlier").isNull() & F.col("known").isNull())
        # the first file to touch a sale that the graph holds
        rows = rows.withColumn("first", F.col("known").isNotNull() & F.col("earlier").isNull() & F.col("file").isNotNull())
        rows = write_parquet(rows.select("ingest_file", "sale", "file", "next_file", "single", "first", "_rank",
                                         *(c for _, c in TIDY_FROM_RAW)), f"{self.folder}/rows/{version}")
        if rows.isEmpty():
            return
        first = rows.where("first").select("sale", F.col("file").alias("next_file"))
        # sales that no file touches are neither compared nor written twice
        before = old.join(first, "sale").withColumn("file", F.lit(None).cast("string"))
        untouched = old.join(first, "sale", "left_anti")

        tags = ("sale", "file", "next_file")
        tags_of_rows = (*tags, "single")
        live = tidy_price_paid(rows.where(F.col("_rank") != STATUS_RANK["D"]), carry=tags_of_rows)
        # written, so that the wide mapping is computed once and apart from the triples, which need only these columns
        mapped = TR.map_rows(location_gate(live, places)[0], MAPPING, y0, carry=tags_of_rows)
        mapped = write_parquet(mapped.drop("s", "mapped", "fail_field", "fail_value", "fail_reason"), f"{self.folder}/mapped/{version}")
        mapped = with_subjects(mapped, MAPPING.source)
        # a row has no triple of its own subject twice
        added = TR.explode_triples(mapped.where("single"), MAPPING, carry=tags, nodes=False)
        new = TR.explode_triples(mapped.where("not single"), MAPPING, carry=tags, nodes=False)
        versions = write_parquet(before.select(*tags, *TR.TRIPLE_COLUMNS).unionByName(new), f"{self.folder}/versions/{version}")

        last = versions.where("next_file is null").unionByName(added).select("sale", *TR.TRIPLE_COLUMNS)
        write_parquet(last.unionByName(untouched), f"{self.folder}/graph/{version}")
        added = added.select(F.col("file").alias("ingest_file"), F.lit("add").alias("change"), *TR.TRIPLE_COLUMNS)
        write_parquet(triple_changes(versions).unionByName(added), f"{self.folder}/changes/{version}")
        rows.select("ingest_file").distinct().write.parquet(f"{self.folder}/files/{version}")


def monthly_graph_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every monthly file to an initially empty graph; return what each one changed."""
    graph = SalesGraph(spark, new_run_dir(spark, "monthly_graph_update"))
    tables = Inputs(spark, data_dir)
    graph.apply(tables.price_paid_raw, tables.place_names, common_year(spark, data_dir))
    return graph.changes()
