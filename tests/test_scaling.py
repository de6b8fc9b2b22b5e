"""Tables that grow with the sales are read, shuffled and written only as often as needed."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tablegraph import ontology as O
from tablegraph.operators import triples as TR
from tablegraph.operators.places import location_gate
from tablegraph.plans import graph, graph_update, mapping, sales
from tablegraph.plans.common import Inputs
from tablegraph.plans.ingest import tidy_table
from tablegraph.tables import SCHEMAS, table_path

from .conftest import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_not_shuffled_to_find_their_place(spark):
    rows = spark.createDataFrame([(1, "Oakford ua"), (2, "nowhere"), (3, None)], "id int, location_name string")
    kept, rejected = location_gate(rows, spark.createDataFrame([(0, "ford"), (1, "oakford")], "position int, name string"))
    assert "BroadcastHashJoin" in _plan(kept) and "SortMergeJoin" not in _plan(kept)
    assert rows_of(kept) == [(1, "ford")] and sorted(r.id for r in rejected.collect()) == [2, 3]


def test_triples_of_one_row_are_not_compared(spark, data_dir):
    """The same triples as comparing them all, from rows that know whether they share their subject."""
    mapped, _ = mapping.mapped_source(spark, data_dir, "price_paid", 2007)
    assert mapped.where("alone").count() == mapped.groupBy("s").count().where("count = 1 and s is not null").count()
    own = O.MAPPINGS["price_paid"]
    assert rows_of(TR.distinct_triples(mapped, own)) == rows_of(TR.explode_triples(mapped, own).distinct())


def _largest_method(df) -> int:
    """Bytecode size of the largest method that Spark generates for the plan."""
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code))


def test_the_mapping_is_compiled(spark, data_dir, tmp_path):
    """The JVM only interprets methods of more than 8000 bytes, which is several times slower."""
    tidy_table(spark, data_dir, "price_paid").write.parquet(str(tmp_path / "tidy"))
    mapped = TR.map_rows(spark.read.parquet(str(tmp_path / "tidy")), O.MAPPINGS["price_paid"], 2007)
    assert 0 < _largest_method(mapped) < 8000


def test_shared_triples_leave_out_what_single_rows_say_of_themselves(spark, data_dir):
    mapped, _ = mapping.mapped_source(spark, data_dir, "price_paid", 2007)
    own = O.MAPPINGS["price_paid"]
    single, shared = TR.single_and_shared(mapped, own)
    assert rows_of(single.unionByName(shared)) == rows_of(TR.explode_triples(mapped, own))
    alone = mapped.where("alone").select("s")
    assert single.join(alone, "s", "left_anti").isEmpty() and shared.join(alone, "s", "left_semi").isEmpty()


def test_saved_lines_are_compressed(spark, tmp_path):
    sale = O.MAPPINGS["price_paid"].subject_prefix + "a"
    rows = [(sale, "p", "1", "literal", O.XSD_STRING, "price_paid"), ("t", "p", "2", "iri", None, "price_paid"),
            ("c", "p", "3", "iri", None, "schema")]
    graph.write_lines_by_source(spark.createDataFrame(rows, "s string, p string, o string, o_kind string, o_datatype string, "
                                                            "source string"), str(tmp_path / "lines"))
    assert (tmp_path / "lines/_SUCCESS").exists()
    assert all(f.suffix == ".gz" for f in (tmp_path / "lines").rglob("part-*"))
    found = {s: spark.read.text(str(tmp_path / f"lines/source={s}")).count() for s in ("price_paid", "schema")}
    assert found == {"price_paid": 2, "schema": 1}


def test_only_sales_of_several_files_are_compared(spark, data_dir, tmp_path):
    tables = Inputs(spark, data_dir)
    saved = graph_update.SalesGraph(spark, str(tmp_path / "graph"))
    saved.apply(tables.price_paid_raw, tables.place_names, 2007)
    several = (tables.price_paid_raw.where(sales.status_code().isin(*sales.STATUS_RANK)).groupBy(sales.sale_id().alias("sale"))
               .agg(F.count_distinct("ingest_file").alias("files")).where("files > 1"))
    compared = spark.read.parquet(f"{saved.folder}/versions/*").select("sale").distinct()
    assert 0 < compared.count() < saved.graph().select("sale").distinct().count()
    assert compared.join(several, "sale", "left_anti").isEmpty()


def test_current_sales_are_chosen_once(spark, data_dir):
    for query in (sales.price_stats_by_town_year, sales.price_outliers):
        assert not any("price_paid_raw" in f for f in query(spark, data_dir).inputFiles())


def test_a_failed_date_check_names_the_text(spark):
    dates = ["2019-2-5", "2019-02-30", " 2019-02-05 00:00 ", "0000-01-01", None]
    raw = spark.createDataFrame([("x", d) for d in dates], "transaction_id string, date_of_transfer string")
    for column in ("price", "property_type", "old_new", "duration", "ppd_category", "record_status", "town_city"):
        raw = raw.withColumn(column, F.lit("A"))
    failed = sales.validation_results(raw).select(F.explode("failed").alias("f")).where("f.check = 'date'")
    assert sorted((r.f.value for r in failed.collect()), key=str) == ["0000-01-01", "2019-02-30", None]


def test_graph_sources_are_saved_as_rows_with_one_key(spark, tmp_path):
    """Made-up sales: one id comes twice with another price, so its equal triples are compared."""
    rows = [{"transaction_id": i, "price": price, "date_of_transfer": "2020-01-01", "town_city": "Leeds",
             "ingest_file": "f"} for i, price in (("{a}", "100"), ("{a}", "110"), ("{b}", "100"))]
    full = [{c: row.get(c) for c in SCHEMAS["price_paid_raw"].names} for row in rows]
    landed, out = str(tmp_path / "landed"), str(tmp_path / "graph")
    spark.createDataFrame(full, SCHEMAS["price_paid_raw"]).write.parquet(table_path(landed, "price_paid_raw"))
    spark.createDataFrame([(0, "leeds")], SCHEMAS["place_names"]).write.parquet(table_path(landed, "place_names"))
    found = rows_of(graph.build_graph(spark, landed, out))
    # 6 triples of a, 5 of b, 2 of the date and 1 of the place
    assert len(found) == len(set(found)) == 14 + len(set(O.schema_rows()))
    saved = spark.read.parquet(f"{out}/sources-2020/price_paid/*")
    assert sorted(r.row_key for r in saved.collect()) == ["{a}", "{a}", "{b}"]
    assert [c for c in saved.columns if saved.where(F.col(c).cast("string").contains("{a}")).count()] == ["row_key"]
    assert "s" not in saved.columns
