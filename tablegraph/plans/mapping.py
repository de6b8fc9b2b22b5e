"""Mapping jobs: tidy rows -> dates, places, IRIs and typed triples, with rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ontology as O
from ..functions.dates import label_year, with_date_label
from ..functions.iris import natural_iri, sanitise
from ..operators import triples as TR
from ..operators.keys import with_surrogate_key
from ..functions.places import clean_location
from ..operators.places import contained_entries, match_places
from ..operators.places import location_gate as gate_rows
from ..session import new_run_dir
from .common import Inputs, write_parquet
from .ingest import tidy_table, written_tidy_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _parsed_dates(spark: SparkSession, data_dir: str, distinct: bool,
                  tidy: dict[str, DataFrame] | None = None) -> DataFrame:
    """(source, raw, parsed, year) of the tidy date texts of all sources; each source's
    texts are parsed with its own formats before the union (one small expression per
    source keeps each stage in generated code)."""
    frames = []
    for s, forms in O.SOURCE_DATE_FORMATS.items():
        if tidy is not None and s not in tidy:
            continue
        rows = tidy[s] if tidy is not None else tidy_table(spark, data_dir, s)
        d = rows.select(F.col("date").alias("raw")).where(F.col("raw").isNotNull())
        if distinct:
            d = d.distinct()
        d = with_date_label(d, "raw", forms, "parsed")
        frames.append(d.select(F.lit(s).alias("source"), "raw", "parsed", label_year(F.col("parsed")).alias("year")))
    return _union(frames)


def parse_dates_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (source, raw date text) parsed with the source's ordered formats."""
    return _parsed_dates(spark, data_dir, distinct=True)


def common_earliest_year(spark: SparkSession, data_dir: str,
                         tidy: dict[str, DataFrame] | None = None) -> DataFrame:
    """Earliest parsed year per source and, as source 'all', the latest of those minima."""
    # the minimum over distinct texts equals the minimum over all rows
    per = _parsed_dates(spark, data_dir, distinct=True, tidy=tidy).groupBy("source").agg(F.min("year").alias("earliest_year"))
    known = spark.createDataFrame([(s,) for s in O.SOURCES], "source string")
    per = known.join(per, "source", "left")
    overall = per.agg(F.max("earliest_year").alias("earliest_year")).select(F.lit("all").alias("source"),
                                                                           "earliest_year")
    return per.unionByName(overall).select("source", F.col("earliest_year").cast("int").alias("earliest_year"))


def common_year(spark: SparkSession, data_dir: str, tidy: dict[str, DataFrame] | None = None) -> int | None:
    """The year every source covers (one scalar, inlined into later plans as a literal)."""
    row = common_earliest_year(spark, data_dir, tidy).where(F.col("source") == "all").first()
    return None if row is None else row["earliest_year"]


def time_node_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct time-point node triples for every parsed date label."""
    labels = parse_dates_multi(spark, data_dir).where(F.col("parsed").isNotNull()).select("parsed").distinct()
    labels = TR.with_time_node(labels, "parsed", "kind", "node")
    out = labels.select(F.explode(TR.time_node_triples(F.col("parsed"), F.col("kind"), F.col("node"))).alias("t"))
    return out.select(*[F.col("t." + c).alias(c) for c in TR.TRIPLE_COLUMNS]).distinct()


def location_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy sale rows with location_name replaced by the first dictionary place it
    contains; rows without a match are left out."""
    i = Inputs(spark, data_dir)
    kept, _ = gate_rows(tidy_table(spark, data_dir, "price_paid"), i.place_names)
    return kept


def location_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct tidy location_name: the longest contained dictionary entry, and the
    first-by-position entry the gate uses."""
    i = Inputs(spark, data_dir)
    names = tidy_table(spark, data_dir, "price_paid").select("location_name").distinct()
    longest = match_places(names, "location_name", i.place_names, out="matched", longest=True)
    return match_places(longest, "location_name", i.place_names, out="first_match")


def place_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary entry: sales it matches, sales that contain it but go to an earlier
    entry, and the first earlier entry inside its own name, which takes all its matches."""
    places = Inputs(spark, data_dir).place_names
    names = (tidy_table(spark, data_dir, "price_paid")
             .groupBy(F.lower(clean_location(F.col("location_name"))).alias("_clean")).agg(F.count(F.lit(1)).alias("rows")))
    hits = contained_entries(names.select("_clean"), places)
    first = hits.groupBy("_clean").agg(F.min("position").alias("first"))
    won = F.col("position") == F.col("first")
    sales = hits.join(first, "_clean").join(names, "_clean").groupBy("position").agg(
        F.sum(F.when(won, F.col("rows"))).alias("matched_rows"), F.sum(F.when(~won, F.col("rows"))).alias("lost_rows"))

    entries = places.select("position", "name", F.lower("name").alias("_clean"))
    inside = contained_entries(entries.select("_clean").distinct(), places).select("_clean", F.col("position").alias("earlier"))
    shadows = (entries.join(inside, "_clean").where("earlier < position").groupBy("position").agg(F.min("earlier").alias("earlier"))
               .join(places.select(F.col("position").alias("earlier"), F.col("name").alias("shadowed_by")), "earlier"))
    return places.join(sales, "position", "left").join(shadows, "position", "left").select(
        "position", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matched_rows", "lost_rows")],
        "shadowed_by")


def sanitise_object_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """IRI-safe local name and location IRI of each distinct matched place."""
    values = location_gate(spark, data_dir).select(F.col("location_name").alias("value")).distinct()
    s = sanitise(F.col("value"))
    return values.select("value", s.alias("sanitised"),
                         F.when(s.isNotNull(), F.concat(F.lit(O.LOC + "Location/"), s)).alias("iri"))


def entity_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key subject IRI of every distinct tidy transaction id."""
    ids = tidy_table(spark, data_dir, "price_paid").select("transaction_id").where(
        F.col("transaction_id").isNotNull()).distinct()
    return ids.select("transaction_id", natural_iri(O.MAPPINGS["price_paid"].subject_prefix, F.col("transaction_id"))
                      .alias("iri"))


def surrogate_subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator source: rows and distinct surrogate keys (equal when keys keep copies apart)."""
    parts = []
    for s in O.INDICATOR_SOURCES:
        df = tidy_table(spark, data_dir, s)
        keyed = with_surrogate_key(df, O.MAPPINGS[s].class_local_name)
        parts.append(keyed.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_key").alias("distinct_keys"))
                     .select(F.lit(s).alias("source"), "rows", "distinct_keys"))
    return _union(parts)


def gated_source(spark: SparkSession, data_dir: str, source: str,
                 tidy: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """(rows entering the triple mapping, rows stopped at the location gate or None)."""
    df = tidy[source] if tidy else tidy_table(spark, data_dir, source)
    if any(f.column == "location_name" for f in O.MAPPINGS[source].fields):
        return gate_rows(df, Inputs(spark, data_dir).place_names)
    return df, None


def rows_to_save(spark: SparkSession, data_dir: str, source: str, y0: int | None,
                 mode: str = "prefix", tidy: dict[str, DataFrame] | None = None
                 ) -> tuple[DataFrame, DataFrame | None]:
    """(per-row mapping result, gate rejects) of one source. The result is without the
    subjects, which :func:`with_subjects` makes from the keys of the saved rows."""
    kept, rejected = gated_source(spark, data_dir, source, tidy)
    mapping = O.MAPPINGS[source]
    if mapping.key_column is None:  # each row has a key of its own
        mapped = TR.map_rows(kept, mapping, y0, mode).withColumn("alone", F.lit(True))
    else:
        # a number is shuffled and sorted faster than an IRI; if two subjects share one, neither is alone
        same_subject = Window.partitionBy(F.xxhash64(natural_iri(mapping.subject_prefix, F.col(mapping.key_column))))
        kept = kept.withColumn("alone", F.count(F.lit(1)).over(same_subject) == 1)
        mapped = TR.map_rows(kept, mapping, y0, mode, carry=("alone",))
    return mapped.drop("s"), rejected


def with_subjects(saved: DataFrame, source: str) -> DataFrame:
    """Saved rows of one source + ``s``, the subject IRI of each row's key."""
    return saved.withColumn("s", natural_iri(O.MAPPINGS[source].subject_prefix, F.col("row_key")))


def mapped_source(spark: SparkSession, data_dir: str, source: str, y0: int | None,
                  mode: str = "prefix", tidy: dict[str, DataFrame] | None = None
                  ) -> tuple[DataFrame, DataFrame | None]:
    """(per-row mapping result, gate rejects) of one source.

    The per-row result is written once under a fresh run folder and read back:
    triples and rejects are both derived from it, so the mapping is computed a
    single time, and the wide staged expressions end at a stage boundary instead
    of being re-expanded inside the triple explosion."""
    mapped, rejected = rows_to_save(spark, data_dir, source, y0, mode, tidy)
    run = new_run_dir(spark, f"mapped_{source}_{mode}")
    return with_subjects(write_parquet(mapped, f"{run}/mapped"), source), rejected


def source_rejects(source: str, mapped: DataFrame, gate_rejected: DataFrame | None) -> DataFrame:
    """All rejects of one source: gate misses and rows stopped at a field."""
    out = TR.rejects(mapped, source)
    if gate_rejected is not None:
        key = F.col(O.MAPPINGS[source].key_column) if O.MAPPINGS[source].key_column else F.lit(None).cast("string")
        out = gate_rejected.select(F.lit(source).alias("source"), key.alias("row_key"),
                                   F.lit("location_name").alias("field"), F.col("location_name").alias("value"),
                                   F.lit("invalid_location").alias("reason")).unionByName(out)
    return out


def _map_and_write(spark: SparkSession, data_dir: str, sources: list[str], job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    y0 = common_year(spark, data_dir)
    frames = []
    for s in sources:
        mapped, gate_rejected = mapped_source(spark, data_dir, s, y0)
        write_parquet(source_rejects(s, mapped, gate_rejected), f"{run}/rejects/{s}")
        frames.append(TR.distinct_triples(mapped, O.MAPPINGS[s]).withColumn("source", F.lit(s)))
    triples = write_parquet(_union(frames), f"{run}/triples").select(*TR.TRIPLE_COLUMNS)
    # each source's triples are already distinct; only several sources can share one
    return triples if len(sources) == 1 else triples.distinct()


def map_price_paid_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples of the gated tidy sales, emitted field by field (prefix mode);
    rejects and triples are written for the source."""
    return _map_and_write(spark, data_dir, ["price_paid"], "map_price_paid_triples")


def map_indicator_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples of the five indicator tables (prefix mode), with written rejects."""
    return _map_and_write(spark, data_dir, O.INDICATOR_SOURCES, "map_indicator_triples")


def row_to_triples_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples of the sale rows that pass every present field (all-or-nothing)."""
    mapped, _ = mapped_source(spark, data_dir, "price_paid", common_year(spark, data_dir), mode="atomic")
    return TR.distinct_triples(mapped, O.MAPPINGS["price_paid"])


def value_map_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows stopped at each field, by reason and value."""
    mapped, gate_rejected = mapped_source(spark, data_dir, "price_paid", common_year(spark, data_dir))
    r = source_rejects("price_paid", mapped, gate_rejected)
    return r.groupBy("field", "reason", "value").agg(F.count(F.lit(1)).alias("rows"))


def transform_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: tidy rows read, rows fully mapped, distinct rejected dates and
    locations, and rows stopped for any other reason (repeats counted each time)."""
    tables = written_tidy_tables(spark, data_dir, f"{new_run_dir(spark, 'transform_run_summary')}/tidy")
    y0 = common_year(spark, data_dir, tables)
    skipped = F.col("fail_reason").isin("bad_date", "before_common_year")
    none = F.lit(None).cast("bigint")
    parts = []
    for s in O.SOURCES:
        tidy = tables[s]
        mapped, gate_rejected = mapped_source(spark, data_dir, s, y0, tidy=tables)
        parts.append(tidy.agg(F.count(F.lit(1)).alias("total_rows"))
                     .select(F.lit(s).alias("source"), "total_rows", none.alias("mapped_rows"),
                             none.alias("skipped_dates"), none.alias("invalid_locations"), none.alias("errors")))
        parts.append(mapped.agg(
            F.count_if("mapped").alias("mapped_rows"),
            F.count_distinct(F.when(skipped, F.col("fail_value"))).alias("skipped_dates"),
            F.count_if(F.col("fail_reason").isNotNull() & ~skipped).alias("errors"))
            .select(F.lit(s).alias("source"), none.alias("total_rows"), "mapped_rows", "skipped_dates",
                    none.alias("invalid_locations"), "errors"))
        if gate_rejected is not None:
            parts.append(gate_rejected.agg(F.count_distinct("location_name").alias("invalid_locations"))
                         .select(F.lit(s).alias("source"), none.alias("total_rows"), none.alias("mapped_rows"),
                                 none.alias("skipped_dates"), "invalid_locations", none.alias("errors")))
    cols = ["total_rows", "mapped_rows", "skipped_dates", "invalid_locations", "errors"]
    return _union(parts).groupBy("source").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def schema_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ontology's classes, subclasses and properties as schema triples."""
    return spark.createDataFrame(O.schema_rows(), "s string, p string, o string, o_kind string, o_datatype string")

