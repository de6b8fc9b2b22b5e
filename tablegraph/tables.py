"""Declared schemas of the landed input tables and a reader that applies them.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
Reading with a declared schema (never inferring) keeps every text cell text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

PRICE_PAID_TEXT_COLUMNS = [
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "old_new",
    "duration", "paon", "saon", "street", "locality", "town_city", "district", "county",
    "ppd_category", "record_status", "ingest_file",
]

SCHEMAS: dict[str, T.StructType] = {
    "price_paid_raw": T.StructType(
        [T.StructField(c, S) for c in PRICE_PAID_TEXT_COLUMNS]
        + [T.StructField("ingested_at", T.TimestampType())]
    ),
    "graph_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("file", S), T.StructField("line", S)]
    ),
    "place_names": T.StructType(
        [T.StructField("position", T.IntegerType()), T.StructField("name", S)]
    ),
    "sheet_lines": T.StructType(
        [T.StructField("sheet", S), T.StructField("line_no", T.IntegerType()), T.StructField("line", S)]
    ),
    "rate_pages": T.StructType(
        [T.StructField("page_id", T.LongType()), T.StructField("url", S),
         T.StructField("fetched_at", T.TimestampType()), T.StructField("html", S)]
    ),
    "school_archives": T.StructType(
        [T.StructField("archive_id", T.LongType()), T.StructField("path", S),
         T.StructField("content", T.BinaryType())]
    ),
    "source_registry": T.StructType(
        [T.StructField(c, S) for c in (
            "name", "type", "url", "method", "parser", "file_type", "output_file",
            "sheet_name", "link_text", "base_url", "zip_target_file")]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
