"""Raw property sale rows -> the tidy sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.nulls import clean_text, null_if_na
from ..functions.numbers import half_even_bigint
from ..tables import PRICE_PAID_TEXT_COLUMNS

# Columns of a published monthly sale file, in file order (the files have no header line).
MONTHLY_FILE_COLUMNS = PRICE_PAID_TEXT_COLUMNS[:-1]


def read_monthly_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw sale rows of headerless monthly CSV files, in the landed raw layout.

    Every cell is read as text (nothing is inferred, so no value is lost to a
    wrong guess); ``ingest_file`` is the file's name and ``ingested_at`` the
    file's modification time, the load time of that file. The first line is a
    record like any other."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in MONTHLY_FILE_COLUMNS])
    rows = (spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE")
            .option("quote", '"').option("escape", '"').csv(path))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    return rows.select(*MONTHLY_FILE_COLUMNS, name.alias("ingest_file"),
                       F.col("_metadata.file_modification_time").alias("ingested_at"))

# tidy column <- raw column, in tidy order ('price' is cast, the rest stay text)
TIDY_FROM_RAW = [
    ("transaction_id", "transaction_id"),
    ("price", "price"),
    ("date", "date_of_transfer"),
    ("postcode", "postcode"),
    ("property_type", "property_type"),
    ("old_new", "old_new"),
    ("freehold_leasehold", "duration"),
    ("address_1", "paon"),
    ("address_2", "saon"),
    ("street", "street"),
    ("location_name", "town_city"),
    ("transaction_category", "ppd_category"),
    ("transaction_status", "record_status"),
]
TIDY_TYPES = {c: ("bigint" if c == "price" else "string") for c, _ in TIDY_FROM_RAW}


def tidy_price_paid(raw: DataFrame, observation: Observation | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rename, null NA tokens, lower-case text, cast price half-even; drop rows
    without a location or date. Repeated rows stay, and so do the ``carry`` columns, unchanged."""
    missing = [src for _, src in TIDY_FROM_RAW if src not in raw.columns]
    if missing:
        raise ValueError(f"price_paid_raw lacks mapped columns: {missing}")
    cols = [half_even_bigint(F.col(src)).alias(dst) if dst == "price" else clean_text(F.col(src)).alias(dst)
            for dst, src in TIDY_FROM_RAW]
    # pre-cast text of the typed column, for cast-failure checks (pruned when unused)
    df = raw.select(*cols, null_if_na(F.col("price")).alias("price__text"), *carry)
    if observation is not None:
        df = df.observe(
            observation,
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("location_name").isNull() | F.col("date").isNull()).alias("rows_dropped"),
        )
    return df.where(F.col("location_name").isNotNull() & F.col("date").isNotNull())
