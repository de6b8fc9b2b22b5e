"""Presentation spreadsheets saved as CSV lines -> tidy indicator tables.

Positions are whole-sheet line numbers (``line_no``), so trims are exact
however the text was split into rows. ``idx`` = line_no - 1 is the data-row
index a header-reading CSV loader would assign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csvline import csv_cells
from ..functions.nulls import clean_text, null_if_na
from ..functions.numbers import half_even_bigint, to_double

DWELLINGS, MORTGAGE, UNEMPLOYMENT = "additional_dwellings", "mortgage_rate", "unemployment"

DWELLINGS_HEADER_LINE = 3
DWELLINGS_FIRST_DATA_LINE = 6          # lines 0-2 and 4-5 are titles and notes
MORTGAGE_DATA_LINES = (25, 26)         # the fixed and variable rate rows
MORTGAGE_FIRST_VALUE_COLUMN = 4        # columns 0, 1 and 3 are dropped, 2 is the rate type
MORTGAGE_FIRST_QUARTER = "2007-03-01"  # label of the first value column
UNEMPLOYMENT_FIRST_DATA_LINE = 9       # line 0 is the header, lines 1-8 metadata


def sheet(lines: DataFrame, name: str) -> DataFrame:
    """One sheet's lines with parsed cells; repeated copies of a line collapse to one."""
    return (lines.where(F.col("sheet") == name).select("sheet", "line_no", "line")
            .dropDuplicates(["line_no", "line"])
            .withColumn("cells", csv_cells(F.col("line"))))


def dwellings_long(lines: DataFrame) -> DataFrame:
    """Wide dwellings sheet -> (location_name, date, additional_dwellings) per authority and year.

    The header line names the columns: 'Authority Data' is the place, every other
    header cell starts with a 'YYYY-YY' span whose end year is the date.
    """
    rows = sheet(lines, DWELLINGS)
    header = (rows.where(F.col("line_no") == DWELLINGS_HEADER_LINE)
              .select("sheet", F.transform("cells", lambda cell: F.trim(cell)).alias("header")))
    # the build side is the single header line of the sheet
    data = rows.where(F.col("line_no") >= DWELLINGS_FIRST_DATA_LINE).join(F.broadcast(header), "sheet")
    place_pos = F.array_position("header", "Authority Data")
    data = data.select(
        F.when(place_pos > 0, F.get("cells", (place_pos - 1).cast("int")))
        .otherwise(F.raise_error(F.lit("additional_dwellings header lacks column 'Authority Data'")))
        .alias("place"),
        (place_pos - 1).alias("place_pos"),
        F.posexplode(F.arrays_zip(F.col("header").alias("head"), F.col("cells").alias("cell"))).alias("pos", "hc"),
    )
    start = F.regexp_extract("hc.head", r"^(\d{4})-\d{2}", 1)
    long = data.where((F.col("pos") != F.col("place_pos")) & (start != ""))
    value = F.when(F.col("hc.cell") != "[x]", F.col("hc.cell"))
    return (long.select(clean_text(F.col("place")).alias("location_name"),
                        (start.cast("int") + 1).cast("string").alias("date"),
                        half_even_bigint(value).alias("additional_dwellings"),
                        null_if_na(value).alias("additional_dwellings__text"))
            .where(F.col("location_name").isNotNull()))


def mortgage_long(lines: DataFrame) -> DataFrame:
    """The two quoted-rate rows unpivoted into (rate_type, date, rate) per quarter."""
    rows = sheet(lines, MORTGAGE).where(F.col("line_no").isin(*MORTGAGE_DATA_LINES))
    cells = rows.select(clean_text(F.get("cells", 2)).alias("rate_type"), F.posexplode("cells").alias("pos", "cell"))
    return (cells.where(F.col("pos") >= MORTGAGE_FIRST_VALUE_COLUMN)
            .select("rate_type", quarter_label(F.col("pos") - MORTGAGE_FIRST_VALUE_COLUMN).alias("date"),
                    to_double(F.col("cell")).alias("rate"), null_if_na(F.col("cell")).alias("rate__text"))
            .where(F.col("rate_type").isNotNull()))


def quarter_label(position) -> F.Column:
    """'YYYY-MM' of the quarter month ``position`` steps of three months after March 2007."""
    return F.date_format(F.add_months(F.lit(MORTGAGE_FIRST_QUARTER).cast("date"), position * 3), "yyyy-MM")


def quarter_labels(lines: DataFrame) -> DataFrame:
    """(position, label) for each value column of the fixed-rate row."""
    rows = sheet(lines, MORTGAGE).where(F.col("line_no") == MORTGAGE_DATA_LINES[0])
    cells = rows.select(F.posexplode("cells").alias("pos", "cell"))
    pos = (F.col("pos") - MORTGAGE_FIRST_VALUE_COLUMN).cast("int")
    return (cells.where(F.col("pos") >= MORTGAGE_FIRST_VALUE_COLUMN).select(pos.alias("position"))
            .distinct().select("position", quarter_label(F.col("position")).alias("label")))


def unemployment_rows(lines: DataFrame) -> DataFrame:
    """Series rows -> (date, unemployment_rate); the date stays text, repeated lines stay."""
    rows = sheet(lines, UNEMPLOYMENT).where(F.col("line_no") >= UNEMPLOYMENT_FIRST_DATA_LINE)
    cells = rows.select("cells")
    date = clean_text(F.get("cells", 0))
    return (cells.select(date.alias("date"), to_double(F.get("cells", 1)).alias("unemployment_rate"),
                         null_if_na(F.get("cells", 1)).alias("unemployment_rate__text"))
            .where(F.col("date").isNotNull() & (F.col("date") != "")))


def line_index(lines: DataFrame) -> DataFrame:
    """Which lines the positional trims keep: (sheet, line_no, idx, kept, is_header)."""
    idx = F.col("line_no") - 1
    kept = (F.when(F.col("sheet") == DWELLINGS, ~idx.isin(0, 1, 2, 3, 4))
            .when(F.col("sheet") == MORTGAGE, idx.isin(24, 25))
            .when(F.col("sheet") == UNEMPLOYMENT, idx >= 8)
            .otherwise(F.lit(False)))
    is_header = (F.col("sheet") == DWELLINGS) & (idx == 2)
    return (lines.where(F.col("line_no") >= 1).select("sheet", "line_no").distinct()
            .select("sheet", "line_no", idx.cast("int").alias("idx"), kept.alias("kept"), is_header.alias("is_header")))

