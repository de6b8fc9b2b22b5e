"""Fetched web pages -> table rows, the bank-rate series and download links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import html as H
from ..functions.nulls import clean_text, null_if_na
from ..functions.numbers import to_double

RATE_TABLE_ID = "stats-table"


def table_rows(pages: DataFrame) -> DataFrame:
    """Every body row of every table: (page_id, table_no, table_id, row_no, cells, header)."""
    t = pages.select("page_id", F.posexplode(H.tables(F.col("html"))).alias("table_no", "tbl"))
    t = t.select("page_id", F.col("table_no").cast("int").alias("table_no"), H.table_id(F.col("tbl")).alias("table_id"),
                 H.cell_texts(H.head_cells(F.col("tbl"))).alias("header"),
                 F.posexplode(H.body_rows(F.col("tbl"))).alias("row_no", "row"))
    return t.select("page_id", "table_no", "table_id", F.col("row_no").cast("int").alias("row_no"),
                    H.cell_texts(H.row_cells(F.col("row"))).alias("cells"), "header")


def bank_rate_rows(pages: DataFrame) -> DataFrame:
    """Rows of the rate-history table: (page_id, row_no, date, rate); date stays text."""
    rows = table_rows(pages).where(F.col("table_id") == RATE_TABLE_ID)
    date_pos = F.array_position("header", "Date Changed")
    rate_pos = F.array_position("header", "Rate")

    def cell_at(pos):
        return F.when(pos > 0, F.get("cells", (pos - 1).cast("int")))

    out = rows.select("page_id", "row_no", clean_text(cell_at(date_pos)).alias("date"),
                      to_double(cell_at(rate_pos)).alias("rate"), null_if_na(cell_at(rate_pos)).alias("rate__text"))
    return out.where(F.col("date").isNotNull() & (F.col("date") != ""))


def download_links(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """Per 'link' source: the first anchor (document order) with an href whose visible
    text contains the source's link text, case-insensitively, and its absolute address."""
    sources = registry.where(F.col("parser") == "link").select("name", "output_file", "url", "link_text", "base_url")
    # sources are declared by hand: a small table, so its rows travel to the pages
    matched = sources.join(pages.select("url", "html"), "url", "left")
    a = matched.select("name", "output_file", "link_text", "base_url",
                       F.posexplode_outer(H.anchors(F.col("html"))).alias("pos", "anchor"))
    a = a.select("name", "output_file", "base_url", "pos", H.anchor_href(F.col("anchor")).alias("href"),
                 F.when(F.col("link_text").isNotNull() & F.col("anchor").isNotNull(),
                        F.instr(F.lower(H.anchor_text(F.col("anchor"))), F.lower(F.col("link_text"))) > 0)
                 .otherwise(F.lit(False)).alias("hit"))
    best = (a.groupBy("name", "output_file", "base_url")
            .agg(F.min_by(F.col("href"), F.when(F.col("hit") & F.col("href").isNotNull(), F.col("pos"))).alias("href"),
                 F.min(F.when(F.col("hit") & F.col("href").isNotNull(), F.col("pos"))).alias("first_pos")))
    href = F.when(F.col("first_pos").isNotNull(), F.col("href"))
    resolved = F.when(href.startswith("http"), href).otherwise(F.concat(F.col("base_url"), href))
    return best.select("name", "output_file", href.alias("href"), resolved.alias("resolved"))
