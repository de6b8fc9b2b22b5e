"""Table and anchor extraction from raw HTML text with regular expressions.

Tag and attribute names match in any case. Cell and anchor texts have their
tags removed, entities decoded and surrounding whitespace trimmed.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .dates import strip_text

TABLE = r"(?is)<table\b.*?</table>"
TABLE_ID = r"""(?is)^<table\b[^>]*?\bid\s*=\s*["']?([^"'\s>]*)"""
THEAD = r"(?is)<thead\b[^>]*>(.*?)</thead>"
TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"
ANCHOR = r"(?is)<a\b[^>]*>.*?</a>"
HREF = r"""(?is)^<a\b[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
ANCHOR_TEXT = r"(?is)^<a\b[^>]*>(.*?)</a>$"


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"(?s)<[^>]*>", "")


@F.pandas_udf(T.StringType())
def decode_entities(texts: pd.Series) -> pd.Series:
    """HTML character references decoded (stdlib html.unescape), batch by batch."""
    return texts.map(lambda t: _html.unescape(t) if isinstance(t, str) and "&" in t else t)


@F.pandas_udf(T.ArrayType(T.StringType()))
def decode_entities_array(arrays: pd.Series) -> pd.Series:
    """:func:`decode_entities` over every element of array cells."""
    def one(arr):
        if arr is None:
            return None
        return [_html.unescape(t) if isinstance(t, str) and "&" in t else t for t in arr]
    return arrays.map(one)


def cell_text(c: Column) -> Column:
    """Visible text of a fragment: tags removed, entities decoded, trimmed."""
    return strip_text(decode_entities(strip_tags(c)))


def cell_texts(fragments: Column) -> Column:
    """:func:`cell_text` of every fragment of an array."""
    return F.transform(decode_entities_array(F.transform(fragments, strip_tags)), strip_text)


def tables(page_html: Column) -> Column:
    """array<string> of the page's table elements, in document order."""
    return F.regexp_extract_all(page_html, F.lit(TABLE), 0)


def table_id(table: Column) -> Column:
    v = F.regexp_extract(table, TABLE_ID, 1)
    return F.when(v != "", v)


def head_cells(table: Column) -> Column:
    """Raw head-cell fragments (empty when the table has no thead)."""
    return F.regexp_extract_all(F.regexp_extract(table, THEAD, 1), F.lit(CELL), 1)


def body_rows(table: Column) -> Column:
    """Raw fragments of the body rows: those inside tbody, else all rows outside thead."""
    bodies = F.array_join(F.regexp_extract_all(table, F.lit(TBODY), 1), "")
    without_head = F.regexp_replace(table, r"(?is)<thead\b.*?</thead>", "")
    source = F.when(table.rlike(r"(?i)<tbody\b"), bodies).otherwise(without_head)
    return F.regexp_extract_all(source, F.lit(ROW), 1)


def row_cells(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(CELL), 1)


def anchors(page_html: Column) -> Column:
    return F.regexp_extract_all(page_html, F.lit(ANCHOR), 0)


def anchor_href(anchor: Column) -> Column:
    """The href as written, or null when the anchor has none."""
    parts = [F.regexp_extract(anchor, HREF, i) for i in (1, 2, 3)]
    has = anchor.rlike(HREF)
    return F.when(has, F.concat(*parts))


def anchor_text(anchor: Column) -> Column:
    return cell_text(F.regexp_extract(anchor, ANCHOR_TEXT, 1))
