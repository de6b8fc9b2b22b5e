"""Missing-value tokens of landed text files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing, matched exactly (case-sensitive, untrimmed):
# the default NA list of common CSV readers plus the empty cell.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def is_na_token(c: Column) -> Column:
    """True when the cell is one of the NA tokens (false for a true null)."""
    return F.coalesce(c.isin(NA_TOKENS), F.lit(False))


def null_if_na(c: Column) -> Column:
    """The cell, or null when it is null or an NA token."""
    return F.when(~is_na_token(c), c)


def clean_text(c: Column) -> Column:
    """A tidy text cell: NA tokens become null, then the text is lower-cased."""
    return F.lower(null_if_na(c))
