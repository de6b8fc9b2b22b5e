"""Numeric casts of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .nulls import null_if_na


def half_even_bigint(c: Column) -> Column:
    """Text read as a decimal number, rounded half to even, as bigint.

    Null for NA tokens, non-numbers and values out of bigint range
    ('250000.5' gives 250000, '250001.5' gives 250002).
    """
    return _try_cast(F.bround(_try_cast(null_if_na(c), "decimal(38,18)"), 0), "bigint")


def to_double(c: Column) -> Column:
    """Text read as a double; null for NA tokens and non-numbers."""
    return _try_cast(null_if_na(c), "double")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)
