"""Place-name cleaning and dictionary matching.

The dictionary is an ordered list of lower-case place names; the entry with
the smallest position that is contained in a name wins (containment may be
inside a word, so list order decides between 'ford' and 'oakford').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_location(c: Column) -> Column:
    """Drop one trailing ' ua' (unitary authority) suffix."""
    return F.when(c.endswith(" ua"), c.substr(F.lit(1), F.length(c) - 3)).otherwise(c)
