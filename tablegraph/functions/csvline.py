"""One line of CSV text split into cells, honouring double quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a cell with the comma before it; an unclosed quote runs to the end of the line. Possessive, so
# that a line of any number of cells takes no stack and is read once
_CELL = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


def unquote(cell: Column) -> Column:
    """'"a,b"' -> 'a,b' and '""' inside quotes -> '"'; unquoted cells are kept as they are."""
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell.rlike(r'(?s)^".*"$') & (F.length(cell) >= 2), inner).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """array<string> of the line's cells (an empty line gives one empty cell)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1)), unquote)
