"""Date texts of mixed forms parsed into normalised labels.

A label is 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD'. Each source declares an ordered
list of forms; the first form that parses wins. Every form is a strict
pattern, so a value either matches a form exactly or gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ontology as O

# Three-letter month names, January first; matched in any case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def strip_text(c: Column) -> Column:
    """Leading and trailing Unicode whitespace removed."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _month_number(name: Column) -> Column:
    """1-12 for a three-letter month name (any case), else null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(name))
    return F.when(pos > 0, pos)


def _iso_date(y: Column, m: Column, d: Column) -> Column:
    """'YYYY-MM-DD' of a real calendar date, else null (year 0 is not a date)."""
    text = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"),
                       F.lpad(d.cast("string"), 2, "0"))
    date = text.try_cast("date")
    return F.when((y >= 1) & date.isNotNull(), F.date_format(date, "yyyy-MM-dd"))


def _year_month(y: Column, m: Column) -> Column:
    return F.when((y >= 1) & (m >= 1) & (m <= 12),
                  F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0")))


def parse_form(s: Column, form: str) -> Column:
    """Label for one date form, or null when ``s`` (already stripped) does not have that form."""
    if form == O.YYYY:
        # a decimal number, truncated to an integer year: '2002.0' -> '2002'
        ok = s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
        return F.when(ok, s.try_cast("double").try_cast("bigint").cast("string"))
    if form == O.ACADEMIC_YEAR:
        # the start year: first four characters, '201516' -> '2015'
        return F.when(s.rlike(r"^\d{4}"), F.substring(s, 1, 4).try_cast("int").cast("string"))
    if form == O.DD_MMM_YY:
        parts = F.split(s, " ")
        yy = F.get(parts, 2).try_cast("int")
        year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
        return F.when(s.rlike(r"^\d{1,2} [A-Za-z]{3} \d{2}$"),
                      _iso_date(year, _month_number(F.get(parts, 1)), F.get(parts, 0).try_cast("int")))
    if form == O.YYYY_M_D:
        return F.regexp_extract(s, r"^((?!0000)\d{4}-\d{1,2}-\d{1,2})$", 1).try_cast("date").cast("string")
    if form == O.YYYY_M:
        parts = F.split(s, "-")
        return F.when(s.rlike(r"^\d{4}-\d{1,2}$"),
                      _year_month(F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")))
    if form == O.YYYY_MMM:
        return F.when(s.rlike(r"^\d{4} [A-Za-z]{3}$"),
                      _year_month(F.substring(s, 1, 4).try_cast("int"), _month_number(F.substring(s, 6, 3))))
    if form == O.YYYY_Q:
        q = F.substring(s, 7, 1).try_cast("int")
        return F.when(s.rlike(r"^\d{4} [Qq][1-4]$"),
                      _year_month(F.substring(s, 1, 4).try_cast("int"), (q - 1) * 3 + 1))
    raise ValueError(f"unknown date form {form!r}")


def parse_date(c: Column, forms: list[str]) -> Column:
    """Label from the first of ``forms`` that parses, else null; padded text parses as none."""
    return F.coalesce(*[parse_form(c, f) for f in forms]) if len(forms) > 1 else parse_form(c, forms[0])


def with_date_label(df: DataFrame, column: str, forms: list[str], out: str) -> DataFrame:
    """df + ``out``: the label of ``column`` ."""
    return df.withColumn(out, parse_date(F.col(column), forms))


def label_year(label: Column) -> Column:
    """The integer prefix of a label ('2019-02' -> 2019)."""
    return F.regexp_extract(label, r"^(-?\d+)", 1).try_cast("int")


def sale_date(c: Column) -> Column:
    """A sale's transfer date: strict YYYY-M-D, optionally followed by ' 00:00'.

    The text is read once, by one pattern."""
    day = F.regexp_extract(c, r"^(?U:\s*)((?!0000)\d{4}-\d{1,2}-\d{1,2})(?: 00:00)?(?U:\s*)$", 1)
    return day.try_cast("date")


def time_kind(label: Column) -> Column:
    """Time-point class local name for a label, by its length; null for other lengths."""
    n = F.length(label)
    expr = None
    for length, kind, _, _ in O.TIME_KINDS:
        expr = F.when(n == length, F.lit(kind)) if expr is None else expr.when(n == length, F.lit(kind))
    return expr
