"""N-Triples lines <-> (s, p, o, o_kind, o_datatype) columns.

Literals use the escapes \\" \\\\ \\n \\t; a literal without a datatype is an
xsd:string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..ontology import XSD_STRING
from .dates import strip_text

# IRI text: no brackets, quotes, braces, pipe, caret, backtick, backslash, space or control character
_IRI_BODY = r'[^<>"{}|^`\\\x00-\x20]*'
_IRI = "<(" + _IRI_BODY + ")>"
# possessive, so that a literal of any length takes no stack
_LIT = r'"([^"\\]*+(?:\\["\\nt][^"\\]*+)*+)"(?:\^\^' + _IRI + r")?"
# groups: 1 subject, 2 predicate, 3 IRI object with its brackets, 4 literal text, 5 datatype
_STATEMENT = _IRI + r"[ \t]+" + _IRI + r"[ \t]+(?:(<" + _IRI_BODY + ">)|" + _LIT + r")[ \t]*\."
LINE_PATTERN = "^" + _STATEMENT + "$"
# the same statement inside leading and trailing Unicode whitespace, matched on the raw line
RAW_LINE_PATTERN = r"(?U)^\s*" + _STATEMENT + r"\s*$"
_GROUP_SEPARATOR = "\u0001"


def stripped_kind(t: Column) -> Column:
    """'blank', 'comment', 'triple' or 'malformed' for an already stripped line."""
    return (F.when(t.isNull() | (t == ""), "blank").when(t.startswith("#"), "comment")
            .when(t.rlike(LINE_PATTERN), "triple").otherwise("malformed"))


def line_kind(line: Column) -> Column:
    """'blank', 'comment', 'triple' or 'malformed' for a line (stripped first)."""
    return stripped_kind(strip_text(line))


def is_statement(line: Column) -> Column:
    """Whether a raw line holds one valid statement (blank and comment lines do not)."""
    return line.rlike(RAW_LINE_PATTERN)


def line_groups(line: Column) -> Column:
    """The groups of a valid raw line as an array [s, p, <o>, datatype, literal], from
    one regex pass. A group that took no part in the match is the empty string.
    IRIs hold no control characters, so the separator can only occur inside the
    literal, which is last and kept whole by the split limit."""
    sep = _GROUP_SEPARATOR
    return F.split(F.regexp_replace(line, RAW_LINE_PATTERN, f"$1{sep}$2{sep}$3{sep}$5{sep}$4"), sep, 5)


def triple_columns(groups: Column) -> dict[str, Column]:
    """Triple columns from :func:`line_groups` of a valid line."""
    s, p, iri, datatype, literal = [F.get(groups, i) for i in range(5)]
    is_iri = F.length(iri) > 0
    return {
        "s": s,
        "p": p,
        "o": F.when(is_iri, F.substring(iri, F.lit(2), F.length(iri) - 2)).otherwise(unescape(literal)),
        "o_kind": F.when(is_iri, F.lit("iri")).otherwise(F.lit("literal")),
        "o_datatype": F.when(is_iri, F.lit(None).cast("string"))
        .otherwise(F.when(datatype != "", datatype).otherwise(F.lit(XSD_STRING))),
    }


def unescape(c: Column) -> Column:
    """Resolve \\" \\n \\t and \\\\: escaped backslashes are first written as \\b, which no literal
    holds, so that each escape is read once."""
    out = F.replace(c, F.lit("\\\\"), F.lit("\\b"))
    for esc, raw in (('\\"', '"'), ("\\n", "\n"), ("\\t", "\t")):
        out = F.replace(out, F.lit(esc), F.lit(raw))
    return F.replace(out, F.lit("\\b"), F.lit("\\"))


def escape(c: Column) -> Column:
    """Inverse of :func:`unescape`: backslash first, then quote, newline, tab."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def parse_columns(line: Column) -> dict[str, Column]:
    """Triple columns of a valid line (meaningless for other lines)."""
    return triple_columns(line_groups(line))


def to_line(s: Column, p: Column, o: Column, o_kind: Column, o_datatype: Column) -> Column:
    """One N-Triples line; literals always carry their datatype."""
    obj = F.when(o_kind == "iri", F.concat(F.lit("<"), o, F.lit(">"))).otherwise(
        F.concat(F.lit('"'), escape(o), F.lit('"^^<'), F.coalesce(o_datatype, F.lit(XSD_STRING)), F.lit(">")))
    return F.concat(F.lit("<"), s, F.lit("> <"), p, F.lit("> "), obj, F.lit(" ."))
