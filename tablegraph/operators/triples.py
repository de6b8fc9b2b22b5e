"""Map tidy rows to typed triples under an :class:`EntityMapping`.

Every field of a row becomes an object value and a failure reason, and the row
keeps how many of its fields were reached. Its triples follow from these by one
``explode``: no per-field scans, no Python.

Emission modes:
  prefix  the subject's type triple and every field before the first failing
          field are emitted (field order is semantic); later fields are not.
  atomic  a row that fails any present field emits nothing.
A null field is skipped and never fails the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ontology as O
from ..functions.dates import label_year, time_kind, with_date_label
from ..functions.iris import natural_iri, object_iri
from .keys import with_surrogate_key

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_datatype"]
TRIPLE_STRUCT = "struct<s:string,p:string,o:string,o_kind:string,o_datatype:string>"


def triple(s: Column, p: str | Column, o: Column, kind: str, datatype: str | None) -> Column:
    return F.struct(s.alias("s"), (F.lit(p) if isinstance(p, str) else p).alias("p"), o.alias("o"),
                    F.lit(kind).alias("o_kind"), F.lit(datatype).cast("string").alias("o_datatype"))


def _empty() -> Column:
    return F.array().cast(f"array<{TRIPLE_STRUCT}>")


def with_time_node(df: DataFrame, label: str, kind: str, node: str) -> DataFrame:
    """df + ``kind`` (time class local name by label length) and ``node`` (its IRI)."""
    df = df.withColumn(kind, time_kind(F.col(label)))
    return df.withColumn(node, F.when(F.col(kind).isNotNull(), F.concat(F.lit(O.TIME), F.col(kind), F.lit("/"),
                                                                       F.col(label))))


def time_node_triples(label: Column, kind: Column, node: Column) -> Column:
    """Array of a time node's triples (type, and its value literal) from staged columns."""
    type_t = triple(node, O.RDF_TYPE, F.concat(F.lit(O.TIME), kind), "iri", None)
    value = F.when(kind.isNull(), _empty())
    for _, k, pred, dtype in O.TIME_KINDS:
        if pred is not None:
            value = value.when(kind == k, F.array(type_t, triple(node, pred, label, "literal", dtype)))
    start_end = F.array(type_t,
                        triple(node, O.TIME + "startYear", F.substring(label, 1, 4), "literal", O.XSD + "gYear"),
                        triple(node, O.TIME + "endYear", F.substring(label, 6, 4), "literal", O.XSD + "gYear"))
    return value.when(kind == "AcademicYear", start_end).otherwise(_empty())


def _stage_fields(df: DataFrame, mapping: O.EntityMapping, y0: int | None) -> DataFrame:
    """Per field i, plain columns: _v{i} text value, _o{i} object/literal value, _r{i} failure reason."""
    forms = O.SOURCE_DATE_FORMATS[mapping.source]
    for i, fm in enumerate(mapping.fields):
        df = df.withColumn(f"_v{i}", F.col(fm.column).cast("string"))
        v, o = F.col(f"_v{i}"), F.col(f"_o{i}")
        reason = F.lit(None).cast("string")
        if fm.kind == "date":
            df = with_date_label(df, f"_v{i}", forms, f"_lbl{i}")
            lbl = F.col(f"_lbl{i}")
            df = with_time_node(df, f"_lbl{i}", f"_k{i}", f"_n{i}")
            df = df.withColumn(f"_o{i}", F.when(F.col(f"_k{i}").isNotNull(), lbl))
            reason = F.when(v.isNotNull() & o.isNull(), F.lit("bad_date"))
            if y0 is not None:
                reason = reason.when(label_year(o) < F.lit(y0), F.lit("before_common_year"))
        elif fm.kind == "object":
            df = df.withColumn(f"_o{i}", object_iri(fm.object_class, v))
            reason = F.when(v.isNotNull() & o.isNull(), F.lit("empty_name"))
        else:
            valid, labels = fm.valid_values, fm.value_map
            df = df.withColumn(f"_o{i}", v if labels is None else F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])[v])
            if labels is not None:
                # where exactly the valid values have a label, one look-up tells both
                same = valid is not None and set(valid) == set(labels)
                reason = F.when(v.isNotNull() & o.isNull(), F.lit("invalid_value" if same else "unmapped_value"))
                valid = None if same else valid
            if valid is not None:
                reason = F.when(~v.isin(list(valid)), F.lit("invalid_value")).otherwise(reason)
        df = df.withColumn(f"_r{i}", reason)
    return df


def _key_field(mapping: O.EntityMapping) -> int | None:
    """Index of the field whose literal is the row's key as it stands, if there is one."""
    return next((i for i, fm in enumerate(mapping.fields)
                 if fm.column == mapping.key_column and fm.kind == "literal" and fm.value_map is None), None)


def _slots(mapping: O.EntityMapping) -> list[tuple[int | None, str, Column, Column, Column, str, Column]]:
    """Every triple a row can emit, in emission order, as
    (field index or None, role, subject, predicate, object, kind, datatype) over staged columns."""
    s = F.col("s")
    none = F.lit(None).cast("string")
    key = _key_field(mapping)
    out = [(None, "type", s, F.lit(O.RDF_TYPE), F.lit(mapping.entity_class), "iri", none)]
    for i, fm in enumerate(mapping.fields):
        o = F.col("row_key" if i == key else f"_o{i}")
        if fm.kind == "date":
            kind, node = F.col(f"_k{i}"), F.col(f"_n{i}")
            value_p, value_dt = none, none
            for _, k, pred, dtype in O.TIME_KINDS:
                if pred is not None:
                    value_p = F.when(kind == k, F.lit(pred)).otherwise(value_p)
                    value_dt = F.when(kind == k, F.lit(dtype)).otherwise(value_dt)
            out += [
                (i, "node_type", node, F.lit(O.RDF_TYPE), F.concat(F.lit(O.TIME), kind), "iri", none),
                (i, "node_value", node, value_p, o, "literal", value_dt),
                (i, "node_start", node, F.lit(O.TIME + "startYear"), F.substring(o, 1, 4), "literal", F.lit(O.XSD + "gYear")),
                (i, "node_end", node, F.lit(O.TIME + "endYear"), F.substring(o, 6, 4), "literal", F.lit(O.XSD + "gYear")),
                (i, "main", s, F.lit(fm.predicate), node, "iri", none),
            ]
        elif fm.kind == "object":
            out += [(i, "main", s, F.lit(fm.predicate), o, "iri", none),
                    (i, "object_type", o, F.lit(O.RDF_TYPE), F.lit(fm.object_class), "iri", none)]
        else:
            out.append((i, "main", s, F.lit(fm.predicate), o, "literal", F.lit(fm.datatype)))
    return out


def _emitted(i: int | None, role: str, key: int | None) -> Column:
    """Whether a mapped row emits the slot: its field was reached and has a value."""
    if i is None:
        return F.col("reached") >= 0
    cond = (F.col("reached") > i) & F.col("row_key" if i == key else f"_o{i}").isNotNull()
    if role == "node_value":
        cond = cond & F.col(f"_k{i}").isin("Year", "YearMonth", "FullDate")
    elif role in ("node_start", "node_end"):
        cond = cond & (F.col(f"_k{i}") == "AcademicYear")
    return cond


def map_rows(df: DataFrame, mapping: O.EntityMapping, y0: int | None, mode: str = "prefix",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Per tidy row: row_key, s, mapped (bool), the first failure (field, value, reason)
    and ``reached``: how many fields, in their order, may emit triples under the emission
    mode, -1 if not even the type may (see :func:`explode_triples`, which makes the triples).
    ``carry`` columns pass unchanged."""
    if mode not in ("prefix", "atomic"):
        raise ValueError(f"unknown emission mode {mode!r}")
    missing = [f.column for f in mapping.fields if f.column not in df.columns]
    if missing:
        raise ValueError(f"{mapping.source} rows lack mapped columns: {missing}")
    if mapping.key_column is not None:
        keyed = df.withColumn("row_key", F.col(mapping.key_column))
        s = natural_iri(mapping.subject_prefix, F.col("row_key"))
    else:
        keyed = with_surrogate_key(df, mapping.class_local_name)
        s = F.concat(F.lit(mapping.subject_prefix), F.col("row_key"))
    staged = _stage_fields(keyed.withColumn("s", s), mapping, y0)
    n = len(mapping.fields)

    def at_first_failure(missing_key: Column, failed: Callable[[int], Column]) -> Column:
        # one value per row; null, or what ``otherwise`` says, when no field failed
        out = F.when(F.col("s").isNull(), missing_key)
        for i in range(n):
            out = out.when(F.col(f"_r{i}").isNotNull(), failed(i))
        return out

    none = F.lit(None).cast("string")
    reached = at_first_failure(F.lit(-1), lambda i: F.lit(i if mode == "prefix" else -1)).otherwise(n)
    keep = [c for c in staged.columns
            if (c == "s" or c.startswith(("_o", "_k", "_n"))) and c != f"_o{_key_field(mapping)}"]
    return staged.withColumn("reached", reached).select(
        "row_key", *carry, *keep, (F.col("reached") == n).alias("mapped"),
        at_first_failure(F.lit(mapping.key_column), lambda i: F.lit(mapping.fields[i].column)).alias("fail_field"),
        at_first_failure(none, lambda i: F.col(f"_v{i}")).alias("fail_value"),
        at_first_failure(F.lit("missing_key"), lambda i: F.col(f"_r{i}")).alias("fail_reason"),
        "reached",
    ).withMetadata("reached", {"tablegraph_source": mapping.source})


def explode_triples(mapped: DataFrame, mapping: O.EntityMapping | None = None, carry: tuple[str, ...] = (),
                    own: bool | Column = True, nodes: bool | Column = True) -> DataFrame:
    """One row per emitted triple (duplicates kept): every slot of the row becomes a
    triple struct when the row emits it (null otherwise), and the non-null ones are
    exploded. ``own`` and ``nodes`` say whether to make the triples about the row's own
    subject and those about its times and places; either can be a condition on the row."""
    if mapping is None:
        mapping = O.MAPPINGS[mapped.schema["reached"].metadata["tablegraph_source"]]
    key = _key_field(mapping)
    structs = []
    for i, role, s, p, o, kind, dt in _slots(mapping):
        wanted = own if role in ("type", "main") else nodes
        if wanted is not False:
            emitted = _emitted(i, role, key) if wanted is True else wanted & _emitted(i, role, key)
            structs.append(F.when(emitted, F.struct(s.alias("s"), p.alias("p"), o.alias("o"), F.lit(kind).alias("o_kind"),
                                                    dt.cast("string").alias("o_datatype"))))
    e = mapped.select(*carry, F.explode(F.array(*structs)).alias("_t")).where(F.col("_t").isNotNull())
    return e.select(*carry, *[F.col("_t." + c).alias(c) for c in TRIPLE_COLUMNS])


def single_and_shared(mapped: DataFrame, mapping: O.EntityMapping) -> tuple[DataFrame, DataFrame]:
    """(triples that occur once, triples that may occur several times) of all rows of
    :func:`map_rows`, which carry ``alone``: whether no other row has the same subject.

    A row's triples about its own subject are all different, so only those of subjects with
    several rows can be equal. Nodes of times and places are the same for many rows."""
    single = explode_triples(mapped.where("alone"), mapping, nodes=False)
    return single, explode_triples(mapped, mapping, own=~F.col("alone"))


def distinct_triples(mapped: DataFrame, mapping: O.EntityMapping) -> DataFrame:
    """The different triples of all rows; only those that may occur several times are compared."""
    single, shared = single_and_shared(mapped, mapping)
    return single.unionByName(shared.distinct())


def rejects(mapped: DataFrame, source: str) -> DataFrame:
    """(source, row_key, field, value, reason) of every row stopped at a field."""
    return mapped.where(F.col("fail_reason").isNotNull()).select(
        F.lit(source).alias("source"), "row_key", F.col("fail_field").alias("field"),
        F.col("fail_value").alias("value"), F.col("fail_reason").alias("reason"))
