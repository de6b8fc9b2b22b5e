"""The ontology: namespaces, classes, properties and the per-source field mappings.

These values decide the IRIs and literals of the graph, so they are stated
here plainly, in one place, in declaration order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
RDFS_SUBCLASS_OF = RDFS + "subClassOf"
RDFS_DOMAIN = RDFS + "domain"
RDFS_RANGE = RDFS + "range"
XSD_STRING = XSD + "string"

# Namespace prefixes of the ontology, in declaration order.
NAMESPACES = {
    "prop": "http://example.org/property#",
    "loc": "http://example.org/location#",
    "time": "http://example.org/time#",
    "econ": "http://example.org/economic#",
    "house": "http://example.org/housing#",
}
PROP, LOC, TIME, ECON, HOUSE = (NAMESPACES[k] for k in ("prop", "loc", "time", "econ", "house"))

# Main classes: (label, IRI).
CLASSES = [
    ("Property", PROP + "Property"),
    ("TimePoint", TIME + "TimePoint"),
    ("Location", LOC + "Location"),
    ("EconomicIndicator", ECON + "EconomicIndicator"),
]

# Subclasses: (label, IRI, parent IRI).
SUBCLASSES = [
    ("NationalEconomicIndicator", ECON + "NationalEconomicIndicator", ECON + "EconomicIndicator"),
    ("LocalEconomicIndicator", ECON + "LocalEconomicIndicator", ECON + "EconomicIndicator"),
    ("HousingMarketIndicator", HOUSE + "HousingMarketIndicator", ECON + "LocalEconomicIndicator"),
    ("Year", TIME + "Year", TIME + "TimePoint"),
    ("YearMonth", TIME + "YearMonth", TIME + "TimePoint"),
    ("FullDate", TIME + "FullDate", TIME + "TimePoint"),
]

# Object properties: (label, IRI, domain, range).
OBJECT_PROPERTIES = [
    ("hasLocation", PROP + "hasLocation", PROP + "Property", LOC + "Location"),
    ("soldAt", PROP + "soldAt", PROP + "Property", TIME + "TimePoint"),
    ("hasProperty", LOC + "hasProperty", LOC + "Location", PROP + "Property"),
    ("hasEconomicIndicator", LOC + "hasEconomicIndicator", LOC + "Location", ECON + "EconomicIndicator"),
    ("measuredAt", ECON + "measuredAt", ECON + "EconomicIndicator", TIME + "TimePoint"),
]

# Data properties: (label, IRI), in declaration order.
DATA_PROPERTIES = [
    ("price", PROP + "price"),
    ("propertyType", PROP + "propertyType"),
    ("newBuild", PROP + "newBuild"),
    ("tenure", PROP + "tenure"),
    ("name", LOC + "name"),
    ("date", TIME + "date"),
    ("year", TIME + "year"),
    ("yearMonth", TIME + "yearMonth"),
    ("rate", ECON + "rate"),
    ("rateType", ECON + "rateType"),
    ("additionalDwellings", HOUSE + "additionalDwellings"),
    ("schoolCount", HOUSE + "schoolCount"),
    ("unemploymentRate", ECON + "unemploymentRate"),
    ("transactionStatus", PROP + "transactionStatus"),
    ("transactionCategory", PROP + "transactionCategory"),
    ("address1", PROP + "address1"),
    ("address2", PROP + "address2"),
    ("street", PROP + "street"),
    ("locationName", PROP + "locationName"),
    ("postcode", PROP + "postcode"),
]

# Date format names per source, tried in this order; the first that parses wins.
YYYY, YYYY_M, YYYY_M_D, DD_MMM_YY, ACADEMIC_YEAR, YYYY_MMM, YYYY_Q = (
    "YYYY", "YYYY-MM", "YYYY-MM-DD", "DD MMM YY", "ACADEMIC_YEAR", "YYYY MMM", "YYYY Q")

SOURCE_DATE_FORMATS = {
    "price_paid": [YYYY_M_D],
    "additional_dwellings": [YYYY],
    "boe_rate": [DD_MMM_YY],
    "mortgage_rate": [YYYY_M],
    "school_count": [ACADEMIC_YEAR],
    "unemployment": [YYYY, YYYY_MMM, YYYY_Q],
}

SOURCES = list(SOURCE_DATE_FORMATS)
INDICATOR_SOURCES = [s for s in SOURCES if s != "price_paid"]


@dataclass(frozen=True)
class FieldMapping:
    """How one tidy column becomes triples of the row's subject.

    kind: 'literal' (data property), 'date' (time-node object), 'object'
    (IRI object of class ``object_class``).
    """

    column: str
    predicate: str
    kind: str = "literal"
    datatype: str = XSD_STRING
    valid_values: tuple[str, ...] | None = None
    value_map: dict[str, str] | None = None
    object_class: str | None = None


@dataclass(frozen=True)
class EntityMapping:
    """Row-to-triples mapping of one source; field order is semantic (prefix emission)."""

    source: str
    entity_class: str
    key_column: str | None  # natural key column, or None for a content-derived surrogate key
    fields: tuple[FieldMapping, ...] = field(default_factory=tuple)

    @property
    def class_local_name(self) -> str:
        return self.entity_class.split("#")[-1]

    @property
    def subject_prefix(self) -> str:
        ns = self.entity_class[: self.entity_class.index("#") + 1]
        return f"{ns}{self.class_local_name}/"


# Coded values of the sale fields: domain and label, as published with the sales data.
PROPERTY_TYPES = {"d": "detached", "s": "semi-detached", "t": "terraced", "f": "flats/maisonettes", "o": "other"}
OLD_NEW = {"y": "newly built", "n": "established residential building"}
TENURE = {"f": "freehold", "l": "leasehold"}
CATEGORY = {"a": "standard transaction", "b": "non-standard transaction"}
STATUS_VALID = ("a", "c")

MAPPINGS: dict[str, EntityMapping] = {
    "price_paid": EntityMapping(
        "price_paid", PROP + "Property", "transaction_id",
        (
            FieldMapping("transaction_id", PROP + "transactionId"),
            FieldMapping("price", PROP + "price", datatype=XSD + "integer"),
            FieldMapping("date", TIME + "date", kind="date"),
            FieldMapping("postcode", PROP + "postcode"),
            FieldMapping("property_type", PROP + "propertyType", valid_values=tuple(PROPERTY_TYPES), value_map=PROPERTY_TYPES),
            FieldMapping("old_new", PROP + "oldNew", valid_values=tuple(OLD_NEW), value_map=OLD_NEW),
            FieldMapping("freehold_leasehold", PROP + "tenure", valid_values=tuple(TENURE), value_map=TENURE),
            FieldMapping("transaction_category", PROP + "transactionCategory", valid_values=tuple(CATEGORY), value_map=CATEGORY),
            FieldMapping("transaction_status", PROP + "transactionStatus", valid_values=STATUS_VALID),
            FieldMapping("address_1", PROP + "address1"),
            FieldMapping("address_2", PROP + "address2"),
            FieldMapping("location_name", PROP + "hasLocation", kind="object", object_class=LOC + "Location"),
        ),
    ),
    "additional_dwellings": EntityMapping(
        "additional_dwellings", HOUSE + "HousingMarketIndicator", None,
        (
            FieldMapping("location_name", PROP + "hasLocation"),
            FieldMapping("date", TIME + "date", kind="date"),
            FieldMapping("additional_dwellings", HOUSE + "additionalDwellings", datatype=XSD + "decimal"),
        ),
    ),
    "boe_rate": EntityMapping(
        "boe_rate", ECON + "NationalEconomicIndicator", None,
        (
            FieldMapping("date", TIME + "date", kind="date"),
            FieldMapping("rate", ECON + "rate", datatype=XSD + "decimal"),
        ),
    ),
    "mortgage_rate": EntityMapping(
        "mortgage_rate", ECON + "LocalEconomicIndicator", None,
        (
            FieldMapping("rate_type", ECON + "rateType"),
            FieldMapping("date", TIME + "date", kind="date"),
            FieldMapping("rate", ECON + "rate", datatype=XSD + "decimal"),
        ),
    ),
    "school_count": EntityMapping(
        "school_count", HOUSE + "HousingMarketIndicator", None,
        (
            FieldMapping("date", TIME + "date", kind="date"),
            FieldMapping("location_name", PROP + "hasLocation"),
            FieldMapping("school_count", HOUSE + "schoolCount", datatype=XSD + "integer"),
        ),
    ),
    "unemployment": EntityMapping(
        "unemployment", ECON + "NationalEconomicIndicator", None,
        (
            FieldMapping("date", TIME + "date", kind="date"),
            FieldMapping("unemployment_rate", ECON + "unemploymentRate", datatype=XSD + "decimal"),
        ),
    ),
}

# Time-point kinds by label length, with the literal property and datatype of each.
TIME_KINDS = [
    # (label length, class local name, value predicate, value datatype)
    (4, "Year", TIME + "year", XSD + "gYear"),
    (7, "YearMonth", TIME + "yearMonth", XSD + "gYearMonth"),
    (10, "FullDate", TIME + "date", XSD + "date"),
    (9, "AcademicYear", None, None),
]


def schema_rows() -> list[tuple[str, str, str, str, str | None]]:
    """The ontology itself as (s, p, o, o_kind, o_datatype) rows."""
    def lit(v):
        return (v, "literal", XSD_STRING)

    def iri(v):
        return (v, "iri", None)

    out = []
    for label, cls in CLASSES:
        out += [(cls, RDF_TYPE, *iri(OWL + "Class")), (cls, RDFS_LABEL, *lit(label))]
    for label, cls, parent in SUBCLASSES:
        out += [(cls, RDF_TYPE, *iri(OWL + "Class")), (cls, RDFS_SUBCLASS_OF, *iri(parent)),
                (cls, RDFS_LABEL, *lit(label))]
    for label, p, dom, rng in OBJECT_PROPERTIES:
        out += [(p, RDF_TYPE, *iri(OWL + "ObjectProperty")), (p, RDFS_DOMAIN, *iri(dom)),
                (p, RDFS_RANGE, *iri(rng)), (p, RDFS_LABEL, *lit(label))]
    for label, p in DATA_PROPERTIES:
        out += [(p, RDF_TYPE, *iri(OWL + "DatatypeProperty")), (p, RDFS_LABEL, *lit(label))]
    return out
