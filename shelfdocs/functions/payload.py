"""Schemas of the extraction payloads and Column helpers to read them.

The extraction landing table keeps each model response as JSON object text. Each
document type declares its own fields; all are strings, and the two types with a
table inside the document carry it as an object of parallel arrays.

``from_json`` with string fields gives exactly the reading the derived tables need:
strings come back unchanged, other JSON values as their JSON text, a missing key or
JSON null as NULL, and malformed or non-object text as all-NULL fields. Only the
fields a query uses are parsed (Catalyst prunes the schema of ``from_json``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields per document type, in the order the extractors emit them.
INSPECTION_FIELDS = ["store_number", "store_location", "inspection_date", "inspection_type",
                     "inspector_name", "overall_result"]
INSPECTION_FINDING_KEYS = ["Severity", "Description", "Corrective Action"]
MAINTENANCE_FIELDS = ["store_number", "store_location", "wo_number", "date_opened", "date_closed",
                      "priority", "category", "equipment", "description", "resolution", "cost",
                      "status"]
INCIDENT_FIELDS = ["store_number", "store_location", "incident_date", "incident_type", "severity",
                   "reported_by", "description", "root_cause", "corrective_actions",
                   "estimated_cost"]
PLANOGRAM_FIELDS = ["store_number", "store_location", "audit_date", "department", "planogram_id",
                    "overall_compliance"]
PLANOGRAM_FINDING_KEYS = ["Status", "Description"]

DOC_TYPES = ["INSPECTION", "MAINTENANCE", "INCIDENT", "PLANOGRAM"]


def _ddl(fields: list[str], finding_keys: list[str] | None = None) -> str:
    cols = [f"`{f}` string" for f in fields]
    if finding_keys:
        inner = ", ".join(f"`{k}`: array<string>" for k in finding_keys)
        cols.append(f"findings struct<{inner}>")
    return ", ".join(cols)


PAYLOAD_DDL = {
    "INSPECTION": _ddl(INSPECTION_FIELDS, INSPECTION_FINDING_KEYS),
    "MAINTENANCE": _ddl(MAINTENANCE_FIELDS),
    "INCIDENT": _ddl(INCIDENT_FIELDS),
    "PLANOGRAM": _ddl(PLANOGRAM_FIELDS, PLANOGRAM_FINDING_KEYS),
}


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of payload"

# Everything up to a number outside quoted strings, and that number.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def is_json(col: Column) -> Column:
    """True when the whole text is one JSON value: the parser ignores what follows a value,
    but not inside an array, where the text must be followed by the mark put behind it."""
    parts = F.from_json(F.concat(F.lit("["), col, F.lit(f', "{_END}"]')), "array<string>", _STRICT)
    return (F.size(parts) == 2) & (F.element_at(parts, -1) == _END)


def parse_json(col: Column, schema: str) -> Column:
    """A JSON object as a struct of ``schema``; all fields NULL where the text is not one.

    Numbers read as strings keep the digits they are written with (the parser itself would turn
    ``1004.50`` into ``1004.5``), so they are quoted first; a number inside a nested value that
    is read as text is quoted there too.
    """
    return F.from_json(F.when(is_json(col), F.regexp_replace(col, _NUMBER, '$1"$2"')), schema, _STRICT)


def parse_payload(col: Column, doc_type: str) -> Column:
    """The payload of one document type as a struct (all fields NULL when unparseable)."""
    return parse_json(col, PAYLOAD_DDL[doc_type])


def strip_hash(col: Column) -> Column:
    """Store numbers are normalised by removing every '#'; nothing is trimmed."""
    return F.replace(col, F.lit("#"), F.lit(""))


def is_json_object(col: Column) -> Column:
    """True when the text parses completely as a JSON object."""
    return F.coalesce(is_json(col), F.lit(False)) & F.json_object_keys(col).isNotNull()
