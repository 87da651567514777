"""JSON text to nested values and back.

``from_json`` accepts text after a complete object, single quotes and NaN. So
whether a body is one JSON object is decided apart from reading it: put in
brackets, it must parse strictly as an array of one element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT = "_corrupt_record"


def parse(body: Column, schema: StructType) -> Column:
    """Parse JSON text with ``schema``; the struct also holds ``_corrupt_record``."""
    return F.from_json(body, schema, {"mode": "PERMISSIVE",
                                      "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one strict JSON object (white space around it allowed)."""
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    return F.coalesce(body.rlike(r"^\s*\{") & (F.size(elements) == 1), F.lit(False))


def to_document(value: Column) -> Column:
    """Nested value to JSON text, nulls kept as ``null``, text not escaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})
