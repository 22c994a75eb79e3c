"""Reading a text line that must be one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_object(line: Column, fields: str) -> Column:
    """The line as a struct of ``fields`` (DDL); NULL unless it is exactly one JSON object.

    The line is parsed as the first element of a list that ends with a marker.
    Text after the object, a second object or an early end all make the list
    malformed or change its length, which parsing the line alone would not show.
    The marker is a hash of the line, which no line can hold by itself.
    """
    marker = F.xxhash64(line)
    listed = F.concat(F.lit("["), line, F.lit(',{"_end":'), marker.cast("string"), F.lit("}]"))
    elements = F.from_json(listed, f"array<struct<{fields}, _end: bigint>>",
                           {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & (F.get(elements, F.lit(1))["_end"] == marker)
    return F.when(whole, F.get(elements, F.lit(0)))


def string_of(value: Column) -> Column:
    """A VARIANT field's text if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
