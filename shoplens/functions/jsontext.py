"""Strict JSON checks done with Spark's JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    Rejects empty text, any non-white-space text after the object and objects
    with a repeated key at any depth. The parser stops after the first value,
    so the text is also parsed inside ``[...]`` and ``{"k": ...}``: trailing
    text that starts with ',' yields a second array element, ']' breaks the
    object wrapper and anything else breaks both.
    """
    parsed = F.try_parse_json(text)
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce(
        parsed.isNotNull()
        & F.schema_of_variant(parsed).startswith("OBJECT")
        & as_array.isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & as_member.isNotNull(),
        F.lit(False))


def json_string_field(variant: Column, name: str) -> Column:
    """A field that must be a JSON string; other types give NULL."""
    value = F.try_variant_get(variant, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(variant, f"$.{name}", "string"))


def json_number_field(variant: Column, name: str) -> Column:
    """A numeric field as a double; strings and other types give NULL."""
    value = F.try_variant_get(variant, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(variant, f"$.{name}", "double"))
