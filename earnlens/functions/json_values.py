"""Expressions for reading JSON with an unknown schema as VARIANT.

Unlike `from_json`, VARIANT distinguishes the key `pe` from `PE` and the number 0 from the string "0".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# String representations of zero, false and empty values.
_FALSY_STRINGS = ("0", "0.0", "-0.0", "false", "", "[]", "{}")

# Maps Spark variant types to JSON type names. Every other type is a number.
_JSON_TYPE_MAP_SQL = (
    "map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', "
    "'ARRAY', 'array', 'OBJECT', 'object')"
)


def parse_document(text: Column) -> Column:
    """Parse `text` for use with `is_single_object` and `get_array_field`.

    Spark's parser ignores anything after the first value. Wrapping the text in an array, followed
    by a sentinel element, makes trailing content detectable.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), _end_sentinel(text), F.lit('"]'))
    )


def is_single_object(text: Column, document: Column) -> Column:
    """Check whether `text`, parsed as `document`, is exactly one JSON object. Never null."""
    has_sentinel = F.try_variant_get(document, "$[1]", "string").eqNullSafe(
        _end_sentinel(text)
    )
    return document.isNotNull() & has_sentinel & text.rlike(r"^\s*\{")


def get_array_field(document: Column, key: str) -> Column:
    """Return the array at `key`, or null if the field is missing or not an array."""
    return F.try_variant_get(document, f"$[0].{key}", "array<variant>")


def members(value: Column) -> Column:
    """Return the `(key, value)` entries of an object, or null for any other type."""
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, string, boolean, array, object or number."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return F.coalesce(
        F.try_element_at(F.expr(_JSON_TYPE_MAP_SQL), spark_type), F.lit("number")
    )


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def first_truthy(
    value: Column, keys: Sequence[str], data_type: str = "variant"
) -> Column:
    """Return the first field in `keys` that is not null, false, zero or empty, as `data_type`."""
    return F.coalesce(
        *(
            F.when(_is_truthy(value, key), _get_field(value, key, data_type))
            for key in keys
        )
    )


def _end_sentinel(text: Column) -> Column:
    """Return an end-of-input sentinel. The text cannot forge it by containing its own hash."""
    return F.sha2(text, 256)


def _is_truthy(value: Column, key: str) -> Column:
    # Type inspection is slow, so it only runs when the string representation is ambiguous.
    text = _get_field(value, key, "string")
    is_nonempty_string = is_string(_get_field(value, key, "variant")) & (text != "")
    return F.when(text.isin(*_FALSY_STRINGS), is_nonempty_string).otherwise(
        text.isNotNull()
    )


def _get_field(value: Column, key: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{key}", data_type)
