"""Strict, typed parsing of JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    forall,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL_KEY = "_end_of_text"
_CORRUPT_RECORD_COLUMN = "_derailed"


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON object, ignoring surrounding whitespace.

    ``from_json`` ignores trailing content, so the text is parsed as the first element of a
    two-element array. The second is a sentinel holding the text's digest, which the text cannot forge.
    The parser only reaches the sentinel if the object is valid and has no trailing content.
    """
    digest = md5(text)
    wrapped = concat(
        lit("["), text, lit(f',{{"{_END_SENTINEL_KEY}":"'), digest, lit('"}]')
    )

    def has_object_and_sentinel(parsed: Column) -> Column:
        return (
            (size(parsed) == 2)
            & get(parsed, 0).isNotNull()
            & (get(parsed, 1)[_END_SENTINEL_KEY] == digest)
        )

    # A one-element array binds the parsed value to a lambda variable, so the three conditions share one parse.
    return exists(
        array(
            from_json(
                wrapped,
                f"array<struct<{_END_SENTINEL_KEY}: string>>",
                _STRICT_JSON_OPTIONS,
            )
        ),
        has_object_and_sentinel,
    )


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the text into a struct with one variant per key. Return null if it fails ``is_object``."""
    return when(
        is_object(text), struct(*(_extract_value(text, key).alias(key) for key in keys))
    )


def _extract_value(text: Column, key: str) -> Column:
    """Return the key's value, or null if it has duplicate keys. These break Spark's parser, so each value is parsed separately."""
    schema = StructType().add(key, VariantType()).add(_CORRUPT_RECORD_COLUMN, "string")
    parsed = from_json(
        text, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    return get(
        F.filter(array(parsed), lambda row: row[_CORRUPT_RECORD_COLUMN].isNull()), 0
    )[key]


def _is_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")


def as_string(value: Column) -> Column:
    """Cast the variant to a string. Return null unless it is a JSON string."""
    return when(_is_string(value), value.cast("string"))


def as_string_array(value: Column) -> Column:
    """Cast the variant to a string array. Return null unless it is a JSON array containing only strings."""
    all_strings = forall(value.try_cast("array<variant>"), _is_string)
    return when(all_strings, value.try_cast("array<string>"))
