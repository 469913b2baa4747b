"""Typed accessors for `event_params`, an event's array of key/value structs.

Lookups return the first entry whose key matches exactly. They index by array position instead of using a lambda or
a subquery, which preserves whole-stage codegen and lets the scan prune unused value fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
)


def _value(key: str, field: str) -> Column:
    index = array_position(col("event_params.key"), key).cast("int") - 1
    return get(col(f"event_params.value.{field}"), index)


def _parse_numeric_param(key: str) -> Column:
    """Parse a string parameter as a number. Casts via decimal because a cast to double would accept `inf` and `NaN`."""
    return text_param(key).try_cast("decimal(38,9)").cast("double")


def text_param(key: str) -> Column:
    return _value(key, "string_value")


def integer_param(key: str) -> Column:
    return _value(key, "int_value")


def number_param(key: str) -> Column:
    """Read a numeric parameter. The export stores integers in `int_value` and other numbers in `double_value`."""
    return coalesce(_value(key, "double_value"), integer_param(key).cast("double"))


def number_or_text_param(key: str) -> Column:
    """Read a numeric parameter that some tags send as a string. Malformed strings yield null."""
    return coalesce(number_param(key), _parse_numeric_param(key))


def is_malformed_number(key: str) -> Column:
    """Return true if the parameter has only a string value and it cannot be parsed as a number."""
    return text_param(key).isNotNull() & number_or_text_param(key).isNull()


def is_repeated(key: str) -> Column:
    """Return true if the key occurs more than once, or null if `event_params` is null."""
    keys = col("event_params.key")
    return array_size(keys) - array_size(array_remove(keys, key)) > 1
