"""Parse typed events from JSON dumps of the export, in which integers are quoted and null fields are omitted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    schema_of_variant,
    struct,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pagetempo.schema import EVENT_SCHEMA
from pagetempo.session import default_settings
from pagetempo.sources.scratch import materialize

ACCEPTED = "accepted"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and materialize the lines, adding a `status`. For `accepted` rows, `event` is set and `line` is null.

    Rejection statuses, in evaluation order, are `blank`, `not_object`, `no_name` and `bad_time`.
    Any other field of the wrong type is read as null, unknown fields are ignored, and duplicate keys use the last value.

    Spark's JSON readers stop after the first value and would accept trailing text. To detect it, each line is wrapped
    in an array followed by its own hash as a sentinel, which is the second element only if the line is one JSON value.
    """
    line = col("line")
    is_accepted = col("status") == ACCEPTED
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(","), sentinel, lit("]"))
    event = _strict_cast(col("event"), EVENT_SCHEMA).withField(
        "event_name", col("event.event_name").cast("string")
    )
    with default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            lines.withColumn("document", try_parse_json(wrapped))
            .withColumn(
                "event",
                try_variant_get(
                    "document", "$[0]", _to_variant_schema(EVENT_SCHEMA).simpleString()
                ),
            )
            .withColumn("status", _parse_status(sentinel))
            .withColumns(
                {"event": when(is_accepted, event), "line": when(~is_accepted, line)}
            )
            .drop("document")
        )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with VariantType, preserving the struct and array nesting."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_variant_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Recursively cast variant values to `data_type`, returning null on a type mismatch.

    Strings must be JSON strings, and numbers must parse from their text: a plain cast would accept 12.7 or true as a long.
    """
    if isinstance(data_type, StructType):
        fields = (
            _strict_cast(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _strict_cast(element, data_type.elementType)
        )
    text = value.cast("string")
    return (
        when(schema_of_variant(value) == "STRING", text)
        if data_type == StringType()
        else text.try_cast(data_type)
    )


def _parse_status(sentinel: Column) -> Column:
    line, event = col("line"), col("event")
    timestamp, parsed_sentinel = (
        try_variant_get("document", path, "string")
        for path in ("$[0].event_timestamp", "$[1]")
    )
    return (
        when(line.isNull() | (trim(line) == ""), "blank")
        .when(event.isNull() | ~parsed_sentinel.eqNullSafe(sentinel), "not_object")
        .when(event["event_name"].cast("string").isNull(), "no_name")
        .when(
            timestamp.isNotNull()
            & ~(
                timestamp.rlike(r"\A[+-]?[0-9]+\z")
                & timestamp.try_cast("long").isNotNull()
            ),
            "bad_time",
        )
        .otherwise(ACCEPTED)
    )
