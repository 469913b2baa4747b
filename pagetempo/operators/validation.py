"""Validation of the event parameters used by the summary."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from pagetempo.functions import params
from pagetempo.operators.filters import block_pushdown
from pagetempo.operators.summary import extract_reports
from pagetempo.schema import SUMMARY_EVENT_NAMES, SESSION, SUMMARY_PARAMS

CHECKS = [
    *(("repeated_key", key, params.is_repeated) for key in SUMMARY_PARAMS),
    ("malformed_number", "session_engaged", params.is_malformed_number),
]


class InvalidEventError(ValueError):
    """Raised in strict mode when an event has a duplicate parameter key or a malformed number."""


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return the nested events that would fail strict validation, with their errors in `problems`."""
    checked = events.filter(col("event_name").isin(*SUMMARY_EVENT_NAMES)).select(
        "*", _failed_checks()
    )
    return (
        block_pushdown(checked, "failed")
        .filter(_has_failed_check())
        .select(*events.columns, _validation_errors())
    )


def extract_valid_reports(events: DataFrame) -> DataFrame:
    """Return the output of `extract_reports` for events that pass validation."""
    return (
        block_pushdown(extract_reports(events, _failed_checks()), "failed")
        .filter(~_has_failed_check())
        .drop("failed")
    )


@contextmanager
def strict_reports(events: DataFrame) -> Iterator[DataFrame]:
    """Yield the output of `extract_reports`, raising InvalidEventError if a job in the block reads an invalid event.

    Validation needs no extra pass. It runs when the session id is evaluated, so it also covers events without one.
    """
    error_details = to_json(
        struct("event_date", "event_timestamp", _validation_errors())
    )
    error_expr = raise_error(concat(lit("Invalid event: "), error_details))
    session_id = when(_has_failed_check(), error_expr).otherwise(col(SESSION))
    checked = block_pushdown(
        extract_reports(events, _failed_checks(), "event_date"), "failed"
    )
    try:
        yield checked.withColumn(SESSION, session_id).drop("failed", "event_date")
    except Exception as error:
        # Match on the message, because how Spark wraps the error depends on how many stages were running.
        if match := re.search(r"Invalid event: \{.*\}", str(error)):
            raise InvalidEventError(match[0]) from error
        raise


def _failed_checks() -> Column:
    """Return a boolean array with one element per entry in `CHECKS`, true where the event fails the check."""
    return array(
        *(is_invalid(key).eqNullSafe(True) for _, key, is_invalid in CHECKS)
    ).alias("failed")


def _has_failed_check() -> Column:
    return array_contains("failed", True)


def _validation_errors() -> Column:
    errors = [
        when(
            col("failed")[index],
            struct(lit(error_type).alias("problem"), lit(key).alias("param_key")),
        )
        for index, (error_type, key, _) in enumerate(CHECKS)
    ]
    return array_compact(array(*errors)).alias("problems")
