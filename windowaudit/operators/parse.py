"""Parse raw JSON text into typed events. All operators support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, timestamp_millis, when

from windowaudit.functions.json import Field, is_simple_json, with_json_fields
from windowaudit.functions.time import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    MINUTE_MS,
    floor_to,
    time_bucket,
)
from windowaudit.functions.verdicts import Mode, is_fail_mode, require
from windowaudit.functions.wire import WIRE_FIELDS


def parse_events(
    rows: DataFrame,
    text_col: str = "payload",
    on_error: Mode = "report",
    fields: tuple[str, str] = WIRE_FIELDS,
) -> DataFrame:
    """Add ``user_id``, ``time_ms`` and ``error`` using strict parsing: both fields must be 64-bit integer literals.

    ``error`` is ``empty``, ``not_object``, ``missing_field``, ``wrong_type`` or null. Rows with an error have a null
    key and time. ``fields`` gives the JSON field names of the time and the key.
    """
    parsed = with_json_fields(rows, text_col, fields, _parse_strict)
    if is_fail_mode(on_error):
        return parsed.filter(
            require(col("error").isNull(), "bad message (%s): %s", "error", text_col)
        )
    return parsed


def coerce_events(
    rows: DataFrame,
    text_col: str = "line_text",
    on_error: Mode = "report",
    fields: tuple[str, str] = WIRE_FIELDS,
) -> DataFrame:
    """Add ``user_id``, ``time_ms`` and ``status`` using lenient parsing, which also accepts quoted integers.

    ``status`` is ``clean`` (two integer literals), ``coerced`` (at least one string) or ``invalid`` (key and time are
    set to null).
    """
    parsed = with_json_fields(rows, text_col, fields, _parse_lenient)
    if is_fail_mode(on_error):
        return parsed.filter(
            require(col("status") != "invalid", "bad line: %s", text_col)
        )
    return parsed


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass strict parsing, with their key and time."""
    return parse_events(messages).filter(col("error").isNull()).drop("error")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail strict parsing, with their ``error``."""
    candidates = messages.filter(~is_simple_json(col("payload"), WIRE_FIELDS))
    return (
        parse_events(candidates)
        .filter(col("error").isNotNull())
        .drop("user_id", "time_ms")
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the dump lines that pass lenient parsing, with their key and time."""
    return coerce_events(lines).filter(col("status") != "invalid").drop("status")


def key_by_field(rows: DataFrame, text_col: str, field: str) -> DataFrame:
    """Extract a top-level JSON field of unknown type into a ``key`` struct that can be used as a grouping key.

    The struct holds the value's ``kind`` and the value itself as ``integer`` or ``string``, so ``7`` and ``"7"``
    are different keys. It is null where the text is not a JSON object.
    """
    field_names = WIRE_FIELDS if field in WIRE_FIELDS else (field,)

    def build_key(shape: Column, *fields: Field) -> Column:
        parts = fields[field_names.index(field)]._asdict()
        key = struct(*[part.alias(name) for name, part in parts.items()])
        return struct(when(shape == "object", key).alias("key"))

    return with_json_fields(rows, text_col, field_names, build_key)


def with_event_time(
    events: DataFrame, time_col: str = "time_ms", window_ms: int = MINUTE_MS
) -> DataFrame:
    """Add ``usable``, ``event_time``, ``bucket``, ``window_start_ms`` and ``window_end_ms``.

    A time is usable if it is within the supported timestamp range. Other rows are kept, with nulls in the derived
    time columns.
    """
    time = when(
        col(time_col).between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), col(time_col)
    )
    return events.withColumns(
        {
            "usable": time.isNotNull(),
            "event_time": timestamp_millis(time),
            "bucket": time_bucket(time, window_ms),
            "window_start_ms": floor_to(time, window_ms),
            "window_end_ms": floor_to(time, window_ms) + window_ms,
        }
    )


def _parse_strict(shape: Column, time: Field, key: Field) -> Column:
    error = (
        when(shape != "object", shape)
        .when((time.kind == "none") | (key.kind == "none"), "missing_field")
        .when((time.kind != "integer") | (key.kind != "integer"), "wrong_type")
    )
    return _build_event_struct(
        error.isNull(), key.integer, time.integer, error.alias("error")
    )


def _parse_lenient(shape: Column, time: Field, key: Field) -> Column:
    def is_coercible(field: Field) -> Column:
        return (field.kind == "integer") | field.quoted_integer().isNotNull()

    is_valid = (shape == "object") & is_coercible(time) & is_coercible(key)
    has_quoted_field = (time.kind == "string") | (key.kind == "string")
    status = (
        when(~is_valid, "invalid").when(has_quoted_field, "coerced").otherwise("clean")
    )
    user_id, time_ms = (
        coalesce(field.integer, field.quoted_integer()) for field in (key, time)
    )
    return _build_event_struct(is_valid, user_id, time_ms, status.alias("status"))


def _build_event_struct(
    is_valid: Column, user_id: Column, time_ms: Column, outcome: Column
) -> Column:
    return struct(
        when(is_valid, user_id).alias("user_id"),
        when(is_valid, time_ms).alias("time_ms"),
        outcome,
    )
