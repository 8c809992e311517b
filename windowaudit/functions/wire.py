"""The wire format of an event: ``{"time":1741560612345,"userId":42}``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

# JSON field names of an event, in serialization order.
TIME_FIELD = "time"
KEY_FIELD = "userId"
WIRE_FIELDS = (TIME_FIELD, KEY_FIELD)


def is_complete() -> Column:
    """Check that the key and event time are non-null. Both are required to count or publish an event."""
    return col("user_id").isNotNull() & col("time_ms").isNotNull()


def serialize_event() -> Column:
    """Serialize a complete event as a single line of JSON without whitespace."""
    return concat(
        lit(f'{{"{TIME_FIELD}":'),
        col("time_ms").cast("string"),
        lit(f',"{KEY_FIELD}":'),
        col("user_id").cast("string"),
        lit("}"),
    )
