"""SQL fragments shared by the ``*_SQL`` constants. The named fragments are CTEs for use in a ``WITH`` clause."""


def floor(expr: str, step: int | str = 60000) -> str:
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


def status(actual: str, expected: int | str = 3) -> str:
    return f"CASE WHEN {actual} < {expected} THEN 'under' WHEN {actual} > {expected} THEN 'over' ELSE 'ok' END"


def percentile(expr: str, percent: int) -> str:
    return f"list_sort(list({expr}), 'ASC', 'NULLS LAST')[({percent} * count({expr}) + 99) // 100]"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def json_integer(field: str) -> str:
    """Return SQL that extracts ``field`` from ``doc`` if it is a 64-bit integer literal, and NULL otherwise."""
    return f"CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN {_as_integer(field)} END"


def lenient_json_integer(field: str) -> str:
    is_quoted_int = f"json_type(doc, '$.{field}') = 'VARCHAR' AND regexp_full_match({_as_text(field)}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_quoted_int} THEN {_as_integer(field)} ELSE {json_integer(field)} END"


def counts_cte(events_table: str) -> str:
    return f"counts AS (SELECT user_id, window_start_ms, count(*) AS n FROM {events_table} GROUP BY 1, 2)"


def window_closed_predicate(events_table: str, window_ms: int = 60000) -> str:
    return f"window_start_ms + {window_ms} <= (SELECT max(time_ms) - 60000 FROM {events_table})"


def _as_text(field: str) -> str:
    return f"json_extract_string(doc, '$.{field}')"


def _as_integer(field: str) -> str:
    return f"try_cast({_as_text(field)} AS BIGINT)"


ROSTER_SIZE = "(SELECT count(*) FROM key_roster)"

TIMED_ARRIVALS = f"timed AS (SELECT *, {floor('time_ms')} AS window_start_ms FROM event_arrivals WHERE time_ms IS NOT NULL)"

COMPLETE_EVENTS = (
    f"{TIMED_ARRIVALS}, counted AS (SELECT * FROM timed WHERE user_id IS NOT NULL)"
)

COUNTS = f"{COMPLETE_EVENTS}, {counts_cte('counted')}"

WATERMARKED_ARRIVALS = f"""marked AS (
    SELECT *, {floor('time_ms')} AS window_start_ms,
           greatest(0, max(time_ms) OVER (PARTITION BY source_id ORDER BY clock_ms, arrival_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS high_mark
    FROM event_arrivals)"""

MESSAGES = f"""parsed AS (
    SELECT *, {json_integer('userId')} AS user_id, {json_integer('time')} AS time_ms,
           {floor('epoch_us(appended_at)', 1000)} // 1000 AS appended_ms
    FROM (SELECT *, {json_object('payload')} AS doc FROM topic_messages)),
valid AS (SELECT *, {floor('time_ms')} AS window_start_ms
          FROM parsed WHERE user_id IS NOT NULL AND time_ms IS NOT NULL),
published AS (SELECT DISTINCT * FROM valid)"""

LINES = f"""coerced AS (
    SELECT *, {lenient_json_integer('userId')} AS user_id, {lenient_json_integer('time')} AS time_ms,
           user_id IS NOT NULL AND time_ms IS NOT NULL AS sound
    FROM (SELECT *, {json_object('line_text')} AS doc FROM dump_lines)),
dumped AS (SELECT *, {floor('time_ms')} AS window_start_ms, time_ms // 60000 AS bucket FROM coerced WHERE sound)"""

VERDICTS = f"""verdicts AS (
    SELECT window_start_ms, count(*) AS key_count, sum(n)::BIGINT AS event_count,
           count(*) FILTER (n < 3) AS keys_under, count(*) FILTER (n > 3) AS keys_over,
           count(*) FILTER (n > 4) AS keys_over_cap, {status('count(*)', ROSTER_SIZE)} AS key_status,
           count(*) = {ROSTER_SIZE} AND bool_and(n = 3) AS passed
    FROM counts GROUP BY 1)"""
