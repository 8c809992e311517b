"""Small synthetic test feeds. Some payloads are intentionally malformed."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from windowaudit.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_PAYLOAD_TEMPLATES = [
    '{{"userId":{key},"time":{time}}}',
    ' {{ "time" : {time} ,\t"userId" : {key} }}\r',
    '{{"meta":{{"time":1,"userId":2}},"time":{time},"userId":{key},"note":"é,\\"ぬ"}}',
    '{{"time":"{time}","userId":{key}}}',
    '{{"time":"{time:+020}","userId":"{key}"}}',
    '{{"time":{time}.0,"userId":{key}}}',
    '{{"time":" {time}","userId":{key}}}',
    '{{"time":{time},"userId":9223372036854775808}}',
    '{{"time":{time},"userId":"Gäst"}}',
    '{{"time":{time},"userId":[{key}]}}',
    '{{"time":{time},"userid":{key}}}',
    '{{"time":null,"userId":{key}}}',
    '{{"time":{time},"userId":{key}',
    '{{"time":{time},"userId":{key}}} x',
    '[{{"time":{time},"userId":{key}}}]',
    "",
    "  ",
    "null",
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows in the feed table's column order. Timestamps are in microseconds."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        {
            column: pa.timestamp("us") if column == "ts" else _TYPES[dtype]
            for column, dtype in columns
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_feed(feed_dir: Path, **tables: list[tuple]) -> str:
    """Write all feed tables to ``feed_dir`` as Parquet. Omitted tables are written empty."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), feed_dir / f"{name}.parquet"
        )
    return str(feed_dir)


def make_arrivals(
    events: list[tuple], first_id: int = 0, source_id: int = 1
) -> list[tuple]:
    """Convert ``(user_id, time_ms)`` pairs to arrival rows for a single source, preserving their order."""
    return [
        (arrival_id, source_id, arrival_id, *event)
        for arrival_id, event in enumerate(events, start=first_id)
    ]


def payload(key: int, time: int) -> str:
    return f'{{"time":{time},"userId":{key}}}'


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate feed tables around the epoch with boundary timestamps, ties, nulls, duplicates and extreme IDs."""
    rng = random.Random(seed)
    keys = [0, -1, 5, 7, 10, 4096, 2**53 + 1, 2**63 - 1, -(2**63)]
    arrivals = _make_edge_case_arrivals(rng, keys)
    events = [
        (key, time, arrival_ms)
        for _, _, arrival_ms, key, time in arrivals
        if key is not None and time is not None
    ]
    messages = _make_edge_case_messages(rng, events)
    backfill_candidates = [(key, time) for key, time, _ in rng.sample(events, 15)]
    new_times = [None, *range(-130_000, 900_000, 65_000)]
    backfill_candidates += [
        (rng.choice([*keys, None, 99]), rng.choice(new_times)) for _ in range(40)
    ]
    day_us = 86_400_000_000
    return {
        "event_arrivals": arrivals,
        "topic_messages": messages,
        "dump_lines": [
            (rng.choice(["a.jsonl", "A.jsonl", ' b, "c"', "_d"]), line_number, text)
            for line_number, (*_, text) in enumerate(messages, start=1)
            if text is not None and rng.random() < 0.9
        ]
        + [
            ("sound.jsonl", 1, payload(5, -1)),
            ("sound.jsonl", 2, payload(5, 1)),
            ("blank.jsonl", 1, ""),
        ],
        "backfill_events": [
            (rng.choice([-3, 2, 10]), *rng.choice(backfill_candidates))
            for _ in range(80)
        ],
        "key_roster": [
            (key, rng.choice([1, 2, 3, 77, None])) for key in [*keys[2:], 11, 12]
        ],
        "triage_labels": [
            (
                label_id,
                key,
                time - time % 60_000,
                rng.choice(["loss", "flood", None]),
                None,
            )
            for label_id, (key, time, _) in enumerate(rng.sample(events, 40))
        ],
        "event_sources": [
            (1, "host", "north"),
            (2, None, "North"),
            (3, None, None),
            (4, "idle", "south"),
        ],
        "audit_settings": [
            ("in place", "", 1, 3, 7_001, "../state", 0),
            ("topic", None, 2, 1, 60_000, None, 3),
            ("no rate", "on", 2, None, 1, None, None),
            ("no slice", None, 1, 3, 0, None, None),
        ],
        "events": [
            (
                rng.randrange(50),
                rng.choice(
                    [
                        None,
                        *(
                            day * day_us + offset_us
                            for day in range(-3, 6)
                            for offset_us in (-1, 0, 999)
                        ),
                    ]
                ),
                rng.choice([None, 1, 1, 1, 1, 2, 2, 3]),
                rng.choice([None, "view", "View"]),
                1.0,
                rng.choice(
                    [
                        None,
                        '{"k": 1}',
                        '{"k":-1,"j":2}',
                        '{"k":"1"}',
                        '{"k":1.0}',
                        "[1]",
                        '{"k":1} x',
                    ]
                ),
            )
            for _ in range(300)
        ]
        + [
            (1, day * day_us, 9, "view", None, None)
            for day in (-3, -2, 0, 1, 2, 3, 4)
            for _ in range(4)
        ],
    }


def _make_edge_case_arrivals(rng: random.Random, keys: list[int]) -> list[tuple]:
    rows = []
    for window in (*range(-4, 6), *range(9, 14)):
        for key in keys:
            for _ in range(rng.choice([0, 0, 1, 2, 3, 3, 3, 3, 3, 4, 5, 7])):
                time = window * 60_000 + rng.choice(
                    [0, 0, 1, 8_000, 30_000, 59_999, rng.randrange(60_000)]
                )
                lag = rng.choice(
                    [
                        0,
                        0,
                        1,
                        1,
                        8_000,
                        8_000,
                        30_000,
                        60_000,
                        60_001,
                        120_000,
                        -1,
                        -60_000,
                    ]
                )
                source = rng.choice([1, 1, 1, 2, 2, 3, -4])
                rows.append(
                    (
                        source,
                        time + lag,
                        *rng.choices(
                            [(key, time), (None, time), (key, None)], [30, 1, 1]
                        )[0],
                    )
                )
    rows += [(1, 10, 5, -(10**15)), (2, 10, 5, -(10**17)), (3, 1_500_000, None, None)]
    return [
        (index - 100, *row)
        for index, row in zip(rng.sample(range(len(rows)), len(rows)), rows)
    ]


def _make_edge_case_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    offsets = {0: -70, 1: 2**40, 7: 0}
    messages = []
    for key, time, arrival_ms in events:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            partition = rng.choice(list(offsets))
            offsets[partition] += rng.choices(
                [1, 2, 64, 10**6], [100 * partition + 8, 1, 1, 1]
            )[0]
            edge_case_payload = rng.choice(_PAYLOAD_TEMPLATES).format(
                key=key, time=time
            )
            text = rng.choices(
                [payload(key, time), edge_case_payload, None], [30, 10, 1]
            )[0]
            appended_us = (
                arrival_ms + rng.choice([-1, 0, 1, 59_999, 60_000, 60_001])
            ) * 1000 + rng.choice([0, 999])
            messages += [
                (partition, offsets[partition], appended_us, text)
            ] * rng.choice([1, 1, 1, 1, 1, 1, 3])
    rng.shuffle(messages)
    return messages
