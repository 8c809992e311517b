"""Reusable DataFrame transformations.

Operators share a few schemas:

* *events* have ``user_id`` and ``time_ms``;
* *arrivals* are events that also have ``arrival_id``, ``source_id`` and ``clock_ms``;
* *messages* have ``partition_id``, ``msg_offset``, ``appended_at`` and ``payload``;
* *stats* have one row per key and ``window_start_ms``, with its ``event_count``.
"""
