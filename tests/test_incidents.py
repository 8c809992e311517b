"""Tests that compare incident grouping with a brute-force connected components search."""

from collections import defaultdict

import pytest

from tests.support import query, rows
from windowaudit.plans.violations import incident_groups


def _brute_force_incidents(data_dir: str) -> list[tuple]:
    sources = defaultdict(list)
    for key, time, source in query(
        data_dir, "SELECT user_id, time_ms, source_id FROM event_arrivals"
    ):
        if key is not None and time is not None:
            sources[time - time % 60000, key].append(source)
    unvisited = {
        node for node, event_sources in sources.items() if len(event_sources) != 3
    }

    def are_adjacent(a, b):
        return (a[1] == b[1] and abs(a[0] - b[0]) == 60000) or (
            a[0] == b[0] and set(sources[a]) & set(sources[b])
        )

    incidents = []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {node for node in unvisited if are_adjacent(member, node)}
            unvisited -= neighbours
            component += neighbours
        keys = {key for _, key in component}
        source_ids = {source for node in component for source in sources[node]}
        incidents.append(
            (
                *min(component),
                max(component)[0] + 60000,
                len(component),
                len(keys),
                len(source_ids),
            )
        )
    return sorted(incidents)


@pytest.mark.parametrize("feed", ["medium_feed", "odd_feed", "empty_feed"])
def test_incidents_match_connected_components_of_violations(spark, request, feed):
    data_dir = request.getfixturevalue(feed)
    assert rows(incident_groups(spark, data_dir)) == _brute_force_incidents(data_dir)
