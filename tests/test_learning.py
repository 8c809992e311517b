"""Tests that evaluate the models on held-out data."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.feeds import make_edge_case_tables, write_feed
from tests.support import events, query, rows
from windowaudit.models.behaviour import cluster_keys, compute_key_behaviour
from windowaudit.models.causes import CauseModel, build_violation_features
from windowaudit.plans import learning, sql
from windowaudit.sources.tables import read_arrivals

MIDPOINT_SQL = "(SELECT (min(clock_ms) + max(clock_ms)) / 2 FROM event_arrivals)"


def _read_evaluation(spark, job_dir):
    return spark.read.csv(
        f"{job_dir}/evaluation", header=True, inferSchema=True
    ).first()


def test_saved_model_predicts_causes_for_held_out_keys(spark, job_dir):
    feed = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    actual = rows(learning.classify_violation_cause(spark, feed, job_dir))
    assert [row[:3] for row in actual] == query(
        feed, f"WITH {sql.COUNTS} FROM counts WHERE n <> 3 ORDER BY 1, 2"
    )
    assert all(0 <= row[4] <= 1 for row in actual)

    predicted = {row[:2]: row[3] for row in actual}
    labels = query(
        feed,
        "SELECT user_id, window_start_ms, cause FROM triage_labels WHERE user_id % 5 = 0",
    )
    correct = [
        predicted[key, window] == cause
        for key, window, cause in labels
        if cause and (key, window) in predicted
    ]
    assert len(correct) >= 200 and np.mean(correct) >= 0.8
    assert tuple(_read_evaluation(spark, job_dir)) == (
        len(correct),
        pytest.approx(np.mean(correct)),
    )
    model = CauseModel.load(spark, f"{job_dir}/model")
    assert (
        rows(model.predict(build_violation_features(read_arrivals(spark, feed))))
        == actual
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_feed, tmp_path):
    tables = make_edge_case_tables(seed=1)
    labels = [label for label in tables["triage_labels"] if label[1] % 5]
    labels += [
        (*label[:3], "outage", None)
        for label in tables["triage_labels"]
        if label[1] % 5 == 0
    ][1:]
    relabelled_feed = write_feed(tmp_path, **{**tables, "triage_labels": labels})
    before, after = (
        rows(learning.classify_violation_cause(spark, feed))
        for feed in (odd_feed, relabelled_feed)
    )
    assert before == after


@pytest.mark.parametrize(
    "labelled_key, outcome", [(1, ("loss", 1.0)), (5, (None, None))]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, tmp_path, labelled_key, outcome
):
    feed = write_feed(
        tmp_path,
        event_arrivals=[(1, 1, 0, 1, 0), (2, 1, 0, 5, 0)],
        triage_labels=[(1, labelled_key, 0, "loss", None)],
    )
    assert rows(learning.classify_violation_cause(spark, feed)) == [
        (1, 0, 1, *outcome),
        (5, 0, 1, *outcome),
    ]


def test_clustering_converges_with_low_inertia(spark, medium_feed):
    expected = query(
        medium_feed,
        f"""WITH {sql.COUNTS},
            slow AS (SELECT user_id, avg((clock_ms - time_ms > 60000)::INT) AS share FROM counted GROUP BY 1)
            SELECT user_id, avg((n < 3)::INT), avg((n > 3)::INT), min(share)
            FROM counts JOIN slow USING (user_id) GROUP BY 1 ORDER BY 1""",
    )
    actual = rows(learning.cluster_key_behaviour(spark, medium_feed))
    points = np.array([row[1:4] for row in actual])
    clusters = np.array([row[4] for row in actual])
    assert [row[0] for row in actual] == [row[0] for row in expected] and np.allclose(
        points, [row[1:] for row in expected]
    )

    distances = np.array(
        [
            ((points - points[clusters == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in range(4)
        ]
    )
    assert (distances.argmin(0) == clusters).mean() >= 0.98
    assert distances.min(0).sum() <= 0.6 * ((points - points.mean(0)) ** 2).sum()


@pytest.mark.parametrize(
    "content, distinct", [([(1, 0), (2, 0)], 1), ([(1, 0), (2, 0), *[(3, 0)] * 4], 2)]
)
def test_fewer_distinct_points_than_clusters(spark, content, distinct):
    clusters = [
        row[-1]
        for row in rows(cluster_keys(compute_key_behaviour(events(spark, content))))
    ]
    assert clusters[0] == clusters[1] and len(set(clusters)) == distinct


def test_per_key_waits_outperform_global_baseline(spark, medium_feed, job_dir):
    train, test = defaultdict(list), defaultdict(list)
    lags_sql = f"""SELECT user_id, least(greatest(clock_ms - time_ms, 0), 900000), clock_ms <= {MIDPOINT_SQL}
               FROM event_arrivals SEMI JOIN key_roster USING (user_id) WHERE time_ms IS NOT NULL"""
    for key, lag, is_train in query(medium_feed, lags_sql):
        (train if is_train else test)[key].append(lag)
    actual = rows(learning.learn_key_wait(spark, medium_feed, job_dir))
    roster = query(medium_feed, "SELECT user_id FROM key_roster ORDER BY 1")
    assert [row[:2] for row in actual] == [(key, len(train[key])) for key, in roster]

    def pinball_loss(get_wait):
        residuals = [np.array(values) - get_wait(key) for key, values in test.items()]
        return np.mean(
            [
                np.maximum(0.95 * residual, -0.05 * residual).mean()
                for residual in residuals
            ]
        )

    waits = {key: wait for key, _, wait in actual}
    global_wait = np.percentile(
        np.concatenate(list(train.values())), 95, method="inverted_cdf"
    )
    coverage = np.mean(
        [lag <= waits[key] for key, values in test.items() for lag in values]
    )
    assert 0.9 <= coverage <= 0.98 and pinball_loss(waits.get) <= 0.85 * pinball_loss(
        lambda key: global_wait
    )
    assert _read_evaluation(spark, job_dir)[2:] == pytest.approx(
        (coverage, pinball_loss(waits.get), pinball_loss(lambda key: global_wait))
    )


def test_predicts_wait_for_keys_without_training_data(spark, odd_feed):
    actual = rows(learning.learn_key_wait(spark, odd_feed))
    assert {11, 12} <= {key for key, train_rows, _ in actual if train_rows == 0}
    assert all(0 <= wait <= 900_000 for *_, wait in actual)


def test_nowcast_has_lower_error_than_early_count(spark, medium_feed):
    expected = query(
        medium_feed,
        f"""WITH {sql.COMPLETE_EVENTS}
            SELECT source_id, window_start_ms, count(*) FILTER (clock_ms < window_start_ms + 60000) AS early, count(*)
            FROM counted WHERE window_start_ms + 60000 > {MIDPOINT_SQL} GROUP BY 1, 2 HAVING early > 0 ORDER BY 1, 2""",
    )
    actual = rows(learning.nowcast_window_counts(spark, medium_feed))
    assert [row[:4] for row in actual] == expected
    early, final, predicted = np.array([row[2:] for row in actual]).T
    assert (predicted >= early).all() and np.abs(predicted - final).sum() <= 0.4 * (
        final - early
    ).sum()


def test_late_arrivals_do_not_leak_into_nowcast(spark, odd_feed, tmp_path):
    tables = make_edge_case_tables(seed=1)
    late_arrivals = [(10_000 + n, 1, 1_400_000, 5, 720_000 + n) for n in range(50)]
    augmented_feed = write_feed(
        tmp_path, event_arrivals=tables["event_arrivals"] + late_arrivals
    )
    before, after = (
        rows(learning.nowcast_window_counts(spark, feed))
        for feed in (odd_feed, augmented_feed)
    )
    assert before != after and [row[4] for row in before] == [row[4] for row in after]


@pytest.mark.parametrize(
    "job",
    [
        learning.classify_violation_cause,
        learning.cluster_key_behaviour,
        learning.learn_key_wait,
        learning.nowcast_window_counts,
    ],
)
def test_empty_feed_returns_no_rows(spark, empty_feed, job):
    assert job(spark, empty_feed).collect() == []
