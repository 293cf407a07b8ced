"""Test queries on small tables against hand-computed expected values."""

import json
import math
from datetime import date

import pytest
from riskframe.operators.ensembles import Ensemble, Node
from riskframe.operators.explanations import explain_high_risk
from riskframe.operators.scoring import StoredModel
from riskframe.plans import candidates, drift, routes
from riskframe.runtime import create_local_table
from tests.support import assert_same_rows, parse_utc, make_capture_line, rows, table

AMOUNT_STATISTICS = {
    "name": "amount",
    "inferred_type": "Fractional",
    "numerical_statistics": {"mean": 10, "std_dev": 2},
}
BASELINE = [("statistics.json", json.dumps({"features": [AMOUNT_STATISTICS]}))]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(**tables):
        for name, records in tables.items():
            table(spark, name, records).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def make_capture_rows(*events):
    lines = (
        make_capture_line(payload, time=f"2026-03-{time}:00Z")
        for time, payload in events
    )
    return [
        ("log.jsonl", line_no, parse_utc("2026-03-09"), line)
        for line_no, line in enumerate(lines, 1)
    ]


def scores(*targets_and_probabilities):
    return [
        (row_id, "model", *pair)
        for row_id, pair in enumerate(targets_and_probabilities)
    ]


def test_auc_standard_error(spark, folder_of):
    # The defaults outrank 1 and 2/3 of the non-defaults (variance 1/18).
    # The non-defaults are outranked by 1/2, 1 and 1 of the defaults (variance 1/12).
    data_dir = folder_of(
        candidate_scores=scores((1, 0.9), (1, 0.4), (0, 0.6), (0, 0.2), (0, 0.1))
    )
    actual = rows(
        candidates.auc_confidence(spark, data_dir),
        "auc",
        "standard_error",
        "clears_gate",
    )
    assert_same_rows(actual, [(5 / 6, math.sqrt(1 / 18 / 2 + 1 / 12 / 3), False)])


def test_tied_scores_share_a_decile(spark, folder_of):
    valid_scores = (1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (1, 0.1)
    data_dir = folder_of(candidate_scores=scores(*valid_scores, (None, 0.7), (1, -1.0)))
    assert_same_rows(
        rows(candidates.score_deciles(spark, data_dir).drop("candidate")),
        [
            (1, 1, 1, 0.9, 1.0, 1 / 3),
            (3, 2, 1, 0.5, 0.5, 2 / 3),
            (7, 1, 0, 0.2, 0.0, 2 / 3),
            (9, 1, 1, 0.1, 1.0, 1.0),
        ],
    )


def test_hour_without_drift_or_data_ends_drift_episode(spark, folder_of):
    events = [
        ("05T23:10", "16"),
        ("05T23:50", "20"),
        ("06T00:00", "0"),
        ("06T01:00", "16"),
        ("06T02:00", "30"),
    ]
    lines = make_capture_rows(*events, ("06T03:00", "nan"), ("06T04:00", "17"))
    assert rows(
        drift.drift_episodes(
            spark, folder_of(capture_lines=lines, baseline_files=BASELINE)
        )
    ) == [
        (
            "amount",
            parse_utc("2026-03-05T23:00"),
            parse_utc("2026-03-06T00:00"),
            2,
            3,
            5.0,
        ),
        (
            "amount",
            parse_utc("2026-03-06T02:00"),
            parse_utc("2026-03-06T02:00"),
            1,
            1,
            10.0,
        ),
        (
            "amount",
            parse_utc("2026-03-06T04:00"),
            parse_utc("2026-03-06T04:00"),
            1,
            1,
            3.5,
        ),
    ]


def test_distribution_drift_computes_ks_statistic(spark, folder_of):
    # At value 2, the empirical CDF is 0.5 for the reference data and 0 for the first day.
    data_dir = folder_of(
        holdout_lines=[(value, f"0,{value}" + ",0" * 189) for value in (1, 2, 3, 4)],
        capture_lines=make_capture_rows(
            ("05T10:00", "3"), ("05T11:00", "3"), ("05T12:00", "9"), ("06T10:00", "")
        ),
        baseline_files=BASELINE,
    )
    assert rows(drift.distribution_drift(spark, data_dir)) == [
        (date(2026, 3, 5), 0, "amount", 3, 4, 0.5),
        (date(2026, 3, 6), 0, "amount", 0, 4, None),
    ]


def test_trial_is_assigned_to_hour_of_first_call(spark, folder_of):
    def make_call(trial_id, route, start_time, end_fraction, probability):
        response = (
            str(probability)
            if route == "endpoint"
            else json.dumps({"probability_of_default": probability})
        )
        started_at = parse_utc(f"2026-03-05T{start_time}")
        ended_at = end_fraction and parse_utc(f"2026-03-05T{start_time}{end_fraction}")
        return trial_id, route, started_at, ended_at, parse_utc("2026-03-06"), response

    timed_out_call = make_call(1, "api", "10:59:00", None, 0.5)
    calls = [
        timed_out_call,
        timed_out_call,
        make_call(1, "api", "11:01:00", ".600", 0.5),
        make_call(1, "endpoint", "11:00:00", ".100", 0.5),
    ]
    calls += [
        make_call(2, "api", "10:00:00", ".800", 0.9),
        make_call(2, "endpoint", "10:00:00", ".200", 0.1),
    ]
    data_dir = folder_of(
        ab_calls=[*calls, make_call(3, "endpoint", "11:30:00", ".050", 0.1)]
    )
    assert rows(routes.route_health_hourly(spark, data_dir)) == [
        (parse_utc("2026-03-05T10:00"), 2, 2, 1, 1, 150.0, 700.0),
        (parse_utc("2026-03-05T11:00"), 1, 0, 0, 0, 50.0, None),
    ]


def test_change_in_mean_leaf_value_is_attributed_to_split_feature(spark):
    # In the first tree, the mean leaf value is (-4 - 4 + 2 + 6) / 4 = 0 at the root and 4 at its right child.
    # At the root of the second tree, it is (1 + 3 * 0) / 4.
    first_tree = (
        Node(0, 1.0, 1, 2, 2),
        Node(leaf=-4.0),
        Node(1, 1.0, 3, 4, 3),
        Node(leaf=2.0),
        Node(leaf=6.0),
    )
    second_tree = (Node(2, 1.0, 1, 2, 1), Node(leaf=0.0), Node(leaf=1.0))
    model = StoredModel(
        1,
        "small",
        Ensemble((first_tree, second_tree, (Node(leaf=0.5),))),
        {},
        ["debt", "age", "late"],
    )
    records = [(1, [0.0, 0.0, 0.0], "low"), (2, [0.0, 5.0, 0.0], "low")]
    records += [(3, [None, 0.0, 0.0], "high"), (4, [7.0, 5.0, 1.0], "high")]
    scored_df = create_local_table(
        spark, records, "sk_id_curr long, features array<double>, risk_level string"
    )
    reasons_df = explain_high_risk(
        scored_df.selectExpr("*", "0.9D AS probability_of_default"), model
    )
    assert rows(reasons_df.drop("probability_of_default")) == [
        (3, 1, 0, "debt", None, 4.0),
        (4, 1, 0, "debt", 7.0, 4.0),
        (4, 2, 1, "age", 5.0, 2.0),
        (4, 3, 2, "late", 1.0, 0.75),
    ]
