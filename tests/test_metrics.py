"""Test classification metrics and calibration against hand-computed and brute-force results."""

import numpy as np
import pytest

from riskframe.operators import metrics
from riskframe.operators.calibration import calibrate
from riskframe.plans import candidates, candidates_sql
from riskframe.runtime import create_local_table
from tests.support import assert_matches_sql, rows, run_sql

SCORE_SCHEMA = "name string, target int, probability double"


def pairwise_auc(targets, scores):
    differences = np.subtract.outer(scores[targets == 1], scores[targets == 0])
    return (np.sign(differences).mean() + 1) / 2


@pytest.fixture(scope="module")
def score_sets():
    rng = np.random.default_rng(3)
    targets = (rng.random(6_000) < 0.2).astype(int)
    base_scores = 1 / (1 + np.exp(-rng.normal(targets)))
    return targets, {
        "spread": base_scores,
        "crowded": 0.3 + base_scores * 1e-9,
        "few_values": np.floor(base_scores * 4) / 4,
        "one_heavy_value": np.where(rng.random(6_000) < 0.5, 0.5, base_scores),
        "constant": np.full(6_000, 0.08),
    }


@pytest.fixture
def scored(spark, score_sets):
    targets, scores_by_name = score_sets
    return create_local_table(
        spark,
        [
            (name, *pair)
            for name, scores in scores_by_name.items()
            for pair in zip(targets, scores)
        ],
        SCORE_SCHEMA,
    )


def test_auc_gives_ties_half_credit_and_threshold_is_inclusive(spark):
    scores_df = create_local_table(
        spark,
        [("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)],
        SCORE_SCHEMA,
    )
    assert rows(
        metrics.classification_metrics(scores_df), "auc", "recall", "precision"
    ) == [(0.875, 1.0, 2 / 3)]
    assert rows(
        metrics.classification_metrics(scores_df.limit(0)), "row_count", "auc", "recall"
    ) == [(0, None, 0.0)]


def test_quality_gate_auc_threshold_is_inclusive(spark):
    reports_df = create_local_table(spark, [(0.70,), (0.699,), (None,)], "auc double")
    assert rows(metrics.apply_quality_gate(reports_df)) == [
        (0.70, "PendingManualApproval")
    ]


def test_partitioned_auc_matches_pairwise_auc(many_partitions, score_sets, scored):
    targets, scores_by_name = score_sets
    expected = {
        name: pairwise_auc(targets, scores) for name, scores in scores_by_name.items()
    }
    actual = dict(rows(metrics.classification_metrics(scored, ["name"]), "name", "auc"))
    assert actual == pytest.approx(expected, abs=1e-12)


def test_approximate_auc_is_within_tolerance_for_tied_and_clustered_scores(
    many_partitions, score_sets, scored
):
    targets, scores_by_name = score_sets
    assert rows(metrics.approximate_auc(scored, ["name"])) == [
        (
            name,
            targets.sum(),
            (1 - targets).sum(),
            pytest.approx(pairwise_auc(targets, scores_by_name[name]), abs=0.005),
        )
        for name in sorted(scores_by_name)
    ]


def test_candidate_approximate_auc_is_close_to_exact_auc(spark, any_tables):
    exact = dict(
        rows(candidates.candidate_metrics(spark, any_tables), "candidate", "auc")
    )
    estimated = dict(
        rows(candidates.approx_auc(spark, any_tables), "candidate", "approx_auc")
    )
    assert estimated == pytest.approx(exact, abs=0.005)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (candidates.roc_curve, candidates_sql.ROC_POINTS),
        (candidates.score_deciles, candidates_sql.GAINS_TABLE),
        (candidates.threshold_for_recall, candidates_sql.RECALL_THRESHOLDS),
    ],
    ids=["roc_curve", "score_deciles", "threshold_for_recall"],
)
def test_curves_match_sql_when_candidate_spans_multiple_partitions(
    spark, many_partitions, small_tables, query, statement
):
    assert_matches_sql(query(spark, small_tables), statement, small_tables)


def assert_is_optimum(targets, scores, intercept, slope, loss):
    clipped = np.clip(scores, 0.000001, 0.999999)
    logits = np.log(clipped / (1 - clipped))
    margins = intercept + slope * logits
    residuals = targets - np.exp(-np.logaddexp(0, -margins))
    assert (
        abs(residuals.mean()) < 1e-7
        and abs((residuals * (logits - logits.mean()) / logits.std()).mean()) < 1e-7
    )
    assert loss == pytest.approx(np.logaddexp(0, (1 - 2 * targets) * margins).mean())


def test_calibration_converges_to_maximum_likelihood(score_sets, scored):
    targets, scores_by_name = score_sets
    fits = {name: fit for name, _, *fit in rows(calibrate(scored, "name"))}
    assert fits.pop("constant") == [None, None, None] and len(fits) == 4
    for name, fit in fits.items():
        assert_is_optimum(targets, scores_by_name[name], *fit)


def test_calibration_requires_overlapping_classes(spark):
    cases = {
        "barely_overlapping": [
            (0, 0.0),
            *[(0, 0.2)] * 500,
            (1, 0.49),
            (0, 0.5),
            *[(1, 0.8)] * 20,
            (1, 1.0),
        ],
        "one_class": [(0, 0.1), (0, 0.9)],
        "reversed": [(1, 0.1), (0, 0.9)],
        "touching": [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
    }
    scores_df = create_local_table(
        spark,
        [(name, *pair) for name, pairs in cases.items() for pair in pairs],
        SCORE_SCHEMA,
    )
    overlapping_fit, *other_fits = rows(calibrate(scores_df, "name"))
    assert_is_optimum(*np.array(cases["barely_overlapping"]).T, *overlapping_fit[2:])
    assert [fit[2:] for fit in other_fits] == [(None, None, None)] * 3


def test_candidate_calibration_converges_to_maximum_likelihood(spark, small_tables):
    valid_scores = run_sql(candidates_sql.VALID_SCORES, small_tables).to_pandas()
    fits = rows(candidates.calibrate_scores(spark, small_tables))
    assert {name for name, _, intercept, *_ in fits if intercept is None} == {
        "fallback",
        "pilot",
    }
    for name, row_count, *fit in fits:
        candidate_scores = valid_scores[valid_scores.candidate == name]
        assert row_count == len(candidate_scores)
        if fit[0] is not None:
            assert_is_optimum(
                candidate_scores.target.to_numpy(),
                candidate_scores.probability.to_numpy(),
                *fit,
            )
