"""Experiments that train and evaluate multiple models. The models in an experiment are trained concurrently.

``gold_df`` is read many times, so it should be a stored or materialized table.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.operators.cleaning import recover_applied_medians
from riskframe.operators.encoding import FeatureLayout, feature_matrix
from riskframe.operators.ensembles import Ensemble
from riskframe.operators.history import HISTORY_FEATURES
from riskframe.operators.metrics import SCORE_COL, classification_metrics
from riskframe.operators.splitting import (
    stratified_folds,
    stratified_split,
    train_and_test,
)
from riskframe.operators.training import (
    Boosting,
    FittedModel,
    fit_models,
    predict,
    score_groups,
    train_classifier,
)
from riskframe.policy import APPLICANT_KEY, LABEL_COL, PROBABILITY_COL
from riskframe.runtime import create_local_table, run_concurrently

# An experiment trains up to five models, so each uses a tenth of the production model's boosting rounds.
EXPERIMENT_PARAMS = Boosting(rounds=20)


class TrialResult(NamedTuple):
    """A fitted classifier and its metrics on held-out data."""

    classifier: Ensemble
    metrics: Row


def evaluate_classifier(features_df: DataFrame, classifier: Ensemble) -> Row:
    """Compute ``classification_metrics`` for a classifier on a feature matrix."""
    return classification_metrics(predict(features_df, classifier, SCORE_COL)).first()


def compute_out_of_fold_scores(
    unimputed_gold_df: DataFrame,
    num_folds: int = 5,
    params: Boosting = EXPERIMENT_PARAMS,
) -> DataFrame:
    """Score each application with a model whose trees, medians and vocabulary were fitted on the other folds."""
    folds_df = stratified_folds(unimputed_gold_df, num_folds)
    train_folds = [
        [train_fold for train_fold in range(num_folds) if train_fold != fold]
        for fold in range(num_folds)
    ]
    models = fit_models(folds_df, "fold", train_folds, params)
    return score_groups(folds_df, "fold", models).select(
        APPLICANT_KEY, LABEL_COL, "fold", PROBABILITY_COL
    )


def evaluate_history_feature_gain(
    gold_df: DataFrame, params: Boosting = EXPERIMENT_PARAMS
) -> DataFrame:
    """Compare test AUC with and without the credit-history features on the same split."""
    train_df, test_df = train_and_test(stratified_split(gold_df))
    full_layout = FeatureLayout.fit(gold_df)
    layouts = {
        "with_history": full_layout,
        "application_only": full_layout.without(HISTORY_FEATURES),
    }
    trials = _run_trials(
        train_df, test_df, [(layout, params) for layout in layouts.values()]
    )
    train_count = train_df.count()
    baseline_auc = trials[-1].metrics.auc
    rows = [
        (name, layout.width, train_count, trial.metrics.row_count, trial.metrics.auc)
        for (name, layout), trial in zip(layouts.items(), trials)
    ]
    schema = "feature_set string, feature_count int, train_rows bigint, test_rows bigint, auc double"
    return create_local_table(gold_df.sparkSession, rows, schema).withColumn(
        "auc_gain", F.col("auc") - F.lit(baseline_auc)
    )


def compare_class_weights(
    gold_df: DataFrame, params: Boosting = EXPERIMENT_PARAMS
) -> DataFrame:
    """Compare test metrics with and without upweighting the positive class (defaults) on the same split."""
    train_df, test_df = train_and_test(stratified_split(gold_df))
    layout = FeatureLayout.fit(gold_df)
    weights = {"weighted": params.positive_weight, "unweighted": 1.0}
    trials = _run_trials(
        train_df,
        test_df,
        [(layout, replace(params, positive_weight=w)) for w in weights.values()],
    )
    rows = [
        (
            name,
            weight,
            metrics.row_count,
            metrics.default_count,
            metrics.auc,
            metrics.recall,
            metrics.precision,
        )
        for (name, weight), (_, metrics) in zip(weights.items(), trials)
    ]
    schema = (
        "weighting string, positive_weight double, test_rows bigint, test_defaults bigint, "
        "auc double, recall double, precision double"
    )
    return create_local_table(gold_df.sparkSession, rows, schema)


def tune_hyperparameters(
    gold_df: DataFrame,
    max_depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.05, 0.1),
    params: Boosting = EXPERIMENT_PARAMS,
) -> tuple[DataFrame, FittedModel]:
    """Grid-search max depth and learning rate on a validation set, evaluating only the best model on the test set.

    Returns one row per parameter combination, and the best model. Ties go to the lower depth, then learning rate.
    """
    train_df, test_df = train_and_test(stratified_split(gold_df))
    fit_df, validation_df = train_and_test(stratified_split(train_df))
    layout = FeatureLayout.fit(gold_df)
    param_grid = sorted(product(max_depths, learning_rates))
    trials = _run_trials(
        fit_df,
        validation_df,
        [
            (layout, replace(params, max_depth=d, learning_rate=r))
            for d, r in param_grid
        ],
    )

    best_classifier = max(trials, key=lambda trial: trial.metrics.auc or 0.0).classifier
    fit_count = fit_df.count()
    test_auc = evaluate_classifier(feature_matrix(test_df, layout), best_classifier).auc
    rows = [
        (
            *param_values,
            fit_count,
            metrics.row_count,
            metrics.auc,
            classifier is best_classifier,
            test_auc if classifier is best_classifier else None,
        )
        for param_values, (classifier, metrics) in zip(param_grid, trials)
    ]
    schema = (
        "max_depth int, learning_rate double, fit_rows bigint, validation_rows bigint, "
        "validation_auc double, is_best boolean, test_auc double"
    )
    return create_local_table(gold_df.sparkSession, rows, schema), FittedModel(
        best_classifier, layout, recover_applied_medians(gold_df)
    )


def _run_trials(
    train_df: DataFrame,
    test_df: DataFrame,
    trial_configs: Sequence[tuple[FeatureLayout, Boosting]],
) -> list[TrialResult]:
    train_count = train_df.count()

    def run_trial(layout: FeatureLayout, params: Boosting) -> TrialResult:
        classifier = train_classifier(
            feature_matrix(train_df, layout), params.sized_for(train_count)
        )
        return TrialResult(
            classifier, evaluate_classifier(feature_matrix(test_df, layout), classifier)
        )

    return run_concurrently(
        train_df.sparkSession,
        *(partial(run_trial, *config) for config in trial_configs)
    )
