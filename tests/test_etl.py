"""Tests for cleaning, the credit history rollup and the ETL jobs from raw CSV files to Gold."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from riskframe.operators import cleaning, history
from riskframe.plans.layers import read_raw_tables
from riskframe.plans.layers_sql import GOLD, HISTORY_ROLLUP
from riskframe.policy import LOW_SIGNAL_COLUMNS
from riskframe.sources import files
from tests.support import rows, table


def test_missing_scores_are_flagged_and_imputed_with_lower_median(spark):
    scores = [1.0, 2.0, 3.0, 4.0, None, math.nan]
    raw_df = table(
        spark,
        "applications",
        [{"sk_id_curr": n, "ext_source_1": score} for n, score in enumerate(scores)],
    )
    medians = cleaning.column_medians(raw_df)
    cleaned_df = cleaning.clean_applications(raw_df, medians)

    assert (
        medians
        == cleaning.column_medians(raw_df, relative_error=0.01)
        == {"ext_source_1": 2.0, "ext_source_3": None}
    )
    assert (
        cleaning.recover_applied_medians(cleaned_df)
        == cleaning.recover_applied_medians(cleaned_df.filter("sk_id_curr < 4"))
        == medians
    )
    imputed_rows = rows(
        cleaned_df, "sk_id_curr", "ext_source_1", "ext_source_1_missing"
    )
    assert imputed_rows[3:] == [(3, 4.0, 0), (4, 2.0, 1), (5, 2.0, 1)]
    assert set(rows(cleaned_df, "ext_source_3", "ext_source_3_missing")) == {(None, 1)}
    categories = rows(cleaned_df, "occupation_type", "name_type_suite", "income_type")
    assert set(categories) == {("Desconocido", "Unaccompanied", None)}
    assert len(LOW_SIGNAL_COLUMNS) == 51 and len(cleaned_df.columns) == 48


def test_gold_distinguishes_missing_history_from_history_with_null_values(spark):
    raw_df = table(spark, "applications", [{"sk_id_curr": n} for n in (1, 2, 3)])
    credits_df = table(
        spark,
        "bureau_credits",
        [
            {
                "sk_id_curr": 1,
                "sk_id_bureau": 10,
                "credit_active": "Closed",
                "credit_day_overdue": 0,
            },
            {
                "sk_id_curr": 1,
                "sk_id_bureau": 11,
                "credit_active": "active",
                "credit_day_overdue": 10,
            },
            {"sk_id_curr": 2},
            {"sk_id_curr": 99, "sk_id_bureau": 12},
        ],
    )
    gold_df = history.build_gold(*history.build_silver(raw_df, credits_df))
    assert rows(gold_df, "sk_id_curr", *history.HISTORY_FEATURES) == [
        (1, 2, 10, 5.0, 0, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_conditional_active_count_matches_filter_and_join(spark, awkward_tables):
    _, credits_df = read_raw_tables(spark, awkward_tables)
    active_counts = dict(
        rows(
            history.filter_active(credits_df)
            .groupBy("sk_id_curr")
            .agg(F.count("sk_id_bureau"))
        )
    )
    rollup_counts = rows(
        history.rollup_history(credits_df), "sk_id_curr", "bureau_active_count"
    )
    assert rollup_counts == [
        (applicant_id, active_counts.get(applicant_id, 0))
        for applicant_id, _ in rollup_counts
    ]
