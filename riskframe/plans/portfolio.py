"""Batch scoring and risk analysis of the application portfolio with the approved model."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.serving import score_portfolio
from riskframe.operators import explanations, scoring
from riskframe.operators.encoding import collapse_rare_categories
from riskframe.operators.history import HISTORY_MISSING_COL
from riskframe.plans.layers import read_raw_tables
from riskframe.policy import APPLICANT_KEY, PROBABILITY_COL
from riskframe.runtime import workspace
from riskframe.sources.baseline import feature_names, read_stored_baseline
from riskframe.sources.models import load_stored_model


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each application's default probability and risk level, using the training-time encoding."""
    applications, credits = read_raw_tables(spark, data_dir, spread=True)
    return score_portfolio(
        applications,
        credits,
        load_approved_model(spark, data_dir),
        workspace(spark, "scores"),
    )


def portfolio_risk_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted risk, observed default rate and exposure by organization type, collapsing rare types."""
    applications, credits = read_raw_tables(spark, data_dir, spread=True)
    collapsed_df = collapse_rare_categories(
        applications, "organization_type", into="organization_group"
    )
    scored_df = scoring.score_applications(
        collapsed_df, credits, load_approved_model(spark, data_dir)
    )
    return scoring.aggregate_portfolio_risk(scored_df, ["organization_group"])


def manual_review_queue(
    spark: SparkSession, data_dir: str, queue_size: int = 20
) -> DataFrame:
    """Return the top ``queue_size`` high-risk applications by score in each branch region for manual review."""
    scored_df = scoring.score_applications(
        *read_raw_tables(spark, data_dir, spread=True),
        load_approved_model(spark, data_dir)
    )
    queue = scoring.build_review_queue(scored_df, ["branch_region"], queue_size)
    return queue.select(
        APPLICANT_KEY,
        "branch_region",
        "queue_no",
        PROBABILITY_COL,
        "amt_credit",
        HISTORY_MISSING_COL,
    )


def stress_risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by risk level before and after multiplying income and credit amount by 5."""
    model = load_approved_model(spark, data_dir)
    return scoring.compute_stress_migration(
        scoring.score_applications(
            *read_raw_tables(spark, data_dir, spread=True), model
        ),
        model,
    )


def explain_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk application's four largest positive feature contributions for manual review."""
    model = load_approved_model(spark, data_dir)
    scored_df = scoring.score_applications(
        *read_raw_tables(spark, data_dir, spread=True), model
    )
    return explanations.explain_high_risk(scored_df, model)


def load_approved_model(spark: SparkSession, data_dir: str) -> scoring.StoredModel:
    """Load the approved model with the feature names from the baseline."""
    return load_stored_model(spark, data_dir).reading(
        feature_names(read_stored_baseline(spark, data_dir))
    )
