"""Queries over incremental bureau deliveries, parsed from the raw lines in the ``bureau_feed`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs import deliveries, etl, serving
from riskframe.operators import feed
from riskframe.operators.cleaning import column_medians, nan_to_null
from riskframe.operators.frames import union_parts
from riskframe.operators.history import HISTORY_FEATURES
from riskframe.operators.scoring import compare_scores
from riskframe.plans.layers import read_raw_tables
from riskframe.plans.portfolio import load_approved_model
from riskframe.policy import APPLICANT_KEY
from riskframe.runtime import run_concurrently, workspace
from riskframe.schemas import BUREAU_CREDITS
from riskframe.sources.lake import Lake
from riskframe.sources.layers import read_layer
from riskframe.sources.tables import read_table


def ingest_bureau_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return each line as a typed credit record or with the reason it was quarantined."""
    ingested_dfs = deliveries.ingest_feed(
        read_table(spark, data_dir, "bureau_feed"), workspace(spark, "feed")
    )
    return union_parts(*ingested_dfs).select(
        "file_path", "line_no", "reject_reason", *BUREAU_CREDITS
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each delivery's values to expose schema drift between deliveries."""
    return feed.infer_feed_schema(
        read_table(spark, data_dir, "bureau_feed", spread=True)
    )


def stack_history_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the base history with all accepted deliveries, without merging or deduplicating."""
    base_df = nan_to_null(read_table(spark, data_dir, "bureau_credits"))
    return union_parts(base_df, _read_accepted_credits(spark, data_dir)).select(
        *BUREAU_CREDITS, "file_path"
    )


def upsert_bureau_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the credit history; ``origin`` marks each row as kept, updated or inserted."""
    root = workspace(spark, "merge")
    deliveries.store_credits(read_table(spark, data_dir, "bureau_credits"), root)
    return deliveries.merge_feed(_read_accepted_credits(spark, data_dir), root)


def refresh_gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's history columns after applying the deliveries, recomputing only the affected applicants."""
    applications_df, credits_df = read_raw_tables(spark, data_dir)
    root = workspace(spark, "refresh")

    def build_layers() -> None:
        etl.write_silver(
            applications_df, credits_df, column_medians(applications_df), root
        )
        etl.silver_to_gold(spark, root)

    run_concurrently(
        spark, build_layers, lambda: deliveries.store_credits(credits_df, root)
    )
    affected_df = deliveries.refresh_history(
        _read_accepted_credits(spark, data_dir), root
    )
    return _flag_refreshed(
        read_layer(spark, Lake(root).gold).select(APPLICANT_KEY, *HISTORY_FEATURES),
        affected_df,
    )


def rescore_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's stored score before and after the deliveries, with any change in risk level."""
    applications_df, credits_df = read_raw_tables(spark, data_dir, spread=True)
    root = workspace(spark, "rescore")
    model = load_approved_model(spark, data_dir)
    before_df, _ = run_concurrently(
        spark,
        lambda: serving.score_portfolio(applications_df, credits_df, model, root),
        lambda: deliveries.store_credits(credits_df, root),
    )
    affected_df = deliveries.refresh_scores(
        _read_accepted_credits(spark, data_dir), applications_df, model, root
    )
    comparison_df = _flag_refreshed(
        compare_scores(before_df, read_layer(spark, Lake(root).scores)), affected_df
    )
    return comparison_df.select(
        APPLICANT_KEY,
        "is_refreshed",
        "probability_before",
        "probability_after",
        "level_change",
    )


def _flag_refreshed(applications_df: DataFrame, affected_df: DataFrame) -> DataFrame:
    flagged_df = applications_df.join(
        affected_df.withColumn("is_refreshed", F.lit(True)), APPLICANT_KEY, "left"
    )
    return flagged_df.fillna({"is_refreshed": False})


def _read_accepted_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.filter_accepted_credits(
        feed.parse_feed(read_table(spark, data_dir, "bureau_feed"))
    )
