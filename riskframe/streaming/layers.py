"""Incremental updates to the Silver and Gold tables from streams of credits and applications."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.cleaning import FillValues, clean_applications, drop_low_signal
from riskframe.operators.history import (
    build_gold,
    merge_histories,
    build_mergeable_history,
)
from riskframe.operators.joins import filter_by_keys
from riskframe.policy import APPLICANT_KEY
from riskframe.runtime import materialize
from riskframe.sources.lake import Lake
from riskframe.sources.layers import has_layer, read_layer
from riskframe.streaming.common import start_keyed_updates


def start_history_rollup(
    credits_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge incoming credits into the existing Silver history aggregates.

    The stored aggregates are the only state, so late-arriving credits are never dropped.
    """
    path = Lake(root).silver_history

    def merge_credits(batch_df: DataFrame) -> DataFrame:
        spark = batch_df.sparkSession
        if not has_layer(spark, path):
            return build_mergeable_history(batch_df)
        increment_df = materialize(build_mergeable_history(batch_df))
        existing_df = filter_by_keys(
            read_layer(spark, path, bookkeeping=True),
            increment_df.select(APPLICANT_KEY),
        )
        return merge_histories(increment_df, existing_df)

    return start_keyed_updates(
        credits_df, merge_credits, path, root, "history_rollup", trigger_interval
    )


def start_applications_to_gold(
    raw_df: DataFrame,
    fill_values: FillValues,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming applications with fixed fill values, join their history aggregates and upsert them into Gold.

    A stream-static join would shuffle the entire Silver history for every batch, so the current history is
    filtered by the batch's keys instead. Gold is never read; a redelivered application replaces its existing row.
    """
    lake = Lake(root)

    def enrich_with_history(batch_df: DataFrame) -> DataFrame:
        cleaned_df = materialize(clean_applications(batch_df, fill_values))
        history_df = read_layer(batch_df.sparkSession, lake.silver_history)
        return build_gold(
            cleaned_df, filter_by_keys(history_df, cleaned_df.select(APPLICANT_KEY))
        )

    return start_keyed_updates(
        drop_low_signal(raw_df),
        enrich_with_history,
        lake.gold,
        root,
        "applications_to_gold",
        trigger_interval,
    )
