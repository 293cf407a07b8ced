"""Stream-stream join of endpoint and API call logs. Each log is expected to arrive in ``logged_at`` order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.clock import shift_timestamp
from riskframe.functions.decisions import scores_match
from riskframe.operators.routes import filter_successful_calls
from riskframe.policy import API, ENDPOINT, FRESHNESS_WINDOW
from riskframe.schemas import to_ddl
from riskframe.sources.lake import Lake
from riskframe.sources.layers import read_layer
from riskframe.streaming.common import interval, start, thin_copies

PAIR_SCHEMA = {
    "trial_id": "bigint",
    "endpoint_started_at": "timestamp",
    "api_started_at": "timestamp",
    "endpoint_probability": "double",
    "api_probability": "double",
    "endpoint_latency_ms": "double",
    "api_latency_ms": "double",
    "is_match": "boolean",
}
MAX_GAP = timedelta(minutes=5)
_TIME_BUCKET_SECONDS = 1_800


def pair_calls(
    endpoint_calls: DataFrame,
    api_calls: DataFrame,
    max_gap: timedelta = MAX_GAP,
    max_delay: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Join successful endpoint and API calls of the same trial that started at most ``max_gap`` apart.

    Supports batch and streaming DataFrames. The join key includes a 30-minute time bucket, so a trial ID
    that is reused all day neither skews a single task nor causes an all-pairs comparison of its calls.
    """
    endpoint_df = _prepare_route_calls(endpoint_calls, ENDPOINT, max_delay)
    api_df = _prepare_route_calls(api_calls, API, max_delay)
    endpoint_start = F.col("endpoint_started_at")
    api_start = F.col("api_started_at")
    candidate_buckets = F.sequence(
        _get_time_bucket(shift_timestamp(api_start, -max_gap)),
        _get_time_bucket(shift_timestamp(api_start, max_gap)),
    )
    gap = F.expr(f"INTERVAL {interval(max_gap)}")
    join_condition = (
        (F.col("endpoint_trial_id") == F.col("api_trial_id"))
        & (F.col("endpoint_slot") == F.col("api_slot"))
        & api_start.between(endpoint_start - gap, endpoint_start + gap)
    )
    return (
        endpoint_df.withColumn("endpoint_slot", _get_time_bucket(endpoint_start))
        .join(
            api_df.withColumn("api_slot", F.explode(candidate_buckets)), join_condition
        )
        .withColumnRenamed("endpoint_trial_id", "trial_id")
        .withColumn(
            "is_match",
            scores_match(F.col("endpoint_probability"), F.col("api_probability")),
        )
        .select(*PAIR_SCHEMA)
    )


def start_pairing(
    endpoint_calls: DataFrame, api_calls: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends each pair to a Parquet table once both calls have been logged."""
    writer = (
        pair_calls(endpoint_calls, api_calls)
        .writeStream.format("parquet")
        .option("path", Lake(root).route_pairs)
    )
    return start(writer, root, "route_pairs", every)


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read the call pairs committed by ``start_pairing``."""
    return read_layer(spark, Lake(root).route_pairs, to_ddl(PAIR_SCHEMA))


def _prepare_route_calls(
    calls: DataFrame, route: str, max_delay: timedelta
) -> DataFrame:
    is_on_time = (F.col("route") == route) & (
        F.col("logged_at") <= shift_timestamp(F.col("started_at"), max_delay)
    )
    columns = ("trial_id", "started_at", "probability", "latency_ms")
    # Add one second: Spark drops rows exactly at the watermark, but a call exactly ``max_delay`` late is still valid.
    watermark_delay = interval(max_delay + timedelta(seconds=1))
    successful_df = filter_successful_calls(calls.filter(is_on_time)).select(
        *(F.col(name).alias(f"{route}_{name}") for name in columns)
    )
    return (
        thin_copies(successful_df)
        .withWatermark(f"{route}_started_at", watermark_delay)
        .dropDuplicates([f"{route}_trial_id", f"{route}_started_at"])
    )


def _get_time_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / _TIME_BUCKET_SECONDS)
