"""Analyze the call logs of A/B trials, in which the same input is sent to both serving routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.clock import elapsed_ms, utc_date, utc_hour
from riskframe.functions.decisions import round_report, scores_match
from riskframe.functions.messages import extract_probability_token
from riskframe.functions.tokens import parse_number_token
from riskframe.operators.frames import with_columns_evaluated_once
from riskframe.policy import API, ENDPOINT

ROUTES = (ENDPOINT, API)
CALL_KEY = ("trial_id", "route", "started_at")
_LATENCY_ACCURACY = 10_000


def parse_calls(calls_df: DataFrame) -> DataFrame:
    """Replace ``reply`` with ``probability`` and ``latency_ms``. Both are null unless the call succeeded."""
    route, reply = F.col("route"), F.col("reply")
    token = F.when(route == ENDPOINT, reply).when(
        route == API, extract_probability_token(reply)
    )
    tokens_df = with_columns_evaluated_once(
        calls_df, token=F.when(F.col("ended_at").isNotNull(), token)
    )
    parsed_df = with_columns_evaluated_once(
        tokens_df, probability=parse_number_token(F.col("token"))
    ).drop("reply", "token")
    latency = elapsed_ms(F.col("started_at"), F.col("ended_at"))
    return parsed_df.withColumn(
        "latency_ms", F.when(F.col("probability").isNotNull(), latency)
    )


def filter_successful_calls(calls_df: DataFrame) -> DataFrame:
    """Parse the calls and keep those that returned a probability."""
    return parse_calls(calls_df).filter(F.col("probability").isNotNull())


def pair_predictions(calls_df: DataFrame) -> DataFrame:
    """Return one row per trial with each route's first prediction, rounded for display, and whether they match."""
    return _aggregate_by_trial(parse_calls(calls_df))


def summarize_ab_trials(trials_df: DataFrame) -> DataFrame:
    """Summarize ``pair_predictions`` output in one row. A trial with only one prediction counts as a mismatch."""
    summary_df = trials_df.agg(*_agreement_aggregates(), *_mean_latency_aggregates())
    return summary_df.withColumn(
        "latency_ratio", F.try_divide("api_mean_ms", "endpoint_mean_ms")
    )


def compute_route_health(calls_df: DataFrame) -> DataFrame:
    """Compute prediction agreement, failed call count and mean latency by trial start hour."""
    distinct_calls_df = (
        parse_calls(calls_df).select(*CALL_KEY, "probability", "latency_ms").distinct()
    )
    trials_df = _aggregate_by_trial(
        distinct_calls_df,
        hour_start=utc_hour(F.min("started_at")),
        failed_calls=F.count_if(F.col("probability").isNull()),
    )
    return trials_df.groupBy("hour_start").agg(
        *_agreement_aggregates(),
        F.sum("failed_calls").alias("failed_calls"),
        *_mean_latency_aggregates(),
    )


def compute_latency_percentiles(calls_df: DataFrame) -> DataFrame:
    """Compute the successful call count, mean latency and approximate p50, p95 and p99 per route and day."""
    percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.95, 0.99], _LATENCY_ACCURACY
    )
    return (
        filter_successful_calls(calls_df)
        .select(*CALL_KEY, "latency_ms")
        .distinct()
        .groupBy("route", utc_date(F.col("started_at")).alias("call_date"))
        .agg(
            F.count("*").alias("call_count"),
            F.avg("latency_ms").alias("mean_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def _aggregate_by_trial(parsed_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Pivot the routes with conditional aggregates in one shuffle. Partial aggregation collapses retries first."""

    def first_successful(route: str, value_col: str) -> Column:
        is_successful = (F.col("route") == route) & F.col("probability").isNotNull()
        return F.min_by(value_col, F.when(is_successful, F.col("started_at")))

    probabilities = {route: first_successful(route, "probability") for route in ROUTES}
    return parsed_df.groupBy("trial_id").agg(
        *(
            round_report(probabilities[route], 4).alias(f"{route}_probability")
            for route in ROUTES
        ),
        F.coalesce(scores_match(*probabilities.values()), F.lit(False)).alias(
            "is_match"
        ),
        *(
            round_report(first_successful(route, "latency_ms"), 1).alias(
                f"{route}_latency_ms"
            )
            for route in ROUTES
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _agreement_aggregates() -> list[Column]:
    is_paired = (
        F.col("endpoint_probability").isNotNull() & F.col("api_probability").isNotNull()
    )
    return [
        F.count("*").alias("trial_count"),
        F.count_if(is_paired).alias("paired_count"),
        F.count_if("is_match").alias("match_count"),
    ]


def _mean_latency_aggregates() -> list[Column]:
    return [F.avg(f"{route}_latency_ms").alias(f"{route}_mean_ms") for route in ROUTES]
