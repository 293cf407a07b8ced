"""Stateless scoring of streaming requests. Each delivery of a request is scored independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.tokens import vector_to_payload
from riskframe.jobs.serving import as_predictions
from riskframe.operators.encoding import FEATURES
from riskframe.operators.requests import answer_requests
from riskframe.operators.scoring import StoredModel
from riskframe.policy import ENDPOINT, PROBABILITY_COL
from riskframe.runtime import run_concurrently
from riskframe.sources.captures import write_captures
from riskframe.sources.lake import Lake
from riskframe.streaming.common import BATCH, cached, read_batches, start, write_batch

RESPONSE_SCHEMA = {
    "request_id": "bigint",
    "route": "string",
    "received_at": "timestamp",
    "reject_reason": "string",
    PROBABILITY_COL: "double",
    "risk_level": "string",
}


def start_scoring(
    requests: DataFrame,
    model: StoredModel,
    root: str,
    capture_percent: float = 100,
    every: str | None = None,
) -> StreamingQuery:
    """Score a request stream, log the predictions, and quarantine invalid requests with their body and reject reason."""
    lake = Lake(root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        logged_input = F.when(F.col("route") == ENDPOINT, F.col("body")).otherwise(
            vector_to_payload(F.col(FEATURES))
        )
        is_rejected = F.col("reject_reason").isNotNull()
        responses_df = answer_requests(batch_df, model).select(
            *RESPONSE_SCHEMA,
            F.when(is_rejected, F.col("body")).alias("body"),
            logged_input.alias("input_data"),
        )
        with cached(responses_df) as cached_df:
            rejected_df = cached_df.filter(is_rejected).select(
                *requests.columns, "reject_reason"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_batch(
                    cached_df.select(*RESPONSE_SCHEMA), lake.answers, batch_id
                ),
                lambda: write_batch(rejected_df, lake.refused_requests, batch_id),
                lambda: write_captures(
                    as_predictions(cached_df),
                    lake.captures,
                    capture_percent,
                    f"stream-{batch_id}",
                ),
            )

    return start(
        requests.writeStream.foreachBatch(process_batch), root, "scoring", every
    )


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per request scored or rejected by ``start_scoring``."""
    return read_batches(spark, Lake(root).answers, RESPONSE_SCHEMA).drop(BATCH)
