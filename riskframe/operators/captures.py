"""Parse raw capture log lines, with their ``file_path`` and ``modified_at``, into typed records and values.

Lines are processed independently and reduced by partial aggregation. No step requires an entire file, hour
or day in a single task.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import (
    elapsed_ms,
    is_recent,
    parse_timestamp,
    utc_date,
    utc_hour,
)
from riskframe.functions.decisions import predicted_class, scores_match
from riskframe.functions.messages import parse_json_object
from riskframe.functions.tokens import (
    INVALID_VALUE,
    has_bad_token,
    is_missing,
    payload_to_vector,
    parse_number_token,
    slice_tokens,
)
from riskframe.operators.frames import with_columns_evaluated_once
from riskframe.operators.scoring import StoredModel
from riskframe.policy import CAPTURE_SUFFIX, FRESHNESS_WINDOW

CAPTURE_RECORD_SCHEMA = """struct<
    captureData: struct<endpointInput: struct<data: string>, endpointOutput: struct<data: string>>,
    eventMetadata: struct<eventId: string, inferenceTime: string>>"""
_BUCKETS_PER_PERCENT = 10_000


def filter_completed_files(lines: DataFrame) -> DataFrame:
    """Keep lines from completed files. Files that are still being written have a different suffix."""
    return lines.filter(F.col("file_path").endswith(CAPTURE_SUFFIX))


def parse_captures(lines: DataFrame) -> DataFrame:
    """Parse completed files, adding ``status``, ``event_id``, ``inference_time``, ``input_data`` and ``logged_probability``.

    The status is ``malformed``, ``no_input`` or ``ok``; the other added columns are null unless it is ``ok``.
    """
    parsed = with_columns_evaluated_once(
        filter_completed_files(lines),
        record=parse_json_object(F.col("line"), CAPTURE_RECORD_SCHEMA),
    )
    input_data = F.col("record.captureData.endpointInput.data")
    has_input = input_data.isNotNull()
    return parsed.select(
        *lines.columns,
        F.when(has_input, "ok")
        .when(F.col("record").isNull(), "malformed")
        .otherwise("no_input")
        .alias("status"),
        F.when(has_input, F.col("record.eventMetadata.eventId")).alias("event_id"),
        F.when(
            has_input, parse_timestamp(F.col("record.eventMetadata.inferenceTime"))
        ).alias("inference_time"),
        input_data.alias("input_data"),
        F.when(
            has_input,
            parse_number_token(F.col("record.captureData.endpointOutput.data")),
        ).alias("logged_probability"),
    )


def parse_valid_captures(lines: DataFrame) -> DataFrame:
    """Return the records from ``parse_captures`` with status ``ok``."""
    return parse_captures(lines).filter(F.col("status") == "ok")


def parse_timestamped_captures(lines: DataFrame) -> DataFrame:
    """Return valid records that have an inference time, adding its ``hour_start`` and ``capture_date``."""
    inference_time = F.col("inference_time")
    captures = parse_valid_captures(lines).filter(inference_time.isNotNull())
    return captures.withColumns(
        {
            "hour_start": utc_hour(inference_time),
            "capture_date": utc_date(inference_time),
        }
    )


def explode_feature_values(
    captures: DataFrame, positions: Sequence[int], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode to exactly one row per record and position: ``feature_pos``, ``value`` (if numeric) and ``is_bad``."""
    min_pos = min(positions, default=0)
    max_pos = max(positions, default=0)
    tokens = F.posexplode(slice_tokens(F.col("input_data"), min_pos, max_pos)).alias(
        "offset", "token"
    )
    return (
        captures.select(*keep_cols, tokens)
        .withColumn("feature_pos", F.col("offset") + min_pos)
        .filter(f"feature_pos IN ({', '.join(map(str, positions)) or 'NULL'})")
        .withColumn("value", parse_number_token(F.col("token")))
        .select(
            *keep_cols,
            "feature_pos",
            "value",
            (F.col("value").isNull() & ~is_missing(F.col("token"))).alias("is_bad"),
        )
    )


def with_token_counts(captures: DataFrame) -> DataFrame:
    """Add ``token_count``, ``missing_count`` and ``bad_count`` for the full input vector, regardless of its length."""
    parsed = captures.withColumn(
        "vector", payload_to_vector(F.col("input_data"), INVALID_VALUE)
    )
    counts = {
        "token_count": F.array_size("vector"),
        "missing_count": F.array_size(F.filter("vector", F.isnull)),
        "bad_count": F.array_size("vector")
        - F.array_size(F.array_remove("vector", INVALID_VALUE)),
    }
    return parsed.withColumns(counts).drop("vector")


def list_capture_files(lines: DataFrame) -> DataFrame:
    """Return one row per completed file with its ``line_count``, without reading the line contents."""
    return (
        filter_completed_files(lines)
        .groupBy("file_path", "modified_at")
        .agg(F.count("*").alias("line_count"))
    )


def filter_fresh(
    lines: DataFrame, as_of: datetime, max_age: timedelta = FRESHNESS_WINDOW
) -> DataFrame:
    """Keep lines from files last modified between ``as_of - max_age`` and ``as_of``, inclusive."""
    return lines.filter(is_recent(F.col("modified_at"), F.lit(as_of), max_age))


def find_latest_file(lines: DataFrame) -> Row | None:
    """Return ``file_path`` and ``modified_micros`` of the latest completed file, breaking ties by smallest path."""
    file_times = filter_completed_files(lines).select(
        "file_path", F.unix_micros("modified_at").alias("modified_micros")
    )
    return file_times.orderBy(F.desc("modified_micros"), "file_path").first()


def filter_by_file(lines: DataFrame, file: Row | None) -> DataFrame:
    """Keep lines from the file returned by ``find_latest_file``. The literal path lets the scan skip other files."""
    return lines.filter(F.col("file_path") == file.file_path if file else F.lit(False))


def file_freshness(
    lines: DataFrame, as_of: datetime, max_age: timedelta = FRESHNESS_WINDOW
) -> DataFrame:
    """List completed files modified at or before ``as_of``, with ``age_ms``, ``is_fresh`` and ``is_latest``."""
    modified_at = F.col("modified_at")
    as_of_ts = F.lit(as_of)
    available_lines = lines.filter(modified_at <= as_of_ts)
    latest = find_latest_file(available_lines)
    return list_capture_files(available_lines).withColumns(
        {
            "age_ms": F.floor(elapsed_ms(modified_at, as_of_ts)),
            "is_fresh": is_recent(modified_at, as_of_ts, max_age),
            "is_latest": F.col("file_path").eqNullSafe(latest and latest.file_path),
        }
    )


def in_sample(event_key: Column, percent: float) -> Column:
    """Return whether an event is in a deterministic hash sample. A larger percentage selects a superset."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a sampling percentage lies from 0 to 100, not at {percent}")
    return (
        F.pmod(F.xxhash64(event_key), 100 * _BUCKETS_PER_PERCENT)
        < percent * _BUCKETS_PER_PERCENT
    )


def sample_captures(captures: DataFrame, percent: float) -> DataFrame:
    """Add an ``is_kept`` sampling flag shared by duplicates of an event. Lines with no ID are sampled independently."""
    fallback_key = F.when(F.col("event_id").isNull(), F.struct("file_path", "line_no"))
    return captures.withColumn(
        "is_kept", in_sample(F.struct("event_id", fallback_key), percent)
    )


def prediction_profile(captures: DataFrame) -> DataFrame:
    """Compute daily volume, mean probability, high-risk share and the day-over-day change in the mean."""
    daily_stats = captures.groupBy("capture_date").agg(
        F.count("*").alias("line_count"),
        F.count("logged_probability").alias("scored_count"),
        F.avg("logged_probability").alias("mean_probability"),
        F.avg(predicted_class(F.col("logged_probability"))).alias("high_share"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    previous_day = Window.orderBy(F.unix_date("capture_date")).rangeBetween(-1, -1)
    return daily_stats.withColumn(
        "mean_change",
        F.col("mean_probability") - F.max("mean_probability").over(previous_day),
    )


def shadow_score(captures: DataFrame, model: StoredModel) -> DataFrame:
    """Score valid captured inputs with a shadow model and compare its predictions with the logged ones."""
    vector = F.col("vector")
    logged = F.col("logged_probability")
    shadow = F.col("shadow_probability")
    return (
        with_columns_evaluated_once(
            captures, vector=payload_to_vector(F.col("input_data"), INVALID_VALUE)
        )
        .filter((F.size(vector) == model.width) & ~has_bad_token(vector))
        .withColumn("shadow_probability", model.probability(vector))
        .withColumn("is_match", scores_match(logged, shadow))
        .withColumn("level_changed", predicted_class(logged) != predicted_class(shadow))
        .drop("vector")
    )
