"""A typed, date-partitioned archive of the capture log, deduplicated to the first delivery of each event.

Events can be redelivered arbitrarily late, so a watermark could never safely evict their IDs. To avoid an
unbounded state store, archived IDs are tracked in an index of sorted runs. Runs are merged LSM-style into
power-of-two batch counts, so after n batches a lookup reads at most log2(n) + 1 runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.clock import utc_date
from riskframe.functions.tokens import payload_to_vector, token_count
from riskframe.operators.captures import parse_captures
from riskframe.operators.joins import join_lookup, filter_by_keys
from riskframe.runtime import create_local_table, run_concurrently
from riskframe.schemas import to_ddl
from riskframe.sources.lake import Lake
from riskframe.sources.raw import number_lines
from riskframe.streaming.common import BATCH, cached, read_batches, start, write_batch

EVENT_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "modified_at": "timestamp",
    "event_id": "string",
    "inference_time": "timestamp",
    "capture_date": "date",
    "token_count": "int",
    "logged_probability": "double",
    "features": "array<double>",
}
# Files with equal timestamps can arrive in either order. If an event's first delivery arrives after a duplicate,
# its row stores the duplicate's file path in ``supersedes``, so existing partitions never need rewriting.
_ARCHIVE_SCHEMA = EVENT_SCHEMA | {"supersedes": "string"}
_DELIVERY_ORDER = ("modified_at", "file_path", "line_no")
_INDEX_SCHEMA = {name: EVENT_SCHEMA[name] for name in ("event_id", *_DELIVERY_ORDER)}


def start_capture_archive(
    lines_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Archive a stream of capture lines, quarantining malformed records with their raw text."""
    lake = Lake(root)

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        )
        is_valid = F.col("status") == "ok"
        with cached(
            parse_captures(numbered_df).withColumn(
                "line", F.when(~is_valid, F.col("line"))
            )
        ) as records_df:
            invalid_df = records_df.filter(~is_valid).select(
                *_DELIVERY_ORDER, "status", "line"
            )
            index_df = _read_index(spark, lake, _get_covering_runs(batch_id))
            events_df = _cast_to_archive_schema(
                _deduplicate_events(records_df.filter(is_valid), index_df)
            )
            run_concurrently(
                spark,
                lambda: write_batch(invalid_df, lake.quarantined_captures, batch_id),
                lambda: write_batch(
                    events_df, lake.capture_archive, batch_id, "capture_date"
                ),
            )
        _index_batch(spark, lake, batch_id)

    return start(
        lines_df.writeStream.foreachBatch(archive_batch),
        root,
        "capture_archive",
        trigger_interval,
    )


def read_capture_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archived events: one row per event ID, plus all records without an ID."""
    archive_df = read_batches(spark, Lake(root).capture_archive, _ARCHIVE_SCHEMA)
    superseded_df = archive_df.select(
        "event_id", F.col("supersedes").alias("file_path")
    ).filter("file_path IS NOT NULL")
    return join_lookup(
        archive_df.select(*EVENT_SCHEMA),
        superseded_df,
        ["event_id", "file_path"],
        "left_anti",
    )


def _get_covering_runs(num_batches: int) -> set[int]:
    """Return the index runs covering the first ``num_batches`` batches. A run's ID is its last batch ID plus one."""
    return {num_batches >> bit << bit for bit in range(num_batches.bit_length())}


def _read_index(spark: SparkSession, lake: Lake, run_ids: set[int]) -> DataFrame:
    paths = [f"{lake.archived_ids}/run-{run_id}" for run_id in sorted(run_ids)]
    return (
        spark.read.schema(to_ddl(_INDEX_SCHEMA)).parquet(*paths)
        if paths
        else create_local_table(spark, [], to_ddl(_INDEX_SCHEMA))
    )


def _index_batch(spark: SparkSession, lake: Lake, batch_id: int) -> None:
    """Write the index run ending at this batch, merging the batch's event IDs with the smaller runs it replaces."""
    new_ids_df = (
        spark.read.schema(to_ddl(_INDEX_SCHEMA))
        .parquet(f"{lake.capture_archive}/{BATCH}={batch_id}")
        .select(*_INDEX_SCHEMA)
    )
    runs_to_merge_df = _read_index(
        spark, lake, _get_covering_runs(batch_id) - _get_covering_runs(batch_id + 1)
    )
    run_df = (
        new_ids_df.dropna(subset="event_id")
        .unionByName(runs_to_merge_df)
        .orderBy("event_id")
    )
    run_df.write.mode("overwrite").parquet(f"{lake.archived_ids}/run-{batch_id + 1}")


def _deduplicate_events(records_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Keep the earliest record per event ID unless an earlier one is archived. Records without an ID are all kept."""
    delivery_order = F.struct(*_DELIVERY_ORDER)
    record = F.struct(
        *_DELIVERY_ORDER, "inference_time", "input_data", "logged_probability"
    )
    has_id = F.col("event_id").isNotNull()
    earliest_df = (
        records_df.filter(has_id).groupBy("event_id").agg(F.min(record).alias("record"))
    )
    # Filter the index by the batch's IDs before joining, so that a small batch never shuffles the whole index.
    matched_df = filter_by_keys(index_df, earliest_df.select("event_id"))
    earliest_archived_df = matched_df.groupBy("event_id").agg(
        F.min(delivery_order).alias("known")
    )
    null_id_df = records_df.filter(~has_id).select("event_id", record.alias("record"))
    return (
        earliest_df.join(earliest_archived_df, "event_id", "left")
        .unionByName(null_id_df, allowMissingColumns=True)
        .select("event_id", "record.*", "known")
        .filter(F.col("known").isNull() | (delivery_order < F.col("known")))
        .withColumn("supersedes", F.col("known.file_path"))
    )


def _cast_to_archive_schema(events_df: DataFrame) -> DataFrame:
    derived_cols = {
        "capture_date": utc_date(F.coalesce("inference_time", "modified_at")),
        "token_count": token_count(F.col("input_data")),
        "features": payload_to_vector(F.col("input_data")),
    }
    return events_df.withColumns(derived_cols).select(*_ARCHIVE_SCHEMA)
