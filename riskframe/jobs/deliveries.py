"""Ingest incremental bureau deliveries, upsert them into the credit history, and update Silver, Gold and scores."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import feed
from riskframe.operators.cleaning import nan_to_null
from riskframe.operators.history import (
    HISTORY_FEATURES,
    build_gold,
    build_mergeable_history,
    drop_merge_columns,
)
from riskframe.operators.joins import filter_by_keys
from riskframe.operators.scoring import StoredModel, compare_scores, score_applications
from riskframe.policy import APPLICANT_KEY, CREDIT_KEY, PROBABILITY_COL
from riskframe.runtime import materialize, run_concurrently
from riskframe.sources.lake import Lake
from riskframe.sources.layers import read_layer, upsert_layer, write_layer


@dataclass
class CreditMerge:
    """A pending merge of ``corrections`` into the stored ``credits``. ``replaced`` holds the superseded rows."""

    lake: Lake
    credits: DataFrame
    corrections: DataFrame
    replaced: DataFrame

    @cached_property
    def touched(self) -> DataFrame:
        """The distinct keys of affected applicants: the previous and new owners of each corrected credit."""
        return materialize(
            self.corrections.select(APPLICANT_KEY)
            .union(self.replaced.select(APPLICANT_KEY))
            .distinct()
        )

    @cached_property
    def their_credits(self) -> DataFrame:
        """The full credit history of the affected applicants after the merge."""
        return feed.apply_corrections(
            filter_by_keys(self.credits, self.touched), self.corrections
        )

    def refresh_layers(self) -> None:
        """Recompute the Silver and Gold rows of the affected applicants."""
        spark = self.credits.sparkSession
        lake = self.lake
        affected = self.touched
        rollup = materialize(build_mergeable_history(self.their_credits))

        def refresh_gold() -> None:
            affected_rows = filter_by_keys(read_layer(spark, lake.gold), affected).drop(
                *HISTORY_FEATURES
            )
            upsert_layer(
                build_gold(affected_rows, drop_merge_columns(rollup)),
                lake.gold,
                [APPLICANT_KEY],
            )

        run_concurrently(
            spark,
            lambda: upsert_layer(
                rollup, lake.silver_history, [APPLICANT_KEY], affected
            ),
            refresh_gold,
        )

    def rescore(self, raw_applications: DataFrame, model: StoredModel) -> None:
        """Update the affected applicants' stored scores and record risk level changes.

        Changes are written first, with a ``merge_id`` derived deterministically from the delivered lines,
        so a retry neither loses nor duplicates them.
        """
        spark = raw_applications.sparkSession
        lake = self.lake
        scored = score_applications(
            filter_by_keys(raw_applications, self.touched), self.their_credits, model
        )
        new_scores = materialize(
            scored.select(APPLICANT_KEY, PROBABILITY_COL, "risk_level")
        )
        old_scores = filter_by_keys(read_layer(spark, lake.scores), self.touched)
        (merge_id,) = self.corrections.agg(
            F.bit_xor(F.xxhash64(feed.DELIVERY_COL))
        ).first()
        changes = compare_scores(old_scores, new_scores).filter(
            F.col("level_change") != "none"
        )
        changes = changes.withColumn("merge_id", F.lit(merge_id).cast("bigint"))
        upsert_layer(changes, lake.level_changes, [APPLICANT_KEY, "merge_id"])
        upsert_layer(new_scores, lake.scores, [APPLICANT_KEY])


def ingest_feed(lines: DataFrame, root: str) -> list[DataFrame]:
    """Write accepted rows and quarantine rejected lines with their text and reason. Returns both stored tables."""
    lake = Lake(root)
    parsed = materialize(feed.parse_feed(lines))
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        *lines.columns, "reject_reason"
    )
    return run_concurrently(
        lines.sparkSession,
        lambda: write_layer(feed.filter_accepted_credits(parsed), lake.accepted_feed),
        lambda: write_layer(rejected, lake.quarantined_feed),
    )


def store_credits(credits: DataFrame, root: str) -> DataFrame:
    """Initialise the credit history table that deliveries are merged into, with ``origin`` set to ``kept``."""
    lineage_defaults = {
        "origin": F.lit("kept"),
        feed.DELIVERY_COL: F.lit(None).cast(feed.DELIVERY_TYPE),
    }
    return write_layer(
        nan_to_null(credits).withColumns(lineage_defaults),
        Lake(root).credits,
        sort_by=CREDIT_KEY,
    )


def read_credits(spark: SparkSession, root: str) -> DataFrame:
    """Read the credit history table."""
    return read_layer(spark, Lake(root).credits)


@contextmanager
def merge_credits(accepted: DataFrame, root: str) -> Iterator[CreditMerge]:
    """Upsert accepted rows into the credit history after the ``with`` block has updated downstream tables.

    A row is applied only if it was delivered after the stored version of its credit, so merges are
    idempotent and order-independent. The history is written last. Until then it still records the previous
    owner of each corrected credit, so an interrupted run can be retried without missing those applicants.
    """
    lake = Lake(root)
    credits = read_layer(accepted.sparkSession, lake.credits, bookkeeping=True)
    latest = materialize(feed.get_latest_corrections(accepted))
    existing = feed.get_replaced_credits(credits, latest).select(
        CREDIT_KEY, APPLICANT_KEY, "origin", feed.DELIVERY_COL
    )
    existing = materialize(existing.distinct())
    corrections = materialize(feed.filter_newer_corrections(latest, existing))
    yield CreditMerge(
        lake, credits, corrections, existing.join(corrections, CREDIT_KEY, "left_semi")
    )
    upsert_layer(corrections, lake.credits, [CREDIT_KEY])


def merge_feed(accepted: DataFrame, root: str) -> DataFrame:
    """Upsert accepted rows into the credit history and return the updated table."""
    with merge_credits(accepted, root):
        pass
    return read_credits(accepted.sparkSession, root)


def refresh_history(accepted: DataFrame, root: str) -> DataFrame:
    """Merge accepted rows and recompute Silver and Gold for the affected applicants. Returns their keys."""
    with merge_credits(accepted, root) as merge:
        merge.refresh_layers()
    return merge.touched


def refresh_scores(
    accepted: DataFrame, raw_applications: DataFrame, model: StoredModel, root: str
) -> DataFrame:
    """Merge accepted rows and rescore the affected applicants. Returns their keys."""
    with merge_credits(accepted, root) as merge:
        merge.rescore(raw_applications, model)
    return merge.touched
