"""Tests for Python worker memory usage during portfolio scoring."""

import pyarrow as pa

from riskframe.operators.scoring import score_applications
from riskframe.plans.layers import read_raw_tables
from riskframe.plans.portfolio import load_approved_model


def test_feature_vector_arrow_batches_stay_under_8_mb(spark, tiny_tables):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    applications_df, credits_df = read_raw_tables(spark, tiny_tables)
    replicated_df = applications_df.crossJoin(spark.range(40)).drop("id")
    features_df = (
        score_applications(
            replicated_df, credits_df, load_approved_model(spark, tiny_tables)
        )
        .select("features")
        .coalesce(1)
    )

    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    row_counts, byte_sizes = zip(
        *features_df.mapInArrow(measure_batches, "rows long, size long").collect()
    )
    assert sum(row_counts) == 12_000 and max(byte_sizes) < 8_000_000
