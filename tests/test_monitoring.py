"""Tests for baselines, drift checks and constraint reports using capture files on disk."""

import json
import os
from pathlib import Path

import pytest

from riskframe.functions.tokens import vector_to_payload
from riskframe.operators import quality
from riskframe.plans import drift as drift_queries
from riskframe.plans.drift_sql import DISTRIBUTION_DISTANCES
from tests.support import assert_matches_sql, parse_utc, rows, table

NOW = parse_utc("2026-03-09")


def test_distribution_drift_matches_sql_when_feature_spans_multiple_partitions(
    spark, many_partitions, awkward_tables
):
    assert_matches_sql(
        drift_queries.distribution_drift(spark, awkward_tables),
        DISTRIBUTION_DISTANCES,
        awkward_tables,
    )
