"""Tests that approximate profiles stay within their error bounds and column selection finds the injected signal."""

import math
from bisect import bisect_left, bisect_right

import pytest

from riskframe.plans import profiling, routes
from riskframe.plans.common_sql import MONITORED_FEATURES
from riskframe.plans.layers_sql import RAW_APPLICATIONS, RAW_CREDITS
from riskframe.plans.routes_sql import DISTINCT_CALLS
from riskframe.policy import FLAGGED_SCORES, LOW_SIGNAL_COLUMNS
from tests.support import rows, run_sql, sql_rows


@pytest.fixture(params=["awkward_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile, relative_error):
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate is not an observed value"
    assert min_rank <= math.ceil((quantile + relative_error) * len(sorted_values))
    assert max_rank >= math.floor((quantile - relative_error) * len(sorted_values))


def test_column_medians(spark, tables):
    raw_table = run_sql(RAW_APPLICATIONS, tables)
    medians = rows(profiling.approx_column_medians(spark, tables))
    assert len(medians) == 79
    for name, count, median in medians:
        values = raw_table[name].drop_null().to_pylist()
        assert count == len(values)
        if values:
            assert_near_rank(median, values, 0.5, 0.01)
        else:
            assert median is None


def test_distinct_counts(spark, tables):
    raw_tables = {
        "applications": run_sql(RAW_APPLICATIONS, tables),
        "bureau_credits": run_sql(RAW_CREDITS, tables),
    }
    profile = rows(profiling.approx_distinct_profile(spark, tables))
    assert len(profile) == 107
    for table_name, name, count, estimate in profile:
        values = raw_tables[table_name][name].drop_null()
        assert count == len(values) and (estimate == 0) == (count == 0)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=1)


def test_latency_percentiles(spark, tables):
    successful_calls_sql = f"FROM ({DISTINCT_CALLS}) WHERE probability IS NOT NULL"
    groups = sql_rows(
        f"SELECT route, started_at::DATE, count(*), list(latency_ms) {successful_calls_sql} GROUP BY ALL",
        tables,
    )
    for actual, (*group, latencies) in zip(
        rows(routes.approx_latency_percentiles(spark, tables)), groups, strict=True
    ):
        assert list(actual[:4]) == [
            *group,
            pytest.approx(sum(latencies) / len(latencies)),
        ]
        for estimate, quantile in zip(actual[4:], (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, latencies, quantile, 0.001)


def test_signal_based_column_selection_matches_policy(spark, large_tables):
    decisions = dict(
        rows(
            profiling.select_columns_by_signal(spark, large_tables),
            "column_name",
            "decision",
        )
    )
    assert {decisions[name] for name in LOW_SIGNAL_COLUMNS} == {"drop"}
    assert {decisions[name] for name in FLAGGED_SCORES} == {"fill_and_flag"}
    assert decisions["ext_source_2"] == "keep" and "sk_id_curr" not in decisions
