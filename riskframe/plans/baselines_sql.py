"""DuckDB reference SQL for the baseline queries."""

from riskframe.plans.common_sql import MONITORED_FEATURES
from riskframe.plans.features_sql import DENSE_MATRIX, NUMERIC_VALUES_LONG
from riskframe.plans.layers_sql import GOLD

FEATURE_STATISTICS = f"""
SELECT feature_pos, feature, count(feature_value) AS num_present, count(*) - num_present AS num_missing,
       avg(feature_value) AS mean, stddev_pop(feature_value) AS std_dev,
       min(feature_value) AS min_value, max(feature_value) AS max_value
FROM ({DENSE_MATRIX}) GROUP BY feature_pos, feature"""

SUGGESTED_CONSTRAINTS = f"""
SELECT feature_pos, feature,
       CASE WHEN count(feature_value) = 0 THEN 'Unknown'
            WHEN bool_and(feature_value = floor(feature_value)) THEN 'Integral' ELSE 'Fractional' END AS inferred_type,
       count(feature_value) / count(*) AS completeness, bool_and(feature_value >= 0) AS is_non_negative
FROM ({DENSE_MATRIX}) GROUP BY feature_pos, feature"""

BASELINE_STALENESS = f"""
WITH gold AS ({GOLD})
SELECT m.feature_pos, feature, count(feature_value) AS value_count, avg(feature_value) AS gold_mean,
       abs(gold_mean - baseline_mean) / baseline_std_dev AS z_score,
       stddev_pop(feature_value) / baseline_std_dev AS spread_ratio, coalesce(z_score > 3, false) AS drifted
FROM ({MONITORED_FEATURES}) m LEFT JOIN ({NUMERIC_VALUES_LONG}) USING (feature)
GROUP BY m.feature_pos, feature, baseline_mean, baseline_std_dev"""
