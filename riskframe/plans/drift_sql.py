"""DuckDB reference SQL for the drift queries."""

from riskframe.plans import common_sql as sql
from riskframe.plans.captures_sql import (
    CHECK_TIME,
    FINISHED_FILES,
    READABLE_RECORDS,
    TIMESTAMPED_RECORDS,
    explode_features,
)
from riskframe.plans.holdout_sql import VALID_LINES


def z_scores(records_sql: str, group_cols: str) -> str:
    """Build a query for each monitored feature's z-score and drift flag per group of readable records."""
    return f"""
    SELECT {group_cols}, feature_pos, feature, count(value) AS value_count, avg(value) AS current_mean,
           abs(current_mean - baseline_mean) / baseline_std_dev AS z_score, coalesce(z_score > 3, false) AS drifted
    FROM ({explode_features(records_sql, sql.MONITORED_FEATURES)}) GROUP BY {group_cols}, feature_pos, feature, baseline_mean,
    baseline_std_dev"""


_FILE_REPORTS = z_scores(READABLE_RECORDS, "file_path")
_LATEST_FILE_CLAUSE = "ORDER BY modified_at DESC, file_path LIMIT 1"

FILE_VERDICTS = f"""
SELECT file_path, CASE WHEN bool_or(drifted) THEN 'drift_detected' ELSE 'ok' END AS status,
       ({sql.count_where("drifted")})::INT AS violation_count,
       string_agg(feature, ',' ORDER BY feature_pos) FILTER (WHERE drifted) AS violations, max(z_score) AS max_z_score
FROM ({_FILE_REPORTS}) GROUP BY file_path"""

LATEST_REPORT = f"""
SELECT feature_pos, feature, file_path, coalesce(value_count, 0) AS value_count, baseline_mean, baseline_std_dev,
       current_mean, z_score, coalesce(drifted, false) AS drifted
FROM (FROM ({sql.MONITORED_FEATURES}), (FROM ({FINISHED_FILES}) {_LATEST_FILE_CLAUSE}))
     LEFT JOIN ({_FILE_REPORTS}) USING (file_path, feature_pos, feature)"""

SCHEDULED_VERDICT = f"""
WITH report AS MATERIALIZED (
    FROM (FROM ({FINISHED_FILES}) WHERE modified_at <= {CHECK_TIME} {_LATEST_FILE_CLAUSE}) JOIN ({_FILE_REPORTS}) USING (file_path)
    WHERE modified_at >= {CHECK_TIME} - INTERVAL 2 HOUR)
SELECT status, status = 'drift_detected' AS drift_detected, feature_pos, feature, {sql.round_half_even("z_score", 2)} AS z_score
FROM (SELECT CASE WHEN count(*) = 0 THEN 'no_data' WHEN bool_or(drifted) THEN 'drift_detected' ELSE 'ok' END AS status
      FROM report)
     LEFT JOIN (FROM report WHERE drifted) ON true"""

FILE_SUMMARIES = f"""
WITH listed AS (SELECT count(*) AS features, {sql.count_where("is_numeric")} AS usable FROM ({sql.BASELINE_FEATURES}))
SELECT file_path, coalesce(n, 0) AS capture_count, least(coalesce(widest, 0), features)::INT AS captured_features,
       usable::INT AS usable_features, (features - usable)::INT AS skipped_features,
       coalesce(violation_count, 0) AS drifted_features, max_z_score
FROM (FROM ({FINISHED_FILES}), listed) LEFT JOIN ({FILE_VERDICTS}) USING (file_path)
     LEFT JOIN (SELECT file_path, count(*) AS n, max(len(tokens)) AS widest FROM ({READABLE_RECORDS}) GROUP BY 1)
          USING (file_path)"""

DAILY_BACKFILL_VERDICTS = f"""
WITH files AS (
    SELECT *, date_trunc('day', modified_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 DAY AS due FROM ({FINISHED_FILES})),
checks AS (
    SELECT check_time, file_path, modified_at >= check_time - INTERVAL 2 HOUR AS is_fresh
    FROM (SELECT unnest(generate_series(min(due), max(due), INTERVAL 1 DAY)) AS check_time FROM files)
         JOIN files ON modified_at <= check_time
    QUALIFY row_number() OVER (PARTITION BY check_time ORDER BY modified_at DESC, file_path) = 1)
SELECT check_time, checks.file_path, coalesce(status, 'no_data') AS status,
       coalesce(violation_count, 0) AS violation_count, violations
FROM checks LEFT JOIN ({FILE_VERDICTS}) verdicts ON verdicts.file_path = checks.file_path AND is_fresh"""

DRIFT_EPISODES = f"""
SELECT feature, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*)::INT AS hour_count,
       sum(value_count)::BIGINT AS value_count, max(z_score) AS peak_z_score
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY feature ORDER BY hour_start) AS episode
      FROM (SELECT *, lag(hour_start) OVER (PARTITION BY feature ORDER BY hour_start)
                          IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS is_start
            FROM ({z_scores(TIMESTAMPED_RECORDS, "hour_start")}) WHERE drifted))
GROUP BY feature, episode"""

DRIFT_CONTROLS = f"""
WITH sound AS MATERIALIZED ({VALID_LINES})
SELECT scenario, feature_pos, feature,
       avg(vector[feature_pos + 1] * CASE WHEN feature IN ('amt_income_total', 'amt_credit') THEN factor ELSE 1 END)
           AS current_mean,
       abs(current_mean - baseline_mean) / baseline_std_dev AS z_score, coalesce(z_score > 3, false) AS drifted
FROM sound, ({sql.MONITORED_FEATURES}), (VALUES ('normal', 1), ('stressed', 5)) scenarios(scenario, factor)
GROUP BY scenario, feature_pos, feature, baseline_mean, baseline_std_dev"""

_INDICATORS = f"""
SELECT feature_pos, feature,
       coalesce(list_sum([b.count FOR b IN buckets IF b.value = 'True']),
       0) / list_sum([b.count FOR b IN buckets]) AS baseline_share
FROM ({sql.BASELINE_FEATURES}) WHERE inferred_type = 'String'"""

INDICATOR_DRIFT = f"""
SELECT capture_date, feature_pos, feature, {sql.count_where("value IN (0, 1)")} AS value_count, baseline_share,
       avg(value) FILTER (WHERE value IN (0, 1)) AS current_share,
       abs(current_share - baseline_share) / nullif(sqrt(baseline_share * (1 - baseline_share)), 0) AS z_score,
       coalesce(z_score > 3, false) AS drifted
FROM ({explode_features(TIMESTAMPED_RECORDS, _INDICATORS)}) GROUP BY capture_date, feature_pos, feature, baseline_share"""

DISTRIBUTION_DISTANCES = f"""
WITH captured AS MATERIALIZED (SELECT capture_date, feature_pos, feature, value
                               FROM ({explode_features(TIMESTAMPED_RECORDS, sql.MONITORED_FEATURES)})),
sound AS MATERIALIZED ({VALID_LINES}),
pooled AS (
    SELECT *, value AS now, NULL AS tested FROM captured
    UNION ALL
    SELECT capture_date, feature_pos, feature, vector[feature_pos + 1], NULL, vector[feature_pos + 1]
    FROM (SELECT DISTINCT capture_date, feature_pos, feature FROM captured), sound)
SELECT capture_date, feature_pos, feature, count(now) AS current_count, count(tested) AS reference_count,
       max(gap) AS distance
FROM (SELECT *, abs(count(now) OVER upto / nullif(count(now) OVER whole, 0)
                    - count(tested) OVER upto / nullif(count(tested) OVER whole, 0)) AS gap
      FROM pooled
      WINDOW whole AS (PARTITION BY capture_date, feature_pos),
             upto AS (PARTITION BY capture_date, feature_pos ORDER BY value))
GROUP BY capture_date, feature_pos, feature"""
