"""DuckDB reference SQL for the capture log queries."""

from riskframe.plans import common_sql as sql

CHECK_TIME = "TIMESTAMP '2026-03-09 00:00:00'"

FINISHED_FILES = """
SELECT file_path, modified_at AT TIME ZONE 'UTC' AS modified_at, count(*) AS line_count
FROM capture_lines WHERE ends_with(file_path, '.jsonl') GROUP BY 1, 2"""

RECORDS = rf"""
SELECT file_path, line_no, modified_at AT TIME ZONE 'UTC' AS modified_at,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN input IS NULL THEN 'no_input' ELSE 'ok' END AS status,
       record ->> '$.eventMetadata.eventId' AS event_id,
       CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS inference_time,
       string_split(input, ',') AS tokens, {sql.parse_number("output")} AS logged_probability
FROM (SELECT *, record ->> '$.eventMetadata.inferenceTime' AS time_text,
             record ->> '$.captureData.endpointOutput.data' AS output
      FROM (SELECT *, document ->> '$.captureData.endpointInput.data' AS input,
                   CASE WHEN input IS NOT NULL THEN document END AS record
            FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS document
                  FROM capture_lines WHERE ends_with(file_path, '.jsonl'))))"""

READABLE_RECORDS = f"""
SELECT *, date_trunc('hour', inference_time) AS hour_start, inference_time::DATE AS capture_date
FROM ({RECORDS}) WHERE status = 'ok'"""
TIMESTAMPED_RECORDS = f"{READABLE_RECORDS} AND inference_time IS NOT NULL"


def explode_features(records_sql: str, features_sql: str) -> str:
    """Build a query with one row per record and feature, holding the raw ``token`` and parsed ``value``."""
    return f"""
    WITH records AS MATERIALIZED ({records_sql}), features AS MATERIALIZED ({features_sql})
    SELECT *, {sql.parse_number("token")} AS value
    FROM (SELECT * EXCLUDE (tokens), coalesce(tokens[feature_pos + 1], '') AS token FROM records, features)"""


PARSED_LOG = f"""
SELECT file_path, line_no, status, event_id, inference_time, len(tokens)::INT AS token_count,
       len([t FOR t IN tokens IF {sql.is_missing("t")}])::INT AS missing_count,
       len([t FOR t IN tokens IF {sql.bad("t")}])::INT AS bad_count, logged_probability
FROM ({RECORDS})"""

FILE_FRESHNESS = f"""
SELECT *, (epoch_us({CHECK_TIME}) - epoch_us(modified_at)) // 1000 AS age_ms,
       modified_at >= {CHECK_TIME} - INTERVAL 2 HOUR AS is_fresh,
       row_number() OVER (ORDER BY modified_at DESC, file_path) = 1 AS is_latest
FROM ({FINISHED_FILES}) WHERE modified_at <= {CHECK_TIME}"""

FEATURE_PROFILE = f"""
SELECT feature_pos, feature, inferred_type, coalesce(baseline_std_dev <> 0, false) AS is_monitored,
       count(value) AS value_count, {sql.count_where(sql.is_missing("token"))} AS missing_count,
       {sql.count_where(sql.bad("token"))} AS bad_count,
       avg(value) AS mean, stddev_pop(value) AS std_dev, min(value) AS min_value, max(value) AS max_value
FROM ({explode_features(READABLE_RECORDS, sql.BASELINE_FEATURES)}) GROUP BY 1, 2, 3, 4"""

HOURLY_VIOLATIONS = f"""
WITH checked AS MATERIALIZED (
    {explode_features(TIMESTAMPED_RECORDS, f"FROM ({sql.FEATURE_CONSTRAINTS}) WHERE inferred_type IN ('Integral', 'Fractional')")})
SELECT hour_start, feature_pos, 'completeness' AS check_name, feature, count(*) AS line_count,
       {sql.count_where("value IS NULL")} AS offending_count
FROM checked GROUP BY hour_start, feature_pos, feature, completeness HAVING count(value) / count(*) < completeness
UNION ALL
SELECT hour_start, feature_pos, 'data_type', feature, count(*),
       {sql.count_where(sql.bad("token") + " OR (inferred_type = 'Integral' AND value <> floor(value))")} AS offending
FROM checked GROUP BY hour_start, feature_pos, feature HAVING offending > 0
UNION ALL
SELECT hour_start, feature_pos, 'non_negative', feature, count(*), {sql.count_where("value < 0")} AS offending
FROM checked WHERE is_non_negative GROUP BY hour_start, feature_pos, feature HAVING offending > 0"""

DAILY_PREDICTIONS = f"""
WITH daily AS (
    SELECT capture_date, count(*) AS line_count, count(logged_probability) AS scored_count,
           avg(logged_probability) AS mean_probability, avg((logged_probability >= 0.5)::INT) AS high_share
    FROM ({TIMESTAMPED_RECORDS}) GROUP BY capture_date)
SELECT today.*, today.mean_probability - yesterday.mean_probability AS mean_change
FROM daily today LEFT JOIN daily yesterday ON yesterday.capture_date = today.capture_date - 1"""

SHADOW_SCORES = f"""
WITH replayed AS MATERIALIZED (
    SELECT row_number() OVER () AS id, file_path, line_no, logged_probability,
           [{sql.parse_number("t")} FOR t IN tokens] AS vector
    FROM ({READABLE_RECORDS}) WHERE len(tokens) = 190 AND len([t FOR t IN tokens IF {sql.bad("t")}]) = 0)
SELECT file_path, line_no, logged_probability, probability AS shadow_probability,
       abs(logged_probability - probability) < 0.0001 AS is_match,
       (logged_probability >= 0.5) <> (probability >= 0.5) AS level_changed
FROM replayed JOIN ({sql.probabilities("FROM replayed", "PendingManualApproval")}) USING (id)"""
