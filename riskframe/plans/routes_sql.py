"""DuckDB SQL queries for the A/B comparison of the serving routes."""

from riskframe.plans.common_sql import count_where, parse_number, round_half_even

DISTINCT_CALLS = f"""
SELECT trial_id, route, started_at AT TIME ZONE 'UTC' AS started_at, logged_at AT TIME ZONE 'UTC' AS logged_at,
       CASE WHEN ended_at IS NOT NULL THEN {parse_number("token")} END AS probability,
       (epoch_us(ended_at) - epoch_us(calls.started_at)) / 1000 AS latency_ms
FROM (SELECT DISTINCT *, CASE WHEN route = 'endpoint' THEN reply
                              WHEN route = 'api' AND json_valid(reply) THEN reply ->> '$.probability_of_default' END
                                  AS token
      FROM ab_calls) calls"""

COMPARED_TRIALS = f"""
WITH firsts AS (
    SELECT * FROM ({DISTINCT_CALLS}) WHERE probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id, route ORDER BY started_at) = 1)
SELECT trial_id, {round_half_even("e.probability", 4)} AS endpoint_probability,
       {round_half_even("a.probability", 4)} AS api_probability,
       coalesce(abs(e.probability - a.probability) < 0.0001, false) AS is_match,
       {round_half_even("e.latency_ms", 1)} AS endpoint_latency_ms, {round_half_even("a.latency_ms", 1)} AS api_latency_ms
FROM (SELECT DISTINCT trial_id FROM ab_calls)
     LEFT JOIN (FROM firsts WHERE route = 'endpoint') e USING (trial_id)
     LEFT JOIN (FROM firsts WHERE route = 'api') a USING (trial_id)"""

_AGREEMENT = f"""
count(*) AS trial_count, count(endpoint_probability + api_probability) AS paired_count,
{count_where("is_match")} AS match_count"""
_LATENCIES = (
    "avg(endpoint_latency_ms) AS endpoint_mean_ms, avg(api_latency_ms) AS api_mean_ms"
)

TRIAL_SUMMARY = f"""
SELECT {_AGREEMENT}, {_LATENCIES}, api_mean_ms / nullif(endpoint_mean_ms, 0) AS latency_ratio
FROM ({COMPARED_TRIALS})"""

HOURLY_ROUTE_HEALTH = f"""
SELECT hour_start, {_AGREEMENT}, sum(failed)::BIGINT AS failed_calls, {_LATENCIES}
FROM ({COMPARED_TRIALS})
     JOIN (SELECT trial_id, date_trunc('hour', min(started_at)) AS hour_start,
                  {count_where("probability IS NULL")} AS failed
           FROM ({DISTINCT_CALLS}) GROUP BY trial_id) USING (trial_id)
GROUP BY hour_start"""
