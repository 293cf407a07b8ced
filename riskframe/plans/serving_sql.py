"""DuckDB SQL queries for request validation and scoring."""

from riskframe.plans import common_sql as sql
from riskframe.plans.drift_sql import z_scores

_VALIDATED_REQUESTS = f"""
SELECT *, len(tokens)::INT AS token_count,
       CASE WHEN tokens IS NULL THEN 'malformed' WHEN len(tokens) = 0 THEN 'empty'
            WHEN len([1 FOR t IN tokens IF t IS NULL OR {sql.bad("t")}]) > 0 THEN 'bad_value'
            WHEN len(tokens) <> 190 THEN 'wrong_width' END AS reject_reason
FROM (SELECT *, CASE WHEN route = 'api' AND json_valid(body) THEN body END AS document,
             CASE WHEN route = 'endpoint' AND {sql.trim_token("body")} = '' THEN []
                  WHEN route = 'endpoint' THEN string_split(body, ',')
                  WHEN json_type(document, '$.features') = 'ARRAY' THEN document ->> '$.features[*]' END AS tokens
      FROM (SELECT DISTINCT * FROM scoring_requests))"""

SCORED_REQUESTS = f"""
WITH checked AS MATERIALIZED ({_VALIDATED_REQUESTS}),
accepted AS MATERIALIZED (
    SELECT request_id AS id, [{sql.parse_number("t")} FOR t IN tokens] AS vector FROM checked WHERE reject_reason IS NULL)
SELECT request_id, route, received_at, body, reject_reason, probability AS probability_of_default,
       {sql.level("probability")} AS risk_level
FROM checked LEFT JOIN ({sql.probabilities("FROM accepted")}) ON id = request_id"""

REQUEST_VALIDITY = (
    f"SELECT request_id, route, reject_reason, token_count FROM ({_VALIDATED_REQUESTS})"
)

API_RESPONSES = f"""
SELECT request_id, reject_reason, probability_of_default, risk_level FROM ({SCORED_REQUESTS}) WHERE route = 'api'"""

ENDPOINT_CAPTURES = f"""
SELECT request_id::VARCHAR AS event_id, date_trunc('second', received_at AT TIME ZONE 'UTC') AS inference_time,
       body AS input_data, probability_of_default AS probability
FROM ({SCORED_REQUESTS}) WHERE route = 'endpoint' AND reject_reason IS NULL"""

_SERVED_REQUESTS = f"SELECT route, tokens FROM ({_VALIDATED_REQUESTS}) WHERE route = 'endpoint' AND reject_reason IS NULL"
SERVED_TRAFFIC_DRIFT = (
    f"SELECT * EXCLUDE (route) FROM ({z_scores(_SERVED_REQUESTS, 'route')})"
)
