"""DuckDB reference SQL for the delivery queries."""

from riskframe.plans.common_sql import integer, is_missing, parse_number
from riskframe.plans.layers_sql import HISTORY_COLUMNS, RAW_CREDITS, rollup
from riskframe.plans.portfolio_sql import scored_gold
from riskframe.schemas import BUREAU_CREDITS

_COLUMNS = ", ".join(BUREAU_CREDITS)
_LINES = """
SELECT l.file_path, l.line_no, l.delivered_at, string_split(l.line, ',') AS fields,
       string_split(lower(h.line), ',') AS names
FROM bureau_feed l LEFT JOIN bureau_feed h ON h.file_path = l.file_path AND h.line_no = 1
WHERE l.line_no > 1"""


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _value(name: str) -> str:
    dtype = BUREAU_CREDITS[name]
    if dtype == "string":
        return f"nullif({_field(name)}, '')"
    return (
        parse_number(_field(name))
        if dtype == "double"
        else integer(_field(name), dtype)
    )


_HAS_PARSE_ERROR = " OR ".join(
    f"({name} IS NULL AND NOT {is_missing(_field(name))})"
    for name, dtype in BUREAU_CREDITS.items()
    if dtype != "string"
)
_VALIDATED = f"""
SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count' WHEN {_HAS_PARSE_ERROR} THEN 'bad_value'
               WHEN sk_id_curr IS NULL OR sk_id_bureau IS NULL THEN 'no_key' END AS reject_reason
FROM (SELECT *, {", ".join(f"{_value(name)} AS {name}" for name in BUREAU_CREDITS)} FROM ({_LINES}))"""
_LATEST_CORRECTIONS = f"""
SELECT {_COLUMNS} FROM ({_VALIDATED}) WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY delivered_at DESC, file_path DESC, line_no DESC) = 1"""

VALIDATED_LINES = f"""
SELECT file_path, line_no, reject_reason,
       {", ".join(f"CASE WHEN reject_reason IS NULL THEN {name} END AS {name}" for name in BUREAU_CREDITS)}
FROM ({_VALIDATED})"""

FIELD_TYPES = f"""
WITH tokens AS (
    SELECT * FROM (SELECT file_path, generate_subscripts(fields, 1) - 1 AS field_pos, unnest(fields) AS token
                   FROM ({_LINES}) WHERE len(fields) = len(names))
    WHERE NOT {is_missing("token")}),
headers AS (
    SELECT file_path, (generate_subscripts(names, 1) - 1)::INT AS field_pos, unnest(names) AS column_name
    FROM (SELECT file_path, string_split(lower(line), ',') AS names FROM bureau_feed WHERE line_no = 1))
SELECT file_path, headers.field_pos, column_name,
       CASE count(token) WHEN 0 THEN 'string' WHEN count({integer("token", "INT")}) THEN 'int'
            WHEN count({integer("token", "BIGINT")}) THEN 'bigint' WHEN count({parse_number("token")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(token) AS value_count
FROM headers LEFT JOIN tokens USING (file_path, field_pos) GROUP BY 1, 2, 3"""

UNIONED_HISTORY = f"""
SELECT *, NULL::VARCHAR AS file_path FROM ({RAW_CREDITS})
UNION ALL SELECT {_COLUMNS}, file_path FROM ({_VALIDATED}) WHERE reject_reason IS NULL"""

MERGED_HISTORY = f"""
WITH winners AS MATERIALIZED ({_LATEST_CORRECTIONS})
SELECT *, 'kept' AS origin FROM ({RAW_CREDITS}) ANTI JOIN winners USING (sk_id_bureau)
UNION ALL
SELECT *, CASE WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau_credits) THEN 'updated' ELSE 'inserted' END
FROM winners"""

REFRESHED_GOLD_HISTORY = f"""
WITH corrections AS MATERIALIZED ({_LATEST_CORRECTIONS}),
touched AS (SELECT sk_id_curr FROM corrections
            UNION SELECT sk_id_curr FROM bureau_credits SEMI JOIN corrections USING (sk_id_bureau))
SELECT a.sk_id_curr, {HISTORY_COLUMNS}, t.sk_id_curr IS NOT NULL AS is_refreshed
FROM applications a LEFT JOIN ({rollup(MERGED_HISTORY)}) h ON h.sk_id_curr = a.sk_id_curr
     LEFT JOIN touched t ON t.sk_id_curr = a.sk_id_curr"""

RESCORED_APPLICATIONS = f"""
SELECT sk_id_curr, is_refreshed, b.probability_of_default AS probability_before,
       a.probability_of_default AS probability_after,
       CASE WHEN a.risk_level = b.risk_level THEN 'none' ELSE 'to_' || a.risk_level END AS level_change
FROM ({REFRESHED_GOLD_HISTORY}) JOIN ({scored_gold()}) b USING (sk_id_curr)
     JOIN ({scored_gold(credits=MERGED_HISTORY)}) a USING (sk_id_curr)"""
