"""DuckDB SQL queries for the exact data profiles."""

from riskframe.plans.common_sql import count_where
from riskframe.plans.layers_sql import RAW_APPLICATIONS, RAW_CREDITS
from riskframe.schemas import APPLICATIONS, BUREAU_CREDITS

_RAW_CTES = f"WITH raw AS ({RAW_APPLICATIONS}), credits AS ({RAW_CREDITS}) "

MISSINGNESS = _RAW_CTES + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, null_count / nullif(row_count, 0) AS null_share FROM {source}"""
    for table, source, schema in (
        ("applications", "raw", APPLICATIONS),
        ("bureau_credits", "credits", BUREAU_CREDITS),
    )
    for name in schema
)

CLASS_BALANCE = f"""
SELECT count(*) AS row_count, {count_where("target = 1")} AS positive_count,
       {count_where("target = 0")} AS negative_count,
       positive_count / nullif(row_count, 0) AS default_rate,
       negative_count / nullif(positive_count, 0) AS positive_weight
FROM applications"""

NUMERIC_SIGNAL = _RAW_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS pair_count,
               CASE WHEN min({name}) < max({name}) AND min(target) < max(target) THEN corr({name},
               target) END AS correlation
        FROM raw WHERE {name} IS NOT NULL"""
    for name, dtype in list(APPLICATIONS.items())[2:]
    if dtype != "string"
)

CATEGORICAL_SIGNAL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS category, count(*) AS application_count,
               {count_where("target = 1")} AS default_count, avg(target) AS default_rate,
               default_rate - (SELECT avg(target) FROM applications) AS rate_delta
        FROM applications GROUP BY {name}"""
    for name, dtype in APPLICATIONS.items()
    if dtype == "string"
)

_MISSING_CONDITIONS = {name: f"{name} IS NULL" for name in APPLICATIONS} | {
    "bureau_history": "NOT EXISTS (SELECT 1 FROM credits WHERE credits.sk_id_curr = raw.sk_id_curr)"
}
_DEFAULT_RATES_BY_MISSINGNESS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {count_where("absent")} AS missing_count,
               {count_where("NOT absent")} AS present_count,
               avg(target) FILTER (WHERE absent) AS missing_default_rate,
               avg(target) FILTER (WHERE NOT absent) AS present_default_rate
        FROM (SELECT target, {missing_condition} AS absent FROM raw)"""
    for name, missing_condition in _MISSING_CONDITIONS.items()
)
MISSING_VALUE_SIGNAL = f"""{_RAW_CTES}
SELECT *, missing_default_rate - present_default_rate AS rate_delta FROM ({_DEFAULT_RATES_BY_MISSINGNESS})
WHERE missing_count > 0 OR column_name = 'bureau_history'"""
