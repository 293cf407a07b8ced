"""DuckDB SQL queries for the Silver and Gold layers."""

from riskframe.plans.common_sql import count_where, latest_package
from riskframe.policy import CATEGORY_FILLS, FLAGGED_SCORES, LOW_SIGNAL_COLUMNS
from riskframe.schemas import APPLICATIONS, BUREAU_CREDITS, Schema


def _nan_to_null(table: str, schema: Schema) -> str:
    """Build a query that replaces NaN with NULL in double columns.

    NaN is matched as text because DuckDB optimizes ``isnan`` away based on Parquet statistics, which exclude NaN.
    """
    double_cols = (name for name, dtype in schema.items() if dtype == "double")
    replace_exprs = (
        f"CASE WHEN {name}::VARCHAR NOT LIKE '%nan' THEN {name} END AS {name}"
        for name in double_cols
    )
    return f"SELECT * REPLACE ({', '.join(replace_exprs)}) FROM {table}"


RAW_APPLICATIONS = _nan_to_null("applications", APPLICATIONS)
RAW_CREDITS = _nan_to_null("bureau_credits", BUREAU_CREDITS)

_MEASURES = {
    "bureau_credit_count": "count(sk_id_bureau)",
    "bureau_days_overdue_max": "max(credit_day_overdue)",
    "bureau_days_overdue_mean": "avg(credit_day_overdue)",
    "bureau_credit_sum_total": "sum(amt_credit_sum)",
    "bureau_credit_sum_debt": "sum(amt_credit_sum_debt)",
    "bureau_credit_sum_overdue": "sum(amt_credit_sum_overdue)",
    "bureau_credit_prolong_sum": "sum(cnt_credit_prolong)::BIGINT",
    "bureau_active_count": "count(sk_id_bureau) FILTER (WHERE credit_active = 'Active')",
}
_RETAINED_COLUMNS = [name for name in APPLICATIONS if name not in LOW_SIGNAL_COLUMNS]

GOLD_TEXT_COLUMNS = [
    name for name in _RETAINED_COLUMNS if APPLICATIONS[name] == "string"
]
GOLD_NUMERIC_COLUMNS = [
    *(name for name in _RETAINED_COLUMNS[2:] if APPLICATIONS[name] != "string"),
    *(f"{score}_missing" for score in FLAGGED_SCORES),
    *_MEASURES,
    "bureau_history_missing",
]
HISTORY_COLUMNS = f"""
{", ".join(f"coalesce(h.{name}, 0) AS {name}" for name in _MEASURES)},
(h.sk_id_curr IS NULL)::INT AS bureau_history_missing"""


def rollup(credits: str) -> str:
    """Build a query that aggregates the ``credits`` subquery into credit history measures per applicant."""
    agg_exprs = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in _MEASURES.items()
    )
    return f"SELECT sk_id_curr, {agg_exprs} FROM ({credits}) GROUP BY sk_id_curr"


def _gold(score_fill_template: str, credits: str = RAW_CREDITS) -> str:
    fill_exprs = {name: f"'{value}'" for name, value in CATEGORY_FILLS.items()}
    fill_exprs |= {
        score: score_fill_template.format(score=score) for score in FLAGGED_SCORES
    }
    select_exprs = (
        (
            f"coalesce(a.{name}, {fill_exprs[name]}) AS {name}"
            if name in fill_exprs
            else f"a.{name}"
        )
        for name in _RETAINED_COLUMNS
    )
    missing_flags = (
        f"(a.{score} IS NULL)::INT AS {score}_missing" for score in FLAGGED_SCORES
    )
    return f"""
    WITH raw AS ({RAW_APPLICATIONS})
    SELECT {", ".join(select_exprs)}, {", ".join(missing_flags)}, {HISTORY_COLUMNS}
    FROM raw a LEFT JOIN ({rollup(credits)}) h ON a.sk_id_curr = h.sk_id_curr"""


def gold_with_model_fills(credits: str) -> str:
    """Build the Gold query from the ``credits`` subquery, using the approved model's imputation values."""
    return _gold(f"(SELECT {{score}}_fill FROM {latest_package('Approved')})", credits)


HISTORY_ROLLUP = rollup(RAW_CREDITS)
GOLD = _gold("(SELECT quantile_disc({score}, 0.5) FROM raw)")
GOLD_WITH_MODEL_FILLS = gold_with_model_fills(RAW_CREDITS)

HISTORY_COVERAGE = f"""
WITH histories AS (SELECT sk_id_curr, count(*) AS n, sum(amt_credit_sum) AS amount FROM ({RAW_CREDITS}) GROUP BY 1),
applicants AS (
    SELECT coalesce(a.sk_id_curr, h.sk_id_curr) AS id, n, amount,
           CASE WHEN id IS NULL THEN 'no_id' WHEN n IS NULL THEN 'no_history'
                WHEN a.sk_id_curr IS NULL THEN 'orphan' ELSE 'matched' END AS coverage
    FROM applications a FULL JOIN histories h ON a.sk_id_curr = h.sk_id_curr)
SELECT coverage, {count_where("id IS NOT NULL")} AS applicant_count, coalesce(sum(n), 0)::BIGINT AS credit_rows,
       coalesce(sum(amount), 0) AS credit_total, coalesce(max(n) FILTER (WHERE id IS NOT NULL), 0) AS longest_history
FROM (SELECT unnest(['matched', 'no_history', 'orphan', 'no_id']) AS coverage) LEFT JOIN applicants USING (coverage)
GROUP BY coverage"""

ACTIVE_EXPOSURE = f"""
SELECT credit_type, count(sk_id_bureau) AS active_count,
       count(sk_id_bureau) FILTER (WHERE credit_day_overdue > 0) AS overdue_count,
       coalesce(sum(amt_credit_sum), 0) AS credit_total, coalesce(sum(amt_credit_sum_debt), 0) AS debt_total,
       coalesce(sum(amt_credit_sum_overdue), 0) AS overdue_total
FROM ({RAW_CREDITS}) WHERE credit_active = 'Active' GROUP BY credit_type"""
