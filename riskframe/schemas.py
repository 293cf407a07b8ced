"""Column names and types of the input tables."""

from collections.abc import Mapping

from riskframe.functions.columns import quote_identifier
from riskframe.policy import LOW_SIGNAL_COLUMNS

Schema = Mapping[str, str]

APPLICATIONS = {
    "sk_id_curr": "bigint",
    "target": "int",
    "contract_type": "string",
    "owns_car": "string",
    "owns_home": "string",
    "name_type_suite": "string",
    "income_type": "string",
    "education_type": "string",
    "family_status": "string",
    "housing_type": "string",
    "occupation_type": "string",
    "weekday_applied": "string",
    "organization_type": "string",
    "branch_region": "string",
    "housetype_mode": "string",
    "wallsmaterial_mode": "string",
    "emergencystate_mode": "string",
    "cnt_children": "int",
    "cnt_fam_members": "int",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "region_density": "double",
    "region_rating": "int",
    "days_birth": "int",
    "days_employed": "int",
    "days_registration": "int",
    "days_id_issued": "int",
    "days_phone_change": "int",
    "hour_applied": "int",
    "flag_mobile": "int",
    "flag_work_phone": "int",
    "flag_email": "int",
    "flag_city_mismatch": "int",
    "cnt_guarantors": "int",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
    "cnt_circle_observed": "int",
    "cnt_circle_defaulted": "int",
    **{f"flag_document_{number}": "int" for number in range(1, 6)},
    **{
        name: "string" if name == "fondkapremont_mode" else "double"
        for name in LOW_SIGNAL_COLUMNS
    },
}

BUREAU_CREDITS = {
    "sk_id_curr": "bigint",
    "sk_id_bureau": "bigint",
    "credit_active": "string",
    "credit_type": "string",
    "days_credit": "int",
    "credit_day_overdue": "int",
    "cnt_credit_prolong": "int",
    "amt_credit_sum": "double",
    "amt_credit_sum_debt": "double",
    "amt_credit_sum_overdue": "double",
}

BUREAU_FEED = {
    "file_path": "string",
    "line_no": "bigint",
    "delivered_at": "timestamp",
    "line": "string",
}

HOLDOUT_LINES = {"line_id": "bigint", "line": "string"}

CANDIDATE_SCORES = {
    "sk_id_curr": "bigint",
    "candidate": "string",
    "target": "int",
    "probability": "double",
}

SCORING_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "route": "string",
    "body": "string",
}

CAPTURE_LINES = {
    "file_path": "string",
    "line_no": "bigint",
    "modified_at": "timestamp",
    "line": "string",
}

AB_CALLS = {
    "trial_id": "bigint",
    "route": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "logged_at": "timestamp",
    "reply": "string",
}

BASELINE_FILES = {"file_name": "string", "content": "string"}

MODEL_TREES = {
    "model_name": "string",
    "tree_no": "bigint",
    "nodes": "array<struct<feature_pos: int, threshold: double, "
    "yes_node: int, no_node: int, missing_node: int, leaf: double>>",
}

MODEL_PACKAGES = {
    "model_version": "bigint",
    "model_name": "string",
    "approval_status": "string",
    "registered_at": "timestamp",
    "ext_source_1_fill": "double",
    "ext_source_3_fill": "double",
}

TABLES = {
    "applications": APPLICATIONS,
    "bureau_credits": BUREAU_CREDITS,
    "bureau_feed": BUREAU_FEED,
    "holdout_lines": HOLDOUT_LINES,
    "candidate_scores": CANDIDATE_SCORES,
    "scoring_requests": SCORING_REQUESTS,
    "capture_lines": CAPTURE_LINES,
    "ab_calls": AB_CALLS,
    "baseline_files": BASELINE_FILES,
    "model_trees": MODEL_TREES,
    "model_packages": MODEL_PACKAGES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )
