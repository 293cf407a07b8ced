"""Lending policy constants: column roles, imputation values and thresholds used as operator defaults."""

from datetime import timedelta

APPLICANT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LABEL_COL = "target"
PROBABILITY_COL = "probability_of_default"

# Sparse application columns that do not predict default, in schema order: car age, three
# summary statistics per building attribute, and bureau enquiry counts per period.
LOW_SIGNAL_COLUMNS = (
    "own_car_age",
    "apartments_avg",
    "basementarea_avg",
    "years_beginexpluatation_avg",
    "years_build_avg",
    "commonarea_avg",
    "elevators_avg",
    "entrances_avg",
    "floorsmax_avg",
    "floorsmin_avg",
    "landarea_avg",
    "livingapartments_avg",
    "livingarea_avg",
    "nonlivingapartments_avg",
    "nonlivingarea_avg",
    "apartments_mode",
    "basementarea_mode",
    "years_beginexpluatation_mode",
    "years_build_mode",
    "commonarea_mode",
    "elevators_mode",
    "entrances_mode",
    "floorsmax_mode",
    "floorsmin_mode",
    "landarea_mode",
    "livingapartments_mode",
    "livingarea_mode",
    "nonlivingapartments_mode",
    "nonlivingarea_mode",
    "apartments_medi",
    "basementarea_medi",
    "years_beginexpluatation_medi",
    "years_build_medi",
    "commonarea_medi",
    "elevators_medi",
    "entrances_medi",
    "floorsmax_medi",
    "floorsmin_medi",
    "landarea_medi",
    "livingapartments_medi",
    "livingarea_medi",
    "nonlivingapartments_medi",
    "nonlivingarea_medi",
    "fondkapremont_mode",
    "totalarea_mode",
    "amt_req_credit_bureau_hour",
    "amt_req_credit_bureau_day",
    "amt_req_credit_bureau_week",
    "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_qrt",
    "amt_req_credit_bureau_year",
)

# External scores with informative missingness: missing values are flagged, then imputed with the median.
FLAGGED_SCORES = ("ext_source_1", "ext_source_3")

# Fill values for null categories. The stored models' indicators depend on these exact spellings.
CATEGORY_FILLS = {
    "housetype_mode": "Desconocido",
    "wallsmaterial_mode": "Desconocido",
    "emergencystate_mode": "Desconocido",
    "occupation_type": "Desconocido",
    "name_type_suite": "Unaccompanied",
}

ACTIVE_STATUS = "Active"
RARE_CATEGORY_THRESHOLD = 0.01
RARE_CATEGORY = "Other"

# Holdout and boosting settings of the production model.
TEST_FRACTION = 0.2
SEED = 42
MAX_DEPTH = 5
LEARNING_RATE = 0.05
BOOSTING_ROUNDS = 200
POSITIVE_WEIGHT = 11.39
TRAINING_PARTITIONS = 4

# A model needs at least this AUC to be registered, and manual approval before it is served.
MIN_AUC = 0.70
PENDING = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"

# Serving: route names, features per request, high-risk threshold, target recall and prediction match tolerance.
ENDPOINT = "endpoint"
API = "api"
REQUEST_WIDTH = 190
DECISION_THRESHOLD = 0.5
TARGET_RECALL_PERCENT = 67
MATCH_TOLERANCE = 0.0001

# Monitoring: the drift threshold in baseline standard deviations, and the age after which captures are stale.
DRIFT_Z_SCORE = 3
FRESHNESS_WINDOW = timedelta(hours=2)
CAPTURE_SUFFIX = ".jsonl"

# Stress test scenario.
STRESSED_FEATURES = ("amt_income_total", "amt_credit")
STRESS_FACTOR = 5
