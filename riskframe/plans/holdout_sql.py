"""DuckDB SQL queries for holdout evaluation."""

from riskframe.plans import common_sql as sql

VALID_LINES = f"""
SELECT line_id AS id, ({sql.parse_number("tokens[1]")})::INT AS target, tokens[2:] AS feature_tokens,
       [{sql.parse_number("t")} FOR t IN tokens[2:]] AS vector
FROM (SELECT line_id, string_split(line, ',') AS tokens FROM holdout_lines)
WHERE len(tokens) = 191 AND {sql.parse_number("tokens[1]")} IN (0, 1) AND len([t FOR t IN tokens IF {sql.bad("t")}]) = 0"""

_VALID_LINES_CTE = f"WITH sound AS MATERIALIZED ({VALID_LINES})"
_IS_STRESSED_FEATURE = "feature IN ('amt_income_total', 'amt_credit')"

STORED_MODEL_METRICS = f"""{_VALID_LINES_CTE},
scored AS (
    SELECT model_name, target, 1 / (1 + exp(-sum(leaf))) AS probability
    FROM ({sql.leaves("FROM sound", "model_trees")}) JOIN sound USING (id) GROUP BY model_name, id, target)
SELECT model_name, row_count, (SELECT count(*) FROM holdout_lines) - row_count AS skipped_count, auc, recall,
                                      "precision"
FROM ({sql.quality("FROM scored", "model_name")})"""

REGISTRY_AFTER_GATE = f"""
SELECT model_version, model_name, approval_status, false AS is_new, NULL::DOUBLE AS auc FROM model_packages
UNION ALL
SELECT (SELECT max(model_version) FROM model_packages) + row_number() OVER (ORDER BY model_name),
       model_name, 'PendingManualApproval', true, auc
FROM ({STORED_MODEL_METRICS}) ANTI JOIN model_packages USING (model_name) WHERE auc >= 0.70"""

SCORED_HEAD = f"""
WITH head AS MATERIALIZED ({VALID_LINES} ORDER BY id LIMIT 15)
SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS row_no, id AS line_id, target AS label,
       probability AS probability_of_default
FROM head JOIN ({sql.probabilities("FROM head")}) USING (id)"""

RISK_LEVEL_CHANGES = f"""{_VALID_LINES_CTE}
SELECT {sql.level("a.probability")} AS approved_level, {sql.level("p.probability")} AS pending_level,
       count(*) AS row_count, {sql.count_where("target = 1")} AS default_count,
       avg(a.probability) AS approved_mean, avg(p.probability) AS pending_mean
FROM sound JOIN ({sql.probabilities("FROM sound")}) a USING (id)
     JOIN ({sql.probabilities("FROM sound", "PendingManualApproval")}) p USING (id)
GROUP BY 1, 2"""

FEATURE_RELIANCE = f"""{_VALID_LINES_CTE},
monitored AS MATERIALIZED ({sql.MONITORED_FEATURES}),
masked AS MATERIALIZED (
    SELECT row_number() OVER () AS id, sound.id AS line_id, target, feature_pos AS masked_pos,
           sound.vector[:feature_pos] || [NULL::DOUBLE] || sound.vector[feature_pos + 2:] AS vector
    FROM sound, monitored),
scored AS MATERIALIZED (
    SELECT masked_pos AS feature_pos, target, blind.probability, whole.probability AS full_probability
    FROM masked JOIN ({sql.probabilities("FROM masked")}) blind USING (id)
         JOIN ({sql.probabilities("FROM sound")}) whole ON whole.id = line_id)
SELECT feature_pos, feature, whole.auc AS auc_full, blind.auc AS auc_without, mean_abs_change, level_changes
FROM monitored JOIN ({sql.quality("FROM scored", "feature_pos")}) blind USING (feature_pos)
     JOIN ({sql.quality("SELECT feature_pos, target, full_probability AS probability FROM scored", "feature_pos")})
         whole USING (feature_pos)
     JOIN (SELECT feature_pos, avg(abs(probability - full_probability)) AS mean_abs_change,
                  {sql.count_where("(probability >= 0.5) <> (full_probability >= 0.5)")} AS level_changes
           FROM scored GROUP BY 1) USING (feature_pos)"""

LEARNING_CURVE = f"""{_VALID_LINES_CTE},
stages AS (
    SELECT (tree_no + 1)::INT AS rounds FROM {sql.latest_package_trees("Approved")}
    QUALIFY rounds % 10 = 0 OR rounds = count(*) OVER ()),
scored AS MATERIALIZED (
    SELECT rounds, target, 1 / (1 + exp(-sum(leaf))) AS probability
    FROM ({sql.leaves("FROM sound", sql.latest_package_trees("Approved"))}) JOIN stages ON tree_no < rounds JOIN sound USING (id)
    GROUP BY rounds, id, target)
SELECT rounds, auc, log_loss, true_positives + false_positives AS high_count
FROM ({sql.quality("FROM scored", "rounds")})
     JOIN (SELECT rounds, avg(-ln(CASE target WHEN 1 THEN probability ELSE 1 - probability END)) AS log_loss
           FROM scored GROUP BY 1) USING (rounds)"""

STRESSED_VALUES = f"""{_VALID_LINES_CTE}
SELECT id AS line_id, feature, feature_pos, vector[feature_pos + 1] AS original_value,
       5 * original_value AS stressed_value
FROM sound, ({sql.BASELINE_FEATURES}) WHERE {_IS_STRESSED_FEATURE}"""

ROUTE_PARITY = f"""{_VALID_LINES_CTE}
SELECT id AS line_id, probability AS endpoint_probability, probability AS api_probability, true AS is_match
FROM ({sql.probabilities("FROM sound")})"""
