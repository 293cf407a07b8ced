"""DuckDB SQL queries for portfolio scoring and risk analysis."""

from riskframe.plans import common_sql as sql
from riskframe.plans.features_sql import (
    NUMERIC_VALUES_LONG,
    ORGANIZATION_GROUPS,
    CATEGORICAL_VALUES_LONG,
)
from riskframe.plans.layers_sql import RAW_CREDITS, gold_with_model_fills


def _gold_and_vectors(stress_factor: int = 1, credits: str = RAW_CREDITS) -> str:
    return f"""
    WITH gold AS MATERIALIZED ({gold_with_model_fills(credits)}),
    known AS (
        SELECT sk_id_curr, feature, true AS found,
               feature_value * CASE WHEN feature IN ('amt_income_total',
               'amt_credit') THEN {stress_factor} ELSE 1 END AS x
        FROM ({NUMERIC_VALUES_LONG})
        UNION ALL SELECT sk_id_curr, column_name || '_' || category, true, 1 FROM ({CATEGORICAL_VALUES_LONG})),
    vectors AS MATERIALIZED (
        SELECT sk_id_curr AS id, list(CASE WHEN found THEN x ELSE 0 END ORDER BY feature_pos) AS vector
        FROM (SELECT sk_id_curr, feature, feature_pos FROM gold, ({sql.BASELINE_FEATURES}))
             LEFT JOIN known USING (sk_id_curr, feature)
        GROUP BY sk_id_curr)"""


def scored_gold(stress_factor: int = 1, credits: str = RAW_CREDITS) -> str:
    """Build a query that scores Gold, derived from the ``credits`` subquery, with the approved model.

    The income and credit amount features are multiplied by ``stress_factor`` before scoring.
    """
    return f"""{_gold_and_vectors(stress_factor, credits)}
    SELECT gold.*, probability AS probability_of_default, {sql.level("probability")} AS risk_level
    FROM gold JOIN ({sql.probabilities("FROM vectors")}) ON id = sk_id_curr"""


APPLICATION_SCORES = (
    f"SELECT sk_id_curr, probability_of_default, risk_level FROM ({scored_gold()})"
)

RISK_BY_ORGANIZATION = f"""
SELECT organization_group, count(*) AS application_count, {sql.count_where("risk_level = 'high'")} AS high_count,
       avg(probability_of_default) AS mean_probability, avg(target) AS default_rate,
       coalesce(sum(amt_credit), 0) AS credit_total,
       coalesce(sum(amt_credit) FILTER (WHERE risk_level = 'high'), 0) AS high_credit_total
FROM ({scored_gold()}) JOIN ({ORGANIZATION_GROUPS}) USING (sk_id_curr) GROUP BY organization_group"""

REVIEW_QUEUE = f"""
SELECT sk_id_curr, branch_region,
       (row_number() OVER (PARTITION BY branch_region ORDER BY probability_of_default DESC, sk_id_curr))::INT
           AS queue_no,
       probability_of_default, amt_credit, bureau_history_missing
FROM ({scored_gold()}) WHERE risk_level = 'high' QUALIFY queue_no <= 20"""

STRESS_MIGRATION = f"""
SELECT b.risk_level AS base_level, s.risk_level AS stressed_level, count(*) AS application_count,
       avg(b.probability_of_default) AS base_mean, avg(s.probability_of_default) AS stressed_mean
FROM ({scored_gold()}) b JOIN ({scored_gold(5)}) s USING (sk_id_curr) GROUP BY 1, 2"""

HIGH_RISK_REASONS = f"""{_gold_and_vectors()},
tree_nodes AS MATERIALIZED (
    SELECT tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM {sql.latest_package_trees("Approved")}),
cells AS MATERIALIZED (SELECT id, generate_subscripts(vector, 1) - 1 AS feature_pos, unnest(vector) AS x FROM vectors),
paths AS MATERIALIZED (
    WITH RECURSIVE visits(id, tree_no, node, parent, tested) AS (
        SELECT id, tree_no, 0, NULL::INT, NULL::INT FROM vectors, tree_nodes WHERE node = 0
        UNION ALL
        SELECT id, tree_no, CASE WHEN x IS NULL THEN missing_node WHEN x < threshold THEN yes_node ELSE no_node END,
               node, feature_pos
        FROM visits JOIN tree_nodes USING (tree_no, node) JOIN cells USING (id, feature_pos))
    SELECT visits.*, leaf, max(leaf) OVER (PARTITION BY id, tree_no) AS reached
    FROM visits JOIN tree_nodes USING (tree_no, node)),
worth AS (SELECT tree_no, node, avg(reached) AS mean_leaf FROM paths GROUP BY ALL),
contributions AS (
    SELECT id, tested AS feature_pos, sum(child.mean_leaf - above.mean_leaf) AS contribution
    FROM paths JOIN worth child USING (tree_no, node)
         JOIN worth above ON above.tree_no = paths.tree_no AND above.node = parent
    GROUP BY ALL),
risks AS (SELECT id, 1 / (1 + exp(-sum(leaf))) AS probability_of_default FROM paths GROUP BY id)
SELECT id AS sk_id_curr,
       (row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9) DESC, feature_pos))::INT AS reason_no,
       feature_pos::INT AS feature_pos, feature, x AS feature_value, contribution, probability_of_default
FROM contributions JOIN risks USING (id) JOIN cells USING (id, feature_pos)
     JOIN ({sql.BASELINE_FEATURES}) USING (feature_pos)
WHERE probability_of_default >= 0.5 AND contribution > 0.000001
QUALIFY reason_no <= 4"""
