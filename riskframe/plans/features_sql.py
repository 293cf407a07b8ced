"""DuckDB SQL queries for the category vocabulary and feature encoding."""

from riskframe.plans.common_sql import BASELINE_FEATURES
from riskframe.plans.layers_sql import GOLD, GOLD_NUMERIC_COLUMNS, GOLD_TEXT_COLUMNS

# Both unpivot queries expect a table named ``gold``.
NUMERIC_VALUES_LONG = f"""
SELECT sk_id_curr, target, unnest(range({len(GOLD_NUMERIC_COLUMNS)}))::INT AS feature_pos,
       unnest({GOLD_NUMERIC_COLUMNS}) AS feature,
       unnest([{", ".join(f"{name}::DOUBLE" for name in GOLD_NUMERIC_COLUMNS)}]) AS feature_value
FROM gold"""
CATEGORICAL_VALUES_LONG = f"""
SELECT sk_id_curr, target, unnest({GOLD_TEXT_COLUMNS}) AS column_name,
       unnest([{", ".join(GOLD_TEXT_COLUMNS)}]) AS category
FROM gold"""

ORGANIZATION_GROUPS = """
SELECT sk_id_curr, organization_type, CASE WHEN was_rare THEN 'Other' ELSE organization_type END AS organization_group,
       was_rare
FROM (SELECT *, organization_type IS NOT NULL
                    AND count(*) OVER (PARTITION BY organization_type) * 100 < count(*) OVER () AS was_rare
      FROM applications)"""

VOCABULARY = f"""
WITH gold AS ({GOLD})
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS category_no,
       application_count, CASE WHEN category_no > 0 THEN column_name || '_' || category END AS indicator
FROM (SELECT column_name, category, count(*) AS application_count FROM ({CATEGORICAL_VALUES_LONG}) WHERE category IS NOT NULL
      GROUP BY ALL)"""

DENSE_MATRIX = f"""
WITH gold AS MATERIALIZED ({GOLD}),
indicators AS (
    SELECT *, ({len(GOLD_NUMERIC_COLUMNS) - 1}
               + row_number() OVER (ORDER BY list_position({GOLD_TEXT_COLUMNS}, column_name),
               category))::INT AS feature_pos
    FROM ({VOCABULARY}) WHERE category_no > 0)
SELECT sk_id_curr, feature_pos, feature, feature_value, target FROM ({NUMERIC_VALUES_LONG})
UNION ALL
SELECT sk_id_curr, feature_pos, indicator, (cells.category IS NOT DISTINCT FROM indicators.category)::DOUBLE, target
FROM ({CATEGORICAL_VALUES_LONG}) cells JOIN indicators USING (column_name)"""

SPARSE_MATRIX = f"SELECT * FROM ({DENSE_MATRIX}) WHERE feature_value IS DISTINCT FROM 0"

CATEGORY_STATUS = f"""
WITH stored AS (
    SELECT column_name, substr(feature, length(column_name) + 2) AS category, feature_pos
    FROM ({BASELINE_FEATURES}) JOIN (SELECT unnest({GOLD_TEXT_COLUMNS}) AS column_name)
         ON starts_with(feature, column_name || '_')
    WHERE inferred_type = 'String')
SELECT column_name, category,
       CASE WHEN feature_pos IS NULL THEN 'no_indicator' WHEN category_no IS NULL THEN 'unused' ELSE 'matched' END
           AS status,
       feature_pos, coalesce(application_count, 0) AS application_count
FROM ({VOCABULARY}) FULL JOIN stored USING (column_name, category)"""
