"""Shared DuckDB SQL fragments for the reference queries. They favour readability over performance."""

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"


def trim_token(token: str) -> str:
    """Build an expression that strips leading and trailing whitespace from a token."""
    return f"trim({token}, {_WHITESPACE})"


def parse_number(token: str) -> str:
    """Build an expression that parses a token as a finite double, or yields null if it is invalid."""
    trimmed = trim_token(token)
    is_decimal = rf"regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"


def integer(token: str, data_type: str) -> str:
    """Build an expression that casts an integer token to ``data_type``, or yields null if invalid or out of range."""
    trimmed = trim_token(token)
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS {data_type}) END"


def is_missing(token: str) -> str:
    """Build a predicate that matches missing tokens (blank or NaN)."""
    return f"(lower({trim_token(token)}) IN ('', 'nan'))"


def bad(token: str) -> str:
    """Build a predicate that matches invalid tokens (neither numeric nor missing)."""
    return f"({parse_number(token)} IS NULL AND NOT {is_missing(token)})"


def level(probability: str) -> str:
    """Build an expression that maps a probability to its risk level."""
    return f"CASE WHEN {probability} >= 0.5 THEN 'high' WHEN {probability} < 0.5 THEN 'low' END"


def count_where(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def round_half_even(value: str, scale: int) -> str:
    """Build an expression that rounds a non-negative double half to even, based on its decimal representation."""
    scaled = f"(CAST(CAST({value} AS VARCHAR) AS DECIMAL(32, 20)) * {10**scale})"
    should_round_up = (
        f"{scaled} % 1 > 0.5 OR ({scaled} % 1 = 0.5 AND floor({scaled}) % 2 = 1)"
    )
    return f"((floor({scaled})::BIGINT + ({should_round_up})::INT) / {10**scale})"


def latest_package(status: str) -> str:
    """Build a subquery for the highest-version model package with the given approval status."""
    return f"(SELECT * FROM model_packages WHERE approval_status = '{status}' ORDER BY model_version DESC LIMIT 1)"


def latest_package_trees(status: str) -> str:
    """Build a subquery for the trees of the latest model package with the given approval status."""
    return f"(SELECT * FROM model_trees WHERE model_name = (SELECT model_name FROM {latest_package(status)}))"


def leaves(vectors_sql: str, trees_sql: str) -> str:
    """Build a query for the ``leaf`` each ``(id, vector)`` reaches in each tree, traversing up to five levels."""
    traversal_sql = (
        f"SELECT id, model_name, tree_no, 0 AS node FROM ({vectors_sql}), {trees_sql}"
    )
    for _ in range(5):
        traversal_sql = f"""
        SELECT id, model_name, tree_no,
               CASE WHEN leaf IS NOT NULL THEN node WHEN value IS NULL THEN missing_node
                    WHEN value < threshold THEN yes_node ELSE no_node END AS node
        FROM ({traversal_sql}) JOIN tree_nodes USING (model_name, tree_no, node) LEFT JOIN cells USING (id, feature_pos)"""
    return f"""
    WITH tree_nodes AS MATERIALIZED (
        SELECT model_name, tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM {trees_sql}),
    cells AS MATERIALIZED (
        SELECT id, generate_subscripts(vector, 1) - 1 AS feature_pos, unnest(vector) AS value FROM ({vectors_sql}))
    SELECT id, model_name, tree_no, leaf FROM ({traversal_sql}) JOIN tree_nodes USING (model_name, tree_no, node)"""


def probabilities(vectors_sql: str, status: str = "Approved") -> str:
    """Build a query for the ``probability`` of each ``(id, vector)`` under the latest model with the given status."""
    return f"SELECT id, 1 / (1 + exp(-sum(leaf))) AS probability FROM ({leaves(vectors_sql, latest_package_trees(status))}) GROUP BY id"


def quality(scores_sql: str, group_cols: str) -> str:
    """Build a query for counts, rank-sum AUC, recall and precision per group of ``(target, probability)`` rows."""
    return f"""
    SELECT {group_cols}, count(*) AS row_count, {count_where("target = 1")} AS default_count,
           {count_where("target = 1 AND probability >= 0.5")} AS true_positives,
           {count_where("target = 0 AND probability >= 0.5")} AS false_positives,
           {count_where("target = 1 AND probability < 0.5")} AS false_negatives,
           {count_where("target = 0 AND probability < 0.5")} AS true_negatives,
           (sum(mid_rank * target) - default_count * (default_count + 1) / 2)
               / nullif(default_count * (row_count - default_count), 0) AS auc,
           coalesce(true_positives / nullif(default_count, 0), 0) AS recall,
           coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision"
    FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
                        + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS mid_rank
          FROM ({scores_sql}))
    GROUP BY {group_cols}"""


def _document_entries(file_name: str) -> str:
    return f"""
    SELECT (generate_subscripts(entries, 1) - 1)::INT AS feature_pos, unnest(entries) AS entry
    FROM (SELECT json_extract(content, '$.features[*]') AS entries FROM baseline_files
          WHERE file_name = '{file_name}')"""


BASELINE_FEATURES = f"""
SELECT feature_pos, entry ->> 'name' AS feature, entry ->> 'inferred_type' AS inferred_type,
       (entry ->> 'numerical_statistics') IS NOT NULL AS is_numeric,
       (entry ->> '$.numerical_statistics.mean')::DOUBLE AS baseline_mean,
       (entry ->> '$.numerical_statistics.std_dev')::DOUBLE AS baseline_std_dev,
       from_json(entry -> '$.string_statistics.buckets', '[{{"value": "VARCHAR", "count": "BIGINT"}}]') AS buckets
FROM ({_document_entries("statistics.json")})"""

MONITORED_FEATURES = f"SELECT * FROM ({BASELINE_FEATURES}) WHERE baseline_std_dev <> 0"

FEATURE_CONSTRAINTS = f"""
SELECT feature_pos, entry ->> 'name' AS feature, entry ->> 'inferred_type' AS inferred_type,
       (entry ->> 'completeness')::DOUBLE AS completeness,
       (entry ->> '$.num_constraints.is_non_negative')::BOOLEAN AS is_non_negative
FROM ({_document_entries("constraints.json")})"""
