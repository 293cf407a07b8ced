"""DuckDB reference SQL for the exact candidate metrics."""

from riskframe.plans.common_sql import count_where, quality
from riskframe.plans.layers_sql import GOLD

VALID_SCORES = """
SELECT * FROM candidate_scores
WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1 AND probability::VARCHAR NOT LIKE '%nan'"""

_RECALL_PRECISION = f"""
coalesce({count_where("flagged AND target = 1")} / nullif(sum(target), 0), 0) AS recall,
coalesce({count_where("flagged AND target = 1")} / nullif({count_where("flagged")}, 0), 0) AS "precision" """

CANDIDATE_METRICS = f"SELECT * EXCLUDE (row_count, default_count) FROM ({quality(VALID_SCORES, 'candidate')})"

PASSING_CANDIDATES = f"""
SELECT candidate, row_count, auc, 'PendingManualApproval' AS approval_status,
       (row_number() OVER (ORDER BY auc DESC, candidate))::INT AS auc_rank
FROM ({quality(VALID_SCORES, "candidate")}) WHERE auc >= 0.70"""

AUC_CONFIDENCE = f"""
WITH placed AS (
    SELECT candidate, target,
           (rank() OVER (PARTITION BY candidate ORDER BY probability)
            - rank() OVER (PARTITION BY candidate, target ORDER BY probability)
            + (count(*) OVER (PARTITION BY candidate, probability)
               - count(*) OVER (PARTITION BY candidate, target, probability)) / 2)
           / nullif(count(*) OVER (PARTITION BY candidate) - count(*) OVER (PARTITION BY candidate, target),
           0) AS beaten
    FROM ({VALID_SCORES}))
SELECT candidate, max(mean) FILTER (WHERE target = 1) AS auc,
       CASE WHEN count(variance) = 2 THEN sqrt(sum(variance)) END AS standard_error,
       coalesce(auc - 1.6448536269514722 * standard_error >= 0.70, false) AS clears_gate
FROM (SELECT candidate, target, avg(beaten) AS mean, var_samp(beaten) / count(*) AS variance FROM placed GROUP BY 1, 2)
GROUP BY candidate"""

ROC_POINTS = f"""
SELECT DISTINCT candidate, probability AS threshold,
       (sum(target) OVER riskier)::BIGINT AS true_positives, (sum(1 - target) OVER riskier)::BIGINT AS false_positives,
       coalesce(true_positives / nullif(sum(target) OVER everyone, 0), 0) AS recall,
       coalesce(false_positives / nullif(sum(1 - target) OVER everyone, 0), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS "precision"
FROM ({VALID_SCORES})
WINDOW everyone AS (PARTITION BY candidate), riskier AS (PARTITION BY candidate ORDER BY probability DESC)"""

THRESHOLD_SWEEP = f"""
SELECT candidate, threshold_pct, {count_where("flagged")} AS flagged_count,
       {count_where("NOT flagged AND target = 1")} AS missed_defaults, {_RECALL_PRECISION}
FROM (SELECT *, probability >= threshold_pct / 100 AS flagged
      FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({VALID_SCORES})))
GROUP BY candidate, threshold_pct"""

RECALL_THRESHOLDS = f"""
WITH counted AS ({VALID_SCORES}),
thresholds AS (
    SELECT candidate, list(probability ORDER BY probability DESC)[(67 * count(*) + 99) // 100] AS threshold
    FROM counted WHERE target = 1 GROUP BY candidate)
SELECT candidate, threshold, {count_where("flagged")} AS flagged_count, {_RECALL_PRECISION}
FROM (SELECT *, probability >= threshold AS flagged FROM counted JOIN thresholds USING (candidate))
GROUP BY candidate, threshold"""

GAINS_TABLE = f"""
SELECT *, coalesce(sum(default_count) OVER (PARTITION BY candidate ORDER BY decile)
                   / nullif(sum(default_count) OVER (PARTITION BY candidate), 0), 0) AS cumulative_recall
FROM (SELECT candidate, (1 + 10 * higher // n)::INT AS decile, count(*) AS row_count,
             {count_where("target = 1")} AS default_count, avg(probability) AS mean_probability,
             avg(target) AS default_rate
      FROM (SELECT *, rank() OVER (PARTITION BY candidate ORDER BY probability DESC) - 1 AS higher,
                   count(*) OVER (PARTITION BY candidate) AS n
            FROM ({VALID_SCORES}))
      GROUP BY 1, 2)"""

_SEGMENTED = f"""
SELECT candidate, s.target, probability,
       unnest(['bureau_history_missing', 'ext_source_1_missing', 'ext_source_3_missing']) AS flag_name,
       unnest([bureau_history_missing, ext_source_1_missing, ext_source_3_missing]) AS flag_value
FROM ({VALID_SCORES}) s JOIN ({GOLD}) USING (sk_id_curr)"""

SEGMENT_METRICS = f"""
SELECT candidate, flag_name, flag_value, row_count, default_count, auc, recall, "precision"
FROM ({quality(_SEGMENTED, "candidate, flag_name, flag_value")})"""
