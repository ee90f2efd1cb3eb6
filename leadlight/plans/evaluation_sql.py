"""DuckDB SQL equivalents of the evaluation jobs, run against views named after the input tables.

The SQL helpers take a query returning ``part``, ``id``, ``score`` and ``label``, and partition by ``part``.
"""

from leadlight.plans.cleaning_sql import CLEAN_CUSTOMERS


def threshold_counts_sql(pairs_query: str) -> str:
    """Return SQL for the per-score and cumulative label counts at each distinct score, from the highest down."""
    return f"""
    SELECT *, sum(pos) OVER down::BIGINT AS tp, sum(neg) OVER down::BIGINT AS fp,
        nullif(sum(pos) OVER (PARTITION BY part), 0) AS all_pos,
        nullif(sum(neg) OVER (PARTITION BY part), 0) AS all_neg,
        lag(score) OVER down IS NULL OR lead((pos, neg)) OVER down IS DISTINCT FROM (pos, neg) AS corner
    FROM (
        SELECT part, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
        FROM ({pairs_query}) GROUP BY part, score)
    WINDOW down AS (PARTITION BY part ORDER BY score DESC)
    """


def ranked_pairs_sql(pairs_query: str) -> str:
    """Return SQL that adds each pair's position and cumulative hits by descending score, and its ascending mid-rank."""
    return f"""
    SELECT *, row_number() OVER down AS position, sum(label) OVER down AS hits_so_far,
        rank() OVER (PARTITION BY part ORDER BY score) + (count(*) OVER (PARTITION BY part, score) - 1) / 2 AS mid_rank
    FROM ({pairs_query})
    WINDOW down AS (PARTITION BY part ORDER BY score DESC, id ROWS UNBOUNDED PRECEDING)
    """


# AUC-ROC via the Mann-Whitney U statistic, as an aggregate over ranked_pairs_sql().
AREA_UNDER_ROC = """
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
"""

_SCORE_LABEL_PAIRS = """
SELECT 0 AS part, customer_id AS id, adoption_probability AS score, label
FROM campaign_scores JOIN holdout_labels ON entity_id = customer_id AND task = 'product_recommendation'
WHERE adoption_probability IS NOT NULL
"""

ROC_CURVE = f"""
WITH steps AS ({threshold_counts_sql(_SCORE_LABEL_PAIRS)})
SELECT score AS threshold, fp AS false_positives, tp AS true_positives, fp / all_neg AS fpr, tp / all_pos AS tpr
FROM steps WHERE corner
UNION ALL
SELECT DISTINCT 'infinity'::DOUBLE, 0, 0, 0 / all_neg, 0 / all_pos FROM steps
"""

PR_CURVE = f"""
SELECT score AS threshold, tp + fp AS flagged, tp AS true_positives, tp / (tp + fp) AS precision_rate,
    tp / all_pos AS recall_rate
FROM ({threshold_counts_sql(_SCORE_LABEL_PAIRS)})
"""

THRESHOLD_TABLE = f"""
SELECT round_even(curve.fpr * 100, 0)::INT AS fpr_percent, fpr_percent / 100 AS fpr,
    round_even(curve.tpr * 100, 0) / 100 AS tpr, round_even(curve.threshold * 100, 0) / 100 AS threshold
FROM ({ROC_CURVE}) curve
WHERE fpr_percent BETWEEN 1 AND 10
QUALIFY row_number() OVER (PARTITION BY fpr_percent ORDER BY curve.threshold DESC) = 1
"""

RANKING_METRICS_AT_K = f"""
WITH ranked AS ({ranked_pairs_sql(_SCORE_LABEL_PAIRS)})
SELECT k, count(*) FILTER (label = 1) AS hits, coalesce(avg(label), 0) AS precision_at_k,
    CASE WHEN hits = 0 THEN 0
        ELSE sum(label * hits_so_far / position) / least(k, (SELECT sum(label) FROM ranked)) END AS map_at_k,
    coalesce(avg(hits_so_far / position) FILTER (label = 1), 0) AS average_precision_at_k
FROM (VALUES (100), (500), (1000)) depths (k) LEFT JOIN ranked ON position <= k
GROUP BY k
"""

CAMPAIGN_SCORE_METRICS = f"""
WITH points AS (
    SELECT *, tp / (tp + fp) AS precise, lag(tp / (tp + fp), 1, 1) OVER (ORDER BY score DESC) AS before
    FROM ({threshold_counts_sql(_SCORE_LABEL_PAIRS)}))
SELECT count(*) AS pairs, count(*) FILTER (label = 1) AS positives, {AREA_UNDER_ROC} AS auc_roc,
    (SELECT sum(pos / all_pos * (precise + before) / 2) FROM points) AS auc_pr,
    (SELECT max(corner::INT * (fp * 20 <= all_neg)::INT * tp / all_pos) FROM points) AS recall_5fpr,
    coalesce(2 * sum(label * (score >= 0.5)::INT) / nullif(sum(label + (score >= 0.5)::INT), 0), 0) AS f1
FROM ({ranked_pairs_sql(_SCORE_LABEL_PAIRS)})
"""

_SCORE_LABEL_PAIRS_BY_STATE = f"""
SELECT state AS part, id, score, label FROM ({_SCORE_LABEL_PAIRS}) LEFT JOIN ({CLEAN_CUSTOMERS}) ON customer_id = id
"""

CAMPAIGN_QUALITY_BY_STATE = f"""
SELECT part AS state, count(*) AS pairs, sum(label)::BIGINT AS positives, {AREA_UNDER_ROC} AS auc_roc,
    avg(label) FILTER (position <= 100) AS prec_100
FROM ({ranked_pairs_sql(_SCORE_LABEL_PAIRS_BY_STATE)})
GROUP BY part
"""
