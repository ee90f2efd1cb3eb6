"""DuckDB SQL equivalents of the scoring jobs, run against views named after the input tables."""

from leadlight.plans.cleaning_sql import nullify_missing_sql
from leadlight.plans.evaluation_sql import (
    AREA_UNDER_ROC,
    ranked_pairs_sql,
    threshold_counts_sql,
)


def _fields(line: str) -> str:
    return f"""
    [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)]
    """


def _parse_number_sql(text: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END
    """


def _round_sql(value: str, places: int = 4) -> str:
    # The inner round removes floating-point error so that half-even rounding detects decimal ties.
    return f"round_even(round(({value}) * 1e{places}, 7), 0) / 1e{places}"


_TASKS = """
SELECT * FROM (VALUES
    ('product_recommendation', 'customer_id', 'adoption_probability', NULL, 'auc_roc'),
    ('fraud_detection', 'transaction_id', 'fraud_probability', NULL, 'auc_pr'),
    ('cashflow_shortfall', 'business_id', 'predicted_shortfall_amount', 'predicted_shortfall_flag', 'r2'),
    ('loan_default', 'loan_id', 'predicted_days_to_default', 'predicted_default_flag', 'r2')
) tasks (task, id_column, prediction_column, flag_column, primary_metric)
"""

_F1 = "coalesce(2 * sum(predicted_class * label) / nullif(sum(predicted_class + label), 0), 0)"
_BINARY_PREDICTION_AUC = "(avg(predicted_class) FILTER (label = 1) + avg(1 - predicted_class) FILTER (label = 0)) / 2"
_MAP_1000 = "sum(label * hits_so_far / position) FILTER (position <= 1000) / least(1000, greatest(sum(label), 1))"


def _task_pairs_sql(task: str) -> str:
    return f"SELECT team AS part, entity_id AS id, prediction AS score, label FROM aligned WHERE task = '{task}'"


_SCORING_CTES = f"""
WITH tasks AS ({_TASKS}),
teams AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS team FROM submission_files
    WHERE file_path LIKE '_%/%' AND file_path[1] NOT IN ('.', '/')),
slots AS (
    SELECT team, tasks.*, file_path, {_fields("coalesce(header_text, '')")} AS header,
        [name FOR name IN [id_column, prediction_column, flag_column] IF NOT list_contains(header, name)] AS lacking
    FROM (SELECT team, unnest((SELECT list(task) FROM tasks)) AS task FROM teams) JOIN tasks USING (task)
    LEFT JOIN submission_files ON file_path = team || '/' || task || '.csv'),
complete AS (SELECT * FROM slots WHERE len(lacking) = 0),
texts AS (
    SELECT line_no, team, task, {_fields("line_text")} AS fields,
        list_position(header, id_column) AS i, list_position(header, prediction_column) AS p,
        list_position(header, flag_column) AS f
    FROM submission_lines JOIN slots USING (file_path)
    WHERE replace(line_text, ' ', '') != ''),
scanned AS (
    SELECT line_no, team, task, {nullify_missing_sql("fields[i]")} AS entity_id,
        {_parse_number_sql("fields[p]")} AS prediction, {_parse_number_sql("fields[f]")} AS flag,
        {nullify_missing_sql("fields[p]")} AS prediction_text, {nullify_missing_sql("fields[f]")} AS flag_text
    FROM texts),
uncovered AS (
    SELECT team, task, entity_id FROM complete JOIN holdout_labels USING (task)
    EXCEPT
    SELECT team, task, entity_id FROM scanned),
cells AS (
    SELECT team, task, prediction_column AS name, prediction_text AS text, prediction IS NOT NULL AS readable
    FROM scanned JOIN complete USING (team, task)
    UNION ALL
    SELECT team, task, flag_column, flag_text, coalesce(trunc(flag) IN (0, 1), false)
    FROM scanned JOIN complete USING (team, task) WHERE flag_column IS NOT NULL),
errors AS (
    SELECT team, task, 'no submission file found' AS message FROM slots WHERE file_path IS NULL
    UNION ALL
    SELECT team, task, 'missing column ''' || unnest(lacking) || '''' FROM slots WHERE file_path IS NOT NULL
    UNION ALL
    SELECT team, task, count(*) || ' IDs in answer key not found in submission' FROM uncovered GROUP BY team, task
    UNION ALL
    SELECT team, task, printf('%d %s values in ''%s''', count(*), if(text IS NULL, 'NaN', 'unreadable'), name)
    FROM cells WHERE NOT readable GROUP BY team, task, name, text IS NULL),
aligned AS (
    SELECT line_no, team, task, entity_id, prediction,
        if(flag_column IS NULL, (prediction >= 0.5)::INT, try_cast(trunc(flag) AS INT)) AS predicted_class,
        label, amount
    FROM scanned JOIN tasks USING (task) JOIN holdout_labels USING (task, entity_id)
    ANTI JOIN errors USING (team, task)),
recommendation AS (
    SELECT part AS team, count(*) AS pairs, {_round_sql(AREA_UNDER_ROC)} AS auc_roc,
        {_round_sql("avg(label) FILTER (position <= 100)")} AS prec_100,
        {_round_sql("avg(label) FILTER (position <= 500)")} AS prec_500,
        {_round_sql("avg(label) FILTER (position <= 1000)")} AS prec_1000,
        {_round_sql(_MAP_1000)} AS map_1000
    FROM ({ranked_pairs_sql(_task_pairs_sql("product_recommendation"))}) GROUP BY part),
fraud_points AS (
    SELECT *, tp / (tp + fp) AS precise,
        lag(tp / (tp + fp), 1, 1) OVER (PARTITION BY part ORDER BY score DESC) AS before
    FROM ({threshold_counts_sql(_task_pairs_sql("fraud_detection"))})),
fraud AS (
    SELECT team, pairs, auc_pr, f1, recall_5fpr
    FROM (
        SELECT part AS team, {_round_sql("sum(pos / all_pos * (precise + before) / 2)")} AS auc_pr,
            {_round_sql("max((corner::INT * (fp * 20 <= all_neg)::INT) * tp / all_pos)")} AS recall_5fpr
        FROM fraud_points GROUP BY part)
    JOIN (
        SELECT team, count(*) AS pairs, {_round_sql(_F1)} AS f1 FROM aligned WHERE task = 'fraud_detection' GROUP BY team
    ) USING (team)),
amounts AS (
    SELECT team, task, count(*) AS pairs,
        {_round_sql("sqrt(avg((prediction - amount) ** 2))", 2)} AS rmse,
        {_round_sql("avg(abs(prediction - amount))", 2)} AS mae,
        CASE WHEN count(DISTINCT amount) = 1 THEN bool_and(prediction = amount)::DOUBLE
            ELSE {_round_sql("1 - sum((prediction - amount) ** 2) / sum((amount - mean) ** 2)")} END AS r2,
        coalesce({_round_sql(_BINARY_PREDICTION_AUC)}, 0) AS auc_roc,
        {_round_sql(_F1)} AS f1
    FROM (SELECT *, avg(amount) OVER (PARTITION BY team, task) AS mean FROM aligned)
    WHERE task IN ('cashflow_shortfall', 'loan_default') GROUP BY team, task),
statuses AS (
    SELECT team, task,
        CASE WHEN file_path IS NULL THEN 'missing' WHEN messages > 0 THEN 'invalid' ELSE 'scored' END AS status,
        coalesce(messages, 0)::INT AS error_count, primary_metric, primary_value
    FROM slots
    LEFT JOIN (SELECT team, task, count(*) AS messages FROM errors GROUP BY team, task) USING (team, task)
    LEFT JOIN (
        SELECT team, 'product_recommendation' AS task, auc_roc AS primary_value FROM recommendation
        UNION ALL SELECT team, 'fraud_detection', auc_pr FROM fraud
        UNION ALL SELECT team, task, r2 FROM amounts
    ) USING (team, task)),
standings AS (
    SELECT row_number() OVER (ORDER BY composite DESC NULLS LAST, team)::INT AS leaderboard_rank, *
    FROM (
        SELECT team, {_round_sql("avg(primary_value)")} AS composite,
            (count(*) FILTER (status = 'scored'))::INT AS valid_tasks
        FROM statuses GROUP BY team))
"""

SUBMISSION_SCAN = f"{_SCORING_CTES} SELECT line_no, team, task, entity_id, prediction, flag FROM scanned"
SUBMISSION_ERRORS = f"{_SCORING_CTES} SELECT * FROM errors"
MISSING_IDS = f"{_SCORING_CTES} SELECT * FROM uncovered"
ALIGNED_PREDICTIONS = f"{_SCORING_CTES} SELECT * FROM aligned"
RECOMMENDATION_SCORES = f"{_SCORING_CTES} SELECT * FROM recommendation"
FRAUD_SCORES = f"{_SCORING_CTES} SELECT * FROM fraud"
CASHFLOW_SCORES = f"{_SCORING_CTES} SELECT * EXCLUDE (task) FROM amounts WHERE task = 'cashflow_shortfall'"
LOAN_DEFAULT_SCORES = (
    f"{_SCORING_CTES} SELECT * EXCLUDE (task) FROM amounts WHERE task = 'loan_default'"
)
TASK_STATUSES = f"{_SCORING_CTES} SELECT * FROM statuses"
STANDINGS = f"{_SCORING_CTES} SELECT * FROM standings"

SUBMISSION_FORMAT_AUDIT = f"""
{_SCORING_CTES}
SELECT team, task, count(line_no) AS line_count, count(line_no) - count(entity_id) AS null_id_lines,
    count(DISTINCT entity_id) FILTER (label IS NULL) AS extra_ids,
    count(DISTINCT entity_id) FILTER (copies > 1) AS repeated_ids,
    CASE WHEN flag_column IS NULL THEN count(*) FILTER (prediction < 0 OR prediction > 1) END AS out_of_range
FROM complete
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY team, task, entity_id) AS copies
    FROM scanned LEFT JOIN holdout_labels USING (task, entity_id)
) USING (team, task)
GROUP BY team, task, flag_column
"""

LEADERBOARD = f"""
{_SCORING_CTES}
SELECT leaderboard_rank, team, composite,
    pr.auc_roc AS pr_auc_roc, prec_100 AS pr_prec_100, prec_500 AS pr_prec_500, prec_1000 AS pr_prec_1000,
    map_1000 AS pr_map_1000, auc_pr AS fd_auc_pr, fd.f1 AS fd_f1, recall_5fpr AS fd_recall_5fpr,
    cf.rmse AS cf_rmse, cf.mae AS cf_mae, cf.r2 AS cf_r2, cf.auc_roc AS cf_auc_roc, cf.f1 AS cf_f1,
    ld.rmse AS ld_rmse, ld.mae AS ld_mae, ld.r2 AS ld_r2, ld.auc_roc AS ld_auc_roc, ld.f1 AS ld_f1
FROM standings
LEFT JOIN recommendation pr USING (team)
LEFT JOIN fraud fd USING (team)
LEFT JOIN (FROM amounts WHERE task = 'cashflow_shortfall') cf USING (team)
LEFT JOIN (FROM amounts WHERE task = 'loan_default') ld USING (team)
"""
