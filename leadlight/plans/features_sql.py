"""DuckDB SQL equivalents of the feature jobs, run against views named after the input tables."""

from leadlight.operators.features import MODEL_FEATURES, PRODUCT_TYPES
from leadlight.plans.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_DIGITAL_ACTIVITY,
    CLEAN_PRODUCTS,
)


def render_select_list(template: str, names: tuple[str, ...]) -> str:
    """Build a SELECT list by substituting each name for ``{0}`` in the template."""
    return ", ".join(template.format(name) for name in names)


CUSTOMER_AGE_TENURE = f"""
SELECT customer_id,
    (DATE '2026-01-01' - date_of_birth) / 365.25::DOUBLE AS age,
    (DATE '2026-01-01' - account_open_date) / 365.25::DOUBLE AS tenure_years,
    CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 40 THEN '26-40'
        WHEN age > 40 AND age <= 60 THEN '41-60' WHEN age > 60 AND age <= 999 THEN '60+' END AS age_bucket
FROM ({CLEAN_CUSTOMERS})
"""

PRODUCT_STATS = f"""
WITH accounts AS ({CLEAN_PRODUCTS}),
overall AS (
    SELECT customer_id, count(*) AS num_products, avg(balance) AS avg_balance,
        coalesce(sum(balance), 0) AS total_balance, max(balance) AS max_balance, min(balance) AS min_balance,
        stddev_samp(balance) AS std_balance, (DATE '2026-01-01' - max(open_date))::INT AS days_since_last_product
    FROM accounts GROUP BY customer_id),
active AS (
    SELECT customer_id, count(*) AS num_active, coalesce(sum(balance), 0) AS active_balance,
        avg(balance) AS avg_active_balance
    FROM accounts WHERE status = 'active' GROUP BY customer_id)
SELECT *, 1 - coalesce(num_active, 0) / num_products AS closed_ratio
FROM overall LEFT JOIN active USING (customer_id)
"""

_TYPE_COUNT_TEMPLATE = """
    CASE WHEN count(product_type) > 0 OR NOT EXISTS (FROM accounts held WHERE held.product_type = '{0}')
        THEN count(*) FILTER (product_type = '{0}') END AS cnt_{0}"""

PRODUCT_TYPE_PIVOT = f"""
WITH accounts AS ({CLEAN_PRODUCTS})
SELECT customer_id, {render_select_list(_TYPE_COUNT_TEMPLATE, PRODUCT_TYPES)},
    {render_select_list("(count(*) FILTER (product_type = '{0}') > 0)::INT AS has_{0}", PRODUCT_TYPES)},
    count(DISTINCT product_type)::INT AS product_diversity
FROM accounts GROUP BY customer_id
"""

DIGITAL_FEATURES = f"""
SELECT customer_id, avg_monthly_logins, mobile_app_sessions_30d, online_transactions_30d,
    coalesce(avg_monthly_logins, 0) + coalesce(mobile_app_sessions_30d, 0) + coalesce(online_transactions_30d, 0)
        AS total_digital_activity,
    coalesce(mobile_app_sessions_30d, 0) / nullif(total_digital_activity, 0) AS mobile_ratio,
    CASE preferred_channel WHEN 'branch' THEN 0 WHEN 'phone' THEN 1 WHEN 'online' THEN 2 WHEN 'mobile' THEN 3
        ELSE -1 END AS channel_encoded
FROM ({CLEAN_DIGITAL_ACTIVITY})
"""

STATE_ADOPT_RATES = f"""
SELECT customer_id, state,
    CASE WHEN state IS NOT NULL THEN avg(adopted_new_product) OVER (PARTITION BY state) END AS state_adopt_rate
FROM ({CLEAN_CUSTOMERS}) LEFT JOIN train_labels USING (customer_id)
"""

CUSTOMER_MASTER = f"""
SELECT customer_id, annual_income, credit_score, customer_satisfaction_score, age, tenure_years, age_bucket, c.state,
    s.* EXCLUDE (customer_id, closed_ratio), p.* EXCLUDE (customer_id), closed_ratio, d.* EXCLUDE (customer_id),
    annual_income / num_products AS income_per_product,
    num_products / CASE WHEN tenure_years < 0.1 THEN 0.1 ELSE tenure_years END AS products_per_tenure,
    coalesce(credit_score > 700 AND annual_income > 75000, false)::INT AS high_value,
    state_adopt_rate
FROM ({CLEAN_CUSTOMERS}) c
LEFT JOIN ({CUSTOMER_AGE_TENURE}) USING (customer_id)
LEFT JOIN ({PRODUCT_STATS}) s USING (customer_id)
LEFT JOIN ({PRODUCT_TYPE_PIVOT}) p USING (customer_id)
LEFT JOIN ({DIGITAL_FEATURES}) d USING (customer_id)
LEFT JOIN ({STATE_ADOPT_RATES}) USING (customer_id)
"""

CHANNEL_CODES = f"""
SELECT *, dense_rank() OVER (ORDER BY preferred_channel)::INT - 1 AS channel_encoded
FROM (
    SELECT customer_id, coalesce(preferred_channel, 'unknown') AS preferred_channel
    FROM (SELECT DISTINCT customer_id FROM bank_customers) LEFT JOIN ({CLEAN_DIGITAL_ACTIVITY}) USING (customer_id))
"""

BASELINE_FEATURES = f"""
SELECT customer_id, annual_income, credit_score, customer_satisfaction_score, num_products, avg_balance, total_balance,
    CASE WHEN num_products > 0 THEN coalesce(num_active, 0) END AS num_active,
    has_mortgage, has_credit_card, has_investment, has_auto_loan,
    avg_monthly_logins, mobile_app_sessions_30d, online_transactions_30d, codes.channel_encoded
FROM ({CUSTOMER_MASTER}) JOIN ({CHANNEL_CODES}) codes USING (customer_id)
"""

TRAIN_AND_EVAL_ROWS = f"""
SELECT split, customer_id, adopted_new_product, {render_select_list("coalesce({0}, 0)::DOUBLE AS {0}", MODEL_FEATURES)}
FROM (
    SELECT 'train' AS split, customer_id, adopted_new_product FROM train_labels
    UNION ALL
    SELECT 'eval', customer_id, NULL FROM eval_ids)
JOIN ({BASELINE_FEATURES}) USING (customer_id)
"""

_Z_SCORE_TEMPLATE = """
    ({0} - avg({0}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}"""

STANDARDISED_ROWS = f"SELECT split, customer_id, {render_select_list(_Z_SCORE_TEMPLATE, MODEL_FEATURES)} FROM ({TRAIN_AND_EVAL_ROWS})"
