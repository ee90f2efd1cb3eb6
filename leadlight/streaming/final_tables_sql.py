"""Reference DuckDB SQL for the streaming jobs' final tables, over views named after the input tables.

The clean customers and the standings match batch job results, so their SQL is defined alongside those jobs.
"""

from leadlight.plans.campaign_sql import TARGETING_LIST
from leadlight.plans.cleaning_sql import CLEAN_PRODUCTS
from leadlight.tasks import FRAUD_EVENTS

ACCOUNT_STATS = f"""
SELECT customer_id, count(*) AS num_products, avg(balance) AS avg_balance, coalesce(sum(balance), 0) AS total_balance,
    max(balance) AS max_balance, min(balance) AS min_balance, stddev_samp(balance) AS std_balance,
    count(*) FILTER (status = 'active') AS num_active, max(open_date) AS last_open_date
FROM ({CLEAN_PRODUCTS})
GROUP BY customer_id
"""

CAMPAIGN_TOP = f"SELECT campaign_rank, customer_id, adoption_probability, state FROM ({TARGETING_LIST})"

DAILY_NULL_CHECKS = " UNION ALL ".join(f"""
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, null_count / row_count AS null_pct,
        CASE WHEN null_count * 20000 <= row_count * 10001 THEN 'Pass' ELSE '-- Fail --' END AS null_check
    FROM fraud_events
    GROUP BY event_date
    """ for name in (*FRAUD_EVENTS.numeric, *FRAUD_EVENTS.categorical))
