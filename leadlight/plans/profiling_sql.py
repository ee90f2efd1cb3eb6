"""DuckDB SQL equivalents of the profiling jobs, run against views named after the input tables."""

from leadlight.sources.schemas import SCHEMAS

DATASET_SUMMARY = """
WITH known AS (SELECT DISTINCT customer_id FROM bank_customers),
sizes (table_name, column_count, raw_rows, clean_rows, positive_rate) AS (
    SELECT 'bank_customers', 13, count(*), count(DISTINCT customer_id), NULL::DOUBLE FROM bank_customers
    UNION ALL
    SELECT 'bank_products', 6, count(*), count(*) FILTER (customer_id IN (FROM known)), NULL FROM bank_products
    UNION ALL
    SELECT 'digital_activity', 6, count(*), count(DISTINCT customer_id) FILTER (customer_id IN (FROM known)), NULL
    FROM digital_activity
    UNION ALL
    SELECT 'train_labels', 2, count(*), count(*), avg(adopted_new_product) FROM train_labels
    UNION ALL
    SELECT 'eval_ids', 1, count(*), count(*), NULL FROM eval_ids)
SELECT table_name, column_count, raw_rows, clean_rows,
    clean_rows / nullif((SELECT count(*) FROM known), 0) AS rows_per_customer, positive_rate
FROM sizes
"""

_FRAUD_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count({field.name}) AS not_null_count, count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count
    FROM fraud_events
    """ for field in SCHEMAS["fraud_events"])

COLUMN_PROFILE = f"""
SELECT *,
    round_even(null_count * 10000 / nullif(not_null_count + null_count, 0), 0) / 10000 AS null_pct,
    round_even(distinct_count * 10000 / nullif(not_null_count + null_count, 0), 0) / 10000 AS distinct_pct,
    CASE WHEN null_pct <= 0.5 THEN 'Pass' ELSE '-- Fail --' END AS null_check,
    CASE WHEN distinct_pct <= 0.5 THEN 'Pass' ELSE '-- Fail --' END AS distinct_check
FROM ({_FRAUD_COLUMN_COUNTS})
"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count FROM {table}"
    for table in ("bank_customers", "bank_products", "digital_activity")
    for column in SCHEMAS[table].names
)

VALUE_COUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_type)::INT AS frequency_rank,
    product_type, count(*) AS row_count
FROM bank_products
WHERE product_type IS NOT NULL
GROUP BY product_type
QUALIFY frequency_rank <= 10
"""
