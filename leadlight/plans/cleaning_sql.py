"""DuckDB SQL equivalents of the cleaning jobs, run against views named after the input tables."""

NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')"


def normalize_category_sql(expr: str) -> str:
    """Return SQL that trims whitespace from a category value and lowercases it."""
    return rf"lower(regexp_replace({expr}, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g'))"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string, yielding null for malformed or invalid dates."""
    is_well_formed = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} > '0001'"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS DATE) END"


def nullify_missing_sql(expr: str) -> str:
    """Return SQL that replaces any of the ``NULL_TOKENS`` with null."""
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS} THEN {expr} END"


_CUSTOMER_TEXT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "state",
)

CUSTOMERS_READ_FROM_CSV = f"""
SELECT * REPLACE (
    {", ".join(f"{nullify_missing_sql(name)} AS {name}" for name in _CUSTOMER_TEXT_COLUMNS)},
    {parse_date_sql("date_of_birth")} AS date_of_birth,
    {parse_date_sql("account_open_date")} AS account_open_date)
FROM bank_customers
"""

LABELLED_EVENTS = """
SELECT * EXCLUDE (is_fraud), CASE is_fraud WHEN 0 THEN 'legit' WHEN 1 THEN 'fraud' END AS event_label
FROM fraud_events
"""

CLEAN_CUSTOMERS = f"""
SELECT customer_id, row_no, first_name, last_name, email, phone, city, {normalize_category_sql("state")} AS state,
    {parse_date_sql("date_of_birth")} AS date_of_birth, {parse_date_sql("account_open_date")} AS account_open_date,
    annual_income, credit_score, customer_satisfaction_score
FROM bank_customers
WHERE row_no IN (SELECT min(row_no) FROM bank_customers GROUP BY customer_id)
"""

CLEAN_PRODUCTS = f"""
SELECT account_id, customer_id, {normalize_category_sql("product_type")} AS product_type, balance,
    {parse_date_sql("open_date")} AS open_date, {normalize_category_sql("status")} AS status
FROM bank_products
WHERE customer_id IN (SELECT customer_id FROM bank_customers)
"""

CLEAN_DIGITAL_ACTIVITY = f"""
SELECT customer_id, row_no, avg_monthly_logins, mobile_app_sessions_30d, online_transactions_30d,
    {normalize_category_sql("preferred_channel")} AS preferred_channel
FROM digital_activity
WHERE row_no IN (SELECT min(row_no) FROM digital_activity GROUP BY customer_id)
    AND customer_id IN (SELECT customer_id FROM bank_customers)
"""

ORPHAN_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers)) AS orphan_rows,
        orphan_rows / nullif(total_rows, 0) AS orphan_share
    FROM {table}
    """ for table in ("bank_products", "digital_activity"))

FILLED_FRAUD_FEATURES = """
SELECT transaction_id,
    coalesce(COLUMNS('^(amount|account_age_days|txns_last_24h|distance_km|failed_logins|screen_width)$'), -1),
    coalesce(COLUMNS(['channel', 'merchant_category', 'merchant']), '<UNK>'),
    is_fraud
FROM fraud_events
"""
