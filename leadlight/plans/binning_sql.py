"""DuckDB SQL equivalents of the non-random binning jobs, over views named after the input tables."""


def _bin_sql(column: str, num_bins: int) -> str:
    min_value = f"min({column}) OVER ()"
    value_range = f"(max({column}) OVER () - min({column}) OVER ())"
    return f"""
    CASE WHEN {column} IS NULL THEN NULL WHEN {value_range} = 0 THEN {(num_bins + 1) // 2}
        ELSE least(greatest(ceil(({column} - {min_value}) * {num_bins} / {value_range}), 1), {num_bins})::INT END
    """


BALANCES_AS_WHOLE_NUMBERS = f"""
SELECT account_id, balance, 299 + {_bin_sql("balance", 551)} AS mapped_value FROM bank_products
"""

SESSIONS_AS_CATEGORIES = f"""
SELECT row_no, mobile_app_sessions_30d,
    ['branch', 'online', 'mobile', 'phone'][{_bin_sql("mobile_app_sessions_30d", 4)}] AS category
FROM digital_activity
"""

BALANCES_ABOVE_MEDIAN = """
SELECT account_id, balance, (SELECT median(balance) FROM bank_products) AS cutoff,
    coalesce(balance > (SELECT median(balance) FROM bank_products), false)::INT AS above_cutoff
FROM bank_products
"""
