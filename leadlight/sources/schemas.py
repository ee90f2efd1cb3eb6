"""Declared schemas of the input tables.

Scores and counters are normally integers but are declared as doubles, because outliers in the raw feeds
are fractional. Raw dates are strings, since not all values are valid dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A row's position in its source file. Lower numbers come first.
ROW_NO = "row_no"

_TEXT = StringType()
_NUMBER = DoubleType()
_FLAG = IntegerType()
_POSITION = LongType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "bank_customers": _schema(
        row_no=_POSITION,
        customer_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        phone=_TEXT,
        city=_TEXT,
        state=_TEXT,
        date_of_birth=_TEXT,
        account_open_date=_TEXT,
        annual_income=_NUMBER,
        credit_score=_NUMBER,
        customer_satisfaction_score=_NUMBER,
    ),
    "bank_products": _schema(
        account_id=_TEXT,
        customer_id=_TEXT,
        product_type=_TEXT,
        balance=_NUMBER,
        open_date=_TEXT,
        status=_TEXT,
    ),
    "digital_activity": _schema(
        row_no=_POSITION,
        customer_id=_TEXT,
        avg_monthly_logins=_NUMBER,
        mobile_app_sessions_30d=_NUMBER,
        online_transactions_30d=_NUMBER,
        preferred_channel=_TEXT,
    ),
    "train_labels": _schema(customer_id=_TEXT, adopted_new_product=_FLAG),
    "eval_ids": _schema(customer_id=_TEXT),
    "campaign_scores": _schema(customer_id=_TEXT, adoption_probability=_NUMBER),
    "fraud_events": _schema(
        transaction_id=_TEXT,
        event_time=TimestampType(),
        email=_TEXT,
        memo=_TEXT,
        amount=_NUMBER,
        account_age_days=_NUMBER,
        txns_last_24h=_NUMBER,
        distance_km=_NUMBER,
        failed_logins=_NUMBER,
        screen_width=_NUMBER,
        channel=_TEXT,
        merchant_category=_TEXT,
        merchant=_TEXT,
        is_fraud=_FLAG,
    ),
    "business_cashflow": _schema(
        business_id=_TEXT,
        company_name=_TEXT,
        monthly_revenue=_NUMBER,
        expense_ratio=_NUMBER,
        cash_reserve=_NUMBER,
        receivable_days=_NUMBER,
        credit_line_used=_NUMBER,
        years_in_business=_NUMBER,
        cashflow_shortfall_amount=_NUMBER,
        shortfall_flag=_FLAG,
    ),
    "loan_book": _schema(
        loan_id=_TEXT,
        principal=_NUMBER,
        interest_rate=_NUMBER,
        term_months=_NUMBER,
        debt_to_income=_NUMBER,
        credit_score=_NUMBER,
        prior_delinquencies=_NUMBER,
        days_to_early_default=_NUMBER,
        default_flag=_FLAG,
    ),
    "holdout_labels": _schema(entity_id=_TEXT, task=_TEXT, label=_FLAG, amount=_NUMBER),
    "submission_files": _schema(file_path=_TEXT, header_text=_TEXT),
    "submission_lines": _schema(line_no=_POSITION, file_path=_TEXT, line_text=_TEXT),
}

# Short aliases used as CSV file names for the bank tables.
SHORT_NAMES = {
    "bank_customers": "customers",
    "bank_products": "products",
    "train_labels": "train",
    "eval_ids": "eval",
    "campaign_scores": "submission",
}
