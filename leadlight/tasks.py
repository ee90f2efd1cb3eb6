"""Definitions of the four prediction tasks: their targets, features, submission columns and metrics."""

from __future__ import annotations

from dataclasses import dataclass

# Metrics for each task type, in reporting order.
RANKING_METRICS = ("auc_roc", "prec_100", "prec_500", "prec_1000", "map_1000")
DETECTION_METRICS = ("auc_pr", "f1", "recall_5fpr")
AMOUNT_AND_FLAG_METRICS = ("rmse", "mae", "r2", "auc_roc", "f1")


@dataclass(frozen=True)
class Task:
    """A prediction task whose output is either a probability or an amount with a binary flag."""

    name: str
    prefix: str
    id_column: str
    prediction_column: str
    label_column: str
    metrics: tuple[str, ...]
    primary_metric: str
    flag_column: str | None = None
    amount_column: str | None = None

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The columns that a submitted file must have."""
        return tuple(
            name
            for name in (self.id_column, self.prediction_column, self.flag_column)
            if name
        )


@dataclass(frozen=True)
class LabelledTable:
    """A table that holds a task's features and, where known, its labels."""

    name: str
    task: Task
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()


RECOMMENDATION = Task(
    name="product_recommendation",
    prefix="pr",
    id_column="customer_id",
    prediction_column="adoption_probability",
    label_column="adopted_new_product",
    metrics=RANKING_METRICS,
    primary_metric="auc_roc",
)
FRAUD = Task(
    name="fraud_detection",
    prefix="fd",
    id_column="transaction_id",
    prediction_column="fraud_probability",
    label_column="is_fraud",
    metrics=DETECTION_METRICS,
    primary_metric="auc_pr",
)
CASHFLOW = Task(
    name="cashflow_shortfall",
    prefix="cf",
    id_column="business_id",
    prediction_column="predicted_shortfall_amount",
    flag_column="predicted_shortfall_flag",
    label_column="shortfall_flag",
    amount_column="cashflow_shortfall_amount",
    metrics=AMOUNT_AND_FLAG_METRICS,
    primary_metric="r2",
)
LOAN_DEFAULT = Task(
    name="loan_default",
    prefix="ld",
    id_column="loan_id",
    prediction_column="predicted_days_to_default",
    flag_column="predicted_default_flag",
    label_column="default_flag",
    amount_column="days_to_early_default",
    metrics=AMOUNT_AND_FLAG_METRICS,
    primary_metric="r2",
)
TASKS = (RECOMMENDATION, FRAUD, CASHFLOW, LOAN_DEFAULT)

FRAUD_EVENTS = LabelledTable(
    "fraud_events",
    FRAUD,
    numeric=(
        "amount",
        "account_age_days",
        "txns_last_24h",
        "distance_km",
        "failed_logins",
        "screen_width",
    ),
    categorical=("channel", "merchant_category", "merchant"),
)
BUSINESS_CASHFLOW = LabelledTable(
    "business_cashflow",
    CASHFLOW,
    numeric=(
        "monthly_revenue",
        "expense_ratio",
        "cash_reserve",
        "receivable_days",
        "credit_line_used",
        "years_in_business",
    ),
)
LOAN_BOOK = LabelledTable(
    "loan_book",
    LOAN_DEFAULT,
    numeric=(
        "principal",
        "interest_rate",
        "term_months",
        "debt_to_income",
        "credit_score",
        "prior_delinquencies",
    ),
)

# Display names for the two classes in the exported fraud table.
EVENT_LABELS = {0: "legit", 1: "fraud"}
