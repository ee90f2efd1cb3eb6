"""Maps each job with an exact expected result to its reference SQL query."""

from leadlight.plans import (
    binning,
    binning_sql,
    campaign,
    campaign_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from leadlight.streaming import bank, final_tables_sql, fraud, standings

SQL_BY_JOB = {
    cleaning.csv_scan: cleaning_sql.CUSTOMERS_READ_FROM_CSV,
    cleaning.labelled_event_export: cleaning_sql.LABELLED_EVENTS,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.clean_digital_activity: cleaning_sql.CLEAN_DIGITAL_ACTIVITY,
    cleaning.orphan_report: cleaning_sql.ORPHAN_REPORT,
    cleaning.fill_missing: cleaning_sql.FILLED_FRAUD_FEATURES,
    profiling.dataset_summary: profiling_sql.DATASET_SUMMARY,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    features.customer_age_tenure: features_sql.CUSTOMER_AGE_TENURE,
    features.product_stats: features_sql.PRODUCT_STATS,
    features.product_type_pivot: features_sql.PRODUCT_TYPE_PIVOT,
    features.digital_features: features_sql.DIGITAL_FEATURES,
    features.target_encode: features_sql.STATE_ADOPT_RATES,
    features.customer_master: features_sql.CUSTOMER_MASTER,
    features.label_encode: features_sql.CHANNEL_CODES,
    features.model_features: features_sql.BASELINE_FEATURES,
    features.attach_labels: features_sql.TRAIN_AND_EVAL_ROWS,
    features.standard_scale: features_sql.STANDARDISED_ROWS,
    campaign.submission_export: campaign_sql.RANKED_SCORES,
    campaign.ranked_customers: campaign_sql.RANKED_CUSTOMERS,
    campaign.top_customers: campaign_sql.TOP_CUSTOMERS,
    campaign.targeting_list: campaign_sql.TARGETING_LIST,
    campaign.regional_targeting_list: campaign_sql.REGIONAL_TARGETING_LIST,
    campaign.campaign_states: campaign_sql.CAMPAIGN_STATES,
    campaign.campaign_kpis: campaign_sql.CAMPAIGN_KPIS,
    campaign.segment_summary: campaign_sql.SEGMENT_SUMMARY,
    campaign.cohort_comparison: campaign_sql.COHORT_COMPARISON,
    campaign.product_mix: campaign_sql.PRODUCT_MIX,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.threshold_table: evaluation_sql.THRESHOLD_TABLE,
    evaluation.ranking_metrics_at_k: evaluation_sql.RANKING_METRICS_AT_K,
    evaluation.campaign_score_metrics: evaluation_sql.CAMPAIGN_SCORE_METRICS,
    evaluation.campaign_quality_by_state: evaluation_sql.CAMPAIGN_QUALITY_BY_STATE,
    scoring.submission_scan: scoring_sql.SUBMISSION_SCAN,
    scoring.submission_errors: scoring_sql.SUBMISSION_ERRORS,
    scoring.missing_ids: scoring_sql.MISSING_IDS,
    scoring.submission_format_audit: scoring_sql.SUBMISSION_FORMAT_AUDIT,
    scoring.align_predictions: scoring_sql.ALIGNED_PREDICTIONS,
    scoring.score_recommendation: scoring_sql.RECOMMENDATION_SCORES,
    scoring.score_fraud: scoring_sql.FRAUD_SCORES,
    scoring.score_cashflow: scoring_sql.CASHFLOW_SCORES,
    scoring.score_loan_default: scoring_sql.LOAN_DEFAULT_SCORES,
    scoring.score_teams: scoring_sql.TASK_STATUSES,
    scoring.leaderboard: scoring_sql.LEADERBOARD,
    binning.map_to_int_range: binning_sql.BALANCES_AS_WHOLE_NUMBERS,
    binning.map_to_categories: binning_sql.SESSIONS_AS_CATEGORIES,
    binning.map_to_binary: binning_sql.BALANCES_ABOVE_MEDIAN,
    bank.stream_clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    bank.stream_product_stats: final_tables_sql.ACCOUNT_STATS,
    bank.stream_campaign_top: final_tables_sql.CAMPAIGN_TOP,
    fraud.stream_null_checks: final_tables_sql.DAILY_NULL_CHECKS,
    standings.stream_leaderboard: scoring_sql.STANDINGS,
}
