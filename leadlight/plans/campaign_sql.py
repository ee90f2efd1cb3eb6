"""DuckDB SQL equivalents of the campaign jobs, run against views named after the input tables."""

from leadlight.plans.features_sql import CUSTOMER_MASTER

RANKED_SCORES = """
SELECT row_number() OVER (ORDER BY adoption_probability DESC NULLS LAST, customer_id) AS campaign_rank,
    customer_id, adoption_probability
FROM campaign_scores
WHERE customer_id IN (SELECT customer_id FROM eval_ids)
"""

RANKED_CUSTOMERS = (
    f"SELECT * FROM ({RANKED_SCORES}) LEFT JOIN ({CUSTOMER_MASTER}) USING (customer_id)"
)

TOP_CUSTOMERS = f"""
SELECT campaign_rank, customer_id, adoption_probability, annual_income, credit_score, customer_satisfaction_score,
    num_products, product_diversity, total_digital_activity, high_value, state
FROM ({RANKED_CUSTOMERS})
WHERE campaign_rank <= 100
"""

_LIKELY_ADOPTERS = f"""
SELECT campaign_rank, customer_id, adoption_probability, state, annual_income, credit_score, num_products,
    product_diversity, avg_monthly_logins, total_digital_activity, high_value, COLUMNS('^has_')
FROM ({RANKED_CUSTOMERS})
WHERE adoption_probability >= 0.5
"""

TARGETING_LIST = f"{_LIKELY_ADOPTERS} ORDER BY campaign_rank LIMIT 250"

REGIONAL_TARGETING_LIST = f"""
{_LIKELY_ADOPTERS} AND state IN ('qa', 'xa', 'za') AND high_value = 1
ORDER BY campaign_rank LIMIT 250
"""

CAMPAIGN_STATES = f"""
SELECT row_number() OVER (ORDER BY state)::INT AS sort_position, state
FROM ({RANKED_CUSTOMERS})
WHERE state IS NOT NULL
GROUP BY state
"""

CAMPAIGN_KPIS = f"""
SELECT count(*) AS ranked_count,
    least(count(*) FILTER (adoption_probability >= 0.5), 250) AS filtered_count,
    avg(adoption_probability) AS avg_probability,
    median(adoption_probability) AS median_probability,
    avg(adoption_probability) FILTER (campaign_rank <= 100) AS top_100_avg,
    avg(adoption_probability) FILTER (campaign_rank <= 500) AS top_500_avg,
    avg(high_value) AS high_value_share
FROM ({RANKED_CUSTOMERS})
"""

SEGMENT_SUMMARY = f"""
SELECT state, count(*) AS customers, avg(adoption_probability) AS avg_probability,
    avg(annual_income) AS avg_income, avg(credit_score) AS avg_credit_score
FROM ({TARGETING_LIST})
GROUP BY state
ORDER BY round(avg(adoption_probability), 12) DESC, state NULLS LAST
LIMIT 15
"""

COHORT_COMPARISON = f"""
SELECT segment, avg(adoption_probability) AS avg_probability, avg(annual_income) AS avg_income,
    avg(high_value) AS high_value_share
FROM (VALUES ('Top 100', 100), ('Top 500', 500), ('All Eval', NULL)) cohorts (segment, size)
LEFT JOIN ({RANKED_CUSTOMERS}) ON size IS NULL OR campaign_rank <= size
GROUP BY segment
"""

PRODUCT_MIX = f"""
SELECT row_number() OVER (ORDER BY share_of_top_100 DESC, product_flag)::INT AS mix_rank, product_flag, share_of_top_100
FROM (SELECT avg(COLUMNS('^has_')) FROM ({RANKED_CUSTOMERS}) WHERE campaign_rank <= 100)
UNPIVOT INCLUDE NULLS (share_of_top_100 FOR product_flag IN (COLUMNS(*)))
"""
