"""Tests that results are unchanged when lost shuffle output is recomputed, as after an executor failure."""

from leadlight.plans import campaign, evaluation, faults, sampling
from tests.support import assert_tables_equal, map_concurrently, watching_shuffles

ORDER_SENSITIVE_JOBS = [
    campaign.ranked_customers,
    evaluation.roc_curve,
    sampling.shuffle_rows,
    faults.inject_messiness,
]


def test_order_sensitive_jobs_are_deterministic_after_shuffle_output_loss(
    spark, small_dir, large_data_plans
):
    expected = map_concurrently(
        lambda job: job(spark, small_dir).toArrow(), ORDER_SENSITIVE_JOBS
    )
    with watching_shuffles(spark, lose_an_output=True) as affected_shuffles:
        actual = map_concurrently(
            lambda job: job(spark, small_dir).toArrow(), ORDER_SENSITIVE_JOBS
        )
    assert len(affected_shuffles) > 10
    for job in ORDER_SENSITIVE_JOBS:
        assert_tables_equal(actual[job].result(), expected[job].result())
