"""Tests that synthetic data generation avoids redundant computation."""

from leadlight.operators import latent


def test_noise_is_not_recomputed_per_feature(spark):
    df = latent.generate_classification_table(
        spark, 10, features=4, weights=(0.5, 0.5)
    ).drop("label")
    plan_lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (lambda_line,) = [line for line in plan_lines if "lambdafunction" in line]
    assert "COS(" not in lambda_line
    assert sum(line.count("COS(") for line in plan_lines) == 4
