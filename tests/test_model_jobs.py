"""The modelling jobs with their default settings, against exact optima and held-out outcomes."""

import numpy as np
import pandas as pd
import pytest

from leadlight.operators.features import MODEL_FEATURES
from leadlight.plans import (
    benchmarks,
    cleaning_sql,
    features_sql,
    propensity,
    risk_models,
)
from leadlight.tasks import BUSINESS_CASHFLOW, FRAUD_EVENTS, LOAN_BOOK
from tests import brute_force
from tests.support import to_pandas, read_csv_folder, map_concurrently, run_sql, stored

PUBLISHING_JOBS = [
    risk_models.model_report,
    risk_models.boosted_classifier,
    benchmarks.benchmark_recommendation,
    benchmarks.benchmark_fraud,
    benchmarks.benchmark_cashflow,
    benchmarks.benchmark_loan_default,
    propensity.propensity_baseline,
    propensity.baseline_campaign_ranking,
]
OTHER_JOBS = [
    propensity.boosted_propensity,
    risk_models.feature_importance,
    propensity.forest_classifier,
    propensity.propensity_coefficients,
    risk_models.forest_regressor,
    risk_models.logistic_regression,
    risk_models.linear_regression,
]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, outputs):
    def run(job):
        return to_pandas(
            job(
                spark,
                medium_dir,
                *([str(outputs / job.__name__)] if job in PUBLISHING_JOBS else []),
            )
        )

    results = map_concurrently(
        run, [*OTHER_JOBS[:2], *PUBLISHING_JOBS, *OTHER_JOBS[2:]]
    )
    return lambda job: results[job].result()


@pytest.fixture(scope="module")
def outcomes(medium_dir):
    return stored(medium_dir, "holdout_labels").set_index("entity_id")


@pytest.fixture(scope="module")
def bank_rows(medium_dir):
    rows = (
        run_sql(medium_dir, features_sql.TRAIN_AND_EVAL_ROWS)
        .to_pandas()
        .set_index("customer_id")
    )
    train = rows[rows.split == "train"]
    to_score = rows[rows.split == "eval"]
    return (
        train[list(MODEL_FEATURES)],
        train.adopted_new_product,
        to_score[list(MODEL_FEATURES)],
    )


@pytest.fixture(scope="module")
def exact_adoption(bank_rows):
    return pd.Series(
        brute_force.logistic_probabilities(*bank_rows), bank_rows[2].index
    ).sort_index()


def split_labelled_unlabelled(folder, table, target):
    rows = (
        stored(folder, table.name)
        .drop_duplicates()
        .set_index(table.task.id_column)
        .sort_index()
    )
    features = rows[list(table.numeric)].fillna(0)
    known = rows[target].notna()
    return features[known], rows[target][known], features[~known]


def predict_least_squares(train, target, other):
    weights = np.linalg.lstsq(
        brute_force.standardise(train, train), target - target.mean()
    )[0]
    return brute_force.standardise(train, other) @ weights + target.mean()


def read_job_output(outputs, job, name):
    return pd.DataFrame(read_csv_folder(outputs / job.__name__ / f"{name}.csv"))


@pytest.mark.parametrize(
    "job", [propensity.propensity_baseline, propensity.baseline_campaign_ranking]
)
def test_baseline_probabilities_are_those_of_the_exact_optimum(
    result_of, outputs, exact_adoption, job
):
    for scores in (result_of(job), read_job_output(outputs, job, "submission")):
        found = (
            scores.set_index("customer_id")
            .adoption_probability.astype(float)
            .sort_index()
        )
        pd.testing.assert_series_equal(
            found, exact_adoption, check_names=False, atol=1e-3
        )


def test_the_baseline_reports_on_its_model_and_its_input(
    result_of, outputs, exact_adoption, outcomes, medium_dir
):
    job = propensity.propensity_baseline
    quality = read_job_output(outputs, job, "metrics").set_index("split").astype(float)
    labels = outcomes.label[exact_adoption.index]
    assert quality.auc_roc["eval"] == pytest.approx(
        brute_force.auc_roc(exact_adoption, labels), abs=1e-4
    )
    assert quality.prec_500["eval"] == pytest.approx(
        labels[exact_adoption.nlargest(500).index].mean(), abs=0.003
    )
    assert quality.auc_roc["train"] > 0.7
    assert len(read_job_output(outputs, job, "null_counts")) == 25
    shares = (
        read_job_output(outputs, job, "dataset_summary")
        .set_index("table_name")
        .orphan_share.astype(float)
    )
    for row in run_sql(medium_dir, cleaning_sql.ORPHAN_REPORT).to_pylist():
        assert shares[row["table_name"]] == pytest.approx(row["orphan_share"])


def test_the_baseline_ranking_is_ordered_and_describes_its_customers(
    result_of, medium_dir
):
    ranked = result_of(propensity.baseline_campaign_ranking)
    ranked = ranked.sort_values(
        ["adoption_probability", "customer_id"], ascending=[False, True]
    )
    ranked = ranked.set_index("customer_id")
    assert list(ranked.campaign_rank) == list(range(1, len(ranked) + 1))
    master = (
        run_sql(medium_dir, features_sql.CUSTOMER_MASTER)
        .to_pandas()
        .set_index("customer_id")
    )
    shown = ["state", "high_value", "num_products"]
    pd.testing.assert_frame_equal(ranked[shown], master.loc[ranked.index, shown])


def test_coefficients_are_those_of_the_exact_optimum(result_of, bank_rows):
    train, labels, _ = bank_rows
    terms = result_of(propensity.propensity_coefficients)
    assert list(terms.term) == [*MODEL_FEATURES, "intercept"]
    assert list(terms.coefficient) == pytest.approx(
        brute_force.fit_logistic_regression(train, labels), abs=1e-3
    )
    assert list(terms.train_mean[:-1]) == pytest.approx(list(train.mean()))
    assert list(terms.train_std[:-1]) == pytest.approx(list(train.std(ddof=0)))


@pytest.mark.parametrize(
    "job", [propensity.forest_classifier, propensity.boosted_propensity]
)
def test_trees_beat_the_baseline_on_held_out_customers(
    result_of, exact_adoption, outcomes, job
):
    scores = result_of(job).set_index("customer_id").adoption_probability.sort_index()
    assert scores.index.equals(exact_adoption.index)
    assert scores.between(0, 1).all()
    assert brute_force.auc_roc(scores, outcomes.label[scores.index]) > 0.8


def test_the_forest_predicts_the_likelier_class(result_of):
    scored = result_of(propensity.forest_classifier)
    assert (
        scored.predicted_class.tolist()
        == (scored.adoption_probability > 0.5).astype(int).tolist()
    )
    assert set(scored.predicted_class) == {0, 1}


def test_fraud_probabilities_are_those_of_the_exact_optimum(result_of, medium_dir):
    scored = result_of(risk_models.logistic_regression).sort_values("transaction_id")
    exact = brute_force.logistic_probabilities(
        *split_labelled_unlabelled(medium_dir, FRAUD_EVENTS, "is_fraud")
    )
    assert np.abs(scored.fraud_probability - exact).max() < 1e-3
    assert (scored.predicted_class == (scored.fraud_probability > 0.5)).all()


def test_shortfall_estimates_are_the_least_squares_ones(result_of, medium_dir):
    scored = result_of(risk_models.linear_regression).sort_values("business_id")
    exact = predict_least_squares(
        *split_labelled_unlabelled(
            medium_dir, BUSINESS_CASHFLOW, "cashflow_shortfall_amount"
        )
    )
    assert np.allclose(scored.predicted_shortfall_amount, exact, rtol=1e-9, atol=1e-6)


def test_the_forest_predicts_held_out_days_to_default(result_of, outcomes):
    days = (
        result_of(risk_models.forest_regressor)
        .set_index("loan_id")
        .predicted_days_to_default
    )
    assert days.max() <= 365
    assert brute_force.r_squared(days, outcomes.amount[days.index]) > 0.65


def test_the_recommendation_benchmark(
    result_of, outputs, bank_rows, exact_adoption, outcomes
):
    job = benchmarks.benchmark_recommendation
    logistic, forest = result_of(job).sort_values("model").itertuples()
    assert (forest.model, forest.train_rows, forest.eval_rows) == (
        "Random Forest (n=100)",
        *map(len, bank_rows[1:]),
    )
    hits = outcomes.label[exact_adoption.nlargest(1000).index].to_numpy()
    assert logistic.map_1000 == pytest.approx(
        np.mean((hits.cumsum() / np.arange(1, 1001))[hits == 1]), abs=1e-3
    )
    assert logistic.auc_roc < 0.8 < forest.auc_roc
    report = read_job_output(outputs, job, "product_recommendation_benchmark")
    assert float(report.positive_rate[0]) == pytest.approx(0.36, abs=0.02)


def test_the_fraud_benchmark(result_of, medium_dir, outcomes):
    logistic, forest = (
        result_of(benchmarks.benchmark_fraud).sort_values("model").itertuples()
    )
    train, labels, other = split_labelled_unlabelled(
        medium_dir, FRAUD_EVENTS, "is_fraud"
    )
    exact = brute_force.logistic_probabilities(train, labels, other)
    truth = outcomes.label[other.index]
    assert (logistic.train_rows, logistic.eval_rows) == (len(train), len(other))
    assert logistic.auc_pr == pytest.approx(brute_force.auc_pr(exact, truth), abs=1e-3)
    assert logistic.f1 == pytest.approx(
        2 * truth[exact > 0.5].sum() / (truth.sum() + (exact > 0.5).sum()), abs=0.005
    )
    clean_scores = np.sort(exact[truth.to_numpy() == 0])[::-1]
    recall = (
        exact[truth.to_numpy() == 1] > clean_scores[len(clean_scores) // 20]
    ).mean()
    assert logistic.recall_5fpr == pytest.approx(recall, abs=0.005)
    assert forest.auc_pr > 0.4


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (benchmarks.benchmark_cashflow, BUSINESS_CASHFLOW),
        (benchmarks.benchmark_loan_default, LOAN_BOOK),
    ],
)
def test_the_amount_and_flag_benchmarks(result_of, medium_dir, outcomes, job, table):
    models = result_of(job).set_index("model").sort_index()
    assert (
        list(models.r2.notna())
        == list(models.auc_roc.isna())
        == [True, False, False, True]
    )
    train, amounts, other = split_labelled_unlabelled(
        medium_dir, table, table.task.amount_column
    )
    exact = brute_force.r_squared(
        predict_least_squares(train, amounts, other), outcomes.amount[other.index]
    )
    assert models.r2["Linear Regression"] == pytest.approx(exact)
    assert models.r2["RF Regressor (n=100)"] > 0.65
    assert models.auc_roc[["Logistic Regression", "RF Classifier (n=100)"]].min() > 0.9


def test_feature_importance_adds_up_and_sees_through_noise(result_of):
    ranking = result_of(risk_models.feature_importance).sort_values("importance_rank")
    assert ranking.importance.is_monotonic_decreasing
    assert set(ranking.feature_name[-2:]) == {"screen_width", "merchant"}
    assert (ranking.importance >= ranking.mean_contribution.abs()).all()
    assert ranking.base_value[0] + ranking.mean_contribution.sum() == pytest.approx(
        ranking.mean_log_odds[0], abs=1e-9
    )


def test_the_report_describes_the_boosted_classifier(result_of, outputs):
    figures = (
        result_of(risk_models.model_report)
        .set_index(["section", "item"])
        .figure.sort_index()
    )
    scored = result_of(risk_models.boosted_classifier)
    areas = {
        name: brute_force.auc_roc(rows.fraud_probability, rows.is_fraud)
        for name, rows in scored.groupby("split")
    }
    assert figures["auc"].to_dict() == pytest.approx(areas, abs=1e-3)
    written = read_job_output(
        outputs, risk_models.boosted_classifier, "auc_per_split"
    ).set_index("split")
    assert written.auc_roc.astype(float).to_dict() == pytest.approx(areas)
    assert areas["test"] > 0.8
    assert (figures["summary", "n_samples"], figures["summary", "n_features"]) == (
        len(scored),
        9,
    )
    assert list(figures["threshold"].index) == list(figures["tpr"].index)
    assert set(figures["tpr"].index) <= {f"0.{percent:02}" for percent in range(1, 11)}
    assert figures["threshold"].is_monotonic_decreasing
    assert figures["tpr"].is_monotonic_increasing
    assert (
        len(read_job_output(outputs, risk_models.model_report, "feature_importance"))
        == len(figures["importance"])
        == 9
    )
    assert (
        "merchant"
        in read_job_output(
            outputs, risk_models.model_report, "dataset_summary"
        ).categorical_features[0]
    )
