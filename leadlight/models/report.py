"""Measure the predictive signal in a labelled dataset with a gradient-boosted model on an 80/10/10 split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from leadlight.functions.columns import quoted
from leadlight.models import shapley
from leadlight.models.boosting import (
    DEFAULT_BOOSTING,
    BoostedModel,
    BoostingSettings,
    fit_boosted,
)
from leadlight.operators import metrics
from leadlight.operators.cleaning import union_all
from leadlight.operators.sampling import three_way_split
from leadlight.session import run_concurrently
from leadlight.sources.literals import create_literal_df
from leadlight.sources.scratch import pin, store

SPLITS = ("train", "eval", "test")
PROBABILITY_COL = "probability"


class ModelReport(NamedTuple):
    """The four summary tables of a report. Thresholds and feature importance are computed on the test split."""

    dataset_summary: DataFrame
    auc_per_split: DataFrame
    score_thresholds: DataFrame
    feature_importance: DataFrame

    def figures(self) -> DataFrame:
        """Return all metrics in long format, with columns ``section``, ``item`` and ``figure``."""
        summary_df = self.dataset_summary.unpivot(
            [], ["n_samples", "n_features", "pct_missing"], "item", "figure"
        )
        formatted_fpr = col("fpr").cast("decimal(3, 2)").cast("string")
        sections = [
            summary_df.select(lit("summary"), "item", "figure"),
            self.auc_per_split.select(lit("auc"), "split", "auc_roc"),
            *[
                self.score_thresholds.select(lit(name), formatted_fpr, name)
                for name in ("threshold", "tpr")
            ],
            self.feature_importance.select(
                lit("importance"), "feature_name", "importance"
            ),
        ]
        return union_all(
            section.toDF("section", "item", "figure") for section in sections
        )


@dataclass(frozen=True)
class ModelEvaluation:
    """A train/eval/test split and the model fitted on it. Test labels are never used in fitting."""

    rows: DataFrame
    key: str
    label: str
    model: BoostedModel

    @classmethod
    def run(
        cls,
        labelled_df: DataFrame,
        key_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        label_col: str,
        settings: BoostingSettings = DEFAULT_BOOSTING,
    ) -> ModelEvaluation:
        """Split a dataset with one row per key, fit on 'train', and select the number of trees on 'eval'."""
        split_df = store(
            three_way_split(
                labelled_df.select(
                    key_col, *numeric_cols, *categorical_cols, label_col
                ),
                key_col,
                seed=settings.seed,
            )
        )
        train_df, validation_df = (
            split_df.filter(col("split") == name) for name in ("train", "eval")
        )
        return cls(
            split_df,
            key_col,
            label_col,
            fit_boosted(
                train_df,
                key_col,
                numeric_cols,
                categorical_cols,
                label_col,
                validation_df,
                settings,
            ),
        )

    def score(self) -> DataFrame:
        """Score every row and materialise its key, split, label and ``probability``."""
        return store(
            self.model.predict(self.rows, PROBABILITY_COL).select(
                self.key, "split", self.label, PROBABILITY_COL
            )
        )

    def steps(self, scored_df: DataFrame) -> DataFrame:
        """Compute the counts at each score threshold per split, from the output of ``score``."""
        return metrics.compute_threshold_counts(
            scored_df, PROBABILITY_COL, self.label, ["split"]
        )

    def feature_importance(self) -> DataFrame:
        """Rank the features by mean absolute Shapley value on the test split."""
        return shapley.feature_importance(
            self.model, self.rows.filter(col("split") == "test")
        )

    def summary(self) -> DataFrame:
        """Return the row count, feature count, feature names and fraction of rows with any null feature."""
        has_null_feature = " OR ".join(
            f"{quoted(name)} IS NULL" for name in self.model.features
        )
        return self.rows.agg(
            count("*").alias("n_samples"),
            lit(len(self.model.features)).alias("n_features"),
            avg(expr(has_null_feature).cast("int")).alias("pct_missing"),
            lit(", ".join(self.model.numeric)).alias("numeric_features"),
            lit(", ".join(self.model.rates.columns)).alias("categorical_features"),
        )

    def report(self) -> ModelReport:
        """Compute all report tables from the same model and split."""
        spark = self.rows.sparkSession
        threshold_counts_df, importance_df = run_concurrently(
            spark,
            lambda: self.steps(self.score()),
            lambda: pin(self.feature_importance()),
        )
        thresholds_df = metrics.build_threshold_table(
            threshold_counts_df.filter(col("split") == "test")
        ).orderBy("fpr_percent")
        tables = run_concurrently(
            spark,
            *[
                partial(pin, table)
                for table in (
                    self.summary(),
                    auc_per_split(threshold_counts_df),
                    thresholds_df,
                )
            ],
        )
        return ModelReport(*tables, importance_df)


def auc_per_split(threshold_counts_df: DataFrame) -> DataFrame:
    """Return the AUC-ROC of each of the three splits, or null for a split that is empty or has a single class."""
    all_splits_df = create_literal_df(
        threshold_counts_df.sparkSession, [(name,) for name in SPLITS], "split string"
    )
    auc_df = metrics.compute_curve_metrics(threshold_counts_df, ["split"]).select(
        "split", "auc_roc"
    )
    return metrics.join_group_metrics(["split"], all_splits_df, auc_df)
