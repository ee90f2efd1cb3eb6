"""Gradient-boosted trees on nullable numeric and categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.numbers import sigmoid
from leadlight.models.category_rates import TargetEncoding
from leadlight.models.residuals import fit_from_histograms
from leadlight.models.training import (
    FEATURE_VECTOR_COL,
    count_classes,
    prepare_tree_input,
    with_feature_vector,
)
from leadlight.operators.cleaning import fill_missing
from leadlight.operators.ordering import with_random_row_number
from leadlight.sources.scratch import store

# MLlib's margin (the weighted sum of the tree outputs) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0
# MLlib has lower overhead per pass, while ``residuals`` is cheaper per row. Both produce the same trees.
MAX_MLLIB_ROWS = 1_000_000
_MARGINS, _POSITION = "_margins", "_position"


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Training makes one pass over the data per tree and level.

    ``max_training_rows`` limits the cost of each pass by training the trees on a random sample of that
    size, seeded by row key. The target encoding is still fitted on all rows, and every row is scored.
    """

    trees: int = 100
    depth: int = 3
    step: float = 0.1
    min_leaf_rows: int = 20
    bins: int = 32
    seed: int = DEFAULT_SEED
    max_training_rows: int | None = None


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT classifier and the target encoding used to preprocess its features."""

    fitted: GBTClassificationModel
    numeric: Sequence[str]
    rates: TargetEncoding

    @property
    def features(self) -> list[str]:
        """The raw feature names, in the same order as ``inputs``."""
        return [*self.numeric, *self.rates.columns]

    @property
    def inputs(self) -> list[str]:
        """The model input columns produced by ``prepare``, one per feature."""
        return [*self.numeric, *self.rates.names]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Fill nulls and add the target-encoded columns."""
        return self.rates.encode(fill_missing(df, self.numeric, self.rates.columns))

    def with_log_odds(self, prepared_df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class log-odds to the output of ``prepare``."""
        margin = vector_to_array(col(_MARGINS))[1]
        scored_df = self.fitted.transform(with_feature_vector(prepared_df, self.inputs))
        return scored_df.select(
            *prepared_df.columns, (margin * LOG_ODDS_PER_MARGIN).alias(output_col)
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability. Feature columns are returned with their nulls filled."""
        return self.with_log_odds(self.prepare(df), output_col).select(
            *df.columns, sigmoid(output_col).alias(output_col)
        )


def fit_boosted(
    train_df: DataFrame,
    key_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
    validation_df: DataFrame | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> BoostedModel:
    """Fit a GBT classifier. Given ``validation_df``, truncate it to the iteration with the lowest validation loss."""
    num_rows, num_positives = count_classes(train_df, label_col)
    filled_df = fill_missing(train_df, numeric_cols, categorical_cols)
    encoding = TargetEncoding.fit(
        filled_df,
        categorical_cols,
        label_col,
        num_positives / num_rows,
        Draws(key_col, settings.seed).about("fold"),
    )
    if settings.max_training_rows is not None and num_rows > settings.max_training_rows:
        num_rows = settings.max_training_rows
        shuffled_df = with_random_row_number(
            filled_df, Draws(key_col, settings.seed).about("training sample"), _POSITION
        )
        filled_df = store(
            shuffled_df.filter(col(_POSITION) <= num_rows).drop(_POSITION)
        )
    estimator = GBTClassifier(
        featuresCol=FEATURE_VECTOR_COL,
        labelCol=label_col,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    encoded_df = encoding.encode_for_training(filled_df)
    input_cols = [*numeric_cols, *encoding.names]
    if num_rows > MAX_MLLIB_ROWS:
        gbt_model = fit_from_histograms(
            estimator, encoded_df, key_col, input_cols, num_rows
        )
    else:
        gbt_model = estimator.fit(
            prepare_tree_input(encoded_df, key_col, input_cols, label_col, num_rows)
        )
    model = BoostedModel(_configure_margin_output(gbt_model), numeric_cols, encoding)
    if validation_df is None or validation_df.isEmpty():
        return model
    losses = gbt_model.evaluateEachIteration(
        with_feature_vector(model.prepare(validation_df), model.inputs)
    )
    best_model = _truncate_ensemble(
        train_df.sparkSession, gbt_model, losses.index(min(losses)) + 1
    )
    return replace(model, fitted=_configure_margin_output(best_model))


def _configure_margin_output(
    gbt_model: GBTClassificationModel,
) -> GBTClassificationModel:
    return (
        gbt_model.setFeaturesCol(FEATURE_VECTOR_COL)
        .setRawPredictionCol(_MARGINS)
        .setProbabilityCol("")
        .setPredictionCol("")
    )


def _truncate_ensemble(
    spark: SparkSession, gbt_model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model containing only the first ``num_trees`` trees.

    MLlib's built-in early stopping halts at the first tree that fails to improve the loss, which is often just noise.
    """
    java_model = gbt_model._java_obj
    model_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return GBTClassificationModel(
        model_class(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
    )
