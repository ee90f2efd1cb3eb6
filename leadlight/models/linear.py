"""Logistic and least-squares regression on standardised features."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadlight.functions.columns import quoted
from leadlight.functions.numbers import sigmoid
from leadlight.models.scaling import Scaler
from leadlight.models.training import count_classes, require_training_rows
from leadlight.sources.literals import create_literal_df

MAX_PASSES = 100
INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, coefficient double, train_mean double, train_std double"
# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_CONVERGENCE_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-10
# Eigenvalues below this fraction of the largest are treated as exact collinearity between features.
_RANK_TOLERANCE = 1e-12
# Far beyond any realistic z-score. Clamping to it prevents NaN probabilities caused by inf - inf.
_MAX_Z_SCORE = 1e200


@dataclass(frozen=True)
class Term:
    """A feature's coefficient, with the training mean and standard deviation used to standardise it."""

    feature: str
    coefficient: float
    mean: float
    deviation: float


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Scoring is a single SQL expression, so it works in both batch and streaming queries."""

    terms: Sequence[Term]
    intercept: float
    logistic: bool

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted value, or the positive-class probability. Features must be unscaled and non-null."""
        clamp_template = (
            f"least(greatest({{}}, -{_MAX_Z_SCORE}D), {_MAX_Z_SCORE}D)"
            if self.logistic
            else "({})"
        )
        z_scores = [
            f"({quoted(term.feature)} - {term.mean!r}D) / {term.deviation!r}D"
            for term in self.terms
        ]
        term_exprs = [
            f"{term.coefficient!r}D * {clamp_template.format(z)}"
            for term, z in zip(self.terms, z_scores)
        ]
        score = expr(" + ".join([f"{self.intercept!r}D", *term_exprs]))
        return df.withColumn(output_col, sigmoid(score) if self.logistic else score)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per feature and one for the intercept."""
        rows = [
            (term.feature, term.coefficient, term.mean, term.deviation)
            for term in self.terms
        ]
        return create_literal_df(
            spark, [*rows, (INTERCEPT, self.intercept, None, None)], TERMS_SCHEMA
        )

    @classmethod
    def from_table(cls, terms_df: DataFrame, *, logistic: bool) -> LinearModel:
        """Load a model from the output of ``to_table``."""
        rows = sorted(terms_df.collect(), key=lambda row: row.term)
        (intercept,) = [row.coefficient for row in rows if row.train_std is None]
        return cls(
            [Term(*row) for row in rows if row.train_std is not None],
            intercept,
            logistic,
        )


def fit_logistic(train: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit an L2-regularised logistic regression: summed log loss plus half the sum of squared weights.

    The intercept is not penalised. Newton's method needs about ten passes, regardless of row count or collinearity.
    A step that increases the loss is halved. Raises ``ArithmeticError`` if the fit does not converge.
    """
    num_rows, num_positives = count_classes(train, label)
    scaler = Scaler.fit(train, features)
    design_df = scaler.transform(train).selectExpr(
        *map(quoted, features), "1D", f"double({quoted(label)})"
    )
    design_df = design_df.toDF(*[f"x{index}" for index in range(len(features) + 2)])
    penalty = np.append(np.ones(len(features)), 0.0)
    weights = np.append(
        np.zeros(len(features)), np.log(num_positives / (num_rows - num_positives))
    )
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(MAX_PASSES):
        candidate_weights = weights - step
        loss, gradient, hessian = _log_loss(design_df, candidate_weights)
        loss += penalty @ candidate_weights**2 / 2
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        weights, best_loss = candidate_weights, loss
        step = np.linalg.solve(hessian + np.diag(penalty), gradient + penalty * weights)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            *coefficients, intercept = weights - step
            return _build_model(scaler, coefficients, intercept, logistic=True)
    raise ArithmeticError(
        f"the logistic model of {label} has not converged after {MAX_PASSES} passes"
    )


def fit_least_squares(
    train: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit an ordinary least-squares regression, choosing the minimum-norm solution if there are several.

    A single aggregation builds the normal equations, a matrix with one row per feature. Solving them by
    pseudo-inverse stays exact for constant and collinear features, where MLlib's Cholesky solver
    falls back to an iterative one.
    """
    scaler = Scaler.fit(train, features)
    require_training_rows(scaler.rows, target)
    quoted_cols = [*map(quoted, features), quoted(target)]
    index_pairs = list(
        itertools.combinations_with_replacement(range(len(quoted_cols)), 2)
    )[:-1]
    moment_exprs = ", ".join(
        f"avg({quoted_cols[row]} * {quoted_cols[column]})"
        for row, column in index_pairs
    )
    target_mean, moments = (
        scaler.transform(train)
        .selectExpr(f"avg({quoted_cols[-1]})", f"array({moment_exprs})")
        .first()
    )

    gram_matrix = np.zeros((len(quoted_cols), len(quoted_cols)))
    for (row, column), moment in zip(index_pairs, moments):
        gram_matrix[row, column] = gram_matrix[column, row] = moment
    weights = (
        np.linalg.pinv(gram_matrix[:-1, :-1], _RANK_TOLERANCE, hermitian=True)
        @ gram_matrix[:-1, -1]
    )
    return _build_model(scaler, weights, target_mean, logistic=False)


def _log_loss(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log loss, its gradient and its Hessian. The last column of ``design_df`` is the label."""
    num_weights = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_weights + num_weights**2)
        for batch in batches:
            *inputs, label = (column.to_numpy() for column in batch.columns)
            inputs = np.array(inputs)
            log_odds = weights @ inputs
            positive_loss = np.logaddexp(0, -log_odds)
            negative_loss = np.logaddexp(0, log_odds)
            loss = np.where(label == 1, positive_loss, negative_loss).sum()
            gradient = inputs @ (np.exp(-positive_loss) - label)
            sums += np.concatenate(
                [
                    [loss],
                    gradient,
                    (
                        (inputs * np.exp(-positive_loss - negative_loss)) @ inputs.T
                    ).ravel(),
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    totals = (
        design_df.mapInArrow(aggregate_partition, "place long, part double")
        .groupBy("place")
        .sum("part")
        .collect()
    )
    loss, gradient, hessian = np.split(
        np.array([total for _, total in sorted(totals)]), [1, 1 + num_weights]
    )
    return loss[0], gradient, hessian.reshape(num_weights, num_weights)


def _build_model(
    scaler: Scaler, weights: Sequence[float], intercept: float, *, logistic: bool
) -> LinearModel:
    terms = list(
        map(Term, scaler.features, map(float, weights), scaler.means, scaler.deviations)
    )
    return LinearModel(terms, float(intercept), logistic)
