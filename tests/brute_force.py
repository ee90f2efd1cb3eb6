"""Naive NumPy reference implementations of the metrics and models, for small inputs."""

import numpy as np


def auc_roc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    negative_scores = np.sort(scores[labels == 0])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    )
    return np.mean((num_below + num_at_or_below) / 2) / len(negative_scores)


def auc_pr(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    flagged_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    precision = np.array([1.0, *(group.mean() for group in flagged_labels)])
    recall = np.array([0.0, *(group.sum() / labels.sum() for group in flagged_labels)])
    return np.sum(np.diff(recall) * (precision[1:] + precision[:-1]) / 2)


def r_squared(y_pred, y_true):
    y_pred = np.asarray(y_pred)
    y_true = np.asarray(y_true)
    return 1 - np.sum((y_pred - y_true) ** 2) / np.sum((y_true - y_true.mean()) ** 2)


def standardise(x_train, x):
    x_train = np.asarray(x_train, dtype=float)
    x = np.asarray(x, dtype=float)
    std = np.where(np.ptp(x_train, axis=0) == 0, 1, x_train.std(axis=0))
    return (x - x_train.mean(axis=0)) / std


def fit_logistic_regression(x_train, labels):
    """Fit an L2-regularised model by Newton's method. Return the standardised feature weights, then the intercept."""
    design_matrix = np.column_stack(
        [standardise(x_train, x_train), np.ones(len(x_train))]
    )
    penalty = np.diag([1.0] * (design_matrix.shape[1] - 1) + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probabilities - np.asarray(labels)) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probabilities * (1 - probabilities)) @ design_matrix
            + penalty,
            gradient,
        )
    return weights


def logistic_probabilities(x_train, labels, x_test):
    weights = fit_logistic_regression(x_train, labels)
    return (
        1 + np.tanh((standardise(x_train, x_test) @ weights[:-1] + weights[-1]) / 2)
    ) / 2
