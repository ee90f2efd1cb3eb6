"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. Conditional on the
rest of the hierarchy, ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) * rate**t``, where the generalised Stirling number ``S`` sums over all such arrangements (Teh,
2006; Buntine and Hutter, 2010). A single draw therefore resamples all customers of a dish.
"""

from __future__ import annotations

import numpy as np

from leadlight.llm.arrays import iter_groups

_TABULATED_CUSTOMERS = 256
_BISECTIONS = 50


def draw_tables(
    customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish, given its customer count and new-table rate."""
    tables = np.minimum(customers, 1)
    rate = np.maximum(rate, np.finfo(float).tiny)
    log_stirling = log_stirling_numbers(_TABULATED_CUSTOMERS, discount)
    exact_indices = np.flatnonzero(
        (customers > 1) & (customers <= _TABULATED_CUSTOMERS)
    )
    for count, indices in iter_groups(customers[exact_indices]):
        dishes = exact_indices[indices]
        log_weights = log_stirling[count, 1 : count + 1, None] + np.outer(
            np.arange(count), np.log(rate[dishes])
        )
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[dishes] += (cumulative < rng.random(len(dishes)) * cumulative[-1]).sum(
            axis=0
        )
    approx_indices = np.flatnonzero(customers > _TABULATED_CUSTOMERS)
    tables[approx_indices] = _draw_for_busy_dishes(
        customers[approx_indices], rate[approx_indices], discount, rng
    )
    return tables


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` up to ``max_customers`` by recurrence: each customer opens a table or joins one."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = log_stirling[1, 1] = 0
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        log_join_weights = log_stirling[customers, tables] + np.log(
            customers - discount * tables
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers, tables - 1], log_join_weights
        )
        log_stirling[customers + 1, customers + 1] = 0
    return log_stirling


def _draw_for_busy_dishes(
    customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample approximate table counts in constant time per dish, using the saddle-point mean and variance.

    Seating arrangements have the generating function ``exp(rate * (1 - (1 - z)**d) / d)``, whose saddle point
    solves ``rate * z * (1 - z)**(d - 1) = customers``. It is found by bisection on the log-odds of ``z``.
    """
    low = np.full(len(customers), -100.0)
    high = np.full(len(customers), 300.0)
    for _ in range(_BISECTIONS):
        log_odds = (low + high) / 2
        below_target = np.log(rate) + log_odds - discount * np.logaddexp(
            0, log_odds
        ) < np.log(customers)
        low = np.where(below_target, log_odds, low)
        high = np.where(below_target, high, log_odds)
    mean = -np.expm1(-discount * np.logaddexp(0, log_odds)) * rate / discount
    variance = np.maximum(mean - customers / (1 + (1 - discount) * np.exp(log_odds)), 0)
    # There is always at least one table. Draw the rest from a Poisson distribution rescaled to the target variance.
    extra_tables = mean + (rng.poisson(mean) - mean) * np.sqrt(variance / mean)
    return np.clip(1 + np.rint(extra_tables), 1, customers)
