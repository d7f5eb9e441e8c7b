"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts, so arrangements with equal counts are
marginalized out using generalised Stirling numbers (Teh, 2006). All customers of a dish are then resampled in one draw.
"""

import numpy as np

from crashcast.llm.batches import run_bounds

# Sample from the exact conditional up to this many customers, and from its saddle-point approximation above that.
MAX_EXACT_CUSTOMERS = 512
CELLS_PER_BATCH = 1 << 20


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return a matrix whose ``[c, t]`` entry is the log total weight of seating ``c`` customers at ``t`` tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for n in range(max_customers):
        log_join_weights = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
            log_stirling[n, : n + 1], np.append(log_join_weights, -np.inf)
        )
    return log_stirling


def _approximate_table_counts(
    customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation of their mean.

    The saddle point ``z`` solves ``pull * z * (1 - z) ** (discount - 1) = customers`` and is found by bisection.
    """
    low = np.full(len(customers), -200.0)
    high = np.zeros(len(customers))
    for _ in range(50):
        log_gap = (low + high) / 2
        exceeds_target = (
            pull * -np.expm1(log_gap) * np.exp((discount - 1) * log_gap) > customers
        )
        low = np.where(exceeds_target, log_gap, low)
        high = np.where(exceeds_target, high, log_gap)
    new_table_prob = pull * -np.expm1(discount * low) / discount / customers
    return 1 + rng.binomial(customers - 1, np.minimum(new_table_prob, 1))


def sample_tables(
    customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to ``S(customers, t) * pull ** t``.

    ``pull`` is the restaurant's new-table weight times the dish's probability under the parent distribution.
    """
    table_counts = np.minimum(customers, 1)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = _approximate_table_counts(
        customers[use_approx], pull[use_approx], discount, rng
    )

    dishes = np.flatnonzero((customers > 1) & ~use_approx)
    dishes = dishes[np.argsort(customers[dishes].astype(np.uint16), kind="stable")]
    log_stirling = log_stirling_numbers(discount, customers[dishes].max(initial=0))
    batch_bounds = run_bounds(
        customers[dishes], np.cumsum(customers[dishes]) // CELLS_PER_BATCH
    )
    for batch in np.split(dishes, batch_bounds[:-1])[1:]:
        n = customers[batch[0]]
        log_weights = log_stirling[n, 1 : n + 1, None] + np.arange(1, n + 1)[
            :, None
        ] * np.log(pull[batch])
        cum_weights = np.exp(log_weights - log_weights.max(0)).cumsum(0)
        table_counts[batch] += (
            cum_weights < rng.random(len(batch)) * cum_weights[-1]
        ).sum(0)
    return table_counts
