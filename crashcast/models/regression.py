"""Neural network regression, with a Bayesian last layer for estimating predictive uncertainty."""

from dataclasses import dataclass

import numpy as np

from crashcast.models.blocks import Arrays, Blocks
from crashcast.models.network import Network
from crashcast.models.objectives import DenseLayerStack, SupervisedObjective
from crashcast.models.training import TrainingSchedule, train

REGRESSION_SCHEDULE = TrainingSchedule(max_epochs=20)
_MIN_NOISE_VARIANCE = 1e-12


def fit_regression(
    blocks: Blocks,
    n_features: int,
    hidden_layers: tuple[int, ...] = (64,),
    schedule: TrainingSchedule = REGRESSION_SCHEDULE,
) -> Network:
    """Fit a network to predict the scalar ``y`` from ``x`` with MSE loss. Both should have roughly unit scale."""
    stack = DenseLayerStack((n_features, *hidden_layers, 1))
    return stack.export(
        train(SupervisedObjective(stack, "regress"), blocks, schedule).params
    )


def _compute_basis(network: Network, inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([network.hidden(inputs), np.ones(len(inputs))])


@dataclass(frozen=True, eq=False)
class BayesianRegression:
    """A network whose output weights have a Gaussian posterior (Snoek et al., 2015).

    The posterior covariance is ``factor @ factor.T``.
    """

    network: Network
    weights: np.ndarray
    factor: np.ndarray
    noise_variance: float

    @classmethod
    def fit(
        cls, network: Network, blocks: Blocks, prior_variance: float = 1.0
    ) -> "BayesianRegression":
        """Compute the posterior over a fitted network's last layer in one pass over its training data."""

        def compute_sufficient_stats(_: int, block: Arrays) -> Arrays:
            basis = _compute_basis(network, block["x"])
            residuals = network.scores(block["x"])[:, 0] - block["y"]
            return {
                "gram": basis.T @ basis,
                "moment": basis.T @ block["y"],
                "squared_error": residuals @ residuals,
            }

        n_basis = len(network.layers[-1][0]) + 1
        default_stats = {
            "gram": np.zeros((n_basis, n_basis)),
            "moment": np.zeros(n_basis),
            "squared_error": 1.0,
        }
        stats = blocks.total(compute_sufficient_stats) or default_stats
        noise_variance = max(
            float(stats["squared_error"]) / max(blocks.n_rows, 1), _MIN_NOISE_VARIANCE
        )
        eigenvalues, eigenvectors = np.linalg.eigh(stats["gram"])
        factor = eigenvectors / np.sqrt(
            eigenvalues.clip(0) / noise_variance + 1 / prior_variance
        )
        return cls(
            network,
            factor @ (factor.T @ stats["moment"]) / noise_variance,
            factor,
            noise_variance,
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's predictive mean and its epistemic (weights only) and total standard deviations."""
        basis = _compute_basis(self.network, inputs)
        variance = ((basis @ self.factor) ** 2).sum(1)
        return np.column_stack(
            [
                basis @ self.weights,
                np.sqrt(variance),
                np.sqrt(variance + self.noise_variance),
            ]
        )
