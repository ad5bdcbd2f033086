"""A linear classifier trained on the non-negative positive-unlabelled risk (Kiryo et al., NeurIPS 2017).

With the class prior p and the sigmoid loss, the risk is

    p * mean_P loss(+1)  +  max(0, mean_U loss(-1) - p * mean_P loss(-1)).

The second term estimates the loss on negatives without negative labels. If the estimate falls below zero, the model
is overfitting the positives, so the update performs gradient ascent on that term instead of minimising the full risk.
"""

from dataclasses import dataclass

import numpy as np

# Adam's decay rates, and the epsilon that prevents division by zero.
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-12


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class TrainingExamples:
    """A sparse binary cue matrix in COO format, with counts of positive and unlabelled documents for each row."""

    row: np.ndarray
    cue: np.ndarray
    positives: np.ndarray
    unlabelled: np.ndarray


def compute_margins(
    parameters: np.ndarray,
    row_indices: np.ndarray,
    cue_indices: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Return the margin of each row. ``parameters`` holds one weight per cue, followed by the bias."""
    return np.bincount(row_indices, parameters[cue_indices], num_rows) + parameters[-1]


def risk_gradient(
    parameters: np.ndarray, examples: TrainingExamples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the negative-class risk and the full risk gradient, or that term's negated gradient if it is below 0."""
    scores = sigmoid(
        compute_margins(parameters, examples.row, examples.cue, len(examples.positives))
    )
    pos_weights = prior * examples.positives / examples.positives.sum()
    neg_weights = examples.unlabelled / examples.unlabelled.sum() - pos_weights
    negative_risk = float(neg_weights @ scores)
    grad_margins = (
        scores
        * (1 - scores)
        * (neg_weights - pos_weights if negative_risk >= 0 else -neg_weights)
    )
    grad_weights = np.bincount(
        examples.cue, grad_margins[examples.row], len(parameters) - 1
    )
    return negative_risk, np.append(grad_weights, grad_margins.sum())


def minimise_risk(
    examples: TrainingExamples,
    initial_params: np.ndarray,
    prior: float,
    steps: int,
    learning_rate: float,
    penalty: float,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and an L1 penalty, given as a fraction of the positives.

    Weights are clipped to be non-negative, so adding benign text cannot lower a toxicity score.
    """
    parameters = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        _, gradient = risk_gradient(parameters, examples, prior)
        gradient[:-1] += penalty * prior
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + _EPSILON)
        )
        parameters -= learning_rate * (1 - (step - 1) / steps) * direction
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters
