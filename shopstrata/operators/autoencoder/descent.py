"""Per-task training of one shard for one epoch: Adam (Kingma and Ba, 2015) on shuffled mini-batches."""

from dataclasses import dataclass

import numpy as np

from shopstrata.operators.autoencoder.network import (
    NORM_EPSILON,
    REGULARIZED_WEIGHTS,
    L2_COEFFICIENT,
    Network,
    l2_penalty,
)
from shopstrata.sources.tensors import Tensors

# Adam's first and second moment decay rates, its epsilon to prevent division by zero,
# and the momentum of the batch norm running statistics.
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7
NORM_MOMENTUM = 0.99


class _Norm:
    """Training-mode batch norm (axis 0) or layer norm (axis 1) that caches intermediates for the backward pass."""

    def __init__(self, inputs: np.ndarray, axis: int, name: str, tensors: Tensors):
        self.axis = axis
        self.name = name
        self.gamma = tensors[f"{name}_gamma"]
        self.mean = inputs.mean(axis, keepdims=True)
        self.var = inputs.var(axis, keepdims=True)
        self.normal = (inputs - self.mean) / np.sqrt(self.var + NORM_EPSILON)
        self.output = self.normal * self.gamma + tensors[f"{name}_beta"]

    def own_gradients(self, grad_output: np.ndarray) -> Tensors:
        return {
            f"{self.name}_gamma": (grad_output * self.normal).sum(0),
            f"{self.name}_beta": grad_output.sum(0),
        }

    def input_gradient(self, grad_output: np.ndarray) -> np.ndarray:
        grad_normalised = grad_output * self.gamma
        mean_term, var_term = (
            values.mean(self.axis, keepdims=True)
            for values in (grad_normalised, grad_normalised * self.normal)
        )
        return (grad_normalised - mean_term - var_term * self.normal) / np.sqrt(
            self.var + NORM_EPSILON
        )

    def statistics(self) -> Tensors:
        return {f"{self.name}_mean": self.mean[0], f"{self.name}_var": self.var[0]}


@dataclass(frozen=True)
class BatchResult:
    loss: float
    mae: float
    gradients: Tensors
    statistics: Tensors


def backpropagate(tensors: Tensors, batch: np.ndarray) -> BatchResult:
    """Compute the batch loss (mean squared error plus L2 penalty) and its gradient for every trainable tensor."""
    bn1 = _Norm(batch, 0, "bn1", tensors)
    encoder_hidden = np.maximum(bn1.output @ tensors["w1"], 0)
    bn2 = _Norm(encoder_hidden, 0, "bn2", tensors)
    latent = _Norm(bn2.output @ tensors["w2"], 1, "ln", tensors)
    decoder_hidden = np.maximum(latent.output @ tensors["w3"] + tensors["b3"], 0)
    error = decoder_hidden @ tensors["w4"] + tensors["b4"] - batch

    grad_output = 2 * error / error.size
    grad_decoder_hidden = grad_output @ tensors["w4"].T * (decoder_hidden > 0)
    grad_embedding = grad_decoder_hidden @ tensors["w3"].T
    grad_latent = latent.input_gradient(grad_embedding)
    grad_bn2 = grad_latent @ tensors["w2"].T
    grad_encoder_hidden = bn2.input_gradient(grad_bn2) * (encoder_hidden > 0)
    gradients = {
        **bn1.own_gradients(grad_encoder_hidden @ tensors["w1"].T),
        "w1": bn1.output.T @ grad_encoder_hidden,
        **bn2.own_gradients(grad_bn2),
        "w2": bn2.output.T @ grad_latent,
        **latent.own_gradients(grad_embedding),
        "w3": latent.output.T @ grad_decoder_hidden,
        "b3": grad_decoder_hidden.sum(0),
        "w4": decoder_hidden.T @ grad_output,
        "b4": grad_output.sum(0),
    }
    for name in REGULARIZED_WEIGHTS:
        gradients[name] += 2 * L2_COEFFICIENT * tensors[name]
    loss = np.square(error).mean() + l2_penalty(tensors)
    return BatchResult(
        loss, np.abs(error).mean(), gradients, bn1.statistics() | bn2.statistics()
    )


@dataclass(frozen=True)
class Learner:
    """Network training state. The rows of ``state`` hold the flattened parameters and Adam's two moment estimates."""

    shapes: dict[str, tuple[int, ...]]
    state: np.ndarray
    steps: float = 0.0

    @classmethod
    def starting_from(cls, network: Network) -> "Learner":
        tensors = dict(sorted(network.tensors.items()))
        parameters = np.concatenate(list(tensors.values()), axis=None)
        return cls(
            {name: tensor.shape for name, tensor in tensors.items()},
            np.pad(parameters[None], [(0, 2), (0, 0)]),
        )

    def _views(self, flat_values: np.ndarray) -> Tensors:
        chunks = np.split(
            flat_values,
            np.cumsum([np.prod(shape) for shape in self.shapes.values()])[:-1],
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(self.shapes.items(), chunks, strict=True)
        }

    def network(self) -> Network:
        return Network(self._views(self.state[0]))

    def after(
        self,
        vectors: np.ndarray,
        batch_size: int,
        learning_rate: float,
        step_scale: int = 1,
    ) -> tuple["Learner", float, float]:
        """Run one Adam step per mini-batch and return the updated learner, mean loss and mean absolute error.

        Updates to the weights and running statistics are scaled to approximate ``step_scale`` regular steps.
        """
        state = self.state.copy()
        steps = self.steps
        loss = 0.0
        mae = 0.0
        parameters, first_moment, second_moment = state
        gradient = np.zeros_like(parameters)
        tensors = self._views(parameters)
        gradients = self._views(gradient)
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size]
            result = backpropagate(tensors, batch)
            steps = steps + 1
            loss = loss + result.loss * len(batch)
            mae = mae + result.mae * len(batch)
            for name, values in result.gradients.items():
                gradients[name][...] = values
            for name, values in result.statistics.items():
                tensors[name] += (1 - NORM_MOMENTUM**step_scale) * (
                    values - tensors[name]
                )
            first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
            second_moment += (1 - ADAM_BETA2) * (gradient * gradient - second_moment)
            step_size = (
                step_scale
                * learning_rate
                * np.sqrt(1 - ADAM_BETA2**steps)
                / (1 - ADAM_BETA1**steps)
            )
            parameters -= (
                step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
            )
        return (
            Learner(self.shapes, state, steps),
            loss / len(vectors),
            mae / len(vectors),
        )
