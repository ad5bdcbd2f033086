"""Autoencoder weights and forward pass.

With ``d`` inputs and ``h = d // 2``, the encoder is batch norm, dense to ``h`` with ReLU, batch norm, dense to the
latent size and layer norm; its dense layers have no bias. The decoder is dense to ``h`` with ReLU and dense to ``d``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from shopstrata.functions.arrays import deterministic_matmul
from shopstrata.sources.tensors import Tensors, read_tensors, write_tensors

# Epsilon added to the variance in batch and layer norm, and the L2 regularization coefficient for the encoder weights.
NORM_EPSILON = 1e-3
L2_COEFFICIENT = 1e-4

REGULARIZED_WEIGHTS = ("w1", "w2")


def tensor_shapes(
    input_size: int, hidden_size: int, latent_size: int
) -> dict[str, tuple[int, ...]]:
    norms = {
        f"{layer}_{param}": (width,)
        for layer, width in (("bn1", input_size), ("bn2", hidden_size))
        for param in ("mean", "var", "gamma", "beta")
    }
    dense = {
        "w1": (input_size, hidden_size),
        "w2": (hidden_size, latent_size),
        "w3": (latent_size, hidden_size),
        "w4": (hidden_size, input_size),
    }
    return {
        **norms,
        **dense,
        "ln_gamma": (latent_size,),
        "ln_beta": (latent_size,),
        "b3": (hidden_size,),
        "b4": (input_size,),
    }


def check_latent_size(input_size: int, latent_size: int) -> None:
    """Raise ``ValueError`` unless the latent size is positive and smaller than the hidden size."""
    if not 0 < latent_size < input_size // 2:
        raise ValueError(
            f"the latent size must be positive and below the hidden size {input_size // 2}, not {latent_size}"
        )


def _row_means(values: np.ndarray) -> np.ndarray:
    return deterministic_matmul(values, np.ones((values.shape[1], 1))) / values.shape[1]


@dataclass(frozen=True)
class Network:
    tensors: Tensors

    def __post_init__(self) -> None:
        shapes = {name: tensor.shape for name, tensor in self.tensors.items()}
        if not {"w1", "w2"} <= shapes.keys() or shapes != tensor_shapes(
            *shapes["w1"], shapes["w2"][-1]
        ):
            raise ValueError(f"these tensors do not form an autoencoder: {shapes}")

    @classmethod
    def fresh(cls, input_size: int, latent_size: int, seed: int) -> Self:
        """Initialize a network with Glorot-uniform weights, zero biases and identity normalization parameters."""
        check_latent_size(input_size, latent_size)
        rng = np.random.default_rng(seed)
        shapes = tensor_shapes(input_size, input_size // 2, latent_size)

        def init_tensor(name: str, shape: tuple[int, ...]) -> np.ndarray:
            if len(shape) == 2:
                return rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
            return (
                np.ones(shape) if name.endswith(("var", "gamma")) else np.zeros(shape)
            )

        return cls({name: init_tensor(name, shape) for name, shape in shapes.items()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a network, inferring the layer sizes from the stored tensors."""
        return cls(read_tensors(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_tensors(spark, self.tensors, path)

    @property
    def inputs(self) -> int:
        return self.tensors["w1"].shape[0]

    @property
    def latent_size(self) -> int:
        return self.tensors["w2"].shape[1]

    @property
    def parameter_count(self) -> int:
        """Total number of parameters, including the batch norm running statistics."""
        return sum(tensor.size for tensor in self.tensors.values())

    @property
    def penalty(self) -> float:
        return l2_penalty(self.tensors)

    def _batch_norm(self, values: np.ndarray, layer: str) -> np.ndarray:
        mean, var, gamma, beta = (
            self.tensors[f"{layer}_{param}"]
            for param in ("mean", "var", "gamma", "beta")
        )
        return (values - mean) / np.sqrt(var + NORM_EPSILON) * gamma + beta

    def encode(self, scaled: np.ndarray) -> np.ndarray:
        """Embed each row. A row's embedding is bitwise identical regardless of the other rows in the batch."""
        hidden = np.maximum(
            deterministic_matmul(self._batch_norm(scaled, "bn1"), self.tensors["w1"]), 0
        )
        latent = deterministic_matmul(
            self._batch_norm(hidden, "bn2"), self.tensors["w2"]
        )
        centered = latent - _row_means(latent)
        normalized = centered / np.sqrt(_row_means(centered * centered) + NORM_EPSILON)
        return normalized * self.tensors["ln_gamma"] + self.tensors["ln_beta"]

    def decode(self, embeddings: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            deterministic_matmul(embeddings, self.tensors["w3"]) + self.tensors["b3"], 0
        )
        return deterministic_matmul(hidden, self.tensors["w4"]) + self.tensors["b4"]

    def reconstruct(self, scaled: np.ndarray) -> np.ndarray:
        return self.decode(self.encode(scaled))

    def errors(self, scaled: np.ndarray) -> np.ndarray:
        return self.reconstruct(scaled) - scaled


def l2_penalty(tensors: Tensors) -> float:
    return L2_COEFFICIENT * float(
        sum(np.square(tensors[name]).sum() for name in REGULARIZED_WEIGHTS)
    )
