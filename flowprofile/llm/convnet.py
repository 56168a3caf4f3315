"""A small character-level convolutional network, implemented in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Windows per inference batch, sized to keep the activations within a core's cache.
_BLOCK_SIZE = 256


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class ConvNet(NamedTuple):
    """Embedding, one convolution with ReLU, global max and mean pooling, and a linear output layer.

    The input is a matrix of byte symbols with one row per window.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        symbol_classes: np.ndarray,
        embedding_dim: int = 12,
        kernel_size: int = 5,
        n_filters: int = 32,
    ) -> ConvNet:
        """Initialize the network with random weights.

        Symbols in the same class get similar embeddings, so a rare digit is treated much like other digits.
        """
        rng = np.random.default_rng(0)
        embedding = rng.normal(size=(symbol_classes.max() + 1, embedding_dim))[
            symbol_classes
        ]
        embedding += rng.normal(scale=0.1, size=embedding.shape)
        kernel = rng.normal(
            scale=(kernel_size * embedding_dim) ** -0.5,
            size=(kernel_size * embedding_dim, n_filters),
        )
        params = (
            embedding,
            kernel,
            np.zeros(n_filters),
            rng.normal(scale=0.05, size=2 * n_filters),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batch_logits = [
            self._forward(windows[start : start + _BLOCK_SIZE])[-1]
            for start in range(0, len(windows), _BLOCK_SIZE)
        ]
        return np.concatenate([np.zeros(0), *batch_logits])

    def trained(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int = 600,
        batch_size: int = 64,
    ) -> ConvNet:
        """Return a copy trained with Adam on log loss, decaying the learning rate to 0. Training is deterministic."""
        rng = np.random.default_rng(0)
        net = ConvNet(*(param.copy() for param in self))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in net] for _ in range(2)
        )
        for step in range(1, steps + 1):
            rows = rng.integers(len(labels), size=batch_size)
            step_size = (
                0.01 * (1 - step / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(
                net,
                net.gradient(windows[rows], labels[rows]),
                first_moments,
                second_moments,
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return net

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ConvNet:
        """Compute the gradient of the mean log loss."""
        patches, hidden, pooled, logits = self._forward(windows)
        (batch_size, n_positions, n_filters), embedding_dim = (
            hidden.shape,
            self.embedding.shape[1],
        )
        d_logits = (sigmoid(logits) - labels) / batch_size
        d_max, d_mean = (
            np.outer(d_logits, self.output)
            .reshape(batch_size, 2, 1, n_filters)
            .swapaxes(0, 1)
        )
        is_max = np.arange(n_positions)[:, None] == hidden.argmax(axis=1)[:, None]
        d_hidden = (is_max * d_max + d_mean / n_positions) * (hidden > 0)
        d_filters = (patches.swapaxes(1, 2) @ d_hidden).sum(axis=0)

        d_patches = (d_hidden @ self.filters.T).reshape(
            batch_size, n_positions, -1, embedding_dim
        )
        d_input = np.zeros((*windows.shape, embedding_dim), d_patches.dtype)
        for shift in range(d_patches.shape[2]):
            d_input[:, shift : shift + n_positions] += d_patches[:, :, shift]
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, windows, d_input)
        d_output = d_logits @ pooled, d_logits.sum(keepdims=True)
        return ConvNet(d_embedding, d_filters, d_hidden.sum(axis=(0, 1)), *d_output)

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass with one small matrix multiplication per window.

        A single large one would make BLAS start threads that compete with other tasks.
        """
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.embedding.shape[1]
        ].copy()
        hidden = np.maximum(patches @ self.filters + self.filter_bias, 0)
        pooled = np.hstack([hidden.max(axis=1), hidden.mean(axis=1)])
        return patches, hidden, pooled, pooled @ self.output + self.output_bias


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits, weighting each (logit, label) pair by its count.

    The targets are smoothed as Platt proposed, so that separable classes still give a finite slope.
    """
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design, coefs = np.stack([logits, np.ones(len(logits))]), np.zeros(2)

    def log_loss(params: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, params @ design) - targets * (params @ design))

    for _ in range(50):
        probs = sigmoid(coefs @ design)
        hessian = design * (counts * probs * (1 - probs)) @ design.T + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design @ (counts * (probs - targets)))
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])
