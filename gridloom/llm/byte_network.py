"""A small convolutional network over byte windows, and its training loop, in NumPy.

Bytes are one-hot encoded, so a convolution is a sum of table lookups: one table per filter position.
Filters of several widths are max-pooled over the window, passed through ReLU, and fed to a softmax.
"""

from dataclasses import dataclass

import numpy as np

from gridloom.llm.buffers import lengths_to_offsets, ranges

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
# Windows per training step, chosen so that the activations fit in a CPU core's cache.
BATCH_SIZE = 96

# Windows overlap so that every filter-width byte sequence is fully contained in one of them.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1


@dataclass
class ByteNetwork:
    """A CNN with convolution weights ``filters[k][position, byte]`` and softmax ``output`` and ``bias``."""

    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``WINDOW_BYTES`` bytes."""
        pooled = np.empty((len(windows), len(self.output)), np.float32)
        for start in range(0, len(windows), BATCH_SIZE):
            feature_maps = self._convolve(windows[start : start + BATCH_SIZE])
            pooled[start : start + BATCH_SIZE] = np.hstack(
                [fmap.max(axis=0) for fmap in feature_maps]
            )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``parameters``."""
        feature_maps = self._convolve(windows)
        features = np.maximum(np.hstack([fmap.max(axis=0) for fmap in feature_maps]), 0)
        rows = np.arange(len(windows))
        logit_grads = self._softmax(features)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)

        pool_grads = np.hsplit(
            (logit_grads @ self.output.T) * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(tables) for tables in self.filters]
        for filter_grad, activations, pool_grad in zip(
            filter_grads, feature_maps, pool_grads
        ):
            max_positions = activations.argmax(axis=0)
            for position, table in enumerate(filter_grad):
                input_bytes = windows[rows[:, None], max_positions + position]
                np.add.at(table, (input_bytes, np.arange(FILTERS_PER_WIDTH)), pool_grad)
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.output, self.bias]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by position, window and filter."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for tables in self.filters:
            n_positions = WINDOW_BYTES - len(tables) + 1
            activations = tables[0].take(columns[:n_positions], axis=0)
            for position in range(1, len(tables)):
                activations += tables[position].take(
                    columns[position : position + n_positions], axis=0
                )
            feature_maps.append(activations)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sliding_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows covering every text, at least one each, and each text's offset into the windows."""
    counts = np.maximum(-(-(np.diff(offsets) - WINDOW_BYTES) // _STRIDE), 0) + 1
    starts = np.repeat(offsets[:-1], counts) + _STRIDE * ranges(
        np.zeros_like(counts), counts
    )
    return _extract_windows(
        data, starts, np.repeat(offsets[1:], counts) - starts
    ), lengths_to_offsets(counts)


def sample_windows(
    text: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``count`` windows at random positions in one text."""
    starts = rng.integers(max(len(text) - WINDOW_BYTES, 0) + 1, size=count)
    return _extract_windows(text, starts, len(text) - starts)


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on windows with zero-based class ``labels``.

    Sampling is class-balanced. Half the windows are randomly cropped to simulate short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    rows_by_class = np.argsort(labels, kind="stable")
    class_offsets = lengths_to_offsets(class_counts)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    network = ByteNetwork(
        [init_weights(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS],
        init_weights(len(FILTER_WIDTHS) * FILTERS_PER_WIDTH, len(class_counts)),
        init_weights(len(class_counts)),
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    padded = np.append(windows, np.full(WINDOW_BYTES, PADDING_BYTE, np.uint8))
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(class_counts), size=BATCH_SIZE)
        rows = rows_by_class[
            class_offsets[batch_labels] + rng.integers(class_counts[batch_labels])
        ]
        max_lengths = (windows[rows] != PADDING_BYTE).sum(axis=1)
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, BATCH_SIZE).clip(max=WINDOW_BYTES),
            max_lengths,
        )
        starts = rows * WINDOW_BYTES + rng.integers(max_lengths - lengths + 1)
        gradients = network.gradients(
            _extract_windows(padded, starts, lengths), batch_labels
        )

        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    if starts.max() + WINDOW_BYTES > len(data):
        data = np.append(data, np.full(WINDOW_BYTES, PADDING_BYTE, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING_BYTE
    return windows
