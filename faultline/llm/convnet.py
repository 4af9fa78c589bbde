"""A small convolutional network over bytes, in numpy.

A text is read as windows of WIDTH bytes, one every STRIDE bytes, that overlap and together cover
it. Learned filters score each window. The scores are max-pooled over chunks of windows; the
largest and the mean of the chunks' scores are then combined, with how short a text is, into one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faultline.llm.words import Slice

WIDTH = 8
STRIDE = 4
CODE = 8  # numbers that stand for a byte


@dataclass
class Windows:
    """Byte windows of several texts and the chunks and texts that they belong to."""

    bytes: np.ndarray
    chunk_start: np.ndarray  # first window of each chunk
    text_start: np.ndarray  # first chunk of each text


def windows(part: Slice, per_chunk: int) -> Windows:
    """Windows of every text; an empty text has one window of zero bytes."""
    size = np.diff(part.offsets)
    count = np.maximum(1, -(-(size - WIDTH) // STRIDE) + 1)
    start = np.concatenate([[0], np.cumsum(count)])
    step = np.arange(start[-1]) - np.repeat(start[:-1], count)
    at = np.minimum(step * STRIDE, np.repeat(np.maximum(size - WIDTH, 0), count)) + np.repeat(part.offsets[:-1], count)
    padded = np.concatenate([part.data, np.zeros(WIDTH, np.uint8)])
    grid = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at]
    short = np.flatnonzero(size < WIDTH)
    grid[start[short]] *= np.arange(WIDTH) < size[short, None]
    chunks = -(-count // per_chunk)
    text_start = np.concatenate([[0], np.cumsum(chunks)])
    chunk = np.arange(text_start[-1]) - np.repeat(text_start[:-1], chunks)
    return Windows(grid, chunk * per_chunk + np.repeat(start[:-1], chunks), text_start[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ByteNetwork:
    """Filters over byte windows; see the module's description."""

    def __init__(self, filters: int = 24, per_chunk: int = 64, seed: int = 1):
        random = np.random.default_rng(seed)
        self.per_chunk = per_chunk
        self.codes = random.normal(0, 0.5, (256, CODE)).astype(np.float32)
        self.filters = random.normal(0, 1 / np.sqrt(WIDTH * CODE), (WIDTH * CODE, filters)).astype(np.float32)
        self.shift = np.zeros(filters, np.float32)
        self.weights = random.normal(0, 0.1, 2 * filters + 1).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _pooled(self, read: Windows) -> tuple[np.ndarray, np.ndarray]:
        scores = np.empty((len(read.bytes), len(self.shift)), np.float32)
        for at in range(0, len(scores), 65_536):  # bounds the memory of long texts
            block = read.bytes[at : at + 65_536]
            scores[at : at + 65_536] = self.codes[block].reshape(len(block), -1) @ self.filters
        return scores, np.tanh(np.maximum.reduceat(scores, read.chunk_start) + self.shift)

    def _features(self, read: Windows, pooled: np.ndarray) -> np.ndarray:
        chunks = np.diff(np.append(read.text_start, len(pooled)))[:, None]
        most, total = np.maximum.reduceat(pooled, read.text_start), np.add.reduceat(pooled, read.text_start)
        # A text shorter than a chunk has fewer windows to take the maximum of.
        text_windows = np.diff(np.append(read.chunk_start[read.text_start], len(read.bytes)))[:, None]
        return np.hstack([most, total / chunks, np.maximum(0, 1 - text_windows / self.per_chunk)])

    def probabilities(self, part: Slice) -> np.ndarray:
        """For each text, how likely its label is 1."""
        read = windows(part, self.per_chunk)
        features = self._features(read, self._pooled(read)[1])
        return _sigmoid(features @ self.weights + self.bias).astype(np.float64)

    def fit(self, parts: list[Slice], labels: list[np.ndarray], passes: int, rate: float = 0.01) -> ByteNetwork:
        """Learn from labelled texts by Adam, one slice a step."""
        names = ("codes", "filters", "shift", "weights", "bias")
        mean = {n: np.zeros_like(getattr(self, n)) for n in names}
        square = {n: np.zeros_like(getattr(self, n)) for n in names}
        steps, order = 0, np.random.default_rng(5)
        for turn in range(passes):
            for k in order.permutation(len(parts)):
                steps += 1
                for name, slope in self._slopes(parts[k], labels[k]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    change = mean[name] / (1 - 0.9**steps) / (np.sqrt(square[name] / (1 - 0.99**steps)) + 1e-8)
                    getattr(self, name)[...] -= rate * (1 - turn / passes) * change
        return self

    def _slopes(self, part: Slice, labels: np.ndarray) -> dict[str, np.ndarray]:
        read = windows(part, self.per_chunk)
        scores, pooled = self._pooled(read)
        features, n = self._features(read, pooled), len(self.shift)
        miss = (_sigmoid(features @ self.weights + self.bias) - labels) / len(labels)
        to_features = miss[:, None] * self.weights
        chunks = np.diff(np.append(read.text_start, len(pooled)))
        text = np.repeat(np.arange(len(labels)), chunks)
        to_chunk = to_features[text, n : 2 * n] / chunks[text, None]
        # The largest chunk of a text also gets the slope of the maximum.
        to_chunk += to_features[text, :n] * (pooled == features[text, :n])
        to_chunk *= 1 - pooled**2
        # Each chunk's maximum comes from one window for each filter.
        sizes = np.diff(np.append(read.chunk_start, len(scores)))
        top = np.repeat(np.maximum.reduceat(scores, read.chunk_start), sizes, axis=0) == scores
        window, filter_ = np.nonzero(top)
        slope = to_chunk[np.repeat(np.arange(len(pooled)), sizes)[window], filter_]
        per_window = np.zeros_like(scores)
        per_window[window, filter_] = slope
        used = np.flatnonzero(top.any(axis=1))
        block, per_window = read.bytes[used], per_window[used]
        coded = self.codes[block].reshape(len(block), -1)
        to_codes = (per_window @ self.filters.T).reshape(-1, CODE)
        codes = np.stack([np.bincount(block.ravel(), to_codes[:, c], 256) for c in range(CODE)], axis=1)
        return {
            "codes": codes.astype(np.float32), "filters": coded.T @ per_window, "shift": to_chunk.sum(axis=0),
            "weights": features.T @ miss, "bias": np.array([miss.sum()], np.float32),
        }
