"""A small convolutional network over token sequences, trained in numpy."""

from __future__ import annotations

import numpy as np


class ConvNet:
    """Embeddings, filters of several widths, maxima over fixed-length windows, then softmax.

    The maxima of a sequence's windows are averaged by length, so sequences of
    any length are read whole. A position may carry several ids, whose
    embeddings are added. Id 0 is padding with an embedding of zero.
    """

    def __init__(self, table: np.ndarray, classes: int, widths: tuple[int, ...], filters: int, window: int,
                 seed: int = 0):
        rng = np.random.default_rng(seed)
        self.table = table.astype(np.float32)
        self.table[0] = 0
        self.window, self.reach, dim = window, max(widths), table.shape[1]
        self.live = np.concatenate([np.repeat(np.arange(self.reach * dim)[:, None] < w * dim, filters, 1)
                                    for w in widths], axis=1)  # a narrow filter sees its first positions only
        spread = np.concatenate([np.full(filters, 1 / np.sqrt(w * dim)) for w in widths])
        self.kernel = (rng.normal(0, 1, self.live.shape) * spread * self.live).astype(np.float32)
        self.dense = rng.normal(0, 0.1, (self.kernel.shape[1] + 1, classes)).astype(np.float32)

    def _lay_out(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """All ids end to end, with padding between sequences; bounds, shares and owners of all windows."""
        lengths = np.array([max(len(s), 1) for s in sequences])
        starts = np.concatenate([[0], np.cumsum(lengths + self.reach)[:-1]])
        ids = np.zeros((int((lengths + self.reach).sum()), *np.shape(sequences[0])[1:]), np.int32)
        for start, sequence in zip(starts, sequences):
            ids[start:start + len(sequence)] = sequence
        count = -(-lengths // self.window)
        owner = np.repeat(np.arange(len(sequences)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        first = starts[owner] + place * self.window
        last = np.minimum(first + self.window, (starts + lengths)[owner])
        return ids, first, last, ((last - first) / lengths[owner]).astype(np.float32)[:, None], owner

    def _filter(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.table[ids] if ids.ndim == 1 else self.table[ids].sum(axis=1)
        windows = np.lib.stride_tricks.sliding_window_view(x.ravel(), self.reach * x.shape[1])
        patches = np.ascontiguousarray(windows[::x.shape[1]])
        return patches, patches @ self.kernel

    def _pool(self, found: np.ndarray, first: np.ndarray, last: np.ndarray, share: np.ndarray,
              owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        highest = np.maximum.reduceat(found, np.stack([first, last], axis=1).ravel(), axis=0)[::2]
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        return highest, np.add.reduceat(np.maximum(highest, 0) * share, heads, axis=0)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.dense[:-1] + self.dense[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The probability of each class for each sequence."""
        ids, *windows = self._lay_out(sequences)
        return self._softmax(self._pool(self._filter(ids)[1], *windows)[1])

    def fit(self, sequences: list[np.ndarray], labels: np.ndarray, steps: int, rate: float = 0.01,
            batch: int = 64, table_rate: float = 0.1, seed: int = 0) -> None:
        """Adam on filters and output weights, plain gradient steps on the embeddings."""
        rng = np.random.default_rng(seed)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.kernel, self.dense)]
        dim, columns = self.table.shape[1], self.kernel.shape[1]
        order = np.concatenate([rng.permutation(len(sequences)) for _ in range(steps * batch // len(sequences) + 1)])
        for step in range(1, steps + 1):
            rows = order[(step - 1) * batch:step * batch]
            ids, first, last, share, owner = self._lay_out([sequences[i] for i in rows])
            patches, found = self._filter(ids)
            highest, hidden = self._pool(found, first, last, share, owner)
            best = np.stack([s + found[s:e].argmax(axis=0) for s, e in zip(first, last)])
            error = self._softmax(hidden)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ self.dense[:-1].T)[owner] * share * (highest > 0)
            slopes = [np.einsum("rfk,rf->kf", patches[best], back) * self.live,
                      np.append(hidden, np.ones((len(rows), 1), np.float32), axis=1).T @ error]
            moved = (back[:, :, None] * self.kernel.T[None]).reshape(len(first), columns, self.reach, dim)
            for weights, slope, (mean, square) in zip((self.kernel, self.dense), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            for j in range(self.reach if table_rate else 0):
                touched = ids[best + j]
                change = moved[:, :, j] if ids.ndim == 1 else moved[:, :, j, None]
                np.subtract.at(self.table, touched, table_rate * np.broadcast_to(change, (*touched.shape, dim)))
            self.table[0] = 0
