"""A small convolutional network over the bytes of whole texts, in numpy.

Every filter looks at ``WIDTH`` neighbouring bytes.  A text is covered by
chunks that overlap by half; a filter's strongest response in a chunk is that
chunk's feature, and the mean and the maximum over all chunks are combined into
one probability.  Cost and memory grow with the text, whose length is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
HALF = 128
"""Half a chunk, in bytes."""

BATCH_BYTES = 1 << 18
"""Bytes scored together, unless one text is longer."""


class ByteConvNet:
    """Binary classifier of byte strings."""

    def __init__(self, filters: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.taps = rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32)
        self.taps[:, 0] = 0
        self.weights = np.zeros((2, filters), np.float32)
        self.bias = 0.0

    def state(self) -> np.ndarray:
        """All that the network has learned, as one vector."""
        return np.concatenate([self.taps.ravel(), self.weights.ravel(), [self.bias]]).astype(np.float64)

    def restore(self, state: np.ndarray) -> ByteConvNet:
        """Take over a ``state`` of a network with as many filters."""
        taps, weights = np.split(state[:-1].astype(np.float32), [self.taps.size])
        self.taps, self.weights, self.bias = taps.reshape(self.taps.shape), weights.reshape(self.weights.shape), float(state[-1])
        return self

    def _blocks(self, texts: list[bytes], where: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
        """Strongest responses by half chunk, the first half chunk of each text, and where they are.

        Every text begins with zero bytes, to which no filter responds, so that the
        filters at the end of the text before it see nothing of it.
        """
        before = bytes(WIDTH - 1)
        counts = np.array([-(-(len(t) + WIDTH - 1) // HALF) for t in texts])
        data = np.frombuffer(b"".join([(before + t).ljust(c * HALF, b"\0") for t, c in zip(texts, counts, strict=True)]) + bytes(WIDTH), np.uint8)
        n = len(data) - WIDTH
        best, at = np.empty((n // HALF, self.taps.shape[2]), np.float32), None
        at = np.empty(best.shape, np.int64) if where else None
        step = HALF * 256
        for a in range(0, n, step):
            b = min(n, a + step)
            response = self.taps[0][data[a:b]]
            for t in range(1, WIDTH):
                response += self.taps[t][data[a + t : b + t]]
            response = response.reshape(-1, HALF, response.shape[1])
            best[a // HALF : b // HALF] = response.max(1)
            if at is not None:
                at[a // HALF : b // HALF] = response.argmax(1) + np.arange(a, b, HALF)[:, None]
        return best, np.cumsum(counts) - counts, at, data

    @staticmethod
    def _pool(best: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean and maximum over the chunks of each text, and the chunks (a half joined to the next of the same text)."""
        following = np.minimum(np.arange(len(best)) + 1, len(best) - 1)
        last = np.append(first[1:], len(best)) - 1
        following[last] = np.maximum(last - 1, first)
        chunks = np.maximum(best, best[following])
        sizes = (last - first + 1)[:, None]
        return np.add.reduceat(chunks, first) / sizes, np.maximum.reduceat(chunks, first), following

    def _logit(self, mean: np.ndarray, top: np.ndarray) -> np.ndarray:
        # Summed row by row: a matrix product rounds differently for other numbers of texts.
        return np.clip((mean * self.weights[0] + top * self.weights[1]).sum(1) + self.bias, -30, 30)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, rate: float = 0.03, seed: int = 0) -> ByteConvNet:
        """Learn from labelled texts (1 or 0) by gradient steps on batches of 32 (Adam)."""
        share = float(np.clip(np.mean(labels), 0.01, 0.99)) if len(labels) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        return self.resume(texts, labels, range(epochs), epochs, rate, seed)

    def resume(self, texts: list[bytes], labels: np.ndarray, some_epochs: range, epochs: int, rate: float = 0.03, seed: int = 0) -> ByteConvNet:
        """Go on learning from where the network is: ``some_epochs`` out of ``epochs``, which set the pace."""
        rng = np.random.default_rng(seed)
        params = [self.taps, self.weights]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for epoch in some_epochs:
            for some in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)) if len(texts) else []:
                best, first, at, data = self._blocks([texts[i] for i in some], where=True)
                mean, top, following = self._pool(best, first)
                error = (1 / (1 + np.exp(-self._logit(mean, top))) - labels[some]) / len(some)
                sizes = np.diff(np.append(first, len(best)))
                owner = np.repeat(np.arange(len(some)), sizes)
                chunks = np.maximum(best, best[following])
                pull = (error / sizes)[owner, None] * self.weights[0] + np.where(chunks == top[owner], error[owner, None] * self.weights[1], 0)
                source = np.where(best >= best[following], at, at[following])
                taps, columns = np.zeros_like(self.taps), np.broadcast_to(np.arange(best.shape[1]), best.shape)
                for t in range(WIDTH):
                    np.add.at(taps[t], (data[source + t], columns), pull)
                taps[:, 0] = 0
                step += 1
                pace = rate * (1 - epoch / epochs)
                for p, g, (m, v) in zip(params, (taps, np.stack([error @ mean, error @ top])), moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
                self.bias -= rate * float(error.sum())
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; an empty text has one too."""
        return np.concatenate([np.empty(0), *(self._score(part) for part in batches(texts))])

    def _score(self, texts: list[bytes]) -> np.ndarray:
        best, first, _, _ = self._blocks(texts)
        mean, top, _ = self._pool(best, first)
        return 1 / (1 + np.exp(-self._logit(mean, top).astype(np.float64)))


def batches(texts: list[bytes], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Consecutive groups of texts of about ``limit`` bytes."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part
