"""Text quality by a small convolutional network over bytes.

Each filter looks at four bytes at a time. Its strongest response is taken
over every 128-byte chunk; chunks overlap by half and cover the whole text.
The chunks' mean response per filter gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 4
BLOCK = 64
CHUNK = 2 * BLOCK
#: Bytes of a text worked on at a time.
STRETCH = 1 << 16


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def __post_init__(self) -> None:
        first, second, third, fourth = self.filters.astype(np.float32)
        # responses to two bytes at a time, looked up by their 16-bit value
        self.front = (first[:, None] + second[None]).reshape(65_536, -1) + self.bias.astype(np.float32)
        self.back = (third[:, None] + fourth[None]).reshape(65_536, -1)

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean over all chunks of each filter's strongest response."""
        padded = np.frombuffer(text + bytes(WIDTH), dtype=np.uint8).astype(np.uint16)
        pairs = padded[:-1] << 8 | padded[1:]
        blocks = []
        for at in range(0, max(len(text), 1), STRETCH):
            end = min(at + STRETCH, max(len(text), 1))
            response = self.front[pairs[at:end]] + self.back[pairs[at + 2:end + 2]]
            blocks.append(np.maximum.reduceat(response, np.arange(0, end - at, BLOCK), axis=0))
        blocks = np.concatenate(blocks)
        chunks = np.maximum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
        return np.maximum(chunks, 0).mean(axis=0)

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-(self.pooled(text) @ self.weights + self.offset))))


def train(texts: list[bytes], labels: list[int], n_filters: int = 8, chunks_per_text: int = 6, epochs: int = 25,
          batch: int = 128, rate: float = 0.02, seed: int = 0) -> ByteNetwork:
    """Fits the network by Adam on random chunks of each text. Without texts of
    both labels, every score is the share of label 1 (one half without any)."""
    rng = np.random.default_rng(seed)
    share = (sum(labels) + 1) / (len(labels) + 2)
    parts = [rng.normal(0, 0.1, (WIDTH, 256, n_filters)), np.zeros(n_filters), rng.normal(0, 0.3, n_filters),
             np.array([np.log(share / (1 - share))])]
    if len(set(labels)) < 2:
        parts[2][:] = 0
        return ByteNetwork(*parts[:3], float(parts[3][0]))
    wanted = np.array(labels, dtype=float)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            windows = np.zeros((len(rows), chunks_per_text, CHUNK + WIDTH - 1), dtype=np.uint8)
            inside = np.zeros((len(rows), chunks_per_text, CHUNK), dtype=bool)
            for i, row in enumerate(rows):
                text = texts[row]
                for j, start in enumerate(rng.integers(0, max(1, len(text) - CHUNK + 1), chunks_per_text)):
                    piece = np.frombuffer(text, np.uint8, count=min(len(text) - start, windows.shape[2]), offset=start) if text else []
                    windows[i, j, :len(piece)] = piece
                    inside[i, j, :max(1, min(len(text) - start, CHUNK))] = True
            filters, bias, weights, offset = parts
            response = bias + sum(filters[k].astype(np.float32)[windows[:, :, k:k + CHUNK]] for k in range(WIDTH))
            response[~inside] = -np.inf
            place = response.argmax(axis=2)
            best = np.take_along_axis(response, place[:, :, None], axis=2)[:, :, 0]
            features = np.maximum(best, 0).mean(axis=1)
            error = (1 / (1 + np.exp(-(features @ weights + offset))) - wanted[rows]) / len(rows)
            # only the strongest place of each chunk and filter passes the error on
            back = error[:, None, None] * weights * (best > 0) / chunks_per_text
            slopes = [np.zeros_like(filters), back.sum(axis=(0, 1)), features.T @ error, np.array([error.sum()])]
            which = np.broadcast_to(np.arange(n_filters), place.shape)
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (np.take_along_axis(windows, place + k, axis=2), which), back)
            step += 1
            for part, slope, (mean, square) in zip(parts, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(*parts[:3], float(parts[3][0]))


def quality_scores(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability of good quality, to every row of
    ``docs``. The whole text counts, whatever its length; null and empty texts
    get the score of an empty text. An existing ``score`` column is replaced."""
    kept = docs.drop("score")
    place = kept.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            yield batch.append_column("score", pa.array([network.score(t.as_py() or b"") for t in texts], pa.float64()))

    return kept.mapInArrow(score, kept.withColumn("score", F.lit(0.0)).schema)
