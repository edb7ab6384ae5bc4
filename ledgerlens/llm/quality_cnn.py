"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the whole document. Each filter's strongest response is taken in
every chunk (chunks overlap by half), the chunks' responses are averaged, and a logistic unit
combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import labelled_sample

FILTERS, WIDTH = 12, 5
HALF = 128  # bytes; a chunk is two halves, and the next chunk begins with the second
RUN = 2048  # halves convolved at a time


@dataclass
class QualityModel:
    taps: np.ndarray  # (WIDTH, 256, FILTERS): response to each byte at each place
    weights: np.ndarray  # one for each filter, then the constant


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, each text filled up with zeros to whole halves; first half of each text."""
    halves = np.array([(len(t) + WIDTH - 1) // HALF + 1 for t in texts])
    data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(data + bytes(WIDTH), np.uint8), np.cumsum(halves) - halves


def _half_maxima(data: np.ndarray, taps: np.ndarray, places: bool = False):
    """Strongest response of each filter in each half, and where it is."""
    count = len(data) // HALF
    best = np.empty((count, taps.shape[2]), np.float32)
    where = np.empty((count, taps.shape[2]), np.int64) if places else None
    for start in range(0, count, RUN):
        end = min(start + RUN, count)
        span = data[start * HALF:end * HALF + WIDTH - 1]
        size = (end - start) * HALF
        response = taps[0].take(span[:size], axis=0)
        for k in range(1, WIDTH):
            response += taps[k].take(span[k:k + size], axis=0)
        response = response.reshape(end - start, HALF, -1)
        if places:
            at = response.argmax(1)
            where[start:end] = at + np.arange(start, end)[:, None] * HALF
            best[start:end] = np.take_along_axis(response, at[:, None], 1)[:, 0]
        else:
            best[start:end] = response.max(1)
    return best, where


def _chunks(best: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maxima over chunks, and whether the chunk's second half holds each."""
    following = np.vstack([best[1:], best[-1:]])
    following[np.append(first[1:], len(best)) - 1] = -np.inf  # a text's last half is alone
    return np.maximum(best, following), following > best


def predict(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    if not texts:
        return np.zeros(0)
    data, first = _layout(texts)
    pooled, _ = _chunks(_half_maxima(data, model.taps)[0], first)
    count = np.diff(np.append(first, len(pooled)))[:, None]
    means = np.add.reduceat(np.tanh(pooled), first, axis=0) / count
    return 1 / (1 + np.exp(-np.clip(means @ model.weights[:-1] + model.weights[-1], -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 64,
          rate: float = 0.02, seed: int = 7) -> QualityModel:
    """Fit filters and weights together with Adam on the log loss."""
    random = np.random.default_rng(seed)
    values = [random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
              random.normal(0, 0.5, FILTERS + 1).astype(np.float32)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin:begin + batch]
            data, first = _layout([texts[i] for i in rows])
            best, where = _half_maxima(data, values[0], places=True)
            pooled, second = _chunks(best, first)
            count = np.diff(np.append(first, len(pooled)))
            active = np.tanh(pooled)
            means = np.add.reduceat(active, first, axis=0) / count[:, None]
            odds = np.clip(means @ values[1][:-1] + values[1][-1], -30, 30)
            error = (1 / (1 + np.exp(-odds)) - labels[rows]) / len(rows)
            back = np.repeat(error / count, count)[:, None] * values[1][:-1] * (1 - active ** 2)
            place = np.where(second, np.vstack([where[1:], where[-1:]]), where)
            slopes = [np.zeros_like(values[0]),
                      np.append(error @ means, error.sum()).astype(np.float32)]
            column = np.broadcast_to(np.arange(FILTERS), place.shape)
            for k in range(WIDTH):
                cell = data[place + k].astype(np.int64) * FILTERS + column
                slopes[0][k] = np.bincount(cell.ravel(), back.ravel(), 256 * FILTERS).reshape(
                    256, FILTERS)
            step += 1
            pace = rate * (1 - epoch / epochs)
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value -= pace * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(*values)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 1500,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Train on at most ``rows`` labelled documents of each kind.

    Without any, every text scores one half.
    """
    texts, good = labelled_sample(docs, labels, label, rows, id_col, text_col)
    if not texts:
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS + 1))
    return train(texts, good)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a whole text is of good quality; a null text scores as an empty one."""
    state = vars(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = QualityModel(**state)
        for texts in batches:
            raw = [(t or "").encode() for t in texts]
            parts = [predict(network, raw[i:i + 200]) for i in range(0, len(raw), 200)]
            yield pd.Series(np.concatenate(parts or [np.zeros(0)]))

    return score(text)
