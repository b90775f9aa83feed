"""Scores the toxicity of texts with subword embeddings.

A text is the bag of the character n-grams of its words. Each n-gram has a
vector, a text is the average of its vectors, and a linear softmax over that
average gives the probability of either label. Vectors and softmax are trained
together. A misspelt word shares most n-grams with the word it comes from, so
it is recognised although training never saw it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm import text as tx

#: Lengths of the n-grams in bytes, the blanks around a word included.
SIZES = (4, 5, 6)
BITS = 19
BUCKETS = 1 << BITS
#: All bytes that are in no word count as one and the same letter.
LETTERS = (np.where(tx.ALPHANUMERIC, tx.LETTERS[tx.LOWER], tx.LETTERS[0x20]) >> np.uint64(32)).astype(np.uint32)
#: Shares of a text are small; they are scaled so that one training rate suits vectors and softmax.
SCALE = 100.0


def ngrams(column: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each size, the bucket of the n-gram at every byte and whether it lies in one word; offsets of rows."""
    data, offsets = tx.flatten(column)
    data = np.insert(data, np.append(offsets[:-1], len(data)), 0x20)
    offsets = offsets + np.arange(len(offsets))
    letters, apart = LETTERS[data], ~tx.ALPHANUMERIC[data]
    names, broken, found = letters, np.zeros(len(data), bool), []
    for size in range(2, max(SIZES) + 1):
        count = max(0, len(data) - size + 1)
        broken = broken[:count] | apart[size - 2 : size - 2 + count] if size > 2 else broken[:count]
        names = names[:count] * np.uint32(0x01000193) + letters[size - 1 :]
        if size in SIZES:
            found.append(((names * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), ~broken))
    return found, offsets


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each row, their shares of the row's n-grams, and offsets where rows begin and end."""
    found, offsets = ngrams(column)
    keys = []
    for names, inside in found:
        at = np.flatnonzero(inside)
        row = np.searchsorted(offsets, at, "right") - 1
        keys.append(row.astype(np.int64) << BITS | names[at])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row = keys >> BITS
    shares = counts / np.bincount(row, counts, len(offsets))[row]
    return keys & (BUCKETS - 1), shares.astype(np.float32), np.searchsorted(row, np.arange(len(offsets)))


@dataclass
class Model:
    """A trained model: for each bucket its vector times the difference of the softmax's weights."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        found, offsets = ngrams(column)
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for names, inside in found:
            at = np.minimum(offsets, len(names))
            total += np.diff(np.concatenate([[0.0], np.cumsum(self.weights[names] * inside, dtype=np.float64)])[at])
            count += np.diff(np.concatenate([[0], np.cumsum(inside)])[at])
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(
    texts: pa.Array, toxic: np.ndarray, dimensions: int = 8, epochs: int = 10, batch: int = 32, rate: float = 0.2, least_z: float = 4.0
) -> Model:
    """Fit vectors and softmax together, with AdaGrad steps on mini-batches.

    Only n-grams whose document frequency differs between the labels by
    ``least_z`` standard errors get a vector; the others count as zero. Else
    the many rare n-grams of a small sample would be learned by heart.
    """
    toxic = np.asarray(toxic, np.int64)
    counts = np.bincount(toxic, minlength=2)
    if not counts.all():  # nothing to tell apart
        return Model(np.zeros(BUCKETS, np.float32), float(np.log((counts[1] + 0.5) / (counts[0] + 0.5))))
    parts = [texts.slice(i, 256) for i in range(0, len(texts), 256)]
    present = np.zeros((2, BUCKETS))
    for i, part in enumerate(parts):
        names, _, offsets = bags(part)
        label = np.repeat(toxic[256 * i : 256 * i + len(part)], np.diff(offsets)[: len(part)])
        for kind in (0, 1):
            present[kind] += np.bincount(names[label == kind], minlength=BUCKETS)
    share = (present.sum(0) + 1) / (len(toxic) + 2)
    error = np.sqrt(share * (1 - share) * (1 / counts[0] + 1 / counts[1]))
    kept = np.abs(present[1] / counts[1] - present[0] / counts[0]) > least_z * error
    rows = []
    for part in parts:
        names, shares, offsets = bags(part)
        for a, b in zip(offsets[: len(part)], offsets[1:], strict=False):
            use = kept[names[a:b]]
            # A row without such n-grams gets one of weight 0.
            rows.append((np.append(names[a:b][use], 0), np.append(shares[a:b][use], 0) * np.float32(SCALE)))

    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = random.normal(0, 1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, softmax_steps, bias_steps = np.full(BUCKETS, 1e-6, np.float32), np.full_like(softmax, 1e-4), np.full_like(bias, 1e-4)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at : at + batch]
            names, shares = (np.concatenate(x) for x in zip(*(rows[i] for i in chosen), strict=True))
            sizes = np.array([len(rows[i][0]) for i in chosen])
            means = np.add.reduceat(vectors[names] * shares[:, None], np.cumsum(sizes) - sizes)
            logits = means @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), toxic[chosen]] -= 1
            slope = np.repeat(error @ softmax.T, sizes, axis=0) * shares[:, None]
            np.add.at(steps, names, (slope**2).mean(1))
            np.subtract.at(vectors, names, rate * slope / np.sqrt(steps[names])[:, None])
            for values, squares, gradient in ((softmax, softmax_steps, means.T @ error), (bias, bias_steps, error.sum(0))):
                squares += gradient**2
                values -= rate / 2 * gradient / np.sqrt(squares)
    weights = vectors @ (softmax[:, 1] - softmax[:, 0]) * np.float32(SCALE) * kept
    return Model(weights.astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", key: str = "doc_id", label: str = "toxic", most_rows: int = 8000) -> Model:
    """Train on at most ``most_rows`` labelled documents, chosen by a hash of their key.

    ``usable`` is a condition on the labels' columns. Rows without a key or
    label are left out, null texts are empty. With rows of one label only, or
    none, the model says how frequent that label is.
    """
    rows = labels.where(usable & F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    chosen = rows.distinct().orderBy(F.xxhash64(key), key, "label").limit(most_rows)
    sample = docs.select(key, F.col(text).alias("sample")).join(F.broadcast(chosen), key).select("sample", "label")
    table = sample.orderBy(F.xxhash64("sample"), "label").limit(most_rows).toArrow()
    if not table.num_rows:
        return train(pa.array([], pa.string()), np.empty(0))
    return train(table.column("sample").combine_chunks(), table.column("label").to_numpy())


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Append the probability that each text is toxic, from 0 to 1.

    Null and empty texts get what the model says of a text without words. An
    existing column called ``name`` is replaced; repeated rows stay.
    """
    return tx.with_columns(docs, text, [T.StructField(name, T.DoubleType())], lambda: lambda part: [pa.array(model.scores(part.column(text)))])
