"""NumPy code that runs inside tasks on Arrow batches.

This module is pickled by value, so tasks can run it without the package
being installed where the executors run.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packed(col: pa.Array) -> pa.Array:
    """Signals of a list column as the bytes of their values; NULL values become NaN, NULL signals empty.

    Spark copies bytes to Python as they are, but lists value by value.
    """
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    sizes = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(col), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def signal_matrix(col: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column, or of a packed one, as an n x dim matrix, and which rows fit."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    if pa.types.is_binary(col.type) or pa.types.is_large_binary(col.type):
        col = col.cast(pa.binary())
        offsets = np.frombuffer(col.buffers()[1], np.int32)[col.offset : col.offset + n + 1]
        values = np.frombuffer(col.buffers()[2] or b"", np.float64, (offsets[-1] - offsets[0]) // 8, offsets[0])
        col = pa.ListArray.from_arrays(pa.array((offsets - offsets[0]) // 8), pa.array(values))
    lengths = pc.list_value_length(col)
    ok = pc.fill_null(pc.equal(lengths, dim), False).to_numpy(zero_copy_only=False)
    if n and ok.all():
        flat = col.flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.float64, copy=False).reshape(n, dim), ok
    matrix = np.full((n, dim), np.nan)
    if ok.any():
        kept = col.filter(pa.array(ok)).flatten().to_numpy(zero_copy_only=False)
        matrix[ok] = kept.astype(np.float64, copy=False).reshape(-1, dim)
    return matrix, ok


# From this many centres on, candidates are found with one matrix product.
BLAS_CENTRES = 64


def nearest(matrix: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre per row and the squared distance to it.

    Distances are sums of squared differences, so results do not depend on
    how rows are batched. ``argmin`` returns the first of equal minima, which
    is the lowest id when centres are in ascending id order.

    With few centres, rows are compared with one centre at a time (memory
    stays at one n x dim difference matrix). With many, a matrix product
    (``|x|^2 - 2 x.c + |c|^2``) finds every centre within rounding distance
    of the minimum, and only those are compared exactly, so the answer is
    the same as the direct comparison.
    """
    n, k = matrix.shape[0], centres.shape[0]
    if k == 0:
        return np.zeros(n, dtype=np.int64), np.full(n, np.nan)
    if k < BLAS_CENTRES:
        d2 = np.empty((n, k))
        if n < k:
            for i in range(n):
                diff = matrix[i] - centres
                d2[i] = np.einsum("ij,ij->i", diff, diff)
        else:
            for j in range(k):
                diff = matrix - centres[j]
                d2[:, j] = np.einsum("ij,ij->i", diff, diff)
        best = np.argmin(d2, axis=1)
        return best, d2[np.arange(n), best]
    x2 = np.einsum("ij,ij->i", matrix, matrix)
    c2 = np.einsum("ij,ij->i", centres, centres)
    approx = x2[:, None] - 2.0 * (matrix @ centres.T) + c2[None, :]
    low = approx.min(axis=1)
    slack = 1e-9 * (x2 + c2.max()) + 1e-12
    rows, cols = np.nonzero(approx <= (low + slack)[:, None])
    diff = matrix[rows] - centres[cols]
    exact = np.full((n, k), np.inf)
    exact[rows, cols] = np.einsum("ij,ij->i", diff, diff)
    nan_rows = np.isnan(low)
    exact[nan_rows] = np.nan
    best = np.argmin(exact, axis=1)
    return best, exact[np.arange(n), best]


# Rows handled at once: few enough for their matrices to stay in the processor's cache.
SLICE_ROWS = 1024


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of at most ``SLICE_ROWS`` rows, so that what is computed from them stays small."""
    for at in range(0, batch.num_rows, SLICE_ROWS):
        yield batch.slice(at, SLICE_ROWS)


def release() -> None:
    """Give memory that finished work has freed back to the system.

    A worker goes on to other tasks, and would keep the most that any of them needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


class PartialStats:
    """Per-task running sums of a Lloyd step for several models at once.

    For every model and centre it keeps the member count, the sum of member
    signals and the sum of squared distances, so a task emits one row per
    centre however many signals it saw. Signals with a value that isn't finite
    belong to no centre.

    The centres of all models with the same length are compared in one matrix
    product. Where rounding could decide between two centres of a model, the
    signal is compared again with ``nearest``.
    """

    def __init__(self, models: list[tuple[np.ndarray, np.ndarray]], costs: bool = True):
        self.models, self.with_costs = models, costs
        self.counts = [np.zeros(len(ids), dtype=np.int64) for ids, _ in models]
        self.sums = [np.zeros_like(m) for _, m in models]
        self.costs = [np.zeros(len(ids)) for ids, _ in models]
        self.groups = []
        for dim in sorted({m.shape[1] for _, m in models if len(m)}):
            own = [i for i, (_, m) in enumerate(models) if len(m) and m.shape[1] == dim]
            centres = np.concatenate([models[i][1] for i in own])
            ends = np.cumsum([0, *(len(models[i][1]) for i in own)]).tolist()
            self.groups.append((dim, own, ends, centres, np.einsum("ij,ij->i", centres, centres)))

    def add(self, batch: pa.RecordBatch, left_out: list[int] | None = None) -> None:
        """Add a batch of signals; with ``left_out``, each model skips those whose fold (second column) is its own."""
        for part in slices(batch):
            for group in self.groups:
                signals, ok = signal_matrix(part.column(0), group[0])
                ok = ok & np.isfinite(signals).all(axis=1)
                folds = None if left_out is None else part.column(1).to_numpy()[ok]
                self._add(signals if ok.all() else signals[ok], folds, left_out, *group)

    def _add(self, signals, folds, left_out, dim, own, ends, centres, squares) -> None:
        size = np.einsum("ij,ij->i", signals, signals)
        apart = squares[:, None] - 2.0 * (centres @ signals.T)  # without the signal's own square, the same for all centres
        slack = 1e-9 * (size + squares.max()) + 1e-12
        member = np.empty_like(apart)
        for i, low, high in zip(own, ends, ends[1:]):
            near, mine = apart[low:high], member[low:high]
            np.less_equal(near, near.min(axis=0) + slack, out=mine)
            unsure = np.flatnonzero(mine.sum(axis=0) != 1.0)
            if len(unsure):
                mine[:, unsure] = 0.0
                mine[nearest(signals[unsure], centres[low:high])[0], unsure] = 1.0
            if folds is not None:
                mine[:, folds == left_out[i]] = 0.0
            self.counts[i] += mine.sum(axis=1).astype(np.int64)
            if self.with_costs:
                best, used = np.nonzero(mine)
                diff = signals[used] - centres[low + best]
                self.costs[i] += np.bincount(best, np.einsum("ij,ij->i", diff, diff), high - low)
        sums = member @ signals
        for i, low, high in zip(own, ends, ends[1:]):
            self.sums[i] += sums[low:high]

    def batch(self) -> pa.RecordBatch:
        model_idx, cluster_id, n, sums, cost = [], [], [], [], []
        for idx, (ids, _) in enumerate(self.models):
            for j in np.nonzero(self.counts[idx])[0]:
                model_idx.append(idx)
                cluster_id.append(int(ids[j]))
                n.append(int(self.counts[idx][j]))
                sums.append(self.sums[idx][j].tolist())
                cost.append(float(self.costs[idx][j]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(model_idx, pa.int32()),
                pa.array(cluster_id, pa.int32()),
                pa.array(n, pa.int64()),
                pa.array(sums, pa.list_(pa.float64())),
                pa.array(cost, pa.float64()),
            ],
            names=["model_idx", "cluster_id", "n", "sum", "cost"],
        )


def online_update(
    centres: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    decay: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fold one batch's per-centre counts and sums into weighted centres.

    ``w' = a*w + m`` and ``c' = (a*w*c + s) / w'`` where a centre received
    ``m > 0`` signals summing to ``s``; other centres keep their value. Then,
    if the lightest weight is below 1e-8 of the heaviest, the heaviest centre
    is split: both get the mean of the two weights and, per coordinate ``x``
    of the heaviest, become ``x + p`` and ``x - p`` with
    ``p = 1e-14 * max(|x|, 1)``.
    """
    old = decay * weights
    new_w = old + counts
    new_c = centres.copy()
    hit = counts > 0
    new_c[hit] = (old[hit][:, None] * centres[hit] + sums[hit]) / new_w[hit][:, None]
    if len(new_w) > 1:
        heavy, light = int(np.argmax(new_w)), int(np.argmin(new_w))
        if new_w[light] < 1e-8 * new_w[heavy]:
            mean_w = (new_w[heavy] + new_w[light]) / 2.0
            x = new_c[heavy].copy()
            p = 1e-14 * np.maximum(np.abs(x), 1.0)
            new_c[heavy], new_c[light] = x + p, x - p
            new_w[heavy] = new_w[light] = mean_w
    return new_c, new_w


# Offsets whose deliveries one bitmap holds.
BITMAP_OFFSETS = 8192


def first_deliveries(key, frames, state):
    """Rows of a block of offsets seen for the first time; the state is a bitmap of the offsets seen."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(BITMAP_OFFSETS, np.uint8)
    for frame in frames:
        at = frame["offset"].to_numpy() % BITMAP_OFFSETS
        new = np.zeros(len(at), bool)
        new[np.unique(at, return_index=True)[1]] = True
        yield frame[new & (seen[at] == 0)].drop(columns="block")
        seen[at] = 1
    state.update((np.packbits(seen).tobytes(),))


class BucketFold:
    """Streams time-ordered buckets of signals through an online model.

    Every signal of a bucket is assigned to the centres from before it. Only
    the model and one bucket's running counts and sums are held, so memory
    doesn't depend on how many signals or buckets there are.
    """

    # Versions in one batch of output.
    VERSIONS = 64

    def __init__(self, ids: np.ndarray, centres: np.ndarray, weights: np.ndarray, decay: float, version: int):
        self.ids, self.centres, self.weights = ids, centres, weights
        self.decay, self.version = decay, version
        self.bucket = None
        self.done = []

    def _start(self, bucket: int) -> None:
        self.bucket, self.counts, self.sums = bucket, np.zeros(len(self.ids)), np.zeros_like(self.centres)

    def _close(self) -> None:
        if self.bucket is not None and self.counts.any():
            self.centres, self.weights = online_update(self.centres, self.weights, self.counts, self.sums, self.decay)
            self.version += 1
            self.done.append((self.version, self.bucket, self.centres, self.weights, int(self.counts.sum())))

    def run(self, batches):
        """Versions of the model after each bucket, from batches of (bucket, signal) sorted by bucket."""
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            signals, ok = signal_matrix(batch.column(1), self.centres.shape[1])
            edges = np.concatenate([[0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)]])
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if hi > lo and buckets[lo] != self.bucket:
                    self._close()
                    self._start(int(buckets[lo]))
                own = signals[lo:hi][ok[lo:hi]]
                if len(own):
                    best, _ = nearest(own, self.centres)
                    self.counts += np.bincount(best, minlength=len(self.ids))
                    np.add.at(self.sums, best, own)
                if len(self.done) >= self.VERSIONS:
                    yield self.batch()
        self._close()
        if self.done:
            yield self.batch()

    def batch(self) -> pa.RecordBatch:
        """A block of versions: the first in full, and then only the centres that each changed, NULL for the others."""
        versions, buckets, centres, weights, counts = zip(*self.done)
        self.done = []
        k, dim = self.centres.shape
        centres = np.array(centres)
        changed = np.ones(centres.shape[:2], bool)
        changed[1:] = (centres[1:] != centres[:-1]).any(axis=2)
        offsets = pa.array(np.concatenate([[0], np.cumsum(changed)]).astype(np.int32) * dim)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(versions, k)),
                pa.array(np.repeat(buckets, k)),
                pa.array(np.tile(self.ids.astype(np.int32), len(versions))),
                pa.ListArray.from_arrays(offsets, pa.array(centres[changed].ravel()), mask=pa.array(~changed.ravel())),
                pa.array(np.concatenate(weights)),
                pa.array(np.repeat(counts, k)),
                pa.array(np.full(k * len(versions), versions[0])),
            ],
            names=["version", "bucket", "cluster_id", "center", "weight", "n_signals", "block"],
        )
