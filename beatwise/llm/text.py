"""Text kernels: whole Arrow columns of text handled as one byte array.

Words, rolling hashes and counts are computed with NumPy for all rows of a
batch at once. Everything works on UTF-8 bytes, so a class of separators must
consist of ASCII characters (or of all non-ASCII ones).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from beatwise.functions.kernels import release

#: Bytes of text handled at once; arrays of eight bytes for each of them fit easily.
CHUNK_BYTES = (1 << 20) - 1

#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = np.random.default_rng(20240501).integers(0, 1 << 64, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words between white space, and words of letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows and the offsets where rows begin and end; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most 16,384 rows and about ``most`` bytes of text (one row at least)."""
    ends = flatten(batch.column(column))[1][1:] if batch.num_rows else np.empty(0)
    at = 0
    while at < batch.num_rows:
        begun = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, begun + most, "right")))
        to = min(to, at + (1 << 14))
        yield batch.slice(at, to - at)
        at = to


@lru_cache(maxsize=4)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` for i below 2**16, and ``base ** (i * 2**16)`` for i below 2**15, modulo 2**64."""
    found = []
    for step, size in ((base, 1 << 16), (pow(base, 1 << 16, 1 << 64), 1 << 15)):
        steps = np.full(size, step, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size`` (at most 2**31, as texts are shorter)."""
    low, high = _powers(base)
    return np.multiply.outer(high[: (size >> 16) + 1], low[: max(size, 1)] if size < 1 << 16 else low).ravel()[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any substring of a byte array, from one pass over the bytes."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = LETTERS) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers(BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = _powers(INVERSE)
        back = low[starts & 0xFFFF] * high[starts >> 16]
        return mixed((self.sums[ends] - self.sums[starts]) * back + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of the first word of each row (and the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the index of the first word of each row (and the end)."""
    starts, ends, rows = word_spans(data, offsets, word_bytes)
    return Rolling(data, LETTERS[LOWER]).of(starts, ends), rows


def with_columns(
    df: DataFrame, text: str, fields: list[T.StructField], prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """Append columns computed from a text column, a bounded chunk of rows at a time.

    ``prepare`` is called once in each task and returns the function that
    computes the new columns of a chunk. Existing columns with the name of a
    new one (in any case) are replaced; that function still sees them.
    """
    new = {f.name.lower() for f in fields}
    keep = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType([*keep, *fields])
    names, kept = schema.names, [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        compute = prepare()
        for batch in batches:
            for part in chunks(batch, text):
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), *compute(part)], names)
        release()

    return df.mapInArrow(run, schema)
