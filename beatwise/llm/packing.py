"""Packs documents into training sequences of a fixed number of tokens.

Every full ``capacity`` of a document's tokens is a sequence by itself. The
rest of it joins the rests of other documents: they are cut into grains, and
Karmarkar-Karp differencing divides the grains of some dozens of sequences into
that many parts of nearly equal size.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from beatwise.llm import text as tx
from beatwise.llm.tokens import encoder

#: Bytes of text encoded at once; a worker needs some hundred bytes for each.
CHUNK_BYTES = 1 << 18

PIECES = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def difference(sizes: list[int], parts: int) -> list[list[int]]:
    """Divide items into ``parts`` groups of nearly equal total size; returns the items' indexes.

    Multiway differencing: each item begins as a partition with one filled
    part. The two partitions whose parts differ most are merged again and
    again, the fullest part of one with the emptiest of the other.
    """
    none = [None] * (parts - 1)
    heap = [(-size, i, np.array([size] + [0] * (parts - 1)), [i, *none]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, loads, members = heapq.heappop(heap)
        _, _, others, theirs = heapq.heappop(heap)
        loads = loads + others[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        both = [(a, b) if a is not None and b is not None else (b if a is None else a) for a, b in zip(members, reversed(theirs), strict=True)]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), i, loads - loads[-1], [both[j] for j in order.tolist()]))
    return [_leaves(tree) for tree in heap[0][3]] if heap else []


def _leaves(tree: tuple | int | None) -> list[int]:
    found, todo = [], [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo.extend(node)
        elif node is not None:
            found.append(node)
    return found


def balance(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of at most ``capacity``; their number rises until none exceeds it."""
    parts = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = difference(sizes, parts)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return [sorted(g) for g in groups if g]
        parts += 1


def pack(
    docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = 1024, end_id: int = 0, windows: int = 64
) -> DataFrame:
    """Pack all documents; returns the other columns of ``docs`` once for each piece, and the piece.

    A document's tokens are its ids followed by ``end_id``; each of them lies
    in exactly one piece: ``length`` tokens from ``start``, placed at
    ``offset`` of sequence ``sequence_id``. ``ids_crc32`` is the checksum of
    the piece's ids as little-endian unsigned 32-bit numbers, ``doc_tokens``
    the document's number of tokens.

    Null and empty texts have the end token alone. Repeated rows are packed
    each on its own. Columns of ``docs`` with the name of a new one are
    replaced. An empty table gives no pieces. Sequences hold documents of one
    task, so nothing is shuffled, and a repeated task gives the same ones.
    """
    new = {f.name.lower() for f in PIECES.fields}
    fields = [f for f in docs.schema.fields if f.name.lower() not in new and f.name != text]
    kept = [f.name for f in fields]
    schema = T.StructType([*fields, *PIECES.fields])
    source = docs.select(*[docs[f"`{n}`"] for n in kept], docs[f"`{text}`"].alias("text to pack"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tx.release()
        packer = Packer(capacity, windows, TaskContext.get().partitionId() << 40, schema.names)
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in tx.chunks(batch, "text to pack"):
                found = []
                for few in tx.chunks(part, "text to pack", CHUNK_BYTES):
                    found.append(encode(few.column("text to pack")))
                    tx.release()
                ids = np.concatenate([i for i, _ in found])
                offsets = np.cumsum([0, *chain.from_iterable(np.diff(o).tolist() for _, o in found)])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                yield from packer.add(part.select(kept), ids, offsets + np.arange(len(offsets)))
        yield from packer.close()
        # Workers take turns, and one that waits need not hold what it remembers.
        encoder(tokenizer).forget()
        tx.release()

    return source.mapInArrow(run, schema)


class Packer:
    """Turns one task's documents into pieces; holds the rests of at most ``windows`` sequences."""

    def __init__(self, capacity: int, windows: int, sequence: int, names: list[str]) -> None:
        self.capacity, self.sequence, self.names = capacity, sequence, names
        # Differencing levels the sequences to within a fine grain, so that much room stays free in each.
        self.fine = max(1, capacity // 128)
        self.room = windows * (capacity - self.fine)
        self.coarse = max(1, capacity // 4)
        self.open()

    def open(self) -> None:
        self.rows: list[pa.RecordBatch] = []
        self.pieces: list[tuple[int, int, int, int, int]] = []  # row, start, length, checksum, tokens of the document
        self.total = self.held = 0

    def add(self, rows: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yields the full sequences of these documents, and those of the rests when enough have come."""
        sizes = np.diff(offsets)
        whole = sizes // self.capacity
        row = np.repeat(np.arange(len(sizes)), whole)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)) * self.capacity
        if len(row):
            sums = [zlib.crc32(ids[a : a + self.capacity]) for a in (offsets[row] + start).tolist()]
            yield self.batch(rows, row, start, np.full(len(row), self.capacity), sums, sizes[row], self.sequence + np.arange(len(row)), np.zeros(len(row)))
            self.sequence += len(row)
        self.rows.append(rows)
        for i in np.flatnonzero(sizes % self.capacity).tolist():
            at, end = int(whole[i]) * self.capacity, int(sizes[i])
            while at < end:
                # The last part of a group is cut finely, to level what is uneven.
                most = self.coarse if self.total < self.room * 31 // 32 else self.fine
                n = min(end - at, most, self.room - self.total)
                begin = int(offsets[i]) + at
                self.pieces.append((self.held + i, at, n, zlib.crc32(ids[begin : begin + n]), end))
                at += n
                self.total += n
                if self.total == self.room:
                    yield from self.close()
                    self.rows = [rows]
        self.held += rows.num_rows

    def close(self) -> Iterator[pa.RecordBatch]:
        """Yields the pieces that wait, as sequences."""
        if self.pieces:
            row, start, length, sums, tokens = map(np.array, zip(*self.pieces, strict=True))
            groups = balance(length.tolist(), self.capacity)
            order = np.concatenate(groups)
            offset = np.concatenate([np.cumsum(length[g]) - length[g] for g in groups])
            sequence = self.sequence + np.repeat(np.arange(len(groups)), [len(g) for g in groups])
            rows = pa.Table.from_batches(self.rows).take(row[order]).combine_chunks().to_batches()[0] if self.rows[0].num_columns else self.rows[0]
            yield self.batch(rows, None, start[order], length[order], sums[order], tokens[order], sequence, offset)
            self.sequence += len(groups)
        self.open()

    def batch(self, rows: pa.RecordBatch, row: np.ndarray | None, *own: np.ndarray) -> pa.RecordBatch:
        rows = rows if row is None or not rows.num_columns else rows.take(pa.array(row))
        return pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(np.asarray(x, np.int64)) for x in own)], self.names)
