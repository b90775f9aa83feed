"""Questions from blocks of documents to tables that are spread over the cluster by hash.

A block is some megabytes of documents. It asks each bucket of a table once
for all its distinct keys, so that frequent keys make no bucket larger than
the number of blocks does, and gets one answer from each bucket.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from beatwise.llm import text as tx
from beatwise.session import job_dir

ASKED = "bucket int, block long, data binary"
#: Text in a block, and keys in a bucket, about.
BLOCK_BYTES = 8 << 20
BUCKET_KEYS = 1_000_000
#: Blocks of a task, and rows of a block, are told apart by so many bits.
BITS_IN_TASK = BITS_IN_BLOCK = 20
#: Whether Spark removes the shuffle files of a query as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def dump(value: Any) -> bytes:
    return zstandard.ZstdCompressor(1).compress(pickle.dumps(value, 5))


def load(data: pa.Scalar | bytes) -> Any:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data if isinstance(data, bytes) else data.as_buffer()))


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max())) if len(counts) else np.uint8)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it from there, which ends its lineage.

    So nothing needs the shuffle files of the query any more, and they go at
    its end. Otherwise those of all steps would lie on disk together.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def forget(spark: SparkSession, table: DataFrame) -> None:
    """Remove the files of a table that :func:`stored` made, once nothing reads it any more."""
    for file in table.inputFiles():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)


def blocks(docs: DataFrame, text: str, summarise: Callable[[list[pa.RecordBatch]], tuple[int, bytes]], name: str, most: int = BLOCK_BYTES) -> DataFrame:
    """Store the documents as blocks of about ``most`` bytes of text: (block, size, data).

    ``summarise`` gets a block's chunks of rows and returns a count and what is to be kept of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << BITS_IN_TASK, [], 0

        def close() -> pa.RecordBatch:
            count, data = summarise(held)
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([count], pa.int64()), pa.array([data], pa.binary())], ["block", "size", "data"])

        for batch in batches:
            for part in tx.chunks(batch, text):
                bytes_ = len(tx.flatten(part.column(text))[0])
                if held and (size + bytes_ > most or len(held) >= 1 << BITS_IN_BLOCK >> 14):
                    yield close()
                    number, held, size = number + 1, [], 0
                held.append(part)
                size += bytes_
        if held:
            yield close()
        held = []
        tx.release()

    return stored(docs.mapInArrow(run, "block long, size long, data binary"), name)


def whole_texts(text: str, kept: list[str]) -> Callable[[list[pa.RecordBatch]], tuple[int, bytes]]:
    """A summary for :func:`blocks` that keeps texts and other columns; the size is the texts' bytes."""

    def summarise(parts: list[pa.RecordBatch]) -> tuple[int, bytes]:
        flat = [tx.flatten(p.column(text)) for p in parts]
        table = pa.Table.from_batches([p.select(kept) for p in parts])
        return sum(len(d) for d, _ in flat), dump((table, [(d.tobytes(), o) for d, o in flat]))

    return summarise


def texts_of(data: pa.Scalar) -> tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]]]:
    """The other columns of such a block, and the bytes and offsets of each chunk of its texts."""
    table, flat = load(data)
    return table, [(np.frombuffer(d, np.uint8), o) for d, o in flat]


def bucket_bits(keys: int) -> int:
    """So many leading bits of a key name its bucket."""
    return max(6, (keys // BUCKET_KEYS).bit_length())


def edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where the buckets begin and end in sorted keys."""
    firsts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, firsts), [len(keys)]])


def questions(block: int, bits: int, keys: np.ndarray, *columns: np.ndarray, kind: int = 0) -> pa.RecordBatch:
    """A row for each bucket that ``keys`` (sorted) belong to, with its part of all arrays."""
    at = edges(keys, bits)
    used = np.flatnonzero(np.diff(at))
    data = [dump([keys[at[b] : at[b + 1]], *(narrow(c[at[b] : at[b + 1]]) if c.dtype.kind in "iu" else c[at[b] : at[b + 1]] for c in columns)]) for b in used]
    names = ["bucket", "block", "data"]
    return pa.RecordBatch.from_arrays([pa.array(used * 2 + kind, pa.int32()), pa.array([block] * len(used), pa.int64()), pa.array(data, pa.binary())], names)


def answered(asked: DataFrame, resolve: Callable[[int, list[list[np.ndarray]]], tuple[list[Any], Any]]) -> DataFrame:
    """Let each bucket answer all blocks: (bucket, block, data).

    ``resolve`` gets the number of the kind and the questions of all blocks;
    it returns an answer for each and, for block -1, what is to be known of
    the bucket as a whole (None: nothing).
    """

    def run(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        tx.release()
        rows = rows.sort_by("block")  # the same answers if the task is run again
        bucket, block = key[0].as_py(), rows.column("block").to_pylist()
        answers, whole = resolve(bucket % 2, [load(x) for x in rows.column("data")])
        out = [(b, dump(a)) for b, a in zip(block, answers, strict=True) if a is not None]
        if whole is not None:
            out.append((-1, dump(whole)))
        return pa.table({"bucket": pa.array([bucket] * len(out), pa.int32()), "block": pa.array([b for b, _ in out], pa.int64()), "data": pa.array([d for _, d in out], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(run, ASKED)


def joined(answers: pa.Table, kind: int = 0) -> list[Any]:
    """A block's answers of one kind, in the order of its keys."""
    rows = sorted((b, i) for i, b in enumerate(answers.column("bucket").to_pylist()) if b % 2 == kind)
    return [load(answers.column("data")[i]) for _, i in rows]
