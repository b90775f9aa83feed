"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives a vector a string of 64 bits, each the side of a random
hyperplane, and keeps these strings in a sorted array. A query descends to
the longest prefix that it shares with any string of a tree; then all trees
ascend together, a bit at a time, until enough candidates have come.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BITS = 64


class Forest:
    """Trees over the rows of ``vectors``; ``longest`` is the greatest length of any vector of the corpus."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int, seed: int = 11) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1] + 1, BITS)).astype(np.float32)
        # One more dimension makes all vectors equally long, so that the largest inner product is the smallest angle.
        rest = np.sqrt(np.maximum(0, longest**2 - (vectors.astype(np.float64) ** 2).sum(1)))
        keys = self.strings(np.column_stack([vectors, rest.astype(np.float32)]))
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1]
        return np.stack([((vectors @ p) > 0).astype(np.uint64) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> np.ndarray:
        """For each query, which rows stand at the ``least`` or more places reached in the sorted arrays (all if there are fewer)."""
        keys = self.strings(np.column_stack([queries, np.zeros(len(queries), np.float32)]))
        begin = np.zeros((len(keys), len(queries)), np.int64)
        end = begin.copy()
        open_ = np.arange(len(queries))
        for bits in range(BITS, -1, -1):
            hidden = (1 << (BITS - bits)) - 1
            low = keys[:, open_] & np.uint64(~hidden & 0xFFFFFFFFFFFFFFFF)
            for t, tree in enumerate(self.keys):
                begin[t, open_] = np.searchsorted(tree, low[t], "left")
                end[t, open_] = np.searchsorted(tree, low[t] | np.uint64(hidden), "right")
            open_ = open_[(end - begin)[:, open_].sum(0) < least]
            if not len(open_):
                break
        found = np.zeros((len(queries), self.order.shape[1]), bool)
        for order, first, last in zip(self.order, begin, end):
            for row, i, j in zip(found, first, last):
                row[order[i:j]] = True
        return found


def best(query: np.ndarray, row: np.ndarray, score: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` best rows of each query; ties go to the smaller name."""
    order = np.lexsort((names[row], -score, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < k]


def search(
    vectors: DataFrame, asked: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
    trees: int = 10, least: int = 800, per_row: float = 1.6, query_rows: int = 20_000, index_rows: int = 50_000,
) -> DataFrame:
    """The ``k`` nearest vectors of each vector for which ``asked`` holds, by inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product of
    the original vectors in double precision. Rows with the query's own id are
    no candidates; equal scores go to the smaller id. Vectors that are null,
    zero, of another length than most, or hold null or non-finite components
    take no part, and neither do rows without an id. Repeated rows count once.
    Other columns are ignored. An empty table gives no rows.

    Every vector is indexed, in forests of at most ``index_rows`` that lie
    where the vectors are read; queries visit them in blocks of about
    ``query_rows``. A query ascends until it has ``least`` places of a forest,
    and ``per_row`` places for each row of it: in many dimensions the nearest
    vectors are hardly nearer than the rest, and a fixed number of places would
    lose more of them the more vectors there are. Of equal vectors only the
    first ``k + 1`` ids can be among the nearest, so no more are kept.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<float>").alias("v"), asked.alias("asked")).where("id IS NOT NULL")
    rows = rows.where(F.coalesce(finite, F.lit(False))).withColumn("size", F.size("v"))
    width = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.col("size") == width["size"]).drop("size").distinct()
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest, queries = rows.agg(F.max(length), F.count_if("asked")).first()
    copies = Window.partitionBy("v").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v")
    found = None
    blocks = queries // query_rows + 1
    for i in range(blocks):
        block = rows.where(F.col("asked") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)).select("id", "v").toArrow()
        part = kept.mapInArrow(_searcher(block, longest, k, trees, least, per_row, index_rows), "query_id long, vec_id long, score double")
        found = part if found is None else found.unionAll(part)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _searcher(block: pa.Table, longest: float, k: int, trees: int, least: int, per_row: float, index_rows: int):
    asked, points = block.column("id").to_numpy(), matrix(block.column("v")) if block.num_rows else np.empty((0, 1), np.float32)

    def visit(ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        forest = Forest(vectors, longest, trees)
        places = max(least, math.ceil(per_row * len(ids)))
        exact = vectors.astype(np.float64)
        # Sums of products taken in another order differ by no more than this.
        margin = 2 * np.finfo(np.float64).eps * vectors.shape[1] * longest**2
        for at in range(0, len(asked), 64):
            part = points[at : at + 64].astype(np.float64)
            found = forest.candidates(points[at : at + 64], places) & (asked[at : at + 64, None] != ids)
            rough = np.where(found, part @ exact.T, -np.inf)
            if len(ids) > k:
                found &= rough >= np.partition(rough, -k, axis=1)[:, -k, None] - margin
            query, row = np.nonzero(found)
            score = np.einsum("ij,ij->i", part[query], exact[row])
            query = query + at
            top = best(query, row, score, ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(asked[query[top]]), pa.array(ids[row[top]]), pa.array(score[top])], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and sum(b.num_rows for b in held) + batch.num_rows > index_rows:
                yield from visit(*_joined(held))
                held = []
            held.append(batch)
        if sum(b.num_rows for b in held):
            yield from visit(*_joined(held))

    return run


def _joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(held)
    return table.column("id").to_numpy(), matrix(table.column("v"))
