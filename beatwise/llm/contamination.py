"""Finds passages of benchmark items in training documents.

Training documents are indexed where they lie: each chunk of rows gets a
positional inverted index of the benchmark's terms, which lists all positions
of a term in order. A phrase is found by taking the positions of its rarest
term, shifted to where the phrase would begin, and intersecting them with the
shifted lists of its other terms, rarest first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm import text as tx

#: Positions compared at once.
MOST_CANDIDATES = 1 << 21
FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.IntegerType(), False)),
    T.StructField("items", T.ArrayType(T.StringType(), False)),
]


class Index:
    """Positions of the words of ``vocabulary`` (sorted hashes) in a chunk of documents."""

    def __init__(self, column: pa.Array, vocabulary: np.ndarray, gap: int) -> None:
        words, rows = tx.word_hashes(*tx.flatten(column), tx.ALPHANUMERIC)
        self.sizes = np.diff(rows)
        # Documents stand so far apart that no phrase reaches from one into the next.
        self.begins = rows[:-1] + gap * np.arange(1, len(rows))
        term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        at = np.flatnonzero(vocabulary[term] == words)
        row = np.searchsorted(rows, at, "right") - 1
        self.postings = np.sort(term[at].astype(np.int64) << 32 | at - rows[row] + self.begins[row])
        self.lists = np.searchsorted(self.postings, np.arange(len(vocabulary) + 1, dtype=np.int64) << 32)

    def find(self, phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """All (phrase, position of its begin); ``phrases``: rows of term numbers, filled up with -1.

        With ``slop``, each word may lie that many places from where the
        phrase has it, seen from the rarest word.
        """
        sizes = np.append(np.diff(self.lists), np.iinfo(np.int64).max)  # the last one belongs to -1
        at_hand = np.flatnonzero((sizes[phrases] > 0).all(1))
        order = np.argsort(sizes[phrases[at_hand]], axis=1, kind="stable")
        rarest = phrases[at_hand, order[:, 0]]
        ends = np.cumsum(sizes[rarest])
        found, begin = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        while begin < len(at_hand):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + MOST_CANDIDATES, "right")))
            found.append(self._find(phrases, at_hand[begin:end], order[begin:end], sizes, slop))
            begin = end
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _find(self, phrases: np.ndarray, which: np.ndarray, order: np.ndarray, sizes: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        rarest = phrases[which, order[:, 0]]
        n = sizes[rarest]
        row = np.repeat(np.arange(len(which)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + self.lists[rarest][row]
        start = (self.postings[place] & 0xFFFFFFFF) - order[row, 0]
        for k in range(1, phrases.shape[1]):
            offset = order[row, k]
            term = phrases[which[row], offset]
            wanted = (term.astype(np.int64) << 32) + start + offset
            near = np.searchsorted(self.postings, wanted - slop)
            ok = (self.postings[np.minimum(near, len(self.postings) - 1)] <= wanted + slop) & (near < len(self.postings)) | (term < 0)
            row, start = row[ok], start[ok]
        return which[row], start


class Phrases:
    """The windows of benchmark items: ``size`` successive words, or all of a shorter item."""

    def __init__(self, column: pa.Array, size: int) -> None:
        words, rows = tx.word_hashes(*tx.flatten(column), tx.ALPHANUMERIC)
        self.vocabulary = np.unique(words)
        terms = np.append(np.searchsorted(self.vocabulary, words), np.full(size, -1))
        n = np.diff(rows)
        windows = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
        self.item = np.repeat(np.arange(len(n)), windows)
        start = rows[:-1][self.item] + np.arange(len(self.item)) - (np.cumsum(windows) - windows)[self.item]
        self.terms = terms[start[:, None] + np.arange(size)]
        self.lengths = np.minimum(n[self.item], size)
        self.terms[np.arange(size) >= self.lengths[:, None]] = -1


def match(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", size: int = 13, slop: int = 0, block_bytes: int = 4 << 20) -> DataFrame:
    """Append what each document shares with benchmark items.

    ``n_words``: number of words; ``hits``: begin and end (exclusive) of each
    run of words that lie in a found window, one after the other; ``items``:
    ids of the items whose windows were found, in the order of their texts.
    A window is ``size`` successive words of an item, or all words of a
    shorter one. ``slop`` above 0 also finds windows whose words lie near
    their places.

    Null and empty texts have no words. Items without words match nothing;
    those without an id count for ``hits`` but are not listed, and items with
    the same id are listed once. Columns of ``docs`` with the name of a new
    one are replaced; repeated rows stay. Items are handed to the tasks in
    blocks of about ``block_bytes`` of text; each block is looked up in all
    documents.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).orderBy("id", "text").toArrow()
        docs = tx.with_columns(docs, text, FIELDS, _matcher(block, text, size, slop, first=i == 0))
    return docs


def _matcher(block: pa.Table, text: str, size: int, slop: int, first: bool) -> Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]:
    ids, texts = block.column("id").to_pylist(), block.column("text").to_pylist()

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        phrases = Phrases(pa.array(texts, pa.string()), size)

        def compute(part: pa.RecordBatch) -> list[pa.Array]:
            n = part.num_rows
            index = Index(part.column(text), phrases.vocabulary if len(phrases.vocabulary) else np.zeros(1, np.uint64), size + 2 * slop + 1)
            which, start = index.find(phrases.terms, slop)
            row = np.clip(np.searchsorted(index.begins, start + slop, "right") - 1, 0, None)
            begin = np.clip(start - index.begins[row], 0, None) if len(row) else start
            end = np.minimum(begin + phrases.lengths[which], index.sizes[row]) if len(row) else start
            spans: list[list[tuple[int, int]]] = [[] for _ in range(n)]
            names: list[set[str]] = [set() for _ in range(n)]
            if not first:  # what earlier blocks found
                for i, (old, known) in enumerate(zip(part.column("hits").to_pylist(), part.column("items").to_pylist(), strict=True)):
                    spans[i], names[i] = list(zip(old[::2], old[1::2], strict=True)), set(known)
            for i, a, b in zip(row.tolist(), begin.tolist(), end.tolist(), strict=True):
                spans[i].append((a, b))
            for i, item in np.unique(np.stack([row, phrases.item[which]], 1), axis=0).tolist():
                if ids[item] is not None:
                    names[i].add(ids[item])
            return [
                pa.array(index.sizes, pa.int64()),
                pa.array([merged(x) for x in spans], pa.list_(pa.int32())),
                pa.array([sorted(x) for x in names], pa.list_(pa.string())),
            ]

        return compute

    return prepare


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Begins and ends of the runs that overlapping or touching spans cover."""
    runs: list[int] = []
    for a, b in sorted(spans):
        if runs and a <= runs[-1]:
            runs[-1] = max(runs[-1], b)
        else:
            runs += [a, b]
    return runs


def n_hit(hits: Column) -> Column:
    """Number of words in ``hits``."""
    return F.aggregate(F.transform(hits, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def contaminated(hits: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are a benchmark's."""
    return (n_hit(hits) > 0) & (20 * n_hit(hits) >= n_words)
