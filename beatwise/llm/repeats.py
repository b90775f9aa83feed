"""Removes long strings that occur more than once in a corpus.

The texts are parsed into phrases that begin where a rolling hash is lowest in
its surroundings, so equal strings are parsed alike wherever they stand. Only
distinct phrases with their surroundings are compared across the corpus. Where
a phrase occurs in different surroundings, each string that begins in it gets a
name, made of the names of its phrases, and takes its place among
all such strings in the order of names; equal strings are neighbours there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm import exchange as ex
from beatwise.llm import text as tx

PHRASES, SURROUNDINGS = 0, 1
PLACE = np.uint64(0xFFFFFFFF)


class Parse:
    """The phrases of a chunk of texts, as far as strings of ``size`` bytes begin in them.

    ``first`` and ``last``: the first and last of the successive strings that
    share a phrase; ``phrase``: its name; ``around``: the name of all that
    these strings cover.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int) -> None:
        self.rolling = tx.Rolling(data)
        core = size // 2
        reach = size - core + 1
        starts = np.arange(max(0, len(data) - core + 1))
        self.first = self.last = np.empty(0, np.int64)
        self.phrase = self.around = np.empty(0, np.uint64)
        inside = np.zeros(len(data) + 1, np.int32)  # where a string fits into its text
        long = np.diff(offsets) >= size
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - size + 1, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        if not len(at):
            return
        names = self.rolling.of(starts, starts + core)
        lowest, width = names & ~PLACE | starts.astype(np.uint64), 1
        while 2 * width <= reach:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if width < reach:
            lowest = np.minimum(lowest[: len(lowest) - reach + width], lowest[reach - width :])
        begin = (lowest[at] & PLACE).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], begin[1:] != begin[:-1]]))
        self.first, self.last = at[new], at[np.append(new[1:], len(at)) - 1]
        begin = begin[new]
        self.phrase = tx.mixed(names[begin])  # these are all low; mixed, they spread over the buckets
        self.around = tx.mixed(self.rolling.of(self.first, self.last + size) + (begin - self.first).astype(np.uint64))


def _parsed(flat: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    found = []
    for data, offsets in flat:
        p = Parse(data, offsets, size)
        found.append((p.first, p.last, p.phrase, p.around))
    return tuple(list(x) for x in zip(*found, strict=True))


def _count(_: int, asked: list[list[np.ndarray]]) -> tuple[list, None]:
    """For each name how often it occurs, and whether the block is the first to have it."""
    names, first, which = np.unique(np.concatenate([a[0] for a in asked]), return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate([a[1] for a in asked]), len(names)).astype(np.int64)[which]
    leads = np.zeros(len(which), bool)
    leads[first] = True
    ends = np.cumsum([len(a[0]) for a in asked])[:-1]
    return [(ex.narrow(n), np.packbits(x)) for n, x in zip(np.split(total, ends), np.split(leads, ends), strict=True)], None


def _ask(number: int, bits: int, names: np.ndarray, kind: int) -> pa.RecordBatch:
    return ex.questions(number, bits, *np.unique(names, return_counts=True), kind=kind)


def _answers(names: np.ndarray, answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``names`` as they stand how often it occurs, and whether it is the first of all."""
    names, first, which = np.unique(names, return_index=True, return_inverse=True)
    found = ex.joined(answers, kind)
    count = np.concatenate([np.empty(0, np.int64), *(n.astype(np.int64) for n, _ in found)])[which]
    leads = np.zeros(len(which), bool)
    leads[first] = np.concatenate([np.empty(0, np.uint8), *(np.unpackbits(x, count=len(n)) for n, x in found)]) > 0
    return count, leads


def remove(docs: DataFrame, text: str = "text", size: int = 200) -> DataFrame:
    """Remove each byte of the texts that lies in a string of ``size`` bytes which also begins elsewhere.

    Replaces the text by ``kept``, the other bytes joined together, and
    ``removed``: begin and end (exclusive) of each removed run, one after the
    other. Strings are compared as they stand in the input, within a text and
    between texts, and never reach from one text into the next.

    Null texts are empty and keep nothing; texts shorter than ``size`` stay
    whole. All copies of a repeated row are removed. Columns of ``docs`` with
    the name of a new one are replaced. Strings are told apart by 64-bit
    names: two different ones among n are taken for equal with a probability
    of n * n / 2**65.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in {"kept", "removed", text.lower()}]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], F.col(text).alias("text to search"))
    new = [T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([*source.schema.fields[:-1], *new])

    blocks = ex.blocks(source, "text to search", ex.whole_texts("text to search", kept), "repeat-blocks")
    bits = ex.bucket_bits((blocks.agg(F.sum("size")).first()[0] or 0) // 50)

    def ask_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                _, _, phrase, around = _parsed(ex.texts_of(data)[1], size)
                yield _ask(number, bits, np.concatenate(phrase), PHRASES)
                yield _ask(number, bits, np.concatenate(around), SURROUNDINGS)

    def ask_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        number, (_, flat) = rows.column("block")[0].as_py(), ex.texts_of(rows.column("data")[0])
        first, last, phrase, around = _parsed(flat, size)
        ends = np.cumsum([len(f) for f in first])[:-1]
        same, leads = _answers(np.concatenate(around), answers, SURROUNDINGS)
        # Other surroundings of the same phrase may share some of the strings; of equal ones, the first speaks for all.
        compare = (_answers(np.concatenate(phrase), answers, PHRASES)[0] > same) & leads
        sure, open_, names = [], [], []
        for (data, _), a, b, every, left in zip(flat, first, last, np.split(same > 1, ends), np.split(compare, ends), strict=True):
            sure.append((a[every].astype(np.int32), b[every].astype(np.int32)))
            count = (b - a + 1)[left]
            at = np.repeat(a[left] - np.cumsum(count) + count, count) + np.arange(count.sum())
            open_.append((a[left].astype(np.int32), b[left].astype(np.int32)))
            names.append(tx.Rolling(data).of(at, at + size) if len(at) else np.empty(0, np.uint64))
        names, which = np.unique(np.concatenate(names), return_inverse=True)
        ask = ex.questions(number, bits, names, np.bincount(which, minlength=len(names)))
        own = ex.dump((sure, open_, ex.narrow(which)))
        own = pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([number]), pa.array([own], pa.binary())], ask.schema.names)
        return pa.Table.from_batches([own, ask])

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        table, flat = ex.texts_of(rows.column("data")[0])
        own = answers.column("bucket").to_pylist().index(-1)
        sure, open_, which = ex.load(answers.column("data")[own])
        found = ex.joined(answers.filter(pa.array(b >= 0 for b in answers.column("bucket").to_pylist())))
        again = np.concatenate([np.empty(0, bool), *(n > 1 for n, _ in found)])[which]
        left, removed, done = [], [], 0
        for (data, offsets), (a, b), (c, d) in zip(flat, sure, open_, strict=True):
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, a, 1)
            np.add.at(change, b + size, -1)
            count = (d - c + 1).astype(np.int64)
            at = np.repeat(c - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = at[again[done : done + len(at)]]
            done += count.sum()
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            gone = np.cumsum(change[:-1]) > 0
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                inside = gone[begin:end]
                left.append(data[begin:end][~inside].tobytes())
                removed.append(np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))).astype(np.int32))
        return pa.table([*table.columns, pa.array(left, pa.binary()), pa.array(removed, pa.list_(pa.int32()))], schema.names)

    answers = ex.stored(ex.answered(blocks.mapInArrow(ask_phrases, ex.ASKED), _count), "repeat-phrases")
    rows = blocks.select("block", "data")
    asked = ex.stored(rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask_strings, ex.ASKED), "repeat-strings")
    ex.forget(spark, answers)
    both = ex.answered(asked.where("bucket >= 0"), _count).unionAll(asked.where("bucket < 0"))
    return rows.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(cut, schema)
