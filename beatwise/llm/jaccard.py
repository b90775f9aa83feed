"""Joins documents whose sets of word n-grams are similar, and finds their classes.

Signatures follow PartEnum. Sets of about equal size that are similar enough
differ in at most k n-grams. If the domain of all n-grams is cut into more
than k parts, they agree on some parts entirely, so a set's signatures are
what it has in each part. There are some parts more than k + 1, and every set
leaves out as many, those where it has least; with the same order for all
sets, two similar ones still share a signature.

Sets that share one are compared exactly, but not all with all: each list of
sets is compared with a pivot, the same one for all lists of a group. Two others of the list can only be similar if
they differ from the pivot in much the same way, so these differences give the
next lists, which are far shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm import exchange as ex
from beatwise.llm import text as tx
from beatwise.llm.components import components

#: Parts for each of the k + 1 signatures of a set.
SPARE = 1.3
#: Shares of the buckets that are shuffled one after the other.
SHARES = 4


class Shingles:
    """The distinct n-grams of ``size`` words of each text: ``names`` sorted within ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int) -> None:
        words, rows = tx.word_hashes(data, offsets, tx.NOT_SPACE)
        n = np.diff(rows)
        count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
        row = np.repeat(np.arange(len(n)), count)
        at = rows[:-1][row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
        padded = np.append(words, np.zeros(size, np.uint64))
        names = np.zeros(len(at), np.uint64)
        for i in range(size):  # a text of fewer words is one n-gram
            names = tx.mixed(names + np.where(i < n[row], padded[at + i], np.uint64(i)))
        order = np.lexsort((names, row))
        names, row = names[order], row[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
        self.names, self.row = names[new], row[new]
        self.sizes = np.bincount(self.row, minlength=len(n))
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])

    def sets(self) -> np.ndarray:
        """A name for the whole set of each text."""
        return tx.mixed(_sums(self.row, self.names, len(self.sizes)) + self.sizes.astype(np.uint64))


def _sums(at: np.ndarray, names: np.ndarray, size: int) -> np.ndarray:
    """Sums modulo 2**64 of names that belong to the same place."""
    low = np.bincount(at, (names & np.uint64(0xFFFFFFFF)).astype(np.float64), size).astype(np.uint64)
    high = np.bincount(at, (names >> np.uint64(32)).astype(np.float64), size).astype(np.uint64)
    return low + (high << np.uint64(32))


def bands(largest: int, percent: int) -> np.ndarray:
    """The smallest size of each band; similar sets are in the same band or in successive ones."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array([*first, first[-1] * 100 // percent + 1])


def signatures(s: Shingles, which: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets of the rows ``which``: (name, row)."""
    first = bands(int(s.sizes.max(initial=1)), percent)
    found, rows = [], []
    chosen = np.zeros(len(s.sizes), bool)
    chosen[which] = True
    use = chosen[s.row]
    names, row = s.names[use], s.row[use]
    which = np.flatnonzero(chosen & (s.sizes > 0))
    band = np.searchsorted(first, s.sizes, "right") - 1
    for step in (0, 1):  # among the sets of a band and the one below, and of a band and the one above
        own = band + step
        most = first[own + 1] - 1
        differ = 2 * most * (100 - percent) // (100 + percent)
        keep = differ + 1
        parts = np.where(differ > 0, np.ceil(keep * SPARE).astype(np.int64), 1)
        begin = np.zeros(len(s.sizes) + 1, np.int64)
        begin[which + 1] = parts[which]
        begin = np.cumsum(begin)
        part = (tx.mixed(names + own[row].astype(np.uint64)) >> np.uint64(40)).astype(np.int64) * parts[row] >> 24
        at = begin[row] + part
        held = np.bincount(at, minlength=begin[-1])
        of = np.repeat(np.arange(len(s.sizes)), np.diff(begin))
        name = _sums(at, names, begin[-1]) + (np.arange(begin[-1]) - begin[of]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        name = tx.mixed(tx.mixed(name) + own[of].astype(np.uint64))
        order = np.lexsort((name, -held, of))
        order = order[np.arange(len(order)) - begin[of] < keep[of]]
        found.append(name[order])
        rows.append(of[order])
    return np.concatenate(found), np.concatenate(rows)


class Comparison:
    """Rows of two sets each, a pivot's and another one, and whether they are similar."""

    def __init__(self, one: Shingles, two: Shingles, percent: int) -> None:
        self.one, self.two, self.percent = one, two, percent
        salt = np.uint64(0xD1342543DE82EF95)
        first, second = (tx.mixed(s.names + s.row.astype(np.uint64) * salt) for s in (one, two))
        self.only_one, self.only_two = ~np.isin(first, second), ~np.isin(second, first)
        self.differ = np.bincount(one.row[self.only_one], minlength=len(one.sizes)) + np.bincount(two.row[self.only_two], minlength=len(one.sizes))
        total = one.sizes + two.sizes
        common = (total - self.differ) // 2
        self.similar = (100 * common >= percent * (total - common)) & (common > 0)

    def differences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """N-grams by which sets can be found that are similar to the second one: (name, row, rank from the last).

        Let x and y differ from the pivot in X and Y, and let similar sets of
        their sizes differ in at most k n-grams. Then X and Y have at least
        (|X| + |Y| - k) / 2 n-grams in common, so that many, less one, can be
        left out of each; in one order for all, the rest still meet. Pairs of
        which both are similar to the pivot are linked already and not looked
        for. If X and Y needn't have anything in common, both get the name 0.
        """
        percent, x = self.percent, self.differ
        most = self.two.sizes * (100 - percent) // percent
        apart = (100 - percent) * (100 * self.one.sizes + percent * self.two.sizes) // (100 * (100 + percent)) + 1
        other = np.maximum(x - most, np.where(self.similar, apart, 0))
        common = (x + other - most + 1) // 2
        names = np.concatenate([self.two.names[self.only_two], self.one.names[self.only_one]])
        row = np.concatenate([self.two.row[self.only_two], self.one.row[self.only_one]])
        order = np.lexsort((names, np.arange(len(row)) >= self.only_two.sum(), row))  # what the pivot lacks is rarer
        begin = np.cumsum(x) - x
        rank = np.arange(len(order)) - begin[row[order]]
        use = rank < (x - np.maximum(common, 1) + 1)[row[order]]
        order, rank = order[use], rank[use]
        free = np.flatnonzero((common <= 0) & (x > 0))
        left = np.append(x[row[order]] - rank, np.zeros(len(free), np.int64))
        return np.append(names[order], np.zeros(len(free), np.uint64)), np.append(row[order], free), left


def classes(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80, keep_text: bool = True) -> DataFrame:
    """Append the class of each document among all that similar ones link together.

    A text's set holds its distinct runs of ``size`` words (between white
    space, A-Z in lower case), or all its words as one run if there are fewer.
    Two texts are linked if their sets have at least ``percent`` of their
    union in common. ``n_shingles`` is the size of the set, ``component_id``
    the smallest ``key`` in the class, and ``leads`` is true for one document
    of each class, which has that key.

    Null texts and those without words have empty sets and are linked with
    nothing. Null keys come last; a class without any key has a null
    component_id. Repeated rows are linked like others. Columns of ``docs``
    with the name of a new one are replaced.
    """
    spark = docs.sparkSession
    new = [T.StructField("n_shingles", T.LongType()), T.StructField("component_id", docs.schema[key].dataType), T.StructField("leads", T.BooleanType())]
    taken = {f.name for f in new}
    kept = [c for c in docs.columns if c.lower() not in taken and c != text]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], F.col(text).alias("text to compare"))
    blocks = ex.blocks(source, "text to compare", ex.whole_texts("text to compare", kept), "jaccard-blocks")
    bits = ex.bucket_bits((blocks.agg(F.sum("size")).first()[0] or 0) * (100 - percent) // 300)

    asked = ex.stored(blocks.mapInArrow(_ask(size, percent, bits, key), ex.ASKED), "jaccard-signatures")
    rows = asked.where("bucket < 0").mapInArrow(_rows, T.StructType([T.StructField("node", T.LongType()), T.StructField("same", T.LongType()), T.StructField("n", T.LongType()), T.StructField("id", docs.schema[key].dataType)]))
    rows = ex.stored(rows, "jaccard-rows")
    shared = _lists(asked)
    ex.forget(spark, asked)
    needed = shared.select("node").distinct().select(F.shiftright("node", ex.BITS_IN_BLOCK).alias("block"), "node")
    texts = ex.stored(blocks.select("block", "data").groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_texts, "node long, body binary"), "jaccard-texts")

    links = rows.where("same != node").select(F.col("same").alias("a"), F.col("node").alias("b"))
    compare = lambda pairs, go_on: ex.stored(
        pairs.distinct().join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b").mapInArrow(_compare(size, percent, bits, go_on), ex.ASKED), "jaccard-compared"
    )
    similar = lambda compared: compared.where("bucket < 0").mapInArrow(_links, "a long, b long")
    compared = compare(_with_pivots(shared), True)
    links = ex.stored(links.unionAll(similar(compared)), "jaccard-links")
    roots = components(links)
    more = ex.stored(similar(compare(_alike(compared, roots, percent), False)), "jaccard-links")
    ex.forget(spark, texts)
    ex.forget(spark, compared)
    if more.limit(1).count():
        roots = components(links.unionAll(more))

    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    order = F.struct(F.col("id").isNull().alias("none"), "id", "node")
    least = rows.groupBy("root").agg(F.min(order).alias("least"))
    result = rows.join(least, "root").select(
        F.shiftright("node", ex.BITS_IN_BLOCK).alias("block"), "node", "n", F.col("least.id").alias("id"), (F.col("node") == F.col("least.node")).alias("leads")
    )
    fields = [docs.schema[c] for c in docs.columns if c in kept or (c == text and keep_text)]
    schema = T.StructType([*fields, *new])
    return blocks.select("block", "data").groupBy("block").cogroup(result.groupBy("block")).applyInArrow(_append(text, schema), schema)


def _lists(asked: DataFrame) -> DataFrame:
    """Lists of documents that share a signature: (list, node), equal lists once.

    Signatures take more room than the texts. They are shuffled a share of the
    buckets at a time, so that they don't lie on disk twice.
    """
    share = F.shiftright("bucket", 1) % SHARES
    found = [
        ex.stored(asked.where((F.col("bucket") >= 0) & (share == i)).groupBy("bucket").applyInArrow(_shared, "list long, node long"), "jaccard-lists")
        for i in range(SHARES)
    ]
    lists = ex.stored(reduce(DataFrame.unionAll, found).distinct(), "jaccard-lists")
    for part in found:
        ex.forget(asked.sparkSession, part)
    return lists


def _with_pivots(shared: DataFrame) -> DataFrame:
    """Pairs of each list's pivot with the others in the list: (a, b), some repeatedly.

    A list proposes the document that is in most lists. Each document prefers
    the proposal of most of its lists, and the list takes what most in it
    prefer, which needn't be in the list itself. So a group of near copies has
    one pivot, close to all of them, also where a list holds only few.
    """
    weights = shared.groupBy("node").agg(F.count("*").alias("weight"))
    pivot = F.struct("weight", (-F.col("node")).alias("minus"))
    proposed = shared.join(weights, "node").groupBy("list").agg(F.max(pivot).alias("pivot"))
    votes = shared.join(proposed, "list").groupBy("node", "pivot").agg(F.count("*").alias("votes"))
    preferred = votes.groupBy("node").agg(F.max(F.struct("votes", "pivot"))["pivot"].alias("pivot"))
    votes = shared.join(preferred, "node").groupBy("list", "pivot").agg(F.count("*").alias("votes"))
    chosen = votes.groupBy("list").agg((-F.max(F.struct("votes", "pivot"))["pivot"]["minus"]).alias("a"))
    return shared.join(chosen, "list").where("a != node").select("a", F.col("node").alias("b"))


def _alike(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that links don't hold together yet and that may differ from their pivot in the same way: (a, b).

    Seen from the first n-gram that two differences have in common, they can't
    have more in common than what follows it in either.
    """
    rows = compared.where("bucket >= 0").groupBy("bucket").applyInArrow(_meeting, "list long, node long, left long, differ long, n long")
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rows.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("list")
    rows = ex.stored(rows.join(apart, "list"), "jaccard-apart")
    other = rows.select("list", *[F.col(c).alias(f"other_{c}") for c in ("node", "left", "differ", "n", "root")])
    most = F.floor((100 - percent) * (F.col("n") + F.col("other_n")) / (100 + percent))
    enough = 2 * F.least("left", "other_left") >= F.col("differ") + F.col("other_differ") - most
    return rows.join(other, "list").where((F.col("root") < F.col("other_root")) & enough).select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))


def _meeting(rows: pa.Table) -> pa.Table:
    """The documents of each of a bucket's names that more than one has, with what is known of them."""
    tx.release()
    columns = [np.concatenate(c) for c in zip(*(ex.load(x) for x in rows.column("data")), strict=True)]
    order = np.argsort(columns[0], kind="stable")
    names, *columns = (c[order] for c in columns)
    begin = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    size = np.diff(np.append(begin, len(names)))
    use = np.repeat(size > 1, size)
    return pa.table({n: pa.array(c[use].astype(np.int64)) for n, c in zip(("list", "node", "left", "differ", "n"), (names.view(np.int64), *columns), strict=True)})


def _ask(size: int, percent: int, bits: int, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                table, flat = ex.texts_of(data)
                names, rows, sizes, sets, done = [], [], [], {}, 0
                same = []
                for chunk in flat:
                    s = Shingles(*chunk, size)
                    # Of equal sets in a block only the first has signatures.
                    first = [sets.setdefault(x, done + i) if n else done + i for i, (x, n) in enumerate(zip(s.sets().tolist(), s.sizes.tolist(), strict=True))]
                    same += first
                    name, row = signatures(s, np.flatnonzero(np.array(first) == done + np.arange(len(first))), percent)
                    names.append(name)
                    rows.append(row + done)
                    sizes.append(s.sizes)
                    done += len(first)
                names, rows = np.concatenate(names), np.concatenate(rows)
                order = np.argsort(names)
                ask = ex.questions(number, bits, names[order], rows[order])
                own = ex.dump((np.concatenate(sizes), np.array(same), table.column(key)))
                yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([number]), pa.array([own], pa.binary())], ask.schema.names)
                for i in range(0, ask.num_rows, 16):
                    yield ask.slice(i, 16)
                del table, flat, names, rows, sizes, order, ask, own
                tx.release()

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document: its number, that of the first equal one in the block, the size of its set, its key."""
    for batch in batches:
        for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
            sizes, same, ids = ex.load(data)
            base = number << ex.BITS_IN_BLOCK
            yield pa.RecordBatch.from_arrays([pa.array(base + np.arange(len(sizes))), pa.array(base + same), pa.array(sizes, pa.int64()), ids.combine_chunks()], ["node", "same", "n", "id"])


def _shared(rows: pa.Table) -> pa.Table:
    """The lists of documents that share one of a bucket's names, each list once."""
    tx.release()
    names, nodes = [], []
    for number, data in zip(rows.column("block").to_pylist(), rows.column("data"), strict=True):
        name, row = ex.load(data)
        names.append(name)
        nodes.append((number << ex.BITS_IN_BLOCK) + row.astype(np.int64))
    names, nodes = np.concatenate(names), np.concatenate(nodes)
    order = np.lexsort((nodes, names))
    names, nodes = names[order], nodes[order]
    new = np.concatenate([[True], (names[1:] != names[:-1]) | (nodes[1:] != nodes[:-1])])
    names, nodes = names[new], nodes[new]
    begin = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    size = np.diff(np.append(begin, len(names)))
    lists = tx.mixed(np.add.reduceat(tx.mixed(nodes.astype(np.uint64)), begin))
    _, first = np.unique(lists, return_index=True)
    first = first[size[first] > 1]
    which = np.repeat(first, size[first])
    at = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(size[first]) - size[first], size[first])
    return pa.table({"list": lists[which].view(np.int64), "node": nodes[at]})


def _texts(rows: pa.Table, needed: pa.Table) -> pa.Table:
    tx.release()
    nodes = np.sort(needed.column("node").to_numpy())
    _, flat = ex.texts_of(rows.column("data")[0])
    bodies = [data[a:b].tobytes() for data, offsets in flat for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)] if len(nodes) else []
    return pa.table({"node": nodes, "body": pa.array([bodies[i] for i in (nodes & ((1 << ex.BITS_IN_BLOCK) - 1)).tolist()], pa.binary())})


def _compare(size: int, percent: int, bits: int, go_on: bool):
    """Compare pairs: the similar ones in rows of bucket -1; if it goes on, differences from the pivot in the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "one"):
                c = Comparison(*(Shingles(*tx.flatten(part.column(n)), size) for n in ("one", "two")), percent)
                a, b = (np.asarray(part.column(n)) for n in ("a", "b"))
                names = ["bucket", "block", "data"]
                yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([-1]), pa.array([ex.dump((a[c.similar], b[c.similar]))], pa.binary())], names)
                if go_on:
                    name, row, left = c.differences()
                    name = tx.mixed(name + tx.mixed(a.astype(np.uint64))[row])
                    order = np.argsort(name)
                    row = row[order]
                    yield ex.questions(-1, bits, name[order], b[row], left[order], c.differ[row], c.two.sizes[row])
        tx.release()

    return run


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("data"):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ex.load(data)], ["a", "b"])


def _append(text: str, schema: T.StructType):
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        tx.release()
        table, flat = ex.texts_of(rows.column("data")[0])
        found = found.sort_by("node")
        columns = []
        for f in schema.fields[:-3]:
            if f.name == text:
                columns.append(pa.array([data[a:b].tobytes().decode() for data, offsets in flat for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], pa.string()))
            else:
                columns.append(table.column(f.name))
        return pa.table([*columns, found.column("n"), found.column("id"), found.column("leads")], schema.names)

    return run
