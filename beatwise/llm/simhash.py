"""Finds near copies by the SimHash of their word n-grams.

The anchors form a covering code. Two stretches of 23 bits of a fingerprint
each have a Golay code: every string of 23 bits is within 3 bits of exactly one
of its 4,096 words. A fingerprint's home is the pair of its two nearest words,
and it is copied to all pairs that lie farther from it than this radius by no
more than the bits in which two fingerprints may differ. So of two close ones,
each has a copy at the other's home, where they are compared.

An anchor with very many fingerprints is compared in another way, which is as
exact: two fingerprints that differ in one or two bits have a neighbour in
common, a string that differs from either in one bit at most, and no such
string has more than 65 neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm import exchange as ex
from beatwise.llm import text as tx
from beatwise.llm.components import components

#: Bits in which close fingerprints may differ, at most.
DIFFER = 2
#: Length, check bits and covering radius of the code, and its generator polynomial.
LENGTH, CHECKS, RADIUS, GENERATOR = 23, 11, 3, 0b110001110101
#: Fingerprints at an anchor up to which its own are compared with all of them.
MOST_AT_ANCHOR = 2000
#: Rows that a task compares, about, and pairs at once.
BUCKET_ROWS = 500_000
PAIRS = 1 << 22
#: Parts that the fingerprints of a large class are dealt to.
SALTS = 16


def fingerprints(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each text: the bits set in over half the XXH64 (seed 42) of all its runs of ``size`` words."""
    found = np.zeros(len(offsets) - 1, np.uint64)
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        words = raw[a:b].lower().split()  # bytes: only A-Z, and only at ASCII white space
        if not words:
            continue
        text = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        begins = np.append(0, ends[:-1])[: max(1, len(words) - size + 1)]
        hashes = np.array([digest(text[i:j], 42) for i, j in zip(begins.tolist(), (ends[min(size, len(words)) - 1 :] - 1).tolist())], np.uint64)
        count = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at : at + (1 << 16)].astype("<u8")
            count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        found[row] = weights[2 * count > len(hashes)].sum()
    return found


def syndrome(x: np.ndarray) -> np.ndarray:
    """What is left of strings of 23 bits after division by the generator; 0 for words of the code."""
    x = x.copy()
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        x ^= np.where(x >> bit & 1, GENERATOR << bit - CHECKS, 0)
    return x


class Anchors:
    """The words of the code near any string of 23 bits."""

    def __init__(self) -> None:
        flips = np.array([sum(1 << i for i in c) for n in range(RADIUS + DIFFER + 1) for c in combinations(range(LENGTH), n)])
        rest = np.maximum(np.bitwise_count(flips).astype(np.int64) - RADIUS, 0)
        group = syndrome(flips) * (DIFFER + 1) + rest
        order = np.argsort(group, kind="stable")
        self.flips = flips[order]
        self.begins = np.searchsorted(group[order], np.arange(((DIFFER + 1) << CHECKS) + 1))

    def near(self, x: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
        """The code's words at ``beyond`` bits past the radius (0: within it): where they begin for each string, and how many."""
        group = syndrome(x) * (DIFFER + 1) + beyond
        return self.begins[group], np.diff(self.begins)[group]

    def copies(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """All anchors of fingerprints, as numbers: (which fingerprint, anchor, whether that is its home)."""
        one, two = ((prints >> np.uint64(s)).astype(np.int64) & (1 << LENGTH) - 1 for s in (0, LENGTH))
        for i in range(DIFFER + 1):
            for j in range(DIFFER + 1 - i):
                (a, n), (b, m) = self.near(one, i), self.near(two, j)
                which = np.repeat(np.arange(len(prints)), n * m)
                at = np.arange(len(which)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
                first, second = np.divmod(at, m[which])
                words = one[which] ^ self.flips[a[which] + first], two[which] ^ self.flips[b[which] + second]
                # A word is known by the bits above its check bits.
                yield which, (words[0] >> CHECKS) << LENGTH - CHECKS | words[1] >> CHECKS, i == j == 0


def close(prints: DataFrame) -> DataFrame:
    """Links (a, b) that hold together all distinct ``print`` within two bits of each other, though not one for each pair."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors()
        for batch in batches:
            own = np.asarray(batch.column(0)).view(np.uint64)
            for at in range(0, len(own), 1 << 12):
                for which, anchor, home in anchors.copies(own[at : at + (1 << 12)]):
                    yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int32)), pa.array(own[at + which].view(np.int64)), pa.array(np.full(len(which), home))], ["anchor", "print", "home"])

    copies = ex.stored(prints.mapInArrow(copy, "anchor int, print long, home boolean"), "simhash-copies")
    large = ex.stored(copies.groupBy("anchor").count().where(F.col("count") > MOST_AT_ANCHOR).select("anchor"), "simhash-large")
    buckets = copies.count() // BUCKET_ROWS * 2 + 32
    few = copies.join(large, "anchor", "left_anti").groupBy(F.pmod(F.hash("anchor"), F.lit(buckets)).alias("bucket"))
    links = few.applyInArrow(_compare, "a long, b long")

    crowded = copies.join(large, "anchor", "left_semi").select("print").distinct()
    bits = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)))
    around = crowded.select("print", F.explode(F.transform(bits, lambda b: F.col("print").bitwiseXOR(b))).alias("shared"))
    least = around.groupBy("shared").agg(F.min("print").alias("least"))
    return links.unionAll(around.join(least, "shared").where("print != least").select(F.col("least").alias("a"), F.col("print").alias("b")).distinct())


def _compare(_: tuple, rows: pa.Table) -> pa.Table:
    """Compare the fingerprints at home at each anchor with all that are there."""
    anchor, prints, home = (rows.column(n).to_numpy() for n in ("anchor", "print", "home"))
    order = np.lexsort((prints, anchor))
    anchor, prints, home = anchor[order], prints[order], home[order]
    mine = np.flatnonzero(home)
    begin, end = (np.searchsorted(anchor, anchor[mine], side) for side in ("left", "right"))
    total = np.cumsum(end - begin)
    links = np.empty((0, 2), np.int64)
    at = 0
    while at < len(mine):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
        count = (end - begin)[at:to]
        one = np.repeat(mine[at:to], count)
        two = np.arange(len(one)) + np.repeat(begin[at:to] - np.cumsum(count) + count, count)
        near = (prints[one] != prints[two]) & (np.bitwise_count((prints[one] ^ prints[two]).view(np.uint64)) <= DIFFER)
        links = spanning(np.concatenate([links, np.column_stack([prints[one[near]], prints[two[near]]])]))
        at = to
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def spanning(links: np.ndarray) -> np.ndarray:
    """Links that join the same nodes, each of them to the least that it reaches."""
    nodes, which = np.unique(links, return_inverse=True)
    one, two = which.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[one] != root[two]).any():
        least = np.minimum(root[one], root[two])
        np.minimum.at(root, root[one], least)
        np.minimum.at(root, root[two], least)
        root = root[root]
    while (root != root[root]).any():
        root = root[root]
    away = root != np.arange(len(nodes))
    return np.column_stack([nodes[root[away]], nodes[away]])


def classes(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5) -> DataFrame:
    """Append each text's ``fingerprint`` and ``component_id``, the smallest ``key`` that links lead to.

    The fingerprint (a long) is made of the runs of ``size`` words between
    white space, A-Z in lower case, repeated ones included; fewer words are one
    run. Texts are linked if their fingerprints differ in two bits or fewer.
    Null texts and those without words have the fingerprint 0 and are linked
    like others. Null keys are larger than any other; a class without a key has
    a null component_id. Repeated rows are linked. Columns of ``docs`` with the
    name of a new one are replaced. The text itself isn't kept.
    """
    kind = docs.schema[key].dataType
    new = [T.StructField("fingerprint", T.LongType()), T.StructField("component_id", kind)]
    kept = [c for c in docs.columns if c.lower() not in {f.name for f in new} and c != text]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{key}`"].alias("key to compare"), docs[f"`{text}`"].alias("text to compare"))

    def summarise(parts: list[pa.RecordBatch]) -> tuple[int, bytes]:
        prints = np.concatenate([fingerprints(*tx.flatten(p.column("text to compare")), size) for p in parts]).view(np.int64)
        return len(prints), ex.dump((pa.Table.from_batches([p.select([*kept, "key to compare"]) for p in parts]), prints))

    blocks = ex.blocks(source, "text to compare", summarise, "simhash-blocks")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                table, prints = ex.load(data)
                least = pa.table({"print": prints, "id": table.column("key to compare")}).group_by("print").aggregate([("id", "min")])
                columns = [pa.array([number] * len(least)), *(least.column(n).combine_chunks() for n in ("print", "id_min"))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "print", "id"])

    fields = [T.StructField("block", T.LongType()), T.StructField("print", T.LongType()), T.StructField("id", kind)]
    held = ex.stored(blocks.mapInArrow(distinct, T.StructType(fields)), "simhash-prints")
    prints = ex.stored(held.groupBy("print").agg(F.min("id").alias("id")), "simhash-distinct")
    roots = components(ex.stored(close(prints.select("print")), "simhash-links"))
    # Large classes are dealt to several tasks.
    salt = F.pmod(F.hash("print"), F.lit(SALTS))
    linked = prints.join(roots.withColumnRenamed("node", "print"), "print").withColumn("salt", salt)
    least = linked.groupBy("root").agg(F.min("id").alias("least")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    named = prints.join(linked.join(least, ["root", "salt"]).select("print", "least", F.lit(True).alias("linked")), "print", "left")
    named = named.select("print", F.when(F.col("linked"), F.col("least")).otherwise(F.col("id")).alias("id"))
    found = held.select("block", "print").join(named, "print")
    schema = T.StructType([*source.select(*[f"`{c}`" for c in kept]).schema.fields, *new])

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        table, prints = ex.load(rows.column("data")[0])
        order = np.argsort(answers.column("print").to_numpy())
        at = order[np.searchsorted(answers.column("print").to_numpy()[order], prints)]
        return pa.table([*(table.column(c) for c in kept), pa.array(prints), answers.column("id").take(pa.array(at))], schema.names)

    return blocks.select("block", "data").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)
