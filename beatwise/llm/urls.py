"""Judges URLs by a list of rules, looked up in a cascade of Bloom filters.

A rule is a host and the begin of a path; it holds for the host's subdomains
too. The corpus is asked for every key that could be a rule. The first filter
holds the rules, the second one those other keys of the corpus that the first
one lets pass, the third one the rules that the second one lets pass, and so
on until none is left. So the answer is exact for every key of the corpus, and
the pages are read once, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from beatwise.llm import text as tx
from beatwise.session import job_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str


class Bloom:
    """A Bloom filter of keys, each given as two 64-bit hashes."""

    def __init__(self, keys: np.ndarray, share: float, level: int = 0) -> None:
        self.level = np.uint64(level)
        self.probes = max(1, round(-math.log2(share)))
        self.bits = np.zeros(8 + int(len(keys) * self.probes / math.log(2)) // 8, np.uint8)
        at = self.places(keys)
        np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def places(self, keys: np.ndarray) -> np.ndarray:
        # Each level hashes anew, else the same two keys could collide for ever.
        keys = tx.mixed(keys + self.level)
        steps = np.arange(self.probes, dtype=np.uint64)
        return ((keys[:, :1] + steps * (keys[:, 1:] | np.uint64(1))) % np.uint64(8 * len(self.bits))).astype(np.int64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return ((self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(1)


@dataclass
class Cascade:
    levels: list[Bloom] = field(default_factory=list)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether keys are listed: the first level that stops a key tells."""
        answer = np.full(len(keys), len(self.levels) % 2 == 1)
        left = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            passed = level.has(keys[left])
            answer[left[~passed]] = i % 2 == 1
            left = left[passed]
        return answer


def hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")]


def as_keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(table.column(c)).astype(np.int64).view(np.uint64) for c in ("a", "b")], 1)


def build(listed: DataFrame, universe: DataFrame, keys: int, most_listed: int = 20_000_000) -> Cascade:
    """A cascade that is exact for all ``keys`` rows (a, b) of ``universe``; ``listed`` has the same columns.

    The first filter is sized so that about as many other keys pass it as are
    listed; so all levels together are proportional to the list, whose size is
    checked, and grow only with the logarithm of the universe.
    """
    rows = listed.distinct().limit(most_listed + 1).toArrow()
    if rows.num_rows > most_listed:
        raise ValueError(f"more than {most_listed} listed keys; split the list")
    if not rows.num_rows:
        return Cascade()
    inside = np.unique(as_keys(rows), axis=0)
    levels = [Bloom(inside, min(0.5, len(inside) / max(keys, 1)))]
    first, own = levels[0], {tuple(k) for k in inside.tolist()}

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = as_keys(batch)
            hit = first.has(found)
            hit[hit] = [tuple(k) not in own for k in found[hit].tolist()]
            yield batch.filter(pa.array(hit))

    outside = as_keys(universe.select("a", "b").mapInArrow(passed, "a long, b long").toArrow())
    while len(outside):
        levels.append(Bloom(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].has(inside)]
    return Cascade(levels)


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def candidates(host: Column, path: Column, rules: list[Rule]) -> Column:
    """All keys of a URL that could be a rule, the longest first."""
    sizes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.split(host, r"\.")
    keys = [
        F.when((F.size(labels) >= n) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)))
        for n, size in sizes
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*keys))), lambda a, b: F.length(b) - F.length(a)) if keys else F.array().cast("array<string>")


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Append host, path, rule and verdict of each URL.

    The longest rule that fits decides; without one, ``rule`` is null and the
    verdict is ``otherwise``. Null URLs and those without ``://`` have an
    empty host and path. Existing columns with these names are replaced;
    repeated rows stay.
    """
    spark = pages.sparkSession
    host, path = parts(F.col(f"`{url}`"))
    asked = pages.select(F.explode(candidates(host, path, rules)).alias("key")).select(*hashes(F.col("key"))).distinct()
    universe = job_dir(spark, "url-keys")
    asked.write.mode("overwrite").parquet(universe)
    asked = spark.read.schema("a long, b long").parquet(universe)
    count = asked.count()
    verdicts = sorted({r.verdict for r in rules})
    cascades = []
    for verdict in verdicts:
        listed = spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "key string")
        cascades.append(build(listed.select(*hashes(F.col("key"))), asked, count))

    names = [n for n in pages.columns if n.lower() not in ("host", "path", "rule", "verdict")]
    given = F.transform("url keys", lambda k: F.struct(*hashes(k)))
    rows = pages.select(*[pages[f"`{n}`"] for n in names], host.alias("host"), path.alias("path"), candidates(host, path, rules).alias("url keys"))
    rows = rows.withColumn("url hashes", given)
    found = rows.mapInArrow(_lookup(cascades, [*names, "host", "path", "url keys"]), rows.drop("url hashes").withColumn("url key no", F.lit(0)).withColumn("url verdict no", F.lit(0)).schema)
    rule = F.when(F.col("url key no") > 0, F.element_at("url keys", F.col("url key no")))
    named = F.element_at(F.array(F.lit(otherwise), *map(F.lit, verdicts)), F.col("url verdict no") + 1)
    return found.select(*[found[f"`{n}`"] for n in names], "host", "path", rule.alias("rule"), named.alias("verdict"))


def _lookup(cascades: list[Cascade], kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("url hashes")
            flat = lists.flatten()
            keys = as_keys(pa.RecordBatch.from_arrays(flat.flatten(), ["a", "b"]))
            sizes = np.diff(np.asarray(lists.offsets))
            row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            number, verdict = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), np.int32)
            best = np.full(len(sizes), np.iinfo(np.int64).max)
            for v, cascade in enumerate(cascades, 1):
                hit = np.flatnonzero(cascade.has(keys))[::-1]  # so that the first of a row is set last
                first = np.full(len(sizes), np.iinfo(np.int64).max)
                first[row[hit]] = place[hit]
                better = first < best
                best[better], verdict[better] = first[better], v
            number[verdict > 0] = best[verdict > 0] + 1
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(number), pa.array(verdict)], [*kept, "url key no", "url verdict no"])

    return run
