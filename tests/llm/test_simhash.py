"""SimHash classes against a comparison of all pairs."""

import random

import numpy as np
import pytest

import plain
from beatwise.llm import simhash

WORDS = ["ba", "ke", "LO", "mi", "é", "x", "zin", "vost"]


def bits(a, b):
    return (a ^ b).bit_count()


@pytest.mark.parametrize("most", [2000, 3])  # the second one sends most anchors the other way
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_AT_ANCHOR", most)
    rng = random.Random(4)
    base = rng.choices(WORDS, k=400)
    texts = [None, "", " \t", "one", "ONE", "one two", " ".join(rng.choices(WORDS, k=30_000))]
    for i in range(50):
        words = list(base)
        for at in rng.sample(range(400), i % 6):
            words[at] = rng.choice(WORDS)
        texts.append(" ".join(words))
    keys = [*range(len(texts) - 1), None]
    prints = [plain.fingerprint(t, 3) for t in texts]
    rows = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(zip(keys, texts))], "doc_id long, text string, Fingerprint long").repartition(4)
    found = simhash.classes(rows.withColumnRenamed("Fingerprint", "place"), size=3).collect()
    expected = plain.linked(keys, lambda i, j: bits(prints[i], prints[j]) <= 2)
    assert sorted((r.place, r.fingerprint % 2**64, r.component_id) for r in found) == [(i, p, c) for i, (p, c) in enumerate(zip(prints, expected))]
    assert len({*expected}) < len({*prints})  # some different fingerprints are linked


def test_every_string_has_one_home_and_close_ones_meet_there():
    rng = np.random.default_rng(2)
    anchors, prints = simhash.Anchors(), rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    near = prints ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    homes, reached = {}, {}
    for which, anchor, home in anchors.copies(prints):
        if home:
            assert sorted(which) == list(range(300))
            homes = dict(zip(which.tolist(), anchor.tolist()))
    for which, anchor, _ in anchors.copies(near):
        for i, a in zip(which.tolist(), anchor.tolist()):
            reached.setdefault(i, []).append(a)
    assert all(homes[i] in reached[i] for i in range(300))
    assert all(len(a) == len({*a}) for a in reached.values())


def test_an_empty_table_gives_no_rows(spark):
    assert simhash.classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
