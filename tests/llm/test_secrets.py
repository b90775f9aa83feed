"""The character models behind the secret scan."""

import random
import time

from beatwise.llm import secrets


def test_pairs_of_characters(spark):
    size = len(secrets.ALPHABET) + 1
    values = ["", "a", "ab", "Zé9_", "-" * 50, None]
    found = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    code = lambda c: secrets.ALPHABET.find(c) + 1
    expected = [[code(a) * size + code(b) for a, b in zip(v or "", (v or "")[1:])] for v in values]
    assert [r[0] for r in found.orderBy("i").select(secrets.pairs(found.v)).collect()] == expected


def test_a_long_token_takes_seconds(spark):
    """A made-up string of a million characters, as an embedded image would be."""
    token = "".join(random.Random(1).choices(secrets.ALPHABET, k=1_000_000))
    docs = spark.createDataFrame([(1, f"data {token} end"), (2, "plain words")], "doc_id long, text string")
    model = [0.1] * (len(secrets.ALPHABET) + 1) ** 2
    started = time.monotonic()
    found = {r.doc_id: [(s["start"], s["end"]) for s in r.secrets] for r in secrets.scan(docs, model).collect()}
    assert found == {1: [(5, 1_000_005)], 2: []}
    assert time.monotonic() - started < 60
