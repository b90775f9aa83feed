"""Tables stored between the steps of a corpus job."""

import re

from pyspark.sql import functions as F

from beatwise.llm import exchange, jaccard


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
    return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(exchange.CLEANUP)
    stored = exchange.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffle_files(spark) <= before
    assert spark.conf.get(exchange.CLEANUP) == setting
    assert {r["k"]: r["count"] for r in stored.collect()} == {k: len(range(k, 1000, 7)) for k in range(7)}


def test_signatures_are_shuffled_a_share_at_a_time(spark, monkeypatch):
    made = []
    monkeypatch.setattr(exchange, "stored", lambda df, name, f=exchange.stored: made.append(name) or f(df, name))
    docs = spark.createDataFrame([(i, f"one two three four {i % 3}") for i in range(9)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard.classes(docs).collect()}
    assert found == {i: i % 3 for i in range(9)}
    assert made.count("jaccard-lists") == jaccard.SHARES + 1
