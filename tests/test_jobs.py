"""End-to-end jobs checked against their parts or plain Python."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.operators import training as tr
from beatwise.plans import inputs, publishing, queries, training_jobs
from beatwise.session import job_dir
from oracles import decode_value


def test_verdict_sink_reads_back_every_scored_signal(spark, tables):
    stored = publishing.verdict_sink(spark, tables)
    scored = inputs.scored_topic(spark, tables, keep_signal=True)
    assert stored.count() == scored.count()
    assert stored.select("topic", "partition", "offset").distinct().count() == stored.count()
    assert stored.where(
        (F.col("verdict") == "anomalies") != F.col("is_anomaly")
    ).count() == 0
    centres = {r["cluster_id"]: r["center"] for r in inputs.model(spark, tables).collect()}
    for r in stored.limit(50).collect():
        assert r["center"] == centres[r["cluster_id"]]
        d = np.sqrt(((np.array(r["signal"]) - np.array(r["center"])) ** 2).sum())
        assert d == pytest.approx(r["distance"], rel=1e-12)


def test_batch_training_writes_curve_and_model(spark, tables):
    out = job_dir(spark, "test-batch-train")
    rows = training_jobs.batch_train_model(spark, tables, k_min=5, k_max=7, out_dir=out).collect()
    curve = spark.read.parquet(f"{out}/elbow_curve").orderBy("k").collect()
    assert [r["k"] for r in curve] == [5, 6]
    chosen = next((r["k"] for r in curve if r["cost_ratio"] is not None and r["cost_ratio"] > 0.8), None)
    assert all(r["chosen_k"] == chosen and r["is_fallback"] == (chosen is None) for r in rows)
    model = spark.read.parquet(f"{out}/model").collect()
    assert len(model) == len(rows)
    n_train = inputs.training_signals(spark, tables).count()
    assert sum(r["size"] for r in rows) == n_train
    assert spark.read.parquet(f"{out}/quarantine").where(F.col("reason").isNull()).count() == 0


def test_elbow_select_falls_back_to_one_training_signal(spark, tables):
    signals = inputs.training_signals(spark, tables).persist()
    sweep = tr.k_sweep(signals, 5, 7)
    curve = tr.elbow_curve(sweep.frame(spark))
    k, model, frame = tr.elbow_select(signals, sweep, curve, boundary=1.5, seed=0)
    assert k is None and model.k == 1
    (row,) = frame.collect()
    assert row["is_fallback"] and row["chosen_k"] is None and row["cluster_id"] == 0
    assert row["center"] in [r["signal"] for r in signals.collect()]
    empty = tr.Sweep({}, {})
    k, _, frame = tr.elbow_select(signals, empty, curve.limit(0), boundary=0.8, seed=0)
    assert k is None and frame.first()["is_fallback"]
    signals.unpersist()


def test_signal_lengths_count_each_record_once(spark, tables):
    got = {(r["topic"], r["n_values"]): r["n"] for r in queries.signal_lengths(spark, tables).collect()}
    expected, seen = {}, set()
    for r in inputs.records(spark, tables).collect():
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        n = None
        if r["value"] is not None:
            try:
                message = json.loads(r["value"].decode("utf-8"))
                if isinstance(message, dict) and isinstance(message.get("signal_values"), list):
                    n = len(message["signal_values"])
            except ValueError:
                n = None
        expected[(r["topic"], n)] = expected.get((r["topic"], n), 0) + 1
    assert got == expected


def test_history_versions_count_from_one(spark, tables):
    from beatwise.plans import streaming_jobs

    history = streaming_jobs.online_model_history(spark, tables)
    versions = sorted(r[0] for r in history.select("batch_id").distinct().collect())
    assert versions == list(range(1, len(versions) + 1))
    last = history.where(F.col("batch_id") == versions[-1]).orderBy("cluster_id").collect()
    final = streaming_jobs.stream_train(spark, tables).orderBy("cluster_id").collect()
    assert [r["weight"] for r in last] == pytest.approx([r["weight"] for r in final])
    valid = sum(
        1
        for r in {(x["partition"], x["offset"]): x for x in inputs.records(spark, tables)
                  .where(F.col("topic") == "normal-ekg-stream").collect()}.values()
        if decode_value(r["value"])[0] is None
    )
    per_batch = history.select("batch_id", "n_signals").distinct().collect()
    assert sum(r["n_signals"] for r in per_batch) == valid
