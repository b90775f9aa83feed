"""Jobs over topics that arrive in slices, late or without any valid record."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.operators import scoring, training
from beatwise.plans import inputs, publishing, replay_jobs, streaming_jobs
from beatwise.sources.models import Centres, collect_model
from beatwise.streaming import detect
from beatwise.streaming.source import RECORD_SCHEMA, dedupe_stream, stream_source
from oracles import decode_value, online_fold


def test_audit_counts_lost_and_doubled_records(spark):
    rows = [(p, o) for p, o in [(0, 1), (0, 1), (0, 2), (0, 5), (1, 7), (1, 8)]]
    frame = lambda r: spark.createDataFrame(r, "partition int, offset long")
    found = detect.audit(frame(rows), frame([(0, 1), (1, 7), (1, 7), (1, 8)]), frame([(0, 2), (1, 8)]))
    columns = ["n_records", "n_redelivered", "n_missing_offsets", "n_verdicts", "n_rejected", "n_lost", "n_doubled"]
    assert {r["partition"]: [r[c] for c in columns] for r in found.collect()} == {0: [3, 1, 2, 1, 1, 1, 0], 1: [2, 0, 0, 2, 1, 0, 2]}


def test_late_slices_lose_and_double_nothing(spark, odd_tables):
    found = replay_jobs.detection_audit(spark, odd_tables).collect()
    assert found and all(r["n_lost"] == r["n_doubled"] == 0 and r["n_verdicts"] + r["n_rejected"] == r["n_records"] for r in found)
    records = inputs.records(spark, odd_tables).where(F.col("topic") == inputs.SCORING_TOPIC)
    assert sum(r["n_records"] for r in found) == records.select("partition", "offset").distinct().count()


def test_copies_in_other_batches_are_dropped_and_rows_kept_exactly(spark, tmp_path):
    time = dt.datetime(2024, 5, 1, 1, 2, 3, 456789)
    rows = [(b"k\xff", b"\x00{}", "t", 0, o, time, 0) for o in (1, 8191, 8192, 20_000)] + [(None, None, "t", 1, 1, None, None)]
    for part in (rows[1:3], rows, rows[:2] * 2):
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    stream = dedupe_stream(stream_source(spark, "t", str(tmp_path / "topic"), max_files_per_trigger=1))
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).orderBy("partition", "offset").collect()
    assert [tuple(r) for r in found] == [(r[0] and bytearray(r[0]), r[1] and bytearray(r[1]), *r[2:]) for r in rows]


@pytest.mark.parametrize("values", [25_000_000, 1])  # all versions at once, and one after the other
def test_signals_meet_the_newest_earlier_version(spark, monkeypatch, values):
    monkeypatch.setattr(scoring, "VERSION_VALUES", values)
    start = Centres(np.array([3, 4], np.int32), np.array([[0.0], [10.0]]), np.ones(2))
    versions = spark.createDataFrame([(b, i, [float(b + 10 * i)], 1.0) for b in (2, 5) for i in (0, 1)], "bucket long, cluster_id int, center array<double>, weight double")
    signals = spark.createDataFrame([(b, [1.0]) for b in range(8)] + [(9, None)], "bucket long, signal array<double>")
    start = Centres(np.array([0, 1], np.int32), start.matrix, start.weights)
    found = sorted(map(tuple, scoring.nearest_version(signals, start, versions).collect()))
    assert found == [(b, None, 0, 1.0) for b in range(3)] + [(b, 2, 0, 1.0) for b in range(3, 6)] + [(b, 5, 0, 4.0) for b in (6, 7)] + [(9, 5, None, None)]


def test_nightly_training_equals_a_plain_fold(spark, tables):
    seen, days, beats = set(), {}, {}
    for r in inputs.records(spark, tables).collect():
        reason, _, values, _ = decode_value(r["value"])
        key = (r["topic"], r["partition"], r["offset"])
        if reason is None and key not in seen:
            seen.add(key)
            day = r["timestamp"].date()
            if r["topic"] == inputs.TRAINING_TOPIC:
                days.setdefault(day, []).append(values)
            else:
                beats[key] = (day, values)
    start = collect_model(inputs.model(spark, tables, "warm_start"))
    models = {None: start.matrix}
    for i, day in enumerate(sorted(days)):
        models[day], _ = online_fold(start.matrix, start.weights, [days[d] for d in sorted(days)[: i + 1]], 1.0)
    found = replay_jobs.nightly_retrain_detect(spark, tables).collect()
    assert {(r["topic"], r["partition"], r["offset"]) for r in found} == {*beats} and len(found) == len(beats)
    for r in found:
        day, values = beats[r["topic"], r["partition"], r["offset"]]
        through = max((d for d in days if d < day), default=None)
        distance = np.sqrt(((models[through] - np.array(values)) ** 2).sum(1).min())
        assert r["trained_through"] == through and r["distance"] == pytest.approx(distance) and r["is_anomaly"] == (r["distance"] > 2)


def test_a_topic_without_valid_records_gives_no_rows(spark, tables, tmp_path):
    records = inputs.records(spark, tables)
    records.limit(0).coalesce(1).write.parquet(str(tmp_path / "ekg_records.parquet"))
    inputs.centre_sets(spark, tables).write.parquet(str(tmp_path / "centre_sets.parquet"))
    jobs = [
        streaming_jobs.detect_stream, streaming_jobs.stream_detect, streaming_jobs.stream_preview, streaming_jobs.stream_source_rows,
        streaming_jobs.structured_stream_console, streaming_jobs.verdict_merge, publishing.verdict_sink,
    ]
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0] * len(jobs)


def test_a_stored_sweep_gives_its_costs(spark, tables, tmp_path):
    signals = inputs.training_signals(spark, tables)
    sweep = training.k_sweep(signals, 2, 5, max_iter=5, tol=1e-4, seed=0)
    stored = training.read_sweep(spark, training.store_sweep(spark, sweep, str(tmp_path / "sweep")))
    assert stored.count() == 3
    for r in stored.collect():
        (stats,) = training.cluster_stats(signals, [training.sweep_model(stored, r["k"])])
        assert r["cost"] == pytest.approx(stats.cost) and len(r["centres"]) == r["k"]
