import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.functions.kernels import online_update
from beatwise.operators.online import online_kmeans_update, random_centres
from beatwise.plans import inputs
from beatwise.session import checkpoint_root
from beatwise.sources.models import Centres, collect_model
from beatwise.streaming import train
from oracles import decode_value, online_fold

START = np.array([[0.0, 0.0], [10.0, 10.0]])


def fold(batch, decay):
    x = np.array(batch)
    best = ((x[:, None, :] - START[None]) ** 2).sum(axis=2).argmin(axis=1)
    counts = np.bincount(best, minlength=2).astype(float)
    sums = np.zeros_like(START)
    np.add.at(sums, best, x)
    return online_update(START, np.ones(2), counts, sums, decay)


def test_update_with_and_without_decay():
    c, w = fold([[1, 1], [2, 2], [9, 9]], 1.0)
    assert c.tolist() == [[1, 1], [9.5, 9.5]] and w.tolist() == [3, 2]
    c, w = fold([[1, 1], [2, 2], [9, 9]], 0.5)
    assert c == pytest.approx(np.array([[1.2, 1.2], [28 / 3, 28 / 3]]))
    assert w.tolist() == [2.5, 1.5]
    c, w = online_update(START, np.ones(2), np.zeros(2), np.zeros_like(START), 0.5)
    assert c.tolist() == START.tolist() and w.tolist() == [0.5, 0.5]


def test_split_of_the_heaviest_centre():
    c, w = fold([[1, 0], [3, 0]], 0.0)
    assert w.tolist() == [1.0, 1.0]
    assert c[0].tolist() == [2 + 2e-14, 1e-14]
    assert c[1].tolist() == [2 - 2e-14, -1e-14]


def test_seeded_random_start():
    start = random_centres(20, 188, 1.0, 0)
    assert start.matrix.shape == (20, 188)
    assert np.round(start.matrix[0, :3], 6).tolist() == [1.764052, 0.400157, 0.978738]


def test_distributed_update_equals_plain_fold(spark):
    batch = spark.createDataFrame([([1.0, 1.0],), ([2.0, 2.0],), ([9.0, 9.0],)], "signal array<double>")
    model = Centres(np.array([0, 1], dtype=np.int32), START, np.ones(2))
    new, n = online_kmeans_update(batch, model, 0.5)
    assert n == 3
    assert new.matrix == pytest.approx(np.array([[1.2, 1.2], [28 / 3, 28 / 3]]))


def expected_training(spark, tables, bucket_seconds, start, decay):
    """Brute force: decode in Python, bucket by record time, fold in order."""
    seen, buckets = set(), {}
    rows = inputs.records(spark, tables).where(F.col("topic") == "normal-ekg-stream").collect()
    for r in rows:
        key = (r["partition"], r["offset"])
        reason, _, values, _ = decode_value(r["value"])
        if reason is not None or key in seen:
            continue
        seen.add(key)
        ts = r["timestamp"].replace(tzinfo=dt.timezone.utc)
        micros = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        buckets.setdefault(micros // (bucket_seconds * 1_000_000), []).append(values)
    ordered = [buckets[b] for b in sorted(buckets)]
    centres, weights = online_fold(start.matrix, start.weights, ordered, decay)
    return centres, weights, len(ordered)


def state_dir(spark):
    return f"{checkpoint_root(spark)}/beatwise-tests/{uuid.uuid4().hex}"


@pytest.mark.parametrize(
    "scale, bucket_seconds, decay",
    [("sf0.01", 60, 0.5), ("sf0.01", 1, 1.0), ("sf0.001", 60, 0.5)],
)
def test_stream_training_equals_sequential_fold(spark, data_dir, scale, bucket_seconds, decay):
    tables = f"{data_dir}/{scale}"
    start = (
        collect_model(inputs.model(spark, tables, "warm_start"))
        if decay == 0.5
        else random_centres(20, 188, 1.0, 0)
    )
    trainer = train.train_stream(
        spark,
        f"{tables}/ekg_records.parquet",
        state_dir(spark),
        start,
        decay=decay,
        bucket_seconds=bucket_seconds,
    )
    centres, weights, n_batches = expected_training(spark, tables, bucket_seconds, start, decay)
    got = train.final_model(trainer).orderBy("cluster_id").collect()
    assert np.array([r["center"] for r in got]) == pytest.approx(centres, abs=1e-9)
    assert np.array([r["weight"] for r in got]) == pytest.approx(weights, rel=1e-12)
    history = train.model_history(trainer)
    assert history.select("batch_id").distinct().count() == n_batches
    if decay == 1.0:
        assert sum(r["weight"] for r in got) == pytest.approx(20 + sum(
            r["n_signals"] for r in history.where(F.col("cluster_id") == 0).collect()
        ))


STAGED = "bucket long, signal array<double>, topic string, partition int, offset long"


def staged_rows(signals):
    """Made-up signals: twenty in pairs, one large bucket, then one in each bucket."""
    return [(i // 2 if i < 20 else 20 if i < 80 else i, x, "t", 0, i) for i, x in enumerate(signals)]


def plain_model(rows):
    buckets = {}
    for bucket, signal, *_ in rows:
        buckets.setdefault(bucket, []).append(signal)
    return *online_fold(START, np.ones(2), [buckets[b] for b in sorted(buckets)], 0.9), len(buckets)


def check(trainer, rows):
    centres, weights, n = plain_model(rows)
    at = trainer.latest()
    assert (at.number, at.bucket) == (n, max(r[0] for r in rows))
    assert at.model.matrix == pytest.approx(centres) and at.model.weights == pytest.approx(weights)
    versions = trainer.versions().groupBy("version").agg(F.count("*"), F.min("bucket"), F.min("n_signals")).orderBy("version").collect()
    buckets = sorted({r[0] for r in rows})
    assert [tuple(v) for v in versions] == [(i, 2, b, sum(r[0] == b for r in rows)) for i, b in enumerate(buckets, 1)]


@pytest.mark.parametrize("part_signals", [500_000, 13])  # in one part, and in parts that buckets span
def test_parts_hand_the_model_on(spark, monkeypatch, part_signals):
    monkeypatch.setattr(train, "PART_SIGNALS", part_signals)
    rows = staged_rows(np.random.default_rng(5).normal(size=(130, 2)).tolist())
    trainer = train.OnlineTrainer(spark, state_dir(spark), Centres(np.array([0, 1]), START, np.ones(2)), 0.9)
    trainer.stage(spark.createDataFrame(rows, STAGED), 0)
    assert trainer.fold_pending(finished=False) == 60  # the newest bucket may still grow
    assert trainer.fold_pending(finished=True) == 61
    assert trainer.fold_pending(finished=True) == 61
    check(trainer, rows)


def test_late_signals_are_folded_where_they_belong(spark):
    """Newest first, with a fold after every micro-batch and a restart in between."""
    rows = staged_rows(np.random.default_rng(6).normal(size=(130, 2)).tolist())
    state = state_dir(spark)
    for batch_id, part in enumerate((rows[90:], rows[30:90], rows[::1][5:30] + rows[:2], rows[2:5])):
        trainer = train.OnlineTrainer(spark, state, Centres(np.array([0, 1]), START, np.ones(2)), 0.9)
        trainer.stage(spark.createDataFrame(part, STAGED), batch_id)
        trainer.fold_pending(finished=batch_id % 2 == 1)
    check(trainer, rows)


def test_slices_delivered_newest_first_give_the_model_of_one_run(spark, tables, tmp_path):
    """Training is stopped after two of four slices and started again."""
    records = inputs.records(spark, tables).where(F.col("topic") == "normal-ekg-stream").toPandas().sort_values("timestamp")
    schema = inputs.records(spark, tables).schema
    for part in reversed(np.array_split(np.arange(len(records)), 4)):
        spark.createDataFrame(records.iloc[part], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    start = random_centres(20, 188, 1.0, 0)
    args = {"max_files_per_trigger": 1, "bucket_seconds": 1}
    state = state_dir(spark)
    train.train_stream(spark, str(tmp_path / "topic"), state, start, stop_after_batches=2, finished=True, **args)
    got = train.train_stream(spark, str(tmp_path / "topic"), state, start, stop_after_batches=2, **args).latest()
    centres, weights, n = expected_training(spark, tables, 1, start, 1.0)
    assert got.number == n
    assert got.model.matrix == pytest.approx(centres, abs=1e-9) and got.model.weights == pytest.approx(weights)


def test_versions_store_only_the_centres_that_they_change(spark):
    """Made-up signals in 100 buckets, each near one of two centres."""
    rows = [(i, [float(9 * (i % 2)), 0.5], "t", 0, i) for i in range(100)]
    trainer = train.OnlineTrainer(spark, state_dir(spark), Centres(np.array([0, 1]), np.array([[0.0, 0.0], [9.0, 0.0]]), np.ones(2)))
    trainer.stage(spark.createDataFrame(rows, STAGED), 0)
    trainer.fold_pending(finished=True)
    stored = spark.read.parquet(trainer.models_path)
    assert (stored.count(), stored.where("center is not null").count()) == (200, 102)
    for r in trainer.versions().collect():
        n = (r["version"] + 1 - r["cluster_id"]) // 2
        assert r["center"] == pytest.approx([9.0 * r["cluster_id"], 0.5 * n / (n + 1)]) and r["weight"] == n + 1


def test_training_ends_when_there_are_fewer_batches_than_it_may_take(spark, tables):
    init, source = random_centres(3, 188), f"{tables}/ekg_records.parquet"
    trainer = train.train_stream(spark, source, state_dir(spark), init, bucket_seconds=3600, stop_after_batches=5)
    assert trainer.latest().number > 0


def test_training_without_signals_fails(spark, tables):
    trainer = train.train_stream(
        spark,
        f"{tables}/ekg_records.parquet",
        state_dir(spark),
        random_centres(3, 188),
        topic="no-such-topic",
    )
    with pytest.raises(RuntimeError):
        train.final_model(trainer)
