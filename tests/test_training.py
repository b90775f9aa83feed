import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from beatwise.functions.kernels import PartialStats, nearest, packed, signal_matrix
from beatwise.operators import training as tr
from beatwise.plans import inputs
from beatwise.sources.models import Centres


def signals_of(spark, values):
    return spark.createDataFrame(
        [(i, v) for i, v in enumerate(values)], "signal_id bigint, signal array<double>"
    )


def test_lloyd_step_from_given_centres(spark):
    signals = signals_of(spark, [[0.0, 0.0], [0.0, 2.0], [10.0, 10.0], [10.0, 12.0]])
    init = Centres(np.array([0, 1], dtype=np.int32), np.array([[0.0, 0.0], [10.0, 10.0]]), np.ones(2))
    ((model, stats, cost),) = tr.kmeans_fit_from_centres(signals, init, 1)
    assert model.matrix.tolist() == [[0.0, 1.0], [10.0, 11.0]]
    assert stats.counts.tolist() == [2, 2]
    assert cost == 4.0


def test_empty_centre_keeps_its_value(spark):
    signals = signals_of(spark, [[0.0, 0.0], [1.0, 0.0]])
    init = Centres(np.array([0, 1], dtype=np.int32), np.array([[0.0, 0.0], [50.0, 50.0]]), np.ones(2))
    ((model, stats, _),) = tr.kmeans_fit_from_centres(signals, init, 2)
    assert model.matrix.tolist() == [[0.5, 0.0], [50.0, 50.0]]
    assert stats.counts.tolist() == [2, 0]


@pytest.mark.parametrize(
    "costs, ratios, chosen",
    [
        ([100, 50, 45, 20, 19], [0.0, 0.5, 0.9, 20 / 45, 0.95], 7),
        ([100, 80, 40], [0.0, 0.8, 0.5], None),
        ([10, 0, 0], [0.0, 0.0, None], None),
    ],
)
def test_elbow_rule(spark, costs, ratios, chosen):
    sweep = spark.createDataFrame(
        [(5 + i, float(c)) for i, c in enumerate(costs)], "k int, cost double"
    )
    curve = tr.elbow_curve(sweep)
    got = [r["cost_ratio"] for r in curve.orderBy("k").collect()]
    for g, e in zip(got, ratios):
        assert g is None if e is None else g == pytest.approx(e)
    assert tr.elbow_choice(curve, 0.8) == chosen


def test_fallback_draw_does_not_depend_on_partitioning(spark, tables):
    signals = inputs.training_signals(spark, tables)
    a = tr.fallback_sample(signals.repartition(1), 0).first()
    b = tr.fallback_sample(signals.repartition(7), 0).first()
    c = tr.fallback_sample(signals, 1).first()
    assert a["signal_id"] == b["signal_id"]
    assert a["center"] == b["center"]
    assert c is not None


def test_fit_laws_on_training_beats(spark, tables):
    signals = inputs.training_signals(spark, tables).persist()
    fit = tr.kmeans_fit(signals, 6, max_iter=100, tol=1e-4, seed=0).orderBy("cluster_id").collect()
    centres = np.array([r["center"] for r in fit])
    x = np.array([r["signal"] for r in signals.collect()])
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best = d2.argmin(axis=1)
    assert [r["size"] for r in fit] == np.bincount(best, minlength=len(fit)).tolist()
    assert fit[0]["cost"] == pytest.approx(d2.min(axis=1).sum(), rel=1e-9)
    for j, r in enumerate(fit):
        members = x[best == j]
        if len(members):
            assert np.linalg.norm(members.mean(axis=0) - centres[j]) < 1e-3
    signals.unpersist()


def test_fit_finds_separated_blobs(spark):
    rng = np.random.RandomState(1)
    blobs = [rng.normal(loc, 0.1, size=(30, 3)) for loc in (0.0, 5.0, 10.0)]
    signals = signals_of(spark, np.vstack(blobs).tolist())
    fit = tr.kmeans_fit(signals, 3).collect()
    means = sorted(round(float(np.mean(r["center"]))) for r in fit)
    assert means == [0, 5, 10]
    assert sorted(r["size"] for r in fit) == [30, 30, 30]


def test_fewer_distinct_signals_than_k(spark):
    signals = signals_of(spark, [[0.0, 0.0], [1.0, 1.0], [1.0, 1.0], [5.0, 5.0]])
    fit = tr.kmeans_fit(signals, 5).collect()
    assert 1 <= len(fit) <= 3
    assert sum(r["size"] for r in fit) == 4


def test_lloyd_cost_never_rises(spark, tables):
    signals = inputs.training_signals(spark, tables)
    init = tr.first_signals(signals, 6)
    costs = [tr.kmeans_fit_from_centres(signals, init, i)[0][2] for i in range(4)]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_sweep_costs_are_exact_for_each_k(spark, tables):
    signals = inputs.training_signals(spark, tables).persist()
    sweep = tr.k_sweep(signals, 5, 8)
    x = np.array([r["signal"] for r in signals.collect()])
    for k, model in sweep.models.items():
        d2 = ((x[:, None, :] - model.matrix[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        assert sweep.costs[k] == pytest.approx(d2.sum(), rel=1e-9)
        assert model.k == k
    signals.unpersist()


def test_cost_of_a_model_with_other_length_is_null(spark, tables):
    signals = inputs.csv_signals(spark, tables)
    models = {n: inputs.model(spark, tables, n) for n in ["frozen_a", "legacy_187"]}
    rows = {r[0]: r for r in tr.kmeans_cost(signals, models, 188)}
    assert rows["legacy_187"][1] is None
    assert rows["frozen_a"][1] > 0
    assert rows["frozen_a"][2] == signals.count()
    assert rows["frozen_a"][3] == 6
    assert signals.where(F.size("signal") != 188).count() == 0


def test_fits_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=4) + 9 * (i % 5)).tolist()) for i in range(300)]
    signals = spark.createDataFrame(rows, "signal_id long, signal array<double>").coalesce(2).persist()
    passes = []
    monkeypatch.setattr(tr, "cluster_stats", lambda s, models, f=tr.cluster_stats, **kw: passes.append(len(models)) or f(s, models, **kw))
    fits = tr.kmeans_fits(signals, [2, 3, 5])
    assert passes[0] == 3 and len(passes) < 100
    features = signals.select(array_to_vector("signal").alias("features")).persist()
    for k, model in fits.items():
        assert model.matrix == pytest.approx(tr.ml_fit(features, k, 100, 1e-4, 0), abs=1e-3)


def test_fits_to_many_signals_start_from_means_of_all(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(600, 4)) + 9 * rng.integers(0, 3, size=(600, 1)), 3)
    signals = signals_of(spark, x.tolist()).persist()
    means = tr.group_means(signals, 20).toPandas()
    weights = means["weight"].to_numpy()
    assert len(means) <= 20 and weights.sum() == 600
    assert weights @ np.array([v.toArray() for v in means["features"]]) == pytest.approx(x.sum(0))
    assert tr.group_means(signals, 100) is None
    read = []
    monkeypatch.setattr(tr, "group_means", lambda s, f=tr.group_means: f(s, 20))
    monkeypatch.setattr(tr, "ml_fit", lambda rows, *a, f=tr.ml_fit: read.append(rows.count()) or f(rows, *a))
    fits = tr.kmeans_fits(signals, [1, 3])
    assert max(read) <= 20
    for k, model in fits.items():
        best = nearest(x, model.matrix)[0]
        assert model.k == k
        for j in range(k):
            assert model.matrix[j] == pytest.approx(x[best == j].mean(0), abs=1e-3)


def test_partial_stats_equal_a_direct_comparison():
    rng = np.random.default_rng(3)
    signals = rng.normal(size=(3000, 4)).round(1)  # many are as near to one centre as to another
    models = [(np.arange(k, dtype=np.int32), rng.normal(size=(k, 4)).round(1)) for k in (1, 3, 8)]
    folds = np.arange(3000) % 3
    stats = PartialStats(models)
    stats.add(pa.RecordBatch.from_arrays([pa.array([*signals.tolist(), [float("nan")] * 4, None]), pa.array([*folds, 5, 5])], ["signal", "fold"]), [0, 1, 2])
    for i, (_, centres) in enumerate(models):
        own = signals[folds != i]
        best, d2 = nearest(own, centres)
        assert stats.counts[i].tolist() == np.bincount(best, minlength=len(centres)).tolist()
        assert stats.costs[i] == pytest.approx(np.bincount(best, d2, len(centres)))
        assert stats.sums[i] == pytest.approx(np.array([own[best == j].sum(0) for j in range(len(centres))]))


def test_packed_signals_are_read_back():
    column = pa.array([[0.0], [1.0, 2.0], None, [3.0], [None, 4.0], [], [5.0, 6.0]], pa.list_(pa.float64()))
    for whole in (column, column.slice(1)):
        for part in (packed(whole), packed(whole).slice(1, 4)):
            expected = whole if len(part) == len(whole) else whole.slice(1, 4)
            (rows, fit), (given, ok) = signal_matrix(part, 2), signal_matrix(expected, 2)
            assert fit.tolist() == ok.tolist()
            assert np.array_equal(rows, given, equal_nan=True)


def test_fits_read_their_signals_as_bytes(spark, monkeypatch):
    rng = np.random.default_rng(7)
    signals = signals_of(spark, rng.normal(size=(50, 3)).tolist())
    read = []
    monkeypatch.setattr(tr, "cluster_stats", lambda s, *a, f=tr.cluster_stats, **kw: read.append(dict(s.dtypes)["signal"]) or f(s, *a, **kw))
    tr.finish_fits(signals, [tr.first_signals(signals, 2)], 5, 1e-4)
    assert set(read) == {"binary"}
