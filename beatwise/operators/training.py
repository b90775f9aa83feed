"""Batch k-means: fitting, costing, sweeping k and choosing k by the elbow rule.

Signals are a DataFrame with a ``signal`` column (``array<double>``) and a
``signal_id``. Models are small tables ``(cluster_id, center, weight)``.

Each Lloyd step is one Spark job whatever the number of models advanced:
every task folds its signals into per-centre counts, sums and costs (a
map-side combine, see ``PartialStats``), so only a few rows per centre and
task are shuffled. Only model-sized results reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.kernels import PartialStats, packed, release
from beatwise.sources.models import MODEL_SCHEMA, Centres, collect_model

log = logging.getLogger(__name__)

_STATS_SCHEMA = T.StructType(
    [
        T.StructField("model_idx", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum", T.ArrayType(T.DoubleType())),
        T.StructField("cost", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class ClusterStats:
    """Per-centre members, member sums and costs of one model."""

    counts: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def n(self) -> int:
        return int(self.counts.sum())


def cluster_stats(
    signals: DataFrame,
    models: list[Centres],
    signal_col: str = "signal",
    left_out: list[int] | None = None,
    costs: bool = True,
) -> list[ClusterStats]:
    """Assign every signal to each model's nearest centre and total per centre.

    One pass over the signals serves every model. Each task emits one row per
    (model, centre) it saw, and those rows are added up value by value. With
    ``left_out``, each model skips the signals whose ``fold`` is the one named
    for it. Without ``costs`` they stay 0, which saves time.
    """
    packed = [(m.ids, m.matrix) for m in models]
    columns = [signal_col] if left_out is None else [signal_col, "fold"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = PartialStats(packed, costs)
        for batch in batches:
            stats.add(batch, left_out)
        yield stats.batch()
        release()

    partial = signals.select(*columns).mapInArrow(fold, _STATS_SCHEMA)
    zeros = F.transform(F.col("sums")[0], lambda _: F.lit(0.0))
    total = F.aggregate("sums", zeros, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    totals = (
        partial.groupBy("model_idx", "cluster_id")
        .agg(F.sum("n").alias("n"), F.collect_list("sum").alias("sums"), F.sum("cost").alias("cost"))
        .select("model_idx", "cluster_id", "n", total.alias("sum"), "cost")
        .collect()
    )
    out = []
    for idx, m in enumerate(models):
        pos = {int(c): j for j, c in enumerate(m.ids)}
        counts = np.zeros(m.k, dtype=np.int64)
        sums = np.zeros_like(m.matrix)
        costs = np.zeros(m.k)
        for r in totals:
            if r["model_idx"] == idx:
                j = pos[r["cluster_id"]]
                counts[j], sums[j], costs[j] = r["n"], r["sum"], r["cost"]
        out.append(ClusterStats(counts, sums, costs))
    return out


def lloyd_step(model: Centres, stats: ClusterStats) -> Centres:
    """New centres: each centre's member mean; a centre without members stays."""
    matrix = model.matrix.copy()
    has = stats.counts > 0
    matrix[has] = stats.sums[has] / stats.counts[has][:, None]
    return Centres(model.ids, matrix, model.weights)


def kmeans_fit_from_centres(
    signals: DataFrame, init: Centres | list[Centres], iterations: int
) -> list[tuple[Centres, ClusterStats, float]]:
    """Run ``iterations`` Lloyd steps from given start centres.

    Several start models advance together, one Spark job per step for all of
    them. Returns, per model, the final centres, the statistics of the last
    assignment (member counts) and the cost against the final centres.
    """
    models = init if isinstance(init, list) else [init]
    signals = signals.select("signal").persist()
    try:
        last = [None] * len(models)
        for _ in range(iterations):
            last = cluster_stats(signals, models)
            models = [lloyd_step(m, s) for m, s in zip(models, last)]
        final = cluster_stats(signals, models)
        if iterations == 0:
            last = final
        return [(m, s, f.cost) for m, s, f in zip(models, last, final)]
    finally:
        signals.unpersist()


def first_signals(signals: DataFrame, k: int) -> Centres:
    """The k signals with the smallest ids as centres 0..k-1, in id order.

    ``orderBy(...).limit(k)`` keeps at most k rows per task before merging.
    """
    rows = signals.orderBy("signal_id").limit(k).select("signal").collect()
    matrix = np.array([r["signal"] for r in rows], dtype=np.float64)
    return Centres(np.arange(len(rows), dtype=np.int32), matrix, np.ones(len(rows)))


def ml_fit(features: DataFrame, k: int, max_iter: int, tol: float, seed: int) -> np.ndarray:
    """The centres of ``pyspark.ml``; where there is a ``weight``, a row counts as so many."""
    weighted = "weight" in features.columns
    if k == 1:
        weight = F.col("weight") if weighted else F.lit(1.0)
        mean = features.agg(vector_to_array(Summarizer.mean(F.col("features"), weight)).alias("m"))
        return np.array([mean.first()["m"]], dtype=np.float64)
    km = KMeans(
        k=k,
        maxIter=max_iter,
        tol=tol,
        seed=seed,
        initMode="k-means||",
        initSteps=2,
        solver="row",
        featuresCol="features",
    )
    if weighted:
        km = km.setWeightCol("weight")
    return np.array(km.fit(features).clusterCenters(), dtype=np.float64)


def packed_signals(signals: DataFrame, *others: str) -> DataFrame:
    """Signals for ``cluster_stats`` as bytes, which many passes read much faster than arrays, and other columns."""
    schema = T.StructType([T.StructField("signal", T.BinaryType()), *(signals.schema[c] for c in others)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([packed(batch.column(0)), *batch.columns[1:]], batch.schema.names)
        release()

    return signals.select("signal", *others).mapInArrow(pack, schema)


def finish_fits(
    signals: DataFrame, models: list[Centres], max_iter: int, tol: float, left_out: list[int] | None = None
) -> list[Centres]:
    """Take Lloyd steps with all models in shared passes, until none of a model's centres moves by more than ``tol``."""
    models, moving = list(models), list(range(len(models)))
    signals = packed_signals(signals, *([] if left_out is None else ["fold"])).persist()
    try:
        for _ in range(max_iter):
            if not moving:
                break
            own = None if left_out is None else [left_out[i] for i in moving]
            stats = cluster_stats(signals, [models[i] for i in moving], left_out=own, costs=False)
            stepped = {i: lloyd_step(models[i], s) for i, s in zip(moving, stats)}
            moving = [i for i in moving if np.linalg.norm(stepped[i].matrix - models[i].matrix, axis=1).max() > tol]
            for i, model in stepped.items():
                models[i] = model
    finally:
        signals.unpersist()
    return models


# Groups that many signals are summed up in, to find where fits start.
GROUPS = 1000
# Steps that a fit takes on their means at most.
START_STEPS = 30


def group_means(signals: DataFrame, groups: int = GROUPS) -> DataFrame | None:
    """All signals summed up as the ``features`` (mean) and ``weight`` (size) of groups of similar ones.

    Each signal belongs to the nearest of ``groups`` different signals, which
    are drawn by their hash. None if there are too few different signals for
    groups to be worth it.
    """
    hashed = signals.select("signal", F.xxhash64("signal").alias("hash"))
    drawn = [r[0] for r in hashed.select("hash").distinct().orderBy("hash").limit(10 * groups).collect()]
    if len(drawn) < 10 * groups:
        return None
    rows = hashed.where(F.col("hash") <= drawn[groups - 1]).dropDuplicates(["hash"]).orderBy("hash").collect()
    model = Centres(np.arange(len(rows), dtype=np.int32), np.array([r["signal"] for r in rows]), np.ones(len(rows)))
    (stats,) = cluster_stats(signals, [model], costs=False)
    means = centres_frame(signals.sparkSession, lloyd_step(model, stats), stats).where("weight > 0")
    return means.select(array_to_vector("center").alias("features"), "weight")


def kmeans_fits(
    signals: DataFrame,
    ks: list[int],
    max_iter: int = 100,
    tol: float = 1e-4,
    seed: int = 0,
    parallelism: int = 8,
) -> dict[int, Centres]:
    """Fit one k-means model per k.

    Each starts with ``pyspark.ml`` (k-means|| start): with one step on the
    signals or, where there are many, with a fit to the means of groups of them.
    These run as concurrent Spark jobs from a few driver threads, on vectors
    that are cached once. All further steps are taken on all signals and are
    shared: one pass advances all models, so a sweep takes as many passes as
    its slowest fit alone.
    """
    means = group_means(signals)
    steps = min(max_iter, 1 if means is None else START_STEPS)
    features = (signals.select(array_to_vector("signal").alias("features")) if means is None else means.coalesce(1)).persist()
    try:
        features.count()
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
            starts = list(pool.map(lambda k: ml_fit(features, k, steps, tol, seed), ks))
    finally:
        features.unpersist()
    models = [Centres(np.arange(len(c), dtype=np.int32), c, np.ones(len(c))) for c in starts]
    return dict(zip(ks, finish_fits(signals, models, max_iter - 1, tol)))


def centres_frame(
    spark: SparkSession, model: Centres, stats: ClusterStats | None = None
) -> DataFrame:
    """A model table; with statistics, weights are member counts."""
    weights = stats.counts.astype(float) if stats is not None else model.weights
    rows = [
        (int(i), [float(v) for v in c], float(w))
        for i, c, w in zip(model.ids, model.matrix, weights)
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def kmeans_fit(
    signals: DataFrame, k: int, max_iter: int = 100, tol: float = 1e-4, seed: int = 0
) -> DataFrame:
    """Fit k centres; rows ``cluster_id, center, size, cost``.

    ``size`` counts the signals nearest to each centre (ties to the lowest id)
    and ``cost`` is the total squared distance to the returned centres.
    """
    spark = signals.sparkSession
    signals = signals.select("signal").persist()
    try:
        model = kmeans_fits(signals, [k], max_iter, tol, seed)[k]
        (stats,) = cluster_stats(signals, [model])
    finally:
        signals.unpersist()
    return fit_rows(spark, model, stats)


def fit_rows(spark: SparkSession, model: Centres, stats: ClusterStats) -> DataFrame:
    rows = [
        (int(i), [float(v) for v in c], int(n), stats.cost)
        for i, c, n in zip(model.ids, model.matrix, stats.counts)
    ]
    return spark.createDataFrame(
        rows, "cluster_id int, center array<double>, size bigint, cost double"
    )


def kmeans_cost(signals: DataFrame, models: dict[str, DataFrame], dim: int) -> list[tuple]:
    """Cost of several models over the same ``dim``-long signals in one pass.

    Returns ``(name, cost, n_signals, n_centres)`` per model. A model whose
    centres are not ``dim`` long cannot score the signals: its cost is NULL.
    """
    names = list(models)
    centres = [collect_model(models[n]) for n in names]
    signals = signals.select("signal").persist()
    try:
        n_signals = signals.count()
        stats = cluster_stats(signals, centres)
    finally:
        signals.unpersist()
    return [
        (name, s.cost if c.dim == dim else None, n_signals, c.k)
        for name, c, s in zip(names, centres, stats)
    ]


@dataclass(frozen=True)
class Sweep:
    """One fitted model per k with its exact cost."""

    models: dict[int, Centres]
    costs: dict[int, float]

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(k, self.costs[k], self.models[k].k) for k in sorted(self.models)]
        return spark.createDataFrame(rows, "k int, cost double, n_centres int")


def k_sweep(
    signals: DataFrame, k_min: int = 5, k_max: int = 20, **fit
) -> Sweep:
    """Fit and cost one model per k in ``[k_min, k_max)``.

    Costs of all k are computed in one pass over the signals, each against its
    own model's centres.
    """
    ks = list(range(k_min, k_max))
    if not ks:
        return Sweep({}, {})
    models = kmeans_fits(signals, ks, **fit)
    stats = cluster_stats(signals, [models[k] for k in ks])
    return Sweep(models, {k: s.cost for k, s in zip(ks, stats)})


SWEEP_SCHEMA = "k int, cost double, centres array<struct<cluster_id: int, center: array<double>>>"


def store_sweep(spark: SparkSession, sweep: Sweep, path: str) -> str:
    """Store each k's cost and centres as one row of one file, so that all appear together or none; returns the path."""
    rows = [
        (k, sweep.costs[k], [(int(i), [float(v) for v in c]) for i, c in zip(m.ids, m.matrix)])
        for k, m in sorted(sweep.models.items())
    ]
    spark.createDataFrame(rows, SWEEP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_sweep(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SWEEP_SCHEMA).parquet(path)


def sweep_model(stored: DataFrame, k: int) -> Centres:
    """The model of one k of a stored sweep."""
    rows = stored.where(F.col("k") == k).select(F.inline("centres"))
    return collect_model(rows.withColumn("weight", F.lit(1.0)))


def elbow_curve(sweep: DataFrame) -> DataFrame:
    """``cost_ratio = cost(k) / cost(k-1)`` along a sweep ordered by k.

    The first k has ratio 0 (its previous cost counts as infinite); after a
    cost of 0 the ratio is NULL. A sweep has one row per k, so ordering it in
    a single window is cheap.
    """
    prev = F.lag("cost").over(Window.orderBy("k"))
    ratio = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("cost"), prev))
    return sweep.select("k", "cost", ratio.cast("double").alias("cost_ratio"))


def elbow_choice(curve: DataFrame, boundary: float = 0.8) -> int | None:
    """The smallest k whose ratio is strictly above the boundary, or None."""
    row = curve.where(F.col("cost_ratio") > F.lit(float(boundary))).agg(F.min("k")).first()
    return None if row is None else row[0]


def fallback_sample(signals: DataFrame, seed: int = 0) -> DataFrame:
    """One training signal drawn with the seed, as a one-centre model.

    The draw orders by a hash of (seed, signal_id), so it depends only on the
    data and the seed, not on how the data is split, and any line can win.
    ``orderBy(...).limit(1)`` keeps one row per task before the merge.
    """
    order = F.xxhash64(F.lit(int(seed)), F.col("signal_id"))
    return (
        signals.orderBy(order, F.col("signal_id"))
        .limit(1)
        .select(F.lit(0).alias("cluster_id"), "signal_id", F.col("signal").alias("center"))
    )


def elbow_select(
    signals: DataFrame, sweep: Sweep, curve: DataFrame, boundary: float = 0.8, seed: int = 0
) -> tuple[int | None, Centres | None, DataFrame]:
    """The chosen k and its centres, or the one-signal fallback.

    Returns ``(chosen_k, centres, frame)`` where ``frame`` has rows
    ``chosen_k, is_fallback, cluster_id, center``. With no winning k (or an
    empty range) ``chosen_k`` is None and the model is one drawn signal.
    """
    spark = signals.sparkSession
    k = elbow_choice(curve, boundary) if sweep.models else None
    if k is not None:
        model = sweep.models[k]
        rows = [(k, False, int(i), [float(v) for v in c]) for i, c in zip(model.ids, model.matrix)]
        frame = spark.createDataFrame(
            rows, "chosen_k int, is_fallback boolean, cluster_id int, center array<double>"
        )
        return k, model, frame
    drawn = fallback_sample(signals, seed)
    frame = drawn.select(
        F.lit(None).cast("int").alias("chosen_k"),
        F.lit(True).alias("is_fallback"),
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "center",
    )
    row = drawn.first()
    centres = (
        None
        if row is None
        else Centres(np.zeros(1, dtype=np.int32), np.array([row["center"]]), np.ones(1))
    )
    return None, centres, frame
