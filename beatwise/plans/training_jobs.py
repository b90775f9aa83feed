"""Batch training jobs over a folder of stored tables, one function per query."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators import training as tr
from beatwise.plans import inputs
from beatwise.session import job_dir
from beatwise.sources import csv_lines
from beatwise.sources.models import collect_model

log = logging.getLogger(__name__)

FIT = {"max_iter": 100, "tol": 1e-4, "seed": 0}


def kmeans_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Six centres fitted to the normal training beats (k-means|| start)."""
    return tr.kmeans_fit(inputs.training_signals(spark, tables), 6, **FIT)


def kmeans_fit_from_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Three Lloyd steps from the 'frozen_a' centres over the training beats."""
    init = collect_model(inputs.model(spark, tables, "frozen_a"))
    ((model, stats, cost),) = tr.kmeans_fit_from_centres(
        inputs.training_signals(spark, tables), init, 3
    )
    rows = [
        (int(i), [float(v) for v in c], int(n), cost)
        for i, c, n in zip(model.ids, model.matrix, stats.counts)
    ]
    return spark.createDataFrame(
        rows, "cluster_id int, center array<double>, size bigint, cost double"
    )


def kmeans_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Cost of every stored model over all valid CSV beats."""
    sets = inputs.centre_sets(spark, tables)
    names = [r[0] for r in sets.select("model_name").distinct().collect()]
    models = {n: inputs.model(spark, tables, n) for n in sorted(names)}
    rows = tr.kmeans_cost(inputs.csv_signals(spark, tables), models, csv_lines.DIMENSION)
    return spark.createDataFrame(
        rows, "model_name string, cost double, n_signals bigint, n_centres int"
    )


def _sweep(spark: SparkSession, tables: str, k_min: int, k_max: int):
    signals = inputs.training_signals(spark, tables).persist()
    return signals, tr.k_sweep(signals, k_min, k_max, **FIT)


def k_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Cost and centre count of one fitted model per k from 5 to 19; the centres are stored with them."""
    signals, sweep = _sweep(spark, tables, 5, 20)
    signals.unpersist()
    path = tr.store_sweep(spark, sweep, job_dir(spark, "k-sweep"))
    return tr.read_sweep(spark, path).select("k", "cost", F.size("centres").alias("n_centres"))


def elbow_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Cost ratio of each k to the k before it, for k from 5 to 19."""
    signals, sweep = _sweep(spark, tables, 5, 20)
    signals.unpersist()
    return tr.elbow_curve(sweep.frame(spark))


def elbow_select(spark: SparkSession, tables: str) -> DataFrame:
    """Centres of the first k whose cost ratio exceeds 0.8, else one drawn beat."""
    signals, sweep = _sweep(spark, tables, 5, 20)
    curve = tr.elbow_curve(sweep.frame(spark))
    _, _, frame = tr.elbow_select(signals, sweep, curve, boundary=0.8, seed=0)
    # The chosen model is model-sized; materialise it before releasing the cache.
    rows = frame.collect()
    signals.unpersist()
    return spark.createDataFrame(rows, frame.schema)


def fallback_sample(spark: SparkSession, tables: str) -> DataFrame:
    """One training beat drawn with seed 0."""
    return tr.fallback_sample(inputs.training_signals(spark, tables), 0)


def k_sweep_fixed_init(spark: SparkSession, tables: str) -> DataFrame:
    """k from 5 to 9 started at the first k beats, 3 Lloyd steps each."""
    signals = inputs.training_signals(spark, tables)
    ks = list(range(5, 10))
    starts = tr.first_signals(signals, max(ks))
    inits = [
        tr.Centres(starts.ids[:k], starts.matrix[:k], starts.weights[:k]) for k in ks
    ]
    results = tr.kmeans_fit_from_centres(signals, inits, 3)
    sweep = spark.createDataFrame(
        [(k, cost) for k, (_, _, cost) in zip(ks, results)], "k int, cost double"
    )
    return tr.elbow_curve(sweep)


def batch_train_model(
    spark: SparkSession,
    tables: str,
    k_min: int = 5,
    k_max: int = 10,
    boundary: float = 0.8,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on the normal CSV files with the elbow rule and store the model.

    Bad lines are written to a quarantine table, the elbow curve and the
    chosen model are written as tables under ``out_dir`` (a new folder below
    the checkpoint root by default), and the centres are logged. Returns one
    row per centre with its member count, the chosen k and the fallback flag.
    """
    out_dir = out_dir or job_dir(spark, "batch-train")
    lines = csv_lines.training_lines(inputs.beat_lines(spark, tables), "normal/")
    # Lines are parsed once; the quarantine and the training set both read the cache.
    parsed = csv_lines.parse_lines(lines).persist()
    csv_lines.rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    signals = csv_lines.valid_signals(parsed).persist()
    signals.count()
    parsed.unpersist()
    try:
        sweep = tr.k_sweep(signals, k_min, k_max, **{**FIT, "seed": seed})
        curve = tr.elbow_curve(sweep.frame(spark))
        curve.write.mode("overwrite").parquet(f"{out_dir}/elbow_curve")
        k, model, _ = tr.elbow_select(signals, sweep, curve, boundary, seed)
        if model is None:
            raise ValueError("no valid training signal")
        (stats,) = tr.cluster_stats(signals, [model])
    finally:
        signals.unpersist()
    tr.centres_frame(spark, model).write.mode("overwrite").parquet(f"{out_dir}/model")
    log.info("Trained %d centres", model.k)
    for i, c in zip(model.ids, model.matrix):
        log.info("Centre %d: %s", i, c.tolist())
    rows = [
        (int(i), [float(v) for v in c], int(n), k, k is None)
        for i, c, n in zip(model.ids, model.matrix, stats.counts)
    ]
    return spark.createDataFrame(
        rows, "cluster_id int, center array<double>, size bigint, chosen_k int, is_fallback boolean"
    )
