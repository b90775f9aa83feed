"""Testing models on beats that they never saw.

Signals are dealt into folds by file, since a file holds copies and close
relatives of its beats. One model per fold and k is fitted to the signals of
all other folds. All of them advance together: each step of the fit is one
pass over the signals, however many folds and k there are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.operators.scoring import model_distances
from beatwise.operators.training import Sweep, cluster_stats, elbow_curve, elbow_select, finish_fits, ml_fit
from beatwise.sources.models import Centres

RESULT = (
    "fold int, centers array<array<double>>, n_train bigint, n_normal bigint, "
    "n_false_alarms bigint, n_abnormal bigint, n_detected bigint"
)


def file_folds(signals: DataFrame, folds: int, path: str) -> DataFrame:
    """The fold of every ``file_name``: its place in the order of names, modulo ``folds``.

    Names are sorted in ranges and counted per range, so no task sees them
    all. They are stored below ``path`` on the way, because ranges may be cut
    elsewhere when a lost part is computed again.
    """
    spark = signals.sparkSession
    names = signals.select("file_name").distinct().repartitionByRange("file_name").sortWithinPartitions("file_name")
    # The upper bits of the id number the range, the lower 33 the row in it.
    names.select("file_name", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    stored = spark.read.schema("file_name string, id long").parquet(path)
    part = F.shiftright("id", 33)
    sizes = sorted(map(tuple, stored.groupBy(part.alias("part")).count().collect()))
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    place = F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.withColumn("part", part).join(starts, "part").select("file_name", (place % folds).cast("int").alias("fold"))


def held_out_fits(
    signals: DataFrame, pairs: list[tuple[int, int]], max_iter: int = 100, tol: float = 1e-4, seed: int = 0, parallelism: int = 8
) -> dict[tuple[int, int], tuple[Centres, float]]:
    """Model and cost for each pair of a left-out fold and a k.

    ``signals`` has ``fold`` and ``signal``. Every model gets its k-means||
    start from a fit of one step; those without the same fold share the cached
    vectors of the others. Then all take their steps in shared passes, until no
    centre of theirs moves by more than ``tol``.
    """
    models = {}
    features = signals.select("fold", array_to_vector("signal").alias("features")).persist()
    try:
        features.count()

        for fold in sorted({f for f, _ in pairs}):
            others = features.where(F.col("fold") != fold).persist()
            ks = [k for f, k in pairs if f == fold]
            try:
                others.count()
                with ThreadPoolExecutor(parallelism) as pool:
                    starts = pool.map(lambda k: ml_fit(others, k, 1, tol, seed), ks)
                    models |= {(fold, k): Centres(np.arange(len(m), dtype=np.int32), m, np.ones(len(m))) for k, m in zip(ks, starts)}
            finally:
                others.unpersist()
    finally:
        features.unpersist()
    left_out = [f for f, _ in pairs]
    models = dict(zip(pairs, finish_fits(signals, [models[p] for p in pairs], max_iter - 1, tol, left_out)))
    costs = cluster_stats(signals, [models[p] for p in pairs], left_out=left_out)
    return {p: (models[p], s.cost) for p, s in zip(pairs, costs)}


def holdout_evaluation(
    normal: DataFrame, abnormal: DataFrame, ks: range, boundary: float = 0.8, threshold: float = 2.0, seed: int = 0, **fit
) -> DataFrame:
    """Per fold: the model of the other folds, and what it flags.

    ``normal`` has ``fold``, ``signal_id`` and ``signal``; ``abnormal`` has a
    ``signal``. k is chosen by the elbow rule, and without a winner the model
    is one drawn training signal. False alarms are flagged signals of the fold
    itself, detections flagged abnormal ones. A fold without held-out or
    without training signals gives no row.
    """
    spark = normal.sparkSession
    normal = normal.select("fold", "signal_id", "signal").persist()
    try:
        sizes = {r["fold"]: r["count"] for r in normal.groupBy("fold").count().collect()}
        folds = sorted(sizes) if len(sizes) > 1 else []
        if not folds:
            return spark.createDataFrame([], RESULT)
        fits = held_out_fits(normal, [(f, k) for f in folds for k in ks], seed=seed, **fit)
        chosen = []
        for f in folds:
            sweep = Sweep({k: fits[f, k][0] for k in ks}, {k: fits[f, k][1] for k in ks})
            training = normal.where(F.col("fold") != f)
            chosen.append(elbow_select(training, sweep, elbow_curve(sweep.frame(spark)), boundary, seed)[1])
        rows = normal.select("fold", "signal").unionAll(abnormal.select(F.lit(-1).alias("fold"), "signal"))
        flagged = [F.count_if(F.col("distances")[i] > threshold) for i in range(len(folds))]
        counts = model_distances(rows, chosen).groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.array(*flagged).alias("flagged"))
        found = {r["fold"]: (r["n"], r["flagged"]) for r in counts.collect()}
    finally:
        normal.unpersist()
    n_abnormal, detected = found.get(-1, (0, [0] * len(folds)))
    total = sum(sizes.values())
    return spark.createDataFrame(
        [
            (f, model.matrix.tolist(), total - sizes[f], sizes[f], found[f][1][i], n_abnormal, detected[i])
            for i, (f, model) in enumerate(zip(folds, chosen))
        ],
        RESULT,
    )
