"""Jobs that compare models: on beats they never saw, between runs, and before one replaces another."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beatwise.operators import holdout, training as tr
from beatwise.operators.scoring import model_distances, nearest_centers
from beatwise.operators.settings import run_config_check
from beatwise.plans import inputs
from beatwise.plans.streaming_jobs import online_train_model
from beatwise.plans.training_jobs import FIT
from beatwise.session import job_dir
from beatwise.sources.models import Centres, collect_model
from beatwise.sources.records import RECORD_ID, dedupe_records, message_decode
from beatwise.sources.tables import read_table

log = logging.getLogger(__name__)

# Most runs compared at once: each one's settings and model are held by the driver.
MAX_RUNS = 10_000

RUN_SCHEMA = (
    "run_id bigint, error string, n_centres int, centers array<array<double>>, n_scored bigint, n_anomalies bigint"
)


def holdout_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """False alarms and detections of models tested on normal files they weren't trained on, in five folds."""
    beats = inputs.labelled_signals(spark, tables).select("file_name", "signal_id", "signal").persist()
    try:
        normal = beats.where(F.col("file_name").startswith("normal/"))
        folds = holdout.file_folds(normal, 5, f"{job_dir(spark, 'holdout')}/files")
        abnormal = beats.where(F.col("file_name").startswith("abnormal/"))
        return holdout.holdout_evaluation(normal.join(folds, "file_name"), abnormal, range(5, 10), 0.8, inputs.THRESHOLD, **FIT)
    finally:
        beats.unpersist()


def _ks(run: Row) -> range:
    return range(max(run["min_k"], 1), run["max_k"])


def _trained_in_batch(spark: SparkSession, tables: str, path: str, runs: list[Row]) -> dict[tuple, Centres | None]:
    """The model of each k range and boundary on one folder; a k that several runs try is fitted once."""
    signals = inputs.csv_signals(spark, tables, path).persist()
    try:
        if signals.isEmpty():
            return {}
        ks = sorted({k for r in runs for k in _ks(r)})
        models = tr.kmeans_fits(signals, ks, **FIT) if ks else {}
        costs = {k: s.cost for k, s in zip(ks, tr.cluster_stats(signals, [models[k] for k in ks]))} if ks else {}
        chosen = {}
        for ks, boundary in {(_ks(r), r["boundary_ratio"]) for r in runs}:
            sweep = tr.Sweep({k: models[k] for k in ks}, {k: costs[k] for k in ks})
            chosen[ks, boundary] = tr.elbow_select(signals, sweep, tr.elbow_curve(sweep.frame(spark)), boundary)[1]
        return chosen
    finally:
        signals.unpersist()


def _train_runs(spark: SparkSession, tables: str, runs: list[Row], live: bool) -> dict[int, Centres | None]:
    """The model of every run; runs with equal training settings share one."""
    models = {}
    basic = [r for r in runs if r["mode"] == "basic"]
    for path in sorted({r["normal_path"] for r in basic}):
        own = [r for r in basic if r["normal_path"] == path]
        chosen = _trained_in_batch(spark, tables, path, own)
        models |= {r["run_id"]: chosen.get((_ks(r), r["boundary_ratio"])) for r in own}
    online = {}
    for r in runs:
        if r["mode"] == "streaming":
            wait = r["training_duration"] if live else None
            key = r["batch_duration"], wait
            if key not in online:
                online[key] = collect_model(online_train_model(spark, tables, batch_seconds=key[0], training_seconds=wait))
            models[r["run_id"]] = online[key]
    for run_id, model in models.items():
        log.info("Run %s: %d clusters", run_id, model.k if model else 0)
        for i, c in zip(model.ids, model.matrix) if model else ():
            log.info("Run %s, centre %d: %s", run_id, i, c.tolist())
    return models


def _topic_counts(spark: SparkSession, tables: str, topic: str | None, runs: list[Row], models: dict[int, Centres]) -> dict[int, tuple]:
    """Scored beats and anomalies of each run on one topic, which is decoded and scored once for all of them."""
    distinct = list({id(models[r["run_id"]]): models[r["run_id"]] for r in runs}.values())
    place = {id(m): i for i, m in enumerate(distinct)}
    scored = model_distances(inputs.topic_rows(spark, tables, topic).select(*RECORD_ID, "reason", "signal"), distinct)
    scored = dedupe_records(scored.where(F.col("reason").isNull()))
    cells = sorted({(place[id(models[r["run_id"]])], r["threshold"]) for r in runs})
    flagged = [F.count_if(F.col("distances")[i] > F.lit(t)) for i, t in cells]
    n, counts = scored.agg(F.count(F.lit(1)), F.array(*flagged)).first()
    return {r["run_id"]: (n, counts[cells.index((place[id(models[r["run_id"]])], r["threshold"]))]) for r in runs}


def compare_runs(spark: SparkSession, tables: str, live: bool = False) -> DataFrame:
    """Every stored run's model and the anomalies that it finds in the run's topic.

    All settings are checked before anything is trained; a run with an error
    only reports it. Runs with equal training settings are trained once, and
    each topic is scored once against all models. A run whose folder has no
    valid signal has no centres and scores nothing. With ``live``, online
    training waits for new records for each run's training duration; by
    default it takes what is stored.
    """
    checked = run_config_check(read_table(spark, tables, "run_configs"), "topic", "normal_path")
    runs = checked.limit(MAX_RUNS + 1).collect()
    if len(runs) > MAX_RUNS:
        raise ValueError(f"at most {MAX_RUNS} runs can be compared at once")
    valid = [r for r in runs if r["is_valid"]]
    models = _train_runs(spark, tables, valid, live)
    counts = {}
    ready = [r for r in valid if models[r["run_id"]] is not None]
    for topic in {r["topic"] for r in ready}:
        counts |= _topic_counts(spark, tables, topic, [r for r in ready if r["topic"] == topic], models)
    rows = []
    for r in runs:
        model = models.get(r["run_id"])
        found = (model.k, model.matrix.tolist(), *counts[r["run_id"]]) if model else (None,) * 4
        rows.append((r["run_id"], r["error"], *found))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def model_swap_impact(spark: SparkSession, tables: str, old: str = "frozen_a", new: str = "frozen_b") -> DataFrame:
    """Beats of the scoring topic whose verdict changes when the new model replaces the old one."""
    rows = inputs.topic_rows(spark, tables).select(*RECORD_ID, "key", "reason", "signal")
    rows = nearest_centers(rows, {"old": inputs.model(spark, tables, old), "new": inputs.model(spark, tables, new)})
    before, after = (F.col(f"{name}_distance") > inputs.THRESHOLD for name in ("old", "new"))
    changed = rows.where(F.col("reason").isNull() & (before != after))
    return dedupe_records(changed).select(
        *RECORD_ID,
        "key",
        F.when(after, "raised").otherwise("cleared").alias("change"),
        "old_cluster_id",
        "old_distance",
        "new_cluster_id",
        "new_distance",
    )


def online_vs_batch_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from each centre trained online to the nearest one trained in batch, on the same normal beats."""
    online = collect_model(online_train_model(spark, tables))
    records = inputs.records(spark, tables).where(F.col("topic") == inputs.TRAINING_TOPIC)
    identity = F.xxhash64(*RECORD_ID).alias("signal_id")
    signals = message_decode(records).select(identity, "signal").persist()
    try:
        sweep = tr.k_sweep(signals, 5, 10, **FIT)
        _, batch, _ = tr.elbow_select(signals, sweep, tr.elbow_curve(sweep.frame(spark)), 0.8, 0)
    finally:
        signals.unpersist()
    apart = np.linalg.norm(online.matrix[:, None] - batch.matrix[None], axis=2)
    nearest = apart.argmin(axis=1)
    whole = batch.matrix.tolist()
    rows = [
        (int(i), c.tolist(), float(w), int(j), float(d[j]), whole)
        for i, c, w, j, d in zip(online.ids, online.matrix, online.weights, nearest, apart)
    ]
    return spark.createDataFrame(
        rows,
        "cluster_id int, online_center array<double>, weight double, batch_cluster_id int, distance double, "
        "batch_model array<array<double>>",
    )
