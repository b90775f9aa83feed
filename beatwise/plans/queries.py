"""Batch jobs over a folder of stored tables, one function per query.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns a lazy DataFrame; nothing is collected here except small models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators import diagnostics as diag
from beatwise.operators import scoring as sc
from beatwise.operators.settings import run_config_check as check_settings
from beatwise.plans import inputs
from beatwise.sources import csv_lines, records as rec
from beatwise.sources.records import RECORD_ID
from beatwise.sources.tables import read_table

ID = RECORD_ID


def _anomalous_with_key():
    """Only anomalous records of a known monitor feed the per-monitor anomaly jobs."""
    return F.col("is_anomaly") & F.col("key").isNotNull()


# ---- sources -------------------------------------------------------------


def csv_signal_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Valid CSV lines of every file as signals, all 188 fields kept."""
    return inputs.csv_signals(spark, tables)


def csv_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every rejected CSV line with the first reason it fails."""
    return csv_lines.csv_line_quarantine(inputs.beat_lines(spark, tables))


def csv_label_split(spark: SparkSession, tables: str) -> DataFrame:
    """Valid CSV lines with the class field moved to ``label``."""
    return inputs.labelled_signals(spark, tables)


def record_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """One row per stream record with its delivery count."""
    return rec.record_dedupe(inputs.records(spark, tables))


def message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages of both topics as typed signals, each record once."""
    return rec.message_decode(inputs.records(spark, tables))


def message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected stream records with the first reason each fails."""
    return rec.message_quarantine(inputs.records(spark, tables))


def message_decode_float32(spark: SparkSession, tables: str) -> DataFrame:
    """Messages decoded at single precision and widened to double."""
    return rec.message_decode_float32(inputs.records(spark, tables))


def signal_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Records per topic by the length of their signal array."""
    rows = rec.dedupe_records(
        rec.console_rows(inputs.records(spark, tables)).select(*ID, "n_values")
    )
    return rows.groupBy("topic", "n_values").agg(F.count(F.lit(1)).alias("n"))


def records_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct records per topic and monitor key, with first and last arrival."""
    return diag.records_per_key(inputs.records(spark, tables))


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded messages sent more than 300 s before they reached the broker."""
    decoded = rec.message_decode(inputs.records(spark, tables)).drop("signal")
    return diag.late_records(decoded, 300.0).select(
        *ID, "key", "msg_time", "record_time", "lag_seconds"
    )


def run_config_check(spark: SparkSession, tables: str) -> DataFrame:
    """Typed run settings with defaults and the first error per run."""
    return check_settings(read_table(spark, tables, "run_configs"))


# ---- scoring -------------------------------------------------------------


def nearest_center(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest 'frozen_a' centre of every valid scoring-topic signal."""
    return inputs.scored_topic(spark, tables).select(*ID, "cluster_id")


def anomaly_score(spark: SparkSession, tables: str) -> DataFrame:
    """Distance of every scoring-topic signal to its nearest centre."""
    return inputs.scored_topic(spark, tables).select(*ID, "cluster_id", "distance")


def anomaly_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Scores with ``is_anomaly`` (distance strictly above 2.0)."""
    return inputs.scored_topic(spark, tables).select(
        *ID, "cluster_id", "distance", "is_anomaly"
    )


def anomaly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Three-line text report per scored signal."""
    return sc.anomaly_report(inputs.scored_topic(spark, tables), "verdicts", ID)


def _matched(spark: SparkSession, tables: str) -> DataFrame:
    """Scored signals with their own array and their centre's."""
    scored = inputs.scored_topic(spark, tables, keep_signal=True)
    return sc.center_lookup(scored, inputs.model(spark, tables))


def center_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each signal with its own array and its assigned centre's array."""
    return _matched(spark, tables).select(*ID, "cluster_id", "signal", "center")


def correlation_score(spark: SparkSession, tables: str) -> DataFrame:
    """1 minus the Pearson correlation of each signal with its centre."""
    return sc.correlation_score(_matched(spark, tables)).select(*ID, "cluster_id", "corr_distance")


def residual(spark: SparkSession, tables: str) -> DataFrame:
    """Centre minus signal, per position, against the nearest centre."""
    return sc.residual_score(_matched(spark, tables)).select(*ID, "cluster_id", "residual")


def mean_residual(spark: SparkSession, tables: str) -> DataFrame:
    """Signed mean of each signal's residual."""
    return sc.mean_residual(_matched(spark, tables)).select(
        *ID, "cluster_id", "mean_residual"
    )


def signal_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Each signal beside its centre, position by position, with its score."""
    return sc.signal_overlay(_matched(spark, tables), ID)


def detect_csv_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Abnormal CSV beats scored as a batch against 'frozen_a'."""
    signals = inputs.csv_signals(spark, tables, "abnormal/")
    flagged = sc.anomaly_flag(sc.nearest_center(signals, inputs.model(spark, tables)), inputs.THRESHOLD)
    return flagged.select(
        F.col("signal_id").alias("line_id"), "file_name", "line_no", "cluster_id", "distance", "is_anomaly"
    )


# ---- diagnostics ---------------------------------------------------------


def signal_series(spark: SparkSession, tables: str) -> DataFrame:
    """CSV signals unpivoted to one row per sample."""
    return diag.signal_series(inputs.csv_signals(spark, tables))


def center_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored model's centre count and centre waveforms."""
    return diag.center_profiles(inputs.centre_sets(spark, tables))


def cluster_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-centre members, anomalies, distances and cost."""
    return diag.cluster_stats(inputs.scored_topic(spark, tables), inputs.model(spark, tables))


def model_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Each 'frozen_b' centre matched to its nearest 'frozen_a' centre."""
    return diag.model_drift(
        inputs.model(spark, tables, "frozen_b"), inputs.model(spark, tables, "frozen_a")
    )


def top_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 signals farthest from their nearest centre."""
    top = diag.top_anomalies(inputs.scored_topic(spark, tables), 100, ID)
    return top.select("rank", *ID, "key", "cluster_id", "distance")


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly counts at thresholds 0.25, 0.5, ..., 3.0."""
    thresholds = [0.25 * i for i in range(1, 13)]
    return diag.threshold_sweep(inputs.scored_topic(spark, tables), thresholds)


def distance_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles of normal training beats' distances, to calibrate a threshold."""
    scored = sc.nearest_center(inputs.training_signals(spark, tables), inputs.model(spark, tables))
    return diag.distance_quantiles(scored, [0.5, 0.9, 0.95, 0.99, 0.999])


def distance_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Scored signals per distance bin of width 0.1, by flag."""
    return diag.distance_histogram(inputs.scored_topic(spark, tables))


def detection_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly flags of labelled CSV beats against their class field."""
    label = csv_lines.whole_label(F.element_at("signal", -1))
    signals = inputs.csv_signals(spark, tables).select("signal", label.alias("label"))
    flagged = sc.anomaly_flag(sc.nearest_center(signals, inputs.model(spark, tables)), inputs.THRESHOLD)
    return flagged.groupBy("label", "is_anomaly").agg(F.count(F.lit(1)).alias("n"))


def label_leak_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Distances and flags with and without the trailing class field."""
    model = inputs.model(spark, tables)
    lines = inputs.beat_lines(spark, tables)
    parsed = csv_lines.parse_lines(lines).where(F.col("reason").isNull()).select(
        F.col("line_id").alias("signal_id"),
        F.col("values").alias("signal"),
        F.slice("values", 1, csv_lines.DIMENSION - 1).alias("short"),
        csv_lines.whole_label(F.element_at("values", -1)).alias("label"),
    )
    short_model = model.select(
        "cluster_id", F.slice("center", 1, csv_lines.DIMENSION - 1).alias("center"), "weight"
    )
    with_label = sc.nearest_center(parsed, model).withColumnRenamed("cluster_id", "c_with").withColumnRenamed(
        "distance", "d_with"
    )
    both = sc.nearest_center(with_label, short_model, signal_col="short").withColumnRenamed(
        "distance", "d_without"
    )
    t = inputs.THRESHOLD
    return both.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("d_with") > t).alias("n_anomalies_with"),
        F.count_if(F.col("d_without") > t).alias("n_anomalies_without"),
        F.avg("d_with").alias("mean_distance_with"),
        F.avg("d_without").alias("mean_distance_without"),
    )


def anomaly_rate_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Scored beats, anomalies and the anomaly share per monitor key."""
    return diag.rate_per_key(inputs.scored_topic(spark, tables))


def first_anomaly_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Each monitor's earliest anomalous beat."""
    return diag.first_anomaly_per_key(inputs.scored_topic(spark, tables, where=_anomalous_with_key()))


def anomaly_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Each monitor's anomalous beats grouped into episodes split by 60 s gaps."""
    return diag.anomaly_episodes(inputs.scored_topic(spark, tables, where=_anomalous_with_key()), 60)


def duplicate_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Signals that occur on more than one CSV line."""
    return diag.duplicate_signals(inputs.csv_signals(spark, tables))


def distinct_signal_count(spark: SparkSession, tables: str) -> DataFrame:
    """Training signals, distinct ones, and files holding them."""
    return diag.distinct_signal_count(inputs.training_signals(spark, tables))


def model_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Distances of normal-file and abnormal-file beats under every stored model.

    A model that separates the two well gives normal beats small distances
    and abnormal beats large ones; ``share_above`` is the share flagged at
    the 2.0 threshold. Models with 187-long centres score beats without
    their trailing class field.
    """
    signals = inputs.csv_signals(spark, tables).withColumn(
        "file_class", F.regexp_extract("file_name", r"^([^/]*)/", 1)
    )
    sets = inputs.centre_sets(spark, tables)
    names = [r[0] for r in sets.select("model_name").distinct().collect()]
    models = {n: inputs.model(spark, tables, n) for n in names}
    return diag.model_separation(signals, models, inputs.THRESHOLD, "file_class")


def threshold_from_quantile(spark: SparkSession, tables: str, q: float = 0.99) -> DataFrame:
    """A threshold set at a quantile of normal beats' distances, and what it flags.

    The ``q`` quantile of the distances of valid normal-file CSV beats to
    'frozen_a' becomes the threshold; the scoring topic's signals are counted
    above it. One row: the quantile level, the threshold, the normal beats
    used, and the scored signals, anomalies and share at that threshold.
    """
    model = inputs.model(spark, tables)
    normal = sc.nearest_center(inputs.training_signals(spark, tables), model)
    threshold = diag.calibrated_threshold(normal, q)
    n_normal = normal.count()
    scored = inputs.scored_topic(spark, tables)
    summary = diag.flag_summary(scored, threshold if threshold is not None else float("inf"))
    return summary.select(
        F.lit(float(q)).alias("q"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(n_normal).cast("bigint").alias("n_normal"),
        "n_scored",
        "n_anomalies",
        "share",
    )

