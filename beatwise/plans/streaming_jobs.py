"""Streaming jobs over a folder of stored tables, one function per query.

The stored ``ekg_records`` table is read as a file topic: a streaming source
with the columns of a topic read. Each job runs its stream to the end of the
available data, writing below a new folder under the session's checkpoint
root, and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.online import online_kmeans_update as fold_batch
from beatwise.operators.online import random_centres
from beatwise.operators.settings import run_config_check
from beatwise.plans import inputs
from beatwise.plans.training_jobs import batch_train_model
from beatwise.session import job_dir
from beatwise.sources.models import collect_model
from beatwise.sources.records import RECORD_ID, key_text, message_decode
from beatwise.sources.tables import read_table, table_path
from beatwise.streaming import aggregates, detect, merge, train
from beatwise.streaming.runner import run_batches
from beatwise.streaming.source import dedupe_stream, stream_source

log = logging.getLogger(__name__)

ID = RECORD_ID


def _topic_path(tables: str) -> str:
    return table_path(tables, "ekg_records")


# ---- detection -----------------------------------------------------------


def stream_source_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The scoring topic read as a stream from the earliest offset, each record once."""
    out = job_dir(spark, "stream-source")
    stream = dedupe_stream(stream_source(spark, inputs.SCORING_TOPIC, _topic_path(tables)))
    rows = stream.select(*ID, key_text(F.col("key")).alias("key"), "value", "timestamp")

    def keep(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out}/records")
        )

    run_batches(rows, keep, f"{out}/_checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{out}/records").select(*ID, "key", "value", "timestamp")


def _detect(spark: SparkSession, tables: str, model_name: str) -> detect.DetectionOutput:
    return detect.detect_stream(
        spark,
        _topic_path(tables),
        inputs.model(spark, tables, model_name),
        job_dir(spark, "detect"),
        topic=inputs.SCORING_TOPIC,
        threshold=inputs.THRESHOLD,
    )


def detect_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts of every valid scoring-topic record against 'frozen_a', as stored."""
    out = _detect(spark, tables, inputs.FROZEN_MODEL)
    return detect.read_verdicts(spark, out).select(
        *ID, "msg_time", "cluster_id", "distance", "is_anomaly", "verdict"
    )


def stream_detect(spark: SparkSession, tables: str) -> DataFrame:
    """The scoring topic scored as a stream against 'frozen_b'."""
    out = _detect(spark, tables, "frozen_b")
    return detect.read_verdicts(spark, out).select(
        *ID, "key", "record_time", "cluster_id", "distance", "is_anomaly"
    )


def stream_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first decoded rows of each micro-batch, shown while all rows are scored."""
    out = _detect(spark, tables, inputs.FROZEN_MODEL)
    return spark.read.schema(detect.PREVIEW_SCHEMA).parquet(out.preview).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), *detect.PREVIEW_COLUMNS
    )


def structured_stream_console(spark: SparkSession, tables: str) -> DataFrame:
    """Every scoring-topic record parsed into timestamp text and values."""
    table = aggregates.console_stream(
        spark, _topic_path(tables), job_dir(spark, "console"), inputs.SCORING_TOPIC
    )
    columns = "topic string, partition int, offset bigint, timestamp string, signal_values array<double>, n_values int"
    return spark.read.schema(columns).parquet(table).drop("batch_id")


def stream_verdict_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts of rejected, normal and anomalous scoring-topic records."""
    return aggregates.run_aggregate(
        spark,
        _topic_path(tables),
        inputs.model(spark, tables),
        job_dir(spark, "verdict-counts"),
        aggregates.verdict_counts,
        ["outcome"],
    )


def anomalies_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Scored beats and anomalies per minute of send time, late ones included."""
    return aggregates.run_aggregate(
        spark,
        _topic_path(tables),
        inputs.model(spark, tables),
        job_dir(spark, "per-minute"),
        aggregates.per_minute,
        ["window_start"],
    )


def anomaly_rate_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per monitor, the anomaly share in 10-minute windows sliding by 5 minutes."""
    return aggregates.run_aggregate(
        spark,
        _topic_path(tables),
        inputs.model(spark, tables),
        job_dir(spark, "rate-window"),
        aggregates.rate_windows,
        ["key", "window_start"],
        dedupe=False,
    ).select("key", "window_start", "window_end", "n_scored", "n_anomalies", "rate")


def verdict_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts upserted by record key, so redeliveries leave one row each."""
    target = merge.merge_stream(
        spark,
        _topic_path(tables),
        inputs.model(spark, tables),
        job_dir(spark, "verdict-merge"),
        topic=inputs.SCORING_TOPIC,
        threshold=inputs.THRESHOLD,
    )
    return merge.read_merged(spark, target).select(
        *ID, "cluster_id", "distance", "is_anomaly"
    )


# ---- online training -----------------------------------------------------


def online_kmeans_update(spark: SparkSession, tables: str) -> DataFrame:
    """All valid normal-topic beats folded into 'warm_start' as one batch."""
    batch = message_decode(
        inputs.records(spark, tables).where(F.col("topic") == inputs.TRAINING_TOPIC)
    )
    model, _ = fold_batch(batch.select("signal"), inputs.model(spark, tables, "warm_start"), 1.0)
    rows = [
        (int(i), [float(v) for v in c], float(w))
        for i, c, w in zip(model.ids, model.matrix, model.weights)
    ]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, weight double")


def _warm_trainer(spark: SparkSession, tables: str) -> train.OnlineTrainer:
    return train.train_stream(
        spark,
        _topic_path(tables),
        job_dir(spark, "stream-train"),
        collect_model(inputs.model(spark, tables, "warm_start")),
        decay=0.5,
        bucket_seconds=60,
        topic=inputs.TRAINING_TOPIC,
    )


def stream_train(spark: SparkSession, tables: str) -> DataFrame:
    """'warm_start' trained online with decay 0.5 in one-minute batches."""
    return train.final_model(_warm_trainer(spark, tables))


def online_model_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of the online model, one per one-minute batch."""
    return train.model_history(_warm_trainer(spark, tables))


def online_train_model(
    spark: SparkSession,
    tables: str,
    k: int = 20,
    dim: int = 188,
    decay: float = 1.0,
    weight: float = 1.0,
    seed: int = 0,
    batch_seconds: int = 1,
    state_dir: str | None = None,
    training_seconds: float | None = None,
) -> DataFrame:
    """k-means trained online from seeded random centres on the normal topic.

    Model state is versioned below ``state_dir`` after every batch; the final
    model is written there as a table and returned. By default training takes
    every record available; with ``training_seconds`` it runs live and stops
    after that time, folding what has arrived. Fails if training saw no valid
    signal.
    """
    state_dir = state_dir or job_dir(spark, "online-train")
    trainer = train.train_stream(
        spark,
        _topic_path(tables),
        state_dir,
        random_centres(k, dim, weight, seed),
        decay=decay,
        bucket_seconds=batch_seconds,
        topic=inputs.TRAINING_TOPIC,
        duration_seconds=training_seconds,
    )
    model = train.final_model(trainer)
    model.write.mode("overwrite").parquet(f"{state_dir}/final_model")
    return spark.read.parquet(f"{state_dir}/final_model")


# ---- end to end ----------------------------------------------------------


def train_and_detect(spark: SparkSession, tables: str, run_id: int = 501) -> DataFrame:
    """Train as a settings row says, then score the scoring topic as a stream.

    The settings are checked first; an unknown mode fails before any data is
    read. Basic mode sweeps k with the elbow rule on the normal CSV files;
    streaming mode trains online from the normal topic. The model is written,
    its centres logged, and the verdicts written split by outcome.
    """
    settings = run_config_check(read_table(spark, tables, "run_configs")).where(
        F.col("run_id") == run_id
    ).first()
    if settings is None:
        raise ValueError(f"no settings row {run_id}")
    if settings["mode"] not in ("basic", "streaming"):
        raise ValueError(f"unknown clustering mode {settings['mode']!r}")
    if not settings["is_valid"]:
        raise ValueError(f"settings {run_id} are invalid: {settings['error']}")
    out = job_dir(spark, "train-and-detect")
    if settings["mode"] == "basic":
        model = batch_train_model(
            spark,
            tables,
            k_min=settings["min_k"],
            k_max=settings["max_k"],
            boundary=settings["boundary_ratio"],
            out_dir=f"{out}/training",
        ).select("cluster_id", "center", F.col("size").cast("double").alias("weight"))
    else:
        model = online_train_model(
            spark, tables, batch_seconds=settings["batch_duration"], state_dir=f"{out}/training"
        )
    centres = collect_model(model)
    log.info("Scoring topic %s against %d centres", inputs.SCORING_TOPIC, centres.k)
    for i, c in zip(centres.ids, centres.matrix):
        log.info("Centre %d: %s", i, c.tolist())
    result = detect.detect_stream(
        spark,
        _topic_path(tables),
        centres,
        f"{out}/detection",
        threshold=settings["threshold"],
    )
    return detect.read_verdicts(spark, result).select(
        *ID, "cluster_id", "distance", "is_anomaly"
    )
