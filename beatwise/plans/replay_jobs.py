"""Streaming jobs over a topic delivered in slices: stopped and resumed, audited, and retrained night by night.

A stored topic is one batch of files, which a stream would read at once. To
have it arrive bit by bit, and late, it is delivered again as slices of record
time, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.online import random_centres
from beatwise.operators.scoring import nearest_version
from beatwise.plans import inputs
from beatwise.session import job_dir
from beatwise.sources.models import collect_model
from beatwise.sources.records import RECORD_ID, dedupe_records, message_decode
from beatwise.streaming import detect, train

SLICES = 4


def deliver_in_slices(
    records: DataFrame, target: str, slices: int = SLICES, newest_first: bool = False
) -> int:
    """Write records to a file topic in slices of record time, one after the other.

    The slices hold about as many records each. Returns how many files a
    micro-batch has to take for about one slice each.
    """
    time = F.unix_micros("timestamp")
    inner = records.select(time.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.01)
    of = sum((F.when(time > int(cut), 1).otherwise(0) for cut in inner), F.lit(0))
    for i in reversed(range(slices)) if newest_first else range(slices):
        records.where(of == i).write.mode("append").parquet(target)
    files = len(records.sparkSession.read.schema(records.schema).parquet(target).inputFiles())
    return max(1, -(-files // slices))


def _delivered(spark: SparkSession, tables: str, topic: str, root: str, newest_first: bool) -> tuple[str, int]:
    records = inputs.records(spark, tables).where(F.col("topic") == topic)
    return f"{root}/topic", deliver_in_slices(records, f"{root}/topic", newest_first=newest_first)


def detect_stream_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Detection stopped after two micro-batches and resumed from its checkpoint."""
    root = job_dir(spark, "detect-resume")
    source, files = _delivered(spark, tables, inputs.SCORING_TOPIC, root, newest_first=False)
    run = {"source": source, "model": inputs.model(spark, tables), "out_dir": f"{root}/out", "max_files_per_trigger": files}
    detect.detect_stream(spark, **run, stop_after_batches=2)
    result = detect.detect_stream(spark, **run)
    return detect.read_verdicts(spark, result).select(*RECORD_ID, "cluster_id", "distance", "is_anomaly")


def online_train_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Online training on slices that arrive newest first, stopped after two micro-batches and resumed."""
    root = job_dir(spark, "train-resume")
    source, files = _delivered(spark, tables, inputs.TRAINING_TOPIC, root, newest_first=True)
    run = {"source": source, "state_dir": f"{root}/state", "init": random_centres(20, 188, 1.0, 0), "max_files_per_trigger": files}
    train.train_stream(spark, **run, stop_after_batches=2, finished=False)
    return train.final_model(train.train_stream(spark, **run))


def detection_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What detection stored against what the topic holds, per partition, with the newest records delivered first."""
    root = job_dir(spark, "detection-audit")
    source, files = _delivered(spark, tables, inputs.SCORING_TOPIC, root, newest_first=True)
    out = detect.detect_stream(
        spark, source, inputs.model(spark, tables), f"{root}/out", threshold=inputs.THRESHOLD, max_files_per_trigger=files
    )
    records = inputs.records(spark, tables).where(F.col("topic") == inputs.SCORING_TOPIC)
    return detect.audit(records, detect.read_verdicts(spark, out), detect.read_quarantine(spark, out))


def nightly_retrain_detect(spark: SparkSession, tables: str) -> DataFrame:
    """Every scoring-topic beat against the model trained up to the night before it.

    Each day's training signals are one bucket of online training, so a model
    version stands for a day. A beat takes the newest version from before its day.
    """
    day = 24 * 60 * 60
    trainer = train.OnlineTrainer(spark, job_dir(spark, "nightly"), collect_model(inputs.model(spark, tables, "warm_start")))
    records = inputs.records(spark, tables)
    bucket = train.time_bucket(day, "record_time").alias("bucket")
    signals = message_decode(records.where(F.col("topic") == inputs.TRAINING_TOPIC))
    trainer.stage(signals.select(bucket, "signal", *RECORD_ID), 0)
    trainer.fold_pending(finished=True)
    beats = inputs.topic_signals(spark, tables).select(*RECORD_ID, bucket, "signal")
    scored = nearest_version(beats, trainer.start(), trainer.versions())
    return dedupe_records(scored).select(
        *RECORD_ID,
        F.date_from_unix_date(F.col("version_bucket").cast("int")).alias("trained_through"),
        "cluster_id",
        "distance",
        (F.col("distance") > inputs.THRESHOLD).alias("is_anomaly"),
    )
