"""Shared inputs of the jobs: signals, models and scores read from stored tables.

A folder of tables holds ``ekg_records`` (stream records), ``beat_lines`` (CSV
lines), ``centre_sets`` (stored models) and ``run_configs`` (run settings),
each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.scoring import anomaly_flag, nearest_center
from beatwise.sources.csv_lines import DIMENSION, csv_label_split, csv_signal_scan, training_lines
from beatwise.sources.models import load_model
from beatwise.sources.records import RECORD_ID, decode_messages, dedupe_records, key_text
from beatwise.sources.tables import read_table

SCORING_TOPIC = "ekg-stream"
TRAINING_TOPIC = "normal-ekg-stream"
FROZEN_MODEL = "frozen_a"
THRESHOLD = 2.0


def records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ekg_records")


def beat_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "beat_lines")


def centre_sets(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "centre_sets")


def model(spark: SparkSession, tables: str, name: str = FROZEN_MODEL) -> DataFrame:
    return load_model(centre_sets(spark, tables), name)


def topic_rows(spark: SparkSession, tables: str, topic: str = SCORING_TOPIC) -> DataFrame:
    """Every record of one topic, decoded; ``signal`` is NULL where invalid.

    The topic filter is pushed into the parquet scan.
    """
    decoded = decode_messages(records(spark, tables).where(F.col("topic") == topic), DIMENSION)
    return decoded.select(
        *RECORD_ID,
        key_text(F.col("key")).alias("key"),
        "msg_time",
        F.col("timestamp").alias("record_time"),
        "reason",
        "signal",
    )


def topic_signals(spark: SparkSession, tables: str, topic: str = SCORING_TOPIC) -> DataFrame:
    """Valid decoded signals of one topic, copies not yet removed."""
    return topic_rows(spark, tables, topic).where(F.col("reason").isNull()).drop("reason")


def scored_topic(
    spark: SparkSession,
    tables: str,
    model_name: str = FROZEN_MODEL,
    threshold: float = THRESHOLD,
    topic: str = SCORING_TOPIC,
    keep_signal: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Every valid record of a topic once, scored and flagged.

    Records are scored before invalid ones are dropped: the scoring step is
    opaque to the optimizer, so the validity filter stays above it instead of
    being pushed beneath the decoding (which would decode every message
    twice). Copies are removed last, when rows are narrow; a ``where``
    condition on the scored rows is applied before that, so only the rows a
    caller needs are shuffled (copies are identical, so this is exact).
    """
    scored = nearest_center(topic_rows(spark, tables, topic), model(spark, tables, model_name), keep_signal=keep_signal)
    scored = anomaly_flag(scored.where(F.col("reason").isNull()).drop("reason"), threshold)
    if where is not None:
        scored = scored.where(where)
    return dedupe_records(scored)


def csv_signals(spark: SparkSession, tables: str, prefix: str | None = None) -> DataFrame:
    lines = beat_lines(spark, tables)
    if prefix is not None:
        lines = training_lines(lines, prefix)
    return csv_signal_scan(lines, DIMENSION)


def training_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines of the normal files: the k-means training set."""
    return csv_signals(spark, tables, "normal/")


def labelled_signals(spark: SparkSession, tables: str) -> DataFrame:
    return csv_label_split(beat_lines(spark, tables), DIMENSION)
