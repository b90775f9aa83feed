"""Jobs that turn CSV beats into topic messages and store verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.operators import scoring as sc
from beatwise.plans import inputs
from beatwise.session import job_dir
from beatwise.sources import csv_lines, topics
from beatwise.streaming.detect import verdict_sink as write_verdicts

# Wall-clock origin of the message times given to stored CSV lines.
LINE_TIME_ORIGIN = "2024-05-01 00:00:00"


def message_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid CSV beat as a JSON message keyed by its file name.

    The message time is the line number in seconds after the origin.
    """
    signals = inputs.csv_signals(spark, tables)
    return topics.message_encode(
        signals,
        F.col("file_name"),
        topics.seconds_after(LINE_TIME_ORIGIN, F.col("line_no")),
    )


def message_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded messages written to a file topic and read back.

    Every message goes to topic 'ekg-stream', partition 0, under key 'ekg124'.
    """
    target = f"{job_dir(spark, 'publish')}/topic"
    records = topics.as_records(message_encode(spark, tables), "ekg-stream", "ekg124", 0)
    topics.publish(records, target)
    return spark.read.parquet(target).select("signal_id", "topic", "partition", "key", "value")


def publish_signal_file(spark: SparkSession, tables: str) -> DataFrame:
    """The abnormal CSV files' beats sent as messages to the scoring topic.

    Lines are validated first; rejected lines are written to a quarantine
    table beside the topic. Each message carries the time it was published.
    """
    out = job_dir(spark, "publish-file")
    lines = csv_lines.training_lines(inputs.beat_lines(spark, tables), "abnormal/")
    csv_lines.csv_line_quarantine(lines).write.mode("overwrite").parquet(f"{out}/rejected")
    signals = csv_lines.csv_signal_scan(lines).withColumnRenamed("signal_id", "line_id")
    sent_at = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))
    messages = topics.message_encode(signals, F.lit("ekg124"), sent_at, id_col="line_id")
    topics.publish(topics.as_records(messages, "ekg-stream", "ekg124", 0), f"{out}/topic")
    return spark.read.parquet(f"{out}/topic").select(
        "line_id", F.col("key").cast("string").alias("key"), "value", "topic", "partition"
    )


def verdict_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Scored scoring-topic beats stored in 'anomalies' and 'normal' folders, read back."""
    path = f"{job_dir(spark, 'verdict-sink')}/verdicts"
    model = inputs.model(spark, tables)
    scored = sc.center_lookup(inputs.scored_topic(spark, tables, keep_signal=True), model)
    kept = scored.select(
        "topic", "partition", "offset", "cluster_id", "distance", "is_anomaly", "signal", "center"
    )
    write_verdicts(kept, path)
    # With the schema given, a topic without valid records gives no rows.
    schema = T.StructType([*kept.schema.fields, T.StructField("verdict", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(
        "topic",
        "partition",
        "offset",
        "verdict",
        "cluster_id",
        "distance",
        "is_anomaly",
        "signal",
        "center",
    )
