"""Encoding signals as JSON messages and publishing them to a topic.

A message is ``{"timestamp": "MM/dd/yyyy HH:mm:ss", "signal_values": [...]}``
in UTF-8. Numbers are written in a form that reads back to the same double,
so encoding then decoding is the identity.

Publishing writes records with the columns of a topic. The target is a Kafka
topic (through Spark's Kafka sink) or a file topic: a folder of parquet files
with the same columns, which ``beatwise.streaming.source`` reads as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.sources.records import MESSAGE_TIME_FORMAT


def format_message_time(ts_ntz: Column) -> Column:
    """A wall-clock time (``timestamp_ntz``) as ``MM/dd/yyyy HH:mm:ss``."""
    return F.date_format(ts_ntz, MESSAGE_TIME_FORMAT)


def encode_message(timestamp_text: Column, signal: Column) -> Column:
    """The JSON message text for a time (already formatted) and a signal."""
    return F.to_json(
        F.struct(timestamp_text.alias("timestamp"), signal.alias("signal_values"))
    )


def seconds_after(base: str, seconds: Column) -> Column:
    """``timestamp_ntz`` ``base`` (``yyyy-MM-dd HH:mm:ss``) plus whole seconds."""
    return F.timestamp_add("SECOND", seconds, F.lit(base).cast("timestamp_ntz"))


def message_encode(
    signals: DataFrame, key: Column, send_time: Column, id_col: str = "signal_id"
) -> DataFrame:
    """Keyed JSON messages: ``<id_col>, key, value, n_samples``.

    ``send_time`` is a ``timestamp_ntz`` wall-clock time; it is written without
    a zone, as senders do.
    """
    return signals.select(
        id_col,
        key.cast("string").alias("key"),
        encode_message(format_message_time(send_time), F.col("signal")).alias("value"),
        F.size("signal").cast("int").alias("n_samples"),
    )


def as_records(
    messages: DataFrame, topic: str, key: str | None = None, partition: int | None = None
) -> DataFrame:
    """Messages as topic records: ``key`` and ``value`` as UTF-8 bytes.

    A given ``key`` or ``partition`` applies to every message; otherwise the
    message's own key is kept and the partition is left to the target.
    """
    key_col = F.lit(key) if key is not None else F.col("key")
    part_col = F.lit(partition) if partition is not None else F.lit(None)
    extra = [c for c in messages.columns if c not in ("key", "value", "n_samples")]
    return messages.select(
        *extra,
        F.lit(topic).alias("topic"),
        part_col.cast("int").alias("partition"),
        key_col.cast("string").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def _max_offset(spark: SparkSession, path: str, topic: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return -1
    top = spark.read.parquet(path).where(F.col("topic") == topic).agg(F.max("offset")).first()[0]
    return -1 if top is None else int(top)


def publish(
    records: DataFrame,
    target: str,
    fmt: str = "files",
    **options: str,
) -> None:
    """Write topic records (from ``as_records``) to a topic.

    ``fmt='kafka'`` uses Spark's Kafka sink with ``target`` as the bootstrap
    servers. ``fmt='files'`` appends to the file topic at ``target``, giving
    each record a new offset above the topic's current largest one, the
    publishing time as its timestamp, and ``timestamp_type`` 0 (create time).
    """
    if fmt == "kafka":
        (
            records.select("topic", "partition", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .options(**options)
            .save()
        )
        return
    if fmt != "files":
        raise ValueError(f"unknown topic format {fmt!r}; use 'files' or 'kafka'")
    spark = records.sparkSession
    topics = [r[0] for r in records.select("topic").distinct().limit(2).collect()]
    if len(topics) > 1:
        raise ValueError("publish one topic at a time to a file topic")
    base = _max_offset(spark, target, topics[0]) + 1 if topics else 0
    (
        records.withColumn("offset", F.lit(base) + F.monotonically_increasing_id())
        .withColumn("partition", F.coalesce(F.col("partition"), F.lit(0)))
        .withColumn("timestamp", F.current_timestamp())
        .withColumn("timestamp_type", F.lit(0))
        .write.mode("append")
        .parquet(target)
    )
