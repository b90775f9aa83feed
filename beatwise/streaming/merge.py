"""Upserting stream verdicts into a table keyed by record.

Each micro-batch's verdicts are written to a change log partitioned by
``batch_id`` (a replayed batch overwrites its own partition). The verdict
table is the log resolved per key to the row of the latest batch, so a key
not yet present is inserted and a present key takes the newest values
(merge on read). Redelivered copies and replayed batches therefore leave one
row per record without any deduplication state in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.scoring import DEFAULT_THRESHOLD
from beatwise.sources.models import Centres, collect_model
from beatwise.sources.records import RECORD_ID
from beatwise.streaming.detect import score_records
from beatwise.streaming.runner import run_batches
from beatwise.streaming.source import stream_source

VERDICT_COLUMNS = ["cluster_id", "distance", "is_anomaly"]
LOG_SCHEMA = (
    "topic string, partition int, offset bigint, "
    "cluster_id int, distance double, is_anomaly boolean, batch_id bigint"
)


def merge_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Write one micro-batch of verdicts into the change log."""
    rows = batch.where(F.col("reason").isNull()).select(*RECORD_ID, *VERDICT_COLUMNS)
    (
        rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(log_path)
    )


def resolve(log: DataFrame) -> DataFrame:
    """One row per record key: the values of its latest batch.

    ``max_by`` is a partial aggregate, so the log is reduced per task before
    the shuffle on the record key.
    """
    latest = F.max_by(F.struct(*VERDICT_COLUMNS), F.col("batch_id"))
    return log.groupBy(*RECORD_ID).agg(latest.alias("v")).select(
        *RECORD_ID, *[F.col(f"v.{c}").alias(c) for c in VERDICT_COLUMNS]
    )


def merge_stream(
    spark: SparkSession,
    source: str,
    model: DataFrame | Centres,
    out_dir: str,
    topic: str = "ekg-stream",
    threshold: float = DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    snapshot_every: int = 100,
) -> str:
    """Merge every micro-batch of a topic's verdicts; returns the log path.

    After every ``snapshot_every`` batches the table is written as a snapshot.
    """
    centres = model if isinstance(model, Centres) else collect_model(model)
    records = stream_source(spark, topic, source, max_files_per_trigger=max_files_per_trigger)
    log_path = f"{out_dir}/verdict_log"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, log_path)
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(spark, log_path, batch_id)

    run_batches(
        score_records(records, centres, threshold),
        merge,
        f"{out_dir}/_checkpoint",
        stop_after_batches=stop_after_batches,
    )
    return log_path


def snapshots(spark: SparkSession, log_path: str) -> list[int]:
    """The last batch of every complete snapshot, in order.

    A snapshot is complete once Spark has put its success mark there, which is
    what switches readers over to it.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log_path}_snapshots/*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(status.getPath().getParent().getName()) for status in fs.globStatus(marks) or [])


def _changes(spark: SparkSession, log_path: str, through: int | None = None) -> DataFrame:
    """The newest snapshot up to a batch and the log's batches after it."""
    usable = [n for n in snapshots(spark, log_path) if through is None or n <= through]
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
    if not usable:
        return log
    table = spark.read.schema(LOG_SCHEMA).parquet(f"{log_path}_snapshots/{usable[-1]}")
    return table.unionByName(log.where(F.col("batch_id") > usable[-1]))


def write_snapshot(spark: SparkSession, log_path: str, through: int) -> None:
    """Write the verdict table as of a batch; a replayed batch leaves a complete snapshot alone."""
    if through not in snapshots(spark, log_path):
        table = resolve(_changes(spark, log_path, through)).withColumn("batch_id", F.lit(int(through)).cast("bigint"))
        table.write.mode("overwrite").parquet(f"{log_path}_snapshots/{through}")


def read_merged(spark: SparkSession, log_path: str) -> DataFrame:
    """The verdict table: the newest snapshot and later changes, resolved to one row per record."""
    return resolve(_changes(spark, log_path))
