"""Stream detection: score every record of a topic against a frozen model.

Records are decoded, validated and scored as they arrive. Scoring happens
before copies are removed, so the stateful deduplication shuffles narrow
verdict rows (the payload travels only with rejected records). Each
micro-batch then writes, through ``foreachBatch``:

- verdicts, partitioned by ``verdict`` (``anomalies`` / ``normal``) and
  ``batch_id``;
- rejected records with their reason, partitioned by ``batch_id``;
- a preview of the first rows of the batch, printed untruncated.

Every write replaces exactly the partitions of its own ``batch_id``, so a
micro-batch replayed after a failure or a stop rewrites the same rows and
nothing is written twice. Offsets and deduplication state live in the
checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.scoring import DEFAULT_THRESHOLD, nearest_center, verdict
from beatwise.sources.models import Centres, collect_model
from beatwise.sources.records import DIMENSION, RECORD_ID, decode_messages, key_text
from beatwise.streaming.runner import run_batches
from beatwise.streaming.source import dedupe_stream, stream_source

PREVIEW_COLUMNS = [*RECORD_ID, "msg_time", "n_values"]

# What is read back, also where no record was valid.
VERDICT_SCHEMA = (
    "topic string, partition int, offset bigint, key string, msg_time timestamp, record_time timestamp, "
    "cluster_id int, distance double, is_anomaly boolean, verdict string, batch_id bigint"
)
PREVIEW_SCHEMA = (
    "topic string, partition int, offset bigint, msg_time timestamp, n_values int, batch_id bigint"
)
QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, reason string, n_values int, value binary, batch_id bigint"
)


def score_records(
    records: DataFrame,
    model: DataFrame | Centres,
    threshold: float = DEFAULT_THRESHOLD,
    dim: int = DIMENSION,
) -> DataFrame:
    """Decode, validate and score records (batch or stream), keeping every one.

    Columns: the record id, ``key`` (text), ``msg_time``, ``record_time``,
    ``reason`` (NULL when valid), ``n_values``, ``value`` (kept only for
    rejected records), ``cluster_id``, ``distance``, ``is_anomaly`` and
    ``outcome`` (``rejected``, ``normal`` or ``anomalies``).
    """
    decoded = decode_messages(records, dim).select(
        *RECORD_ID,
        key_text(F.col("key")).alias("key"),
        "msg_time",
        F.col("timestamp").alias("record_time"),
        "reason",
        F.col("n_values").cast("int").alias("n_values"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "signal",
    )
    scored = nearest_center(decoded, model, keep_signal=False)
    is_anomaly = F.when(F.col("reason").isNull(), F.col("distance") > F.lit(float(threshold)))
    return scored.withColumn("is_anomaly", is_anomaly).withColumn(
        "outcome",
        F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(verdict(F.col("is_anomaly"))),
    )


def _overwrite_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


@dataclass(frozen=True)
class DetectionOutput:
    """Folders a detection run writes below its output folder."""

    root: str

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def preview(self) -> str:
        return f"{self.root}/preview"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def write_detection_batch(
    batch: DataFrame, batch_id: int, out: DetectionOutput, preview_rows: int = 10
) -> None:
    """Write one micro-batch's verdicts, rejected records and preview."""
    batch = batch.persist()
    try:
        tagged = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        valid = tagged.where(F.col("reason").isNull())
        _overwrite_batch(
            valid.select(
                *RECORD_ID,
                "key",
                "msg_time",
                "record_time",
                "cluster_id",
                "distance",
                "is_anomaly",
                F.col("outcome").alias("verdict"),
                "batch_id",
            ),
            out.verdicts,
            ["verdict", "batch_id"],
        )
        _overwrite_batch(
            tagged.where(F.col("reason").isNotNull()).select(
                *RECORD_ID, "reason", "n_values", "value", "batch_id"
            ),
            out.quarantine,
            ["batch_id"],
        )
        if preview_rows > 0:
            stream_preview_batch(valid, batch_id, out.preview, preview_rows)
    finally:
        batch.unpersist()


def stream_preview_batch(valid: DataFrame, batch_id: int, path: str, n: int = 10) -> None:
    """Print up to ``n`` rows of a micro-batch untruncated and keep them.

    Only the shown rows reach the driver; the rest of the batch is processed
    as usual.
    """
    rows = valid.select(*PREVIEW_COLUMNS).limit(n).collect()
    print(f"-------- batch {batch_id}: first {len(rows)} rows --------")
    for r in rows:
        print(r.asDict())
    spark = valid.sparkSession
    shown = spark.createDataFrame(rows, valid.select(*PREVIEW_COLUMNS).schema).withColumn(
        "batch_id", F.lit(int(batch_id)).cast("bigint")
    )
    _overwrite_batch(shown, path, ["batch_id"])


def detect_stream(
    spark: SparkSession,
    source: str,
    model: DataFrame | Centres,
    out_dir: str,
    topic: str = "ekg-stream",
    threshold: float = DEFAULT_THRESHOLD,
    preview_rows: int = 10,
    fmt: str = "files",
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    batch_seconds: float = 1.0,
    run_seconds: float | None = None,
    **source_options: str,
) -> DetectionOutput:
    """Score a topic against a frozen model.

    ``source`` is a file topic path, or ignored with ``fmt='kafka'`` (pass the
    Kafka options, e.g. ``kafka.bootstrap.servers``, as keywords). By default
    the job scores the data available now and stops; with ``run_seconds`` it
    runs live, triggering every ``batch_seconds``, and stops after that time.
    Results land below ``out_dir``; a second call with the same ``out_dir``
    resumes from the checkpoint.
    """
    centres = model if isinstance(model, Centres) else collect_model(model)
    out = DetectionOutput(out_dir)
    records = stream_source(
        spark,
        topic,
        source,
        fmt=fmt,
        max_files_per_trigger=max_files_per_trigger,
        **source_options,
    )
    scored = dedupe_stream(score_records(records, centres, threshold))
    run_batches(
        scored,
        lambda df, batch_id: write_detection_batch(df, batch_id, out, preview_rows),
        out.checkpoint,
        stop_after_batches=stop_after_batches,
        duration_seconds=run_seconds,
        interval_seconds=batch_seconds,
    )
    return out


def read_verdicts(spark: SparkSession, out: DetectionOutput) -> DataFrame:
    """Verdict rows written by a detection run, as read back from storage."""
    return spark.read.schema(VERDICT_SCHEMA).parquet(out.verdicts)


def read_quarantine(spark: SparkSession, out: DetectionOutput) -> DataFrame:
    """Rejected records written by a detection run."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out.quarantine)


def audit(records: DataFrame, verdicts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Reconcile what detection stored with the records of its topic, per partition.

    ``n_missing_offsets`` counts the offsets between a partition's first and
    last that no record has. ``n_lost`` records were stored nowhere,
    ``n_doubled`` ones more than once. All rows of a record meet in one
    aggregate, and only its counts go on to that of the partition.
    """
    given = [
        rows.select("partition", "offset", *[F.lit(int(i == j)).alias(c) for j, c in enumerate(("copies", "scored", "rejected"))])
        for i, rows in enumerate((records, verdicts, quarantine))
    ]
    one = given[0].unionAll(given[1]).unionAll(given[2]).groupBy("partition", "offset").agg(
        *[F.sum(c).alias(c) for c in ("copies", "scored", "rejected")]
    ).where("copies > 0")
    return one.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("copies") - 1).alias("n_redelivered"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("n_missing_offsets"),
        F.count_if(F.col("scored") > 0).alias("n_verdicts"),
        F.count_if(F.col("rejected") > 0).alias("n_rejected"),
        F.count_if(F.col("scored") + F.col("rejected") == 0).alias("n_lost"),
        F.count_if(F.col("scored") + F.col("rejected") > 1).alias("n_doubled"),
    )


def verdict_sink(flagged: DataFrame, path: str) -> None:
    """Store scored rows split into ``anomalies`` and ``normal`` folders.

    Rows are named by their record identity columns, never by time of day.
    """
    (
        flagged.withColumn("verdict", verdict(F.col("is_anomaly")))
        .write.mode("overwrite")
        .partitionBy("verdict")
        .parquet(path)
    )


def compact_verdicts(
    spark: SparkSession,
    out: DetectionOutput,
    target: str,
    first_batch: int = 0,
    last_batch: int | None = None,
    rows_per_file: int = 5_000_000,
) -> None:
    """Rewrite the verdicts of a range of micro-batches into fewer, larger files.

    A long-running detection writes small files per micro-batch. This copies
    the verdicts of batches ``first_batch`` to ``last_batch`` (default: all)
    to ``target``, partitioned by verdict and by the range's first batch, so
    compacting the next range later leaves earlier ranges untouched and a
    rerun of one range replaces only that range. Rows are clustered by their
    record id into files of at most ``rows_per_file`` rows.
    """
    verdicts = read_verdicts(spark, out).where(F.col("batch_id") >= F.lit(int(first_batch)))
    if last_batch is not None:
        verdicts = verdicts.where(F.col("batch_id") <= F.lit(int(last_batch)))
    (
        verdicts.withColumn("range_start", F.lit(int(first_batch)).cast("bigint"))
        .repartition("verdict", *RECORD_ID)
        .sortWithinPartitions(*RECORD_ID)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", int(rows_per_file))
        .partitionBy("verdict", "range_start")
        .parquet(target)
    )
