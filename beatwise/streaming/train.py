"""Online k-means training from a stream of normal beats.

Training batches are defined by event time, not by when Spark happened to
read the data: batch n holds the valid signals whose record time falls in the
n-th time bucket (of ``bucket_seconds``) that has data. The model after each
batch is one *version*, so the result depends only on the data and not on how
the stream was cut into micro-batches, ordered or restarted.

State folder layout:

- ``init``: the start model;
- ``staged/batch_id=N``: the decoded signals of Spark micro-batch N, with
  their time bucket (a replayed micro-batch overwrites its own partition);
- ``staged_ranges/batch_id=N``: the first and last bucket of micro-batch N and
  its number of signals, so a fold reads only the batches that it needs;
- ``models/run=R/base=V``: model versions, one row per (version, centre). Run R
  continues from version V, and so replaces what earlier runs had after V. The
  first version of a ``block`` has all centres, the others those they changed;
- ``_checkpoint``: the stream's offsets and deduplication state.

Signals are folded in time order. They are cut into time-sorted parts, and one
task after the other streams the buckets of its part through the model, which
it takes from the run before. A bucket that spans several parts is folded with
a distributed update instead. The newest bucket is held back until the input is
finished, since later micro-batches may still add to it.

If a micro-batch brings signals for a bucket already folded, the next fold goes
back to the last version before that bucket and folds all from there again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.kernels import BucketFold
from beatwise.operators.online import online_kmeans_update
from beatwise.session import job_dir
from beatwise.sources.models import Centres, collect_model, model_frame
from beatwise.sources.records import DIMENSION, RECORD_ID, decode_messages
from beatwise.streaming.runner import run_batches
from beatwise.streaming.source import dedupe_stream, stream_source

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("weight", T.DoubleType()),
        T.StructField("n_signals", T.LongType()),
        T.StructField("block", T.LongType()),
    ]
)

# ``through`` is the last micro-batch of which a run has all signals up to its bucket.
RUN_SCHEMA = T.StructType(VERSION_SCHEMA.fields + [T.StructField("through", T.LongType())])
STORED_VERSION_SCHEMA = T.StructType(
    RUN_SCHEMA.fields + [T.StructField("run", T.LongType()), T.StructField("base", T.LongType())]
)

RANGE_SCHEMA = "min_bucket bigint, max_bucket bigint, n bigint, batch_id bigint"

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("signal", T.ArrayType(T.DoubleType())),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Signals that one task folds, about.
PART_SIGNALS = 500_000


@dataclass(frozen=True)
class Version:
    """A model version: the last bucket folded into it, and the last micro-batch it has in full."""

    number: int
    bucket: int | None
    through: int
    model: Centres


def time_bucket(seconds: int, time: str = "timestamp") -> Column:
    """The number of the time bucket, counted from 1970, that a record falls in (UTC)."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("bigint")


def training_signals(records: DataFrame, bucket_seconds: int, dim: int = DIMENSION) -> DataFrame:
    """Valid signals with their event-time bucket (stream or batch)."""
    decoded = decode_messages(records, dim).where(F.col("reason").isNull())
    return decoded.select(
        *RECORD_ID, F.col("timestamp").alias("record_time"), time_bucket(bucket_seconds).alias("bucket"), "signal"
    )


class OnlineTrainer:
    """Folds time buckets of signals into versioned models in a state folder."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        init: Centres,
        decay: float = 1.0,
    ):
        self.spark = spark
        self.state = state_dir
        self.decay = float(decay)
        if not self._exists(self.init_path):
            model_frame(spark, init).write.mode("overwrite").parquet(self.init_path)

    @property
    def init_path(self) -> str:
        return f"{self.state}/init"

    @property
    def staged_path(self) -> str:
        return f"{self.state}/staged"

    @property
    def models_path(self) -> str:
        return f"{self.state}/models"

    @property
    def ranges_path(self) -> str:
        return f"{self.state}/staged_ranges"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return fs.exists(hpath)

    def _runs(self) -> list[tuple[int, int]]:
        """Every run and the version that it continues from, in order, from folder listings."""
        found = []
        hpath, fs = self._fs(f"{self.models_path}/run=*/base=*")
        for status in fs.globStatus(hpath) or []:
            folder = status.getPath()
            found.append((int(folder.getParent().getName()[4:]), int(folder.getName()[5:])))
        return sorted(found)

    @staticmethod
    def _version_rows(model: Centres, version: int, bucket: int | None, n: int) -> list[tuple]:
        return [
            (int(version), bucket, int(i), [float(v) for v in c], float(w), int(n), int(version))
            for i, c, w in zip(model.ids, model.matrix, model.weights)
        ]

    def _write_run(self, rows: DataFrame, run: int, base: int, through: int) -> None:
        """Store consecutive versions as one run, in one file, so that a run is never partly there."""
        (
            rows.withColumn("through", F.lit(through).cast("bigint"))
            .withColumn("run", F.lit(run).cast("bigint"))
            .withColumn("base", F.lit(base).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run", "base")
            .parquet(self.models_path)
        )

    def versions(self) -> DataFrame:
        """Every valid version, one row per (version, centre), without what a later run replaced."""
        before = Window.partitionBy("block", "cluster_id").orderBy("version")
        return self._stored().withColumn("center", F.last("center", ignorenulls=True).over(before)).drop("block")

    def _stored(self) -> DataFrame:
        """The valid versions as stored, with NULL for centres that a version left as they were."""
        runs, limits, limit = self._runs(), [], 1 << 62
        for run, base in reversed(runs):
            limits.append((run, limit))
            limit = min(limit, base)
        if not runs:
            return self.spark.createDataFrame([], STORED_VERSION_SCHEMA)
        stored = self.spark.read.schema(STORED_VERSION_SCHEMA).parquet(self.models_path)
        last = self.spark.createDataFrame(limits, "run bigint, last bigint")
        return stored.join(last, "run").where(F.col("version") <= F.col("last")).drop("last")

    def stage(self, signals: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's signals; a replay overwrites the same batch.

        The batch's range of buckets is stored beside it (one row), so a later
        fold reads only the batches that it needs.
        """
        tagged = signals.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.staged_path)
        )
        written = self.spark.read.schema(STAGED_SCHEMA).parquet(
            f"{self.staged_path}/batch_id={int(batch_id)}"
        )
        (
            written.agg(
                F.min("bucket").alias("min_bucket"),
                F.max("bucket").alias("max_bucket"),
                F.count(F.lit(1)).alias("n"),
            )
            .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.ranges_path)
        )

    def _version(self, rows: DataFrame) -> Version | None:
        """The last version among some stored ones."""
        top = rows.agg(F.max(F.struct("version", "block"))).first()[0]
        if top is None:
            return None
        given = F.when(F.col("center").isNotNull(), F.col("version"))
        centres = rows.where(F.col("block") == top["block"]).groupBy("cluster_id").agg(
            F.max_by("center", given), F.max_by("weight", "version"), F.max("bucket"), F.max("through")
        ).orderBy("cluster_id").collect()
        ids, matrix, weights, buckets, through = zip(*centres)
        model = Centres(np.array(ids, np.int32), np.array(matrix), np.array(weights))
        return Version(int(top["version"]), int(buckets[0]), int(through[0]), model)

    def start(self) -> Centres:
        """The model that training began with."""
        return collect_model(self.spark.read.parquet(self.init_path))

    def latest(self) -> Version:
        """The newest complete version; 0 is the start model."""
        runs = self._runs()
        if runs:
            path = f"{self.models_path}/run={runs[-1][0]}/base={runs[-1][1]}"
            return self._version(self.spark.read.schema(RUN_SCHEMA).parquet(path))
        return Version(0, None, -1, self.start())

    def _before(self, bucket: int) -> Version:
        """The last version that has no signal of a bucket or any later one."""
        earlier = self._version(self._stored().where(F.col("bucket") < bucket))
        return earlier or Version(0, None, -1, self.start())

    def fold_pending(self, finished: bool) -> int:
        """Fold every complete bucket not yet folded; returns the last version.

        With ``finished`` the newest bucket is folded too, since no more data
        will arrive for it.
        """
        at = self.latest()
        if not self._exists(self.ranges_path):
            return at.number
        # One row per micro-batch: scheduling metadata, not signals.
        ranges = self.spark.read.schema(RANGE_SCHEMA).parquet(self.ranges_path).collect()
        new = [r["min_bucket"] for r in ranges if r["batch_id"] > at.through]
        if at.bucket is not None:
            new += [at.bucket + 1 for r in ranges if r["max_bucket"] > at.bucket]
        end = max(r["max_bucket"] for r in ranges) + int(finished)
        if not new or min(new) >= end:
            return at.number
        first = min(new)
        if at.bucket is not None and first <= at.bucket:
            at = self._before(first)
        read = [r for r in ranges if r["max_bucket"] >= first]
        staged = (
            self.spark.read.schema(STAGED_SCHEMA)
            .option("basePath", self.staged_path)
            .parquet(*[f"{self.staged_path}/batch_id={r['batch_id']}" for r in read])
            .where((F.col("bucket") >= first) & (F.col("bucket") < end))
            .select("bucket", "signal", "partition", "offset")
        )
        through = max(r["batch_id"] for r in ranges)
        parts = -(-sum(r["n"] for r in read) // PART_SIGNALS)
        if parts == 1:
            return self._fold_part(staged, at, through).number
        return self._fold_parts(staged, parts, at, through).number

    def _next_run(self) -> int:
        return max((run for run, _ in self._runs()), default=0) + 1

    def _fold_part(self, signals: DataFrame, at: Version, through: int) -> Version:
        """Stream the buckets of one part through the model, in one task."""
        fold = BucketFold(at.model.ids, at.model.matrix, at.model.weights, self.decay, at.number)
        ordered = signals.coalesce(1).sortWithinPartitions("bucket", "partition", "offset")
        run = self._next_run()
        self._write_run(
            ordered.select("bucket", "signal").mapInArrow(fold.run, VERSION_SCHEMA), run, at.number, through
        )
        path = f"{self.models_path}/run={run}/base={at.number}"
        return self._version(self.spark.read.schema(RUN_SCHEMA).parquet(path)) if self._exists(path) else at

    def _fold_bucket(self, signals: DataFrame, bucket: int, at: Version, through: int) -> Version:
        """Fold a bucket of any size with a distributed update."""
        model, n = online_kmeans_update(signals, at.model, self.decay)
        rows = self.spark.createDataFrame(self._version_rows(model, at.number + 1, bucket, n), VERSION_SCHEMA)
        self._write_run(rows.coalesce(1), self._next_run(), at.number, through)
        return Version(at.number + 1, bucket, through, model)

    def _fold_parts(self, signals: DataFrame, parts: int, at: Version, through: int) -> Version:
        """Sort signals by time into parts and fold one after the other."""
        path = job_dir(self.spark, "time-sorted")
        order = ("bucket", "partition", "offset")
        (
            signals.repartitionByRange(parts, *order)
            .withColumn("part", F.spark_partition_id())
            .write.mode("overwrite")
            .partitionBy("part")
            .parquet(path)
        )
        stored = self.spark.read.schema(T.StructType(signals.schema.fields + [T.StructField("part", T.IntegerType())])).parquet(path)
        bounds = stored.groupBy("part").agg(F.min("bucket"), F.max("bucket")).orderBy("part").collect()
        # Buckets that go on in the next part are folded by themselves, after all before them.
        spanning = [a[2] for a, b in zip(bounds, bounds[1:]) if a[2] == b[1]]
        for part, low, high in bounds:
            if low != high or low not in spanning:
                inner = stored.where((F.col("part") == part) & ~F.col("bucket").isin(spanning))
                at = self._fold_part(inner, at, through)
            if high in spanning and at.bucket != high:
                holding = [b[0] for b in bounds if b[1] <= high <= b[2]]
                at = self._fold_bucket(stored.where(F.col("part").isin(holding) & (F.col("bucket") == high)), high, at, through)
        hpath, fs = self._fs(path)
        fs.delete(hpath, True)
        return at


def train_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    init: Centres,
    decay: float = 1.0,
    bucket_seconds: int = 1,
    topic: str = "normal-ekg-stream",
    fmt: str = "files",
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    duration_seconds: float | None = None,
    finished: bool = True,
    **source_options: str,
) -> OnlineTrainer:
    """Train online from a topic; state and model versions go to ``state_dir``.

    ``source`` is a file topic path, or ignored with ``fmt='kafka'`` (pass the
    Kafka options, e.g. ``kafka.bootstrap.servers``, as keywords).

    Runs until the available data is consumed (or until ``stop_after_batches``
    micro-batches or ``duration_seconds`` have passed, stopping between
    batches). With ``finished`` the newest time bucket is folded at the end.
    Calling again with the same ``state_dir`` resumes.
    """
    trainer = OnlineTrainer(spark, state_dir, init, decay)
    records = stream_source(
        spark, topic, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger, **source_options
    )
    signals = dedupe_stream(training_signals(records, bucket_seconds))

    # A run over stored data folds once, at its end.
    live = stop_after_batches is not None or duration_seconds is not None

    def process(batch: DataFrame, batch_id: int) -> None:
        # Batches that only advance the watermark carry no signals.
        if batch.isEmpty():
            return
        trainer.stage(batch.select("bucket", "signal", *RECORD_ID), batch_id)
        if live:
            trainer.fold_pending(finished=False)

    run_batches(
        signals,
        process,
        f"{state_dir}/_checkpoint",
        stop_after_batches=stop_after_batches,
        duration_seconds=duration_seconds,
        interval_seconds=float(bucket_seconds),
    )
    if finished:
        trainer.fold_pending(finished=True)
    return trainer


def final_model(trainer: OnlineTrainer) -> DataFrame:
    """The newest model version as ``cluster_id, center, weight``.

    Fails when no training signal was ever folded.
    """
    latest = trainer.latest()
    if latest.number == 0:
        raise RuntimeError("online training saw no valid signal")
    return model_frame(trainer.spark, latest.model)


def model_history(trainer: OnlineTrainer) -> DataFrame:
    """Every model version, one row per (version, centre)."""
    return trainer.versions().select(
        F.col("version").cast("bigint").alias("batch_id"),
        "cluster_id",
        "center",
        "weight",
        "n_signals",
    )
