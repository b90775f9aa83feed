"""Subscribing to a topic as a streaming DataFrame of records.

Two sources give the same columns (``key, value, topic, partition, offset,
timestamp, timestamp_type``):

- ``kafka``: Spark's Kafka source (the connector must be on the classpath).
- ``files``: a folder (or one file) of parquet records laid out like a topic,
  read with Spark's file source. New files are new data.

Both read from the earliest data the first time and keep read offsets in the
query's checkpoint afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.kernels import BITMAP_OFFSETS, first_deliveries
from beatwise.sources.records import RECORD_ID
from beatwise.sources.tables import stream_glob

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)


def stream_source(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    fmt: str = "files",
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Records of one topic as a streaming DataFrame."""
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .options(**options)
        )
        return kafka_records(reader.load())
    if fmt != "files":
        raise ValueError(f"unknown source format {fmt!r}; use 'files' or 'kafka'")
    if path is None:
        raise ValueError("a file topic needs a path")
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_glob(path)).where(F.col("topic") == topic)


def kafka_records(rows: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source with the columns of a topic."""
    return rows.withColumnRenamed("timestampType", "timestamp_type").select(*RECORD_SCHEMA.fieldNames())


def dedupe_stream(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once across micro-batches.

    No first delivery is ever too late. What was seen is kept in the stream's
    state as bitmaps, one for a block of successive offsets of a partition, so
    the state grows by about a bit for each record. The other columns pass
    through the operator as JSON text, which keeps them exactly.
    """
    fields = [f for f in records.schema.fields if f.name not in RECORD_ID]
    times = {f.name for f in fields if isinstance(f.dataType, T.TimestampType)}
    packed = F.to_json(F.struct(*[F.unix_micros(f.name).alias(f.name) if f.name in times else F.col(f.name) for f in fields]))
    schema = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in fields])
    passing = "topic string, partition int, offset long, row string"
    first = (
        records.select(*RECORD_ID, packed.alias("row"), F.floor(F.col("offset") / BITMAP_OFFSETS).alias("block"))
        .groupBy("topic", "partition", "block")
        .applyInPandasWithState(first_deliveries, passing, "seen binary", "append", "NoTimeout")
    )
    row = F.from_json("row", schema)
    columns = {f.name: F.timestamp_micros(row[f.name]) if f.name in times else row[f.name] for f in fields}
    return first.select(*[columns.get(c, F.col(c)).alias(c) for c in records.columns])
