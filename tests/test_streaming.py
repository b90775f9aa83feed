import os
import uuid

import pytest
from pyspark.sql import functions as F

from beatwise.plans import inputs
from beatwise.session import checkpoint_root
from beatwise.sources.records import RECORD_ID, console_rows, dedupe_records
from beatwise.streaming import detect, merge


def scratch(spark, name):
    return f"{checkpoint_root(spark)}/beatwise-tests/{name}-{uuid.uuid4().hex}"


def verdict_set(df):
    return {
        (r["topic"], r["partition"], r["offset"], r["cluster_id"], round(r["distance"], 9), r["is_anomaly"])
        for r in df.select(*RECORD_ID, "cluster_id", "distance", "is_anomaly").collect()
    }


@pytest.fixture(scope="module")
def batch_verdicts(spark, tables):
    return verdict_set(inputs.scored_topic(spark, tables))


def sliced_topic(spark, tables, n=3):
    """The scoring topic copied into n files by record time, the newest first."""
    target = scratch(spark, "topic")
    records = inputs.records(spark, tables).where(F.col("topic") == "ekg-stream")
    t = F.unix_micros("timestamp")
    cuts = records.select(t.alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        part = records
        if lo is not None:
            part = part.where(t > F.lit(int(lo)))
        if hi is not None:
            part = part.where(t <= F.lit(int(hi)))
        part.coalesce(1).write.mode("append").parquet(target)
    return target


def test_stream_verdicts_equal_batch_verdicts(spark, tables, batch_verdicts):
    out = detect.detect_stream(
        spark, f"{tables}/ekg_records.parquet", inputs.model(spark, tables), scratch(spark, "detect")
    )
    verdicts = detect.read_verdicts(spark, out)
    assert verdict_set(verdicts) == batch_verdicts
    assert verdicts.count() == len(batch_verdicts)
    for r in verdicts.select("verdict", "is_anomaly").distinct().collect():
        assert r["verdict"] == ("anomalies" if r["is_anomaly"] else "normal")
    quarantine = spark.read.parquet(out.quarantine)
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() > 0


def test_stop_replay_and_resume_score_each_record_once(spark, tables, batch_verdicts):
    source = sliced_topic(spark, tables)
    model = inputs.model(spark, tables)
    root = scratch(spark, "resume")
    detect.detect_stream(spark, source, model, root, max_files_per_trigger=1, stop_after_batches=1)
    # Drop the last commit mark (this test's own checkpoint): the restart must
    # run that micro-batch again, as after a crash between writing and commit.
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    os.remove(os.path.join(commits, f".{last}.crc"))
    out = detect.detect_stream(spark, source, model, root, max_files_per_trigger=1)
    verdicts = detect.read_verdicts(spark, out)
    assert verdicts.count() == len(batch_verdicts)
    assert verdict_set(verdicts) == batch_verdicts
    preview = spark.read.parquet(out.preview)
    per_batch = preview.groupBy("batch_id").count().collect()
    assert len(per_batch) >= 3 and all(r["count"] <= 10 for r in per_batch)
    assert preview.select(*RECORD_ID).distinct().count() == preview.count()


def test_merge_leaves_one_row_per_record(spark, tables, batch_verdicts):
    log = merge.merge_stream(
        spark, sliced_topic(spark, tables), inputs.model(spark, tables), scratch(spark, "merge"),
        max_files_per_trigger=1,
    )
    merged = merge.read_merged(spark, log)
    assert merged.count() == len(batch_verdicts)
    assert verdict_set(merged) == batch_verdicts


def test_merge_with_snapshots_leaves_one_row_per_record(spark, tables, batch_verdicts):
    run = {
        "source": sliced_topic(spark, tables), "model": inputs.model(spark, tables), "out_dir": scratch(spark, "snapshots"),
        "max_files_per_trigger": 1, "snapshot_every": 2,
    }
    merge.merge_stream(spark, **run, stop_after_batches=2)
    log = merge.merge_stream(spark, **run)
    last = merge.snapshots(spark, log)[-1]
    assert last >= 1
    assert verdict_set(merge.read_merged(spark, log)) == batch_verdicts
    assert merge.read_merged(spark, log).count() == len(batch_verdicts)
    # A snapshot that was never completed is not read.
    os.makedirs(f"{log}_snapshots/{last + 1000}")
    assert merge.snapshots(spark, log)[-1] == last


def test_later_batches_overwrite_a_snapshot(spark):
    log = scratch(spark, "overwrite") + "/log"
    columns = "topic string, partition int, offset long, cluster_id int, distance double, is_anomaly boolean, reason string"

    def put(batch_id, *offsets):
        rows = [("t", 0, o, batch_id, float(batch_id), False, None) for o in offsets]
        merge.merge_batch(spark.createDataFrame(rows, columns), batch_id, log)

    put(0, 1, 2)
    put(1, 2, 3)
    merge.write_snapshot(spark, log, 1)
    put(2, 3, 4)
    merge.write_snapshot(spark, log, 2)
    put(3, 1)
    put(3, 1)
    found = {r["offset"]: r["cluster_id"] for r in merge.read_merged(spark, log).collect()}
    assert found == {1: 3, 2: 1, 3: 2, 4: 2} and merge.snapshots(spark, log) == [1, 2]


def test_file_topic_has_the_columns_of_a_topic_read(spark, tables):
    from beatwise.streaming.source import RECORD_SCHEMA, stream_source

    assert RECORD_SCHEMA.fieldNames() == [
        "key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"
    ]
    stream = stream_source(spark, "ekg-stream", f"{tables}/ekg_records.parquet")
    assert stream.isStreaming and stream.columns == RECORD_SCHEMA.fieldNames()
    # The Kafka connector is not on this classpath: the reader is built with
    # the subscription options and fails only when the source is resolved.
    with pytest.raises(Exception, match="(?i)kafka"):
        stream_source(spark, "ekg-stream", fmt="kafka", **{"kafka.bootstrap.servers": "localhost:9092"})
    with pytest.raises(ValueError):
        stream_source(spark, "ekg-stream", fmt="socket")


def test_live_detection_runs_for_a_while_then_resumes(spark, tables, batch_verdicts):
    root = scratch(spark, "live")
    model = inputs.model(spark, tables)
    source = f"{tables}/ekg_records.parquet"
    detect.detect_stream(spark, source, model, root, batch_seconds=0.5, run_seconds=3)
    out = detect.detect_stream(spark, source, model, root)
    assert verdict_set(detect.read_verdicts(spark, out)) == batch_verdicts


def test_compacted_verdicts_keep_every_row(spark, tables, batch_verdicts):
    source = sliced_topic(spark, tables)
    out = detect.detect_stream(
        spark, source, inputs.model(spark, tables), scratch(spark, "compact"), max_files_per_trigger=1
    )
    target = scratch(spark, "compacted")
    detect.compact_verdicts(spark, out, target, 0, 1)
    detect.compact_verdicts(spark, out, target, 2)
    detect.compact_verdicts(spark, out, target, 2)
    compacted = spark.read.parquet(target)
    assert compacted.count() == len(batch_verdicts)
    assert verdict_set(compacted) == batch_verdicts


def test_sliding_rate_windows_equal_batch_windows(spark, tables):
    from beatwise.plans import streaming_jobs

    streamed = streaming_jobs.anomaly_rate_window(spark, tables)
    scored = inputs.scored_topic(spark, tables).where(
        F.col("msg_time").isNotNull() & F.col("key").isNotNull()
    )
    batch = scored.groupBy("key", F.window("msg_time", "10 minutes", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if("is_anomaly").alias("n_anomalies")
    ).select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "n_scored", "n_anomalies", (F.col("n_anomalies") / F.col("n_scored")).alias("rate"))
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
