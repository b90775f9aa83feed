import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.functions.vectors import correlation_distance
from beatwise.operators import scoring as sc
from beatwise.plans import inputs
from beatwise.sources.models import MODEL_SCHEMA, Centres
from oracles import decode_value, nearest

SIGNALS = [[0.0, 0.0], [2.0, 0.0], [3.0, 4.0], [5.0, 5.0], [10.0, 9.0]]


def two_centre_model(spark):
    return spark.createDataFrame([(0, [0.0, 0.0], 1.0), (1, [10.0, 10.0], 1.0)], MODEL_SCHEMA)


def signal_frame(spark, signals):
    return spark.createDataFrame(
        [(i, s) for i, s in enumerate(signals)], "signal_id bigint, signal array<double>"
    )


@pytest.mark.parametrize("method", ["arrow", "sql"])
def test_nearest_centre_ties_threshold_and_cost(spark, method):
    model = two_centre_model(spark)
    scored = sc.anomaly_flag(
        sc.nearest_center(signal_frame(spark, SIGNALS), model, method=method), 2.0
    )
    rows = {r["signal_id"]: r for r in scored.collect()}
    assert [rows[i]["cluster_id"] for i in range(5)] == [0, 0, 0, 0, 1]
    assert [round(rows[i]["distance"], 6) for i in range(5)] == [0.0, 2.0, 5.0, 7.071068, 1.0]
    assert [rows[i]["is_anomaly"] for i in range(5)] == [False, False, True, True, False]
    assert round(sum(r["distance"] ** 2 for r in rows.values()), 9) == 80.0


@pytest.mark.parametrize("method", ["arrow", "sql"])
def test_unfit_signals_get_no_score(spark, method):
    model = two_centre_model(spark)
    frame = spark.createDataFrame(
        [(1, [1.0, 2.0, 3.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0])],
        "signal_id bigint, signal array<double>",
    )
    rows = sc.nearest_center(frame, model, method=method).collect()
    assert all(r["cluster_id"] is None and r["distance"] is None for r in rows)


def test_residual_correlation_and_report(spark):
    matched = spark.createDataFrame(
        [
            (1, [3.0, 4.0], [0.0, 0.0], 5.0, True),
            (2, [1.0, 3.0, 2.0], [1.0, 2.0, 3.0], 1.0, False),
            (3, [2.0, 2.0, 2.0], [1.0, 2.0, 3.0], 1.5, False),
        ],
        "offset bigint, signal array<double>, center array<double>, distance double, is_anomaly boolean",
    )
    out = sc.mean_residual(sc.residual_score(sc.correlation_score(matched)))
    rows = {r["offset"]: r for r in out.collect()}
    assert rows[1]["residual"] == [-3.0, -4.0] and rows[1]["mean_residual"] == -3.5
    assert rows[2]["corr_distance"] == pytest.approx(0.5)
    assert rows[3]["corr_distance"] is None
    report = sc.anomaly_report(
        matched.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)), "verdicts"
    )
    text = {r["offset"]: r["report"] for r in report.collect()}
    assert text[1] == (
        "Euclidean distance between closest cluster center and signal: 5.000000\n"
        "ANOMALY DETECTED!\nSignal saved to: verdicts/anomalies/t-0-1"
    )
    assert text[2].split("\n")[1] == "Heartbeat is in normal range "


def test_label_leak_example(spark):
    from beatwise.sources import csv_lines

    frame = spark.createDataFrame(
        [(1, "x", 1, "1.8,0,1")], "line_id bigint, file_name string, line_no bigint, line string"
    )
    model = spark.createDataFrame([(0, [0.0, 0.0, 0.0], 1.0)], MODEL_SCHEMA)
    short = spark.createDataFrame([(0, [0.0, 0.0], 1.0)], MODEL_SCHEMA)
    full = sc.nearest_center(csv_lines.csv_signal_scan(frame, dim=3), model).first()
    cut = sc.nearest_center(csv_lines.csv_label_split(frame, dim=3), short).first()
    assert round(full["distance"], 6) == 2.059126
    assert cut["distance"] == pytest.approx(1.8)


def test_scores_match_plain_python_on_whole_topic(spark, tables):
    centres = [
        r["center"]
        for r in inputs.model(spark, tables).orderBy("cluster_id").collect()
    ]
    expected = {}
    for r in inputs.records(spark, tables).where(F.col("topic") == "ekg-stream").collect():
        reason, _, values, _ = decode_value(r["value"])
        if reason is None:
            j, d = nearest(values, centres)
            expected[(r["partition"], r["offset"])] = (j, round(d, 9), d > 2.0)
    got = {
        (r["partition"], r["offset"]): (r["cluster_id"], round(r["distance"], 9), r["is_anomaly"])
        for r in inputs.scored_topic(spark, tables).collect()
    }
    assert got == expected
    flags = {v[2] for v in got.values()}
    assert flags == {True, False}


def test_scores_do_not_depend_on_partitioning(spark, tables):
    signals = inputs.topic_signals(spark, tables)
    model = inputs.model(spark, tables)
    a = sc.nearest_center(signals.repartition(1), model).select("offset", "partition", "cluster_id", "distance")
    b = sc.nearest_center(signals.repartition(13), model).select("offset", "partition", "cluster_id", "distance")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_many_centres_give_the_exact_nearest(spark):
    import numpy as np

    from beatwise.functions.kernels import BLAS_CENTRES, nearest

    rng = np.random.RandomState(3)
    centres = rng.rand(BLAS_CENTRES + 36, 188)
    centres[7] = centres[70]  # a repeated centre: ties must go to the lower id
    signals = np.vstack([rng.rand(500, 188), centres[[70, 3, 99]]])
    best, d2 = nearest(signals, centres)
    direct = ((signals[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert best.tolist() == direct.argmin(axis=1).tolist()
    assert d2 == pytest.approx(direct.min(axis=1), rel=1e-12, abs=1e-12)
    assert best[500] == 7 and d2[500] == 0.0
    frame = spark.createDataFrame(
        [(i, s.tolist()) for i, s in enumerate(signals)], "signal_id bigint, signal array<double>"
    )
    model = spark.createDataFrame(
        [(i, c.tolist(), 1.0) for i, c in enumerate(centres)], MODEL_SCHEMA
    )
    a = {r["signal_id"]: r["cluster_id"] for r in sc.nearest_center(frame, model).collect()}
    b = {r["signal_id"]: r["cluster_id"] for r in sc.nearest_center(frame, model, method="sql").collect()}
    assert a == b


def test_equal_values_have_no_correlation(spark):
    from beatwise.functions.vectors import correlation_distance

    rows = spark.createDataFrame([([v] * 188, [0.1 * (i % 5) for i in range(188)]) for v in (0.1, 0.7)], "s array<double>, c array<double>")
    assert [r[0] for r in rows.select(correlation_distance(rows.s, rows.c)).collect()] == [None, None]


def test_kafka_columns_become_a_topics(spark):
    from beatwise.streaming.source import RECORD_SCHEMA, kafka_records

    columns = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    assert kafka_records(spark.createDataFrame([], columns)).columns == RECORD_SCHEMA.fieldNames()


def test_correlation_takes_time_in_proportion_to_the_length(spark):
    """With the means computed anew at each position, a signal this long would take minutes."""
    n = 20_000
    rows = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: i % 7 + 0.5).alias("signal"))
    rows = rows.withColumn("center", F.transform("signal", lambda v: 3 - 2 * v))
    began = time.monotonic()
    assert rows.select(correlation_distance(F.col("signal"), F.col("center")).alias("d")).first()["d"] == pytest.approx(2.0)
    assert time.monotonic() - began < 20


def test_several_models_score_in_one_pass(spark):
    one, two = (Centres(np.arange(len(m), dtype=np.int32), np.array(m), np.ones(len(m))) for m in ([[0.0, 0.0], [3.0, 4.0]], [[9.0, 0.0]]))
    signals = spark.createDataFrame([(1, [3.0, 0.0]), (2, [5.0]), (3, None)], "id int, signal array<double>")
    scored = sc.nearest_centers(signals, {"old": one, "new": two})
    assert [tuple(r) for r in scored.orderBy("id").collect()] == [(1, 0, 3.0, 0, 6.0), (2, None, None, None, None), (3, None, None, None, None)]
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    alone = sc.nearest_center(signals, one, keep_signal=False)
    assert alone.columns == ["id", "cluster_id", "distance"]
