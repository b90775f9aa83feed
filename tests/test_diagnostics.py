import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatwise.operators import diagnostics as diag
from beatwise.operators.scoring import nearest_center
from beatwise.operators.settings import run_config_check
from beatwise.plans import inputs, queries
from beatwise.sources.tables import read_table


@pytest.fixture(scope="module")
def flagged_rows(spark, tables):
    return inputs.scored_topic(spark, tables).collect()


def brute_episodes(rows, gap):
    by_key = {}
    for r in rows:
        if r["is_anomaly"] and r["key"] is not None:
            by_key.setdefault(r["key"], []).append((r["record_time"], r["distance"]))
    out = set()
    for key, events in by_key.items():
        events.sort()
        start, end, n, top = events[0][0], events[0][0], 1, events[0][1]
        for t, d in events[1:]:
            if (t - end).total_seconds() <= gap:
                end, n, top = t, n + 1, max(top, d)
            else:
                out.add((key, start, end, n, round(top, 9)))
                start, end, n, top = t, t, 1, d
        out.add((key, start, end, n, round(top, 9)))
    return out


@pytest.mark.parametrize("split_seconds", [3600, 45, 7 * 24 * 3600])
def test_episodes_equal_plain_sessionisation(spark, tables, flagged_rows, split_seconds):
    for gap in (60, 6 * 3600):
        got = diag.anomaly_episodes(inputs.scored_topic(spark, tables), gap, split_seconds)
        rows = {
            (r["key"], r["episode_start"], r["episode_end"], r["n_anomalies"], round(r["max_distance"], 9))
            for r in got.collect()
        }
        assert rows == brute_episodes(flagged_rows, gap)


def test_gap_of_exactly_the_limit_joins(spark):
    t0 = dt.datetime(2024, 5, 1, 0, 0, 0)
    rows = [("k", t0, 3.0, True), ("k", t0 + dt.timedelta(seconds=60), 2.5, True),
            ("k", t0 + dt.timedelta(seconds=121), 4.0, True), ("k", t0 + dt.timedelta(seconds=125), 1.0, False)]
    frame = spark.createDataFrame(rows, "key string, record_time timestamp, distance double, is_anomaly boolean")
    got = sorted((r["n_anomalies"], r["max_distance"]) for r in diag.anomaly_episodes(frame, 60, 90).collect())
    assert got == [(1, 4.0), (2, 3.0)]


def test_first_anomaly_and_rates(spark, tables, flagged_rows):
    first = {r["key"]: (r["record_time"], r["partition"], r["offset"]) for r in queries.first_anomaly_per_key(spark, tables).collect()}
    expected = {}
    for r in flagged_rows:
        if r["is_anomaly"] and r["key"] is not None:
            cand = (r["record_time"], r["partition"], r["offset"])
            expected[r["key"]] = min(expected.get(r["key"], cand), cand)
    assert first == expected
    rates = queries.anomaly_rate_per_key(spark, tables).collect()
    assert sum(r["n_scored"] for r in rates) == len(flagged_rows)
    assert any(r["key"] is None for r in rates)


def test_top_anomalies_rank_by_distance_then_identity(spark, tables, flagged_rows):
    top = queries.top_anomalies(spark, tables).orderBy("rank").collect()
    expected = sorted(flagged_rows, key=lambda r: (-r["distance"], r["topic"], r["partition"], r["offset"]))[:100]
    assert [(r["partition"], r["offset"]) for r in top] == [(r["partition"], r["offset"]) for r in expected]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_threshold_sweep_histogram_and_quantiles(spark, tables, flagged_rows):
    sweep = queries.threshold_sweep(spark, tables).orderBy("threshold").collect()
    assert [r["threshold"] for r in sweep] == [0.25 * i for i in range(1, 13)]
    counts = [r["n_anomalies"] for r in sweep]
    assert counts == sorted(counts, reverse=True)
    for r in sweep:
        assert r["n_anomalies"] == sum(1 for f in flagged_rows if f["distance"] > r["threshold"])
    hist = queries.distance_histogram(spark, tables).collect()
    assert sum(r["n"] for r in hist) == len(flagged_rows)
    quant = queries.distance_quantiles(spark, tables).orderBy("q").collect()
    n = quant[0]["n"]
    scored = nearest_center(inputs.training_signals(spark, tables), inputs.model(spark, tables))
    distances = sorted(r["distance"] for r in scored.collect())
    assert n == len(distances)
    for r in quant:
        rank = sum(1 for d in distances if d <= r["distance"])
        assert (r["q"] - 0.001) * n - 1 <= rank <= (r["q"] + 0.001) * n + 1


def test_run_settings(spark, tables):
    rows = {r["run_id"]: r for r in run_config_check(read_table(spark, tables, "run_configs")).collect()}
    assert rows[501]["is_valid"] and rows[501]["min_k"] == 5 and rows[501]["max_k"] == 10
    assert rows[501]["boundary_ratio"] == 0.8 and rows[501]["threshold"] == 2.0
    assert rows[503]["boundary_ratio"] == 0.9 and rows[503]["threshold"] == 1.35
    assert rows[504]["error"] == "unknown_mode"
    assert rows[505]["error"] == "unknown_mode"
    assert rows[506]["is_valid"] and rows[506]["batch_duration"] == 1 and rows[506]["training_duration"] == 20
    assert rows[507]["error"] == "unknown_mode"
    assert rows[508]["error"] == "bad_number" and rows[508]["min_k"] is None
    assert rows[509]["error"] == "unknown_mode" and rows[509]["mode"] is None
    assert rows[510]["is_valid"] and rows[510]["min_k"] == 12 and rows[510]["max_k"] == 6
    assert rows[511]["error"] == "bad_duration"
    assert rows[512]["error"] == "bad_number" and rows[512]["threshold"] is None


def test_duplicates_and_distinct_counts(spark, tables):
    signals = inputs.csv_signals(spark, tables).collect()
    groups = {}
    for r in signals:
        groups.setdefault(tuple(r["signal"]), []).append(r)
    expected = {
        min(x["signal_id"] for x in g): (len(g), len({x["file_name"] for x in g}))
        for g in groups.values() if len(g) > 1
    }
    got = {r["first_signal_id"]: (r["n_lines"], r["n_files"]) for r in queries.duplicate_signals(spark, tables).collect()}
    assert got == expected and got
    counts = queries.distinct_signal_count(spark, tables).first()
    normal = [r for r in signals if r["file_name"].startswith("normal/")]
    assert counts["n_signals"] == len(normal)
    assert counts["n_distinct"] == len({tuple(r["signal"]) for r in normal})
    assert counts["n_files"] == len({r["file_name"] for r in normal})


def test_records_per_key_counts_each_record_once(spark, tables):
    rows = queries.records_per_key(spark, tables).collect()
    distinct = inputs.records(spark, tables).select("topic", "partition", "offset").distinct().count()
    assert sum(r["n_records"] for r in rows) == distinct
    top = max(rows, key=lambda r: r["n_records"])
    assert top["key"] == "icu2-bed07"
    null_groups = [r["topic"] for r in rows if r["key"] is None]
    assert null_groups and len(null_groups) == len(set(null_groups))


def test_model_drift_and_centre_profiles(spark, tables):
    drift = queries.model_drift(spark, tables).collect()
    assert len(drift) == 9
    matches = {}
    for r in drift:
        matches[r["to_cluster_id"]] = matches.get(r["to_cluster_id"], 0) + 1
    assert all(r["to_matches"] == matches[r["to_cluster_id"]] for r in drift)
    profiles = queries.center_profiles(spark, tables)
    sizes = {r["model_name"]: r["n_clusters"] for r in profiles.select("model_name", "n_clusters").distinct().collect()}
    assert sizes == {"frozen_a": 6, "frozen_b": 9, "warm_start": 20, "legacy_187": 5}
    assert profiles.where(F.col("model_name") == "legacy_187").agg(F.max("pos")).first()[0] == 186


def test_model_separation_equals_plain_scoring(spark, tables):
    import numpy as np

    rows = {(r["model_name"], r["file_class"]): r for r in queries.model_separation(spark, tables).collect()}
    signals = inputs.csv_signals(spark, tables).collect()
    for name in ["frozen_a", "legacy_187"]:
        centres = np.array([r["center"] for r in inputs.model(spark, tables, name).orderBy("cluster_id").collect()])
        for group in ["normal", "abnormal"]:
            x = np.array([r["signal"][: centres.shape[1]] for r in signals if r["file_name"].startswith(group + "/")])
            d = np.sqrt(((x[:, None, :] - centres[None]) ** 2).sum(axis=2).min(axis=1))
            got = rows[(name, group)]
            assert got["n"] == len(d)
            assert got["mean_distance"] == pytest.approx(d.mean(), rel=1e-9)
            assert got["share_above"] == pytest.approx((d > 2.0).mean())
            rank = (d <= got["median_distance"]).sum()
            assert abs(rank - 0.5 * len(d)) <= 0.001 * len(d) + 1
    assert rows[("frozen_a", "abnormal")]["mean_distance"] > rows[("frozen_a", "normal")]["mean_distance"]


def test_threshold_from_quantile(spark, tables, flagged_rows):
    row = queries.threshold_from_quantile(spark, tables, 0.99).first()
    scored = nearest_center(inputs.training_signals(spark, tables), inputs.model(spark, tables))
    distances = sorted(r["distance"] for r in scored.collect())
    n = len(distances)
    assert row["n_normal"] == n
    rank = sum(1 for d in distances if d <= row["threshold"])
    assert abs(rank - 0.99 * n) <= 0.001 * n + 1
    assert row["n_scored"] == len(flagged_rows)
    assert row["n_anomalies"] == sum(1 for f in flagged_rows if f["distance"] > row["threshold"])
    assert row["share"] == pytest.approx(row["n_anomalies"] / row["n_scored"])
