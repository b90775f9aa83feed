"""Comparing models: held-out files, stored runs and a change of model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.operators import holdout
from beatwise.operators.scoring import model_distances
from beatwise.plans import comparison_jobs, inputs
from beatwise.session import job_dir
from beatwise.sources.models import Centres, collect_model
from oracles import decode_value


def beyond(signals, centres, threshold):
    """How many signals lie farther than the threshold from all centres."""
    centres = np.array(centres)
    return sum(np.sqrt(((centres - np.array(s)) ** 2).sum(1).min()) > threshold for s in signals)


def valid_beats(spark, tables, topic):
    found = {}
    for r in inputs.records(spark, tables).where(F.col("topic") == topic).collect():
        reason, _, values, _ = decode_value(r["value"])
        if reason is None:
            found[r["partition"], r["offset"]] = values
    return found


def test_files_are_dealt_by_their_place(spark):
    names = [f"normal/{chr(0x41 + i % 50)}{i:03d}" for i in range(200)]
    signals = spark.createDataFrame([(n,) for n in names * 2], "file_name string").repartition(7)
    found = holdout.file_folds(signals, 5, job_dir(spark, "folds") + "/files").collect()
    assert {r["file_name"]: r["fold"] for r in found} == {n: i % 5 for i, n in enumerate(sorted(names))} and len(found) == 200


def test_models_skip_the_fold_left_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i % 3, i, (rng.normal(size=4) + 20 * (i % 2)).tolist()) for i in range(90)]
    signals = spark.createDataFrame(rows, "fold int, signal_id long, signal array<double>")
    fits = holdout.held_out_fits(signals, [(f, k) for f in range(3) for k in (1, 2)])
    for (fold, k), (model, cost) in fits.items():
        own = np.array([s for f, _, s in rows if f != fold])
        apart = ((own[:, None] - model.matrix[None]) ** 2).sum(2)
        assert model.k == k and cost == pytest.approx(apart.min(1).sum())
        for j in range(k):
            assert model.matrix[j] == pytest.approx(own[apart.argmin(1) == j].mean(0), abs=1e-3)


def test_distances_to_several_models(spark):
    models = [Centres(np.arange(len(m), dtype=np.int32), np.array(m), np.ones(len(m))) for m in ([[0.0, 0.0], [3.0, 4.0]], [[1.0]])]
    signals = spark.createDataFrame([(1, [3.0, 0.0]), (2, [5.0]), (3, None), (4, [None, 1.0])], "id int, signal array<double>")
    found = {r["id"]: r["distances"] for r in model_distances(signals, models).collect()}
    assert found == {1: [3.0, None], 2: [None, 4.0], 3: [None, None], 4: [None, None]}


def test_holdout_counts_are_those_of_the_centres(spark, tables):
    beats = inputs.labelled_signals(spark, tables).collect()
    files = sorted({r["file_name"] for r in beats if r["file_name"].startswith("normal/")})
    abnormal = [r["signal"] for r in beats if r["file_name"].startswith("abnormal/")]
    found = comparison_jobs.holdout_evaluation(spark, tables).collect()
    assert [r["fold"] for r in found] == sorted({i % 5 for i in range(len(files))})
    for r in found:
        own = [b["signal"] for b in beats if b["file_name"] in files and files.index(b["file_name"]) % 5 == r["fold"]]
        assert (r["n_normal"], r["n_abnormal"], r["n_train"]) == (len(own), len(abnormal), len(beats) - len(abnormal) - len(own))
        assert r["n_false_alarms"] == beyond(own, r["centers"], 2.0) and r["n_detected"] == beyond(abnormal, r["centers"], 2.0)


def test_one_file_cannot_be_held_out(spark):
    normal = spark.createDataFrame([(0, 1, [1.0]), (0, 2, [2.0])], "fold int, signal_id long, signal array<double>")
    assert holdout.holdout_evaluation(normal, normal, range(1, 3)).collect() == []


def test_every_run_is_compared(spark, odd_tables):
    settings = {r["run_id"]: r for r in comparison_jobs.run_config_check(spark.read.parquet(f"{odd_tables}/run_configs.parquet")).collect()}
    found = {r["run_id"]: r for r in comparison_jobs.compare_runs(spark, odd_tables).collect()}
    beats = list(valid_beats(spark, odd_tables, inputs.SCORING_TOPIC).values())
    assert set(found) == set(settings)
    for run_id, r in found.items():
        assert r["error"] == settings[run_id]["error"]
        if r["error"]:
            assert r["centers"] is r["n_centres"] is r["n_scored"] is r["n_anomalies"] is None
        else:
            assert r["n_centres"] == len(r["centers"]) and r["n_scored"] == len(beats)
            assert r["n_anomalies"] == beyond(beats, r["centers"], settings[run_id]["threshold"])
    assert found[502]["n_centres"] == 20 and found[501]["centers"] == found[506]["centers"]


def test_a_folder_without_signals_gives_no_centres(spark, tables, tmp_path):
    configs = spark.read.parquet(f"{tables}/run_configs.parquet").where("run_id = 501")
    configs.withColumn("normal_path", F.lit("nothing/")).write.parquet(str(tmp_path / "run_configs.parquet"))
    inputs.beat_lines(spark, tables).write.parquet(str(tmp_path / "beat_lines.parquet"))
    (row,) = comparison_jobs.compare_runs(spark, str(tmp_path)).collect()
    assert tuple(row) == (501, None, None, None, None, None)


def test_swapped_models_swap_the_changes(spark, odd_tables):
    there = comparison_jobs.model_swap_impact(spark, odd_tables).collect()
    back = comparison_jobs.model_swap_impact(spark, odd_tables, "frozen_b", "frozen_a").collect()
    other = {"raised": "cleared", "cleared": "raised"}
    named = lambda rows, turn: sorted((r["partition"], r["offset"], turn(r["change"])) for r in rows)
    assert there and named(there, other.get) == named(back, str)
    beats = valid_beats(spark, odd_tables, inputs.SCORING_TOPIC).values()
    flagged = [beyond(beats, collect_model(inputs.model(spark, odd_tables, m)).matrix, 2.0) for m in ("frozen_a", "frozen_b")]
    assert flagged[1] - flagged[0] == sum(1 if r["change"] == "raised" else -1 for r in there)


def test_drift_names_the_nearest_batch_centre(spark, tables):
    rows = comparison_jobs.online_vs_batch_drift(spark, tables).collect()
    signals = np.array(list(valid_beats(spark, tables, inputs.TRAINING_TOPIC).values()))
    batch = np.array(rows[0]["batch_model"])
    nearest = ((signals[:, None] - batch[None]) ** 2).sum(2).argmin(1)
    assert len(rows) == 20 and all(r["batch_model"] == rows[0]["batch_model"] for r in rows)
    assert len(batch) == 1 or all(np.linalg.norm(signals[nearest == j].mean(0) - c) < 1e-3 for j, c in enumerate(batch))
    for r in rows:
        apart = np.linalg.norm(batch - np.array(r["online_center"]), axis=1)
        assert r["batch_cluster_id"] == apart.argmin() and r["distance"] == pytest.approx(apart.min())
