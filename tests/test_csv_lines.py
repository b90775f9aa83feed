import pytest
from pyspark.sql import functions as F

from beatwise.sources import csv_lines
from beatwise.sources.tables import read_table
from oracles import parse_line


def lines_frame(spark, lines, file_name="normal/session_00000.csv"):
    rows = [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_validation_rules_with_dimension_two(spark):
    lines = ["1e-1, 2", "1,x", "1,", "1,2,3", "nan,1", "inf,1", "", "   ", "0.5,2\r", "1d,2", "+.5,-3."]
    parsed = {
        r["line_no"]: (r["reason"], r["values"])
        for r in csv_lines.parse_lines(lines_frame(spark, lines), dim=2).collect()
    }
    assert parsed[1] == (None, [0.1, 2.0])
    assert parsed[2][0] == "not_a_number"
    assert parsed[3][0] == "not_a_number"
    assert parsed[4][0] == "wrong_length"
    assert parsed[5][0] == "not_finite"
    assert parsed[6][0] == "not_finite"
    assert parsed[7][0] == "empty"
    assert parsed[8][0] == "empty"
    assert parsed[9] == (None, [0.5, 2.0])
    assert parsed[10][0] == "not_a_number"
    assert parsed[11] == (None, [0.5, -3.0])


def test_label_split_takes_the_last_field(spark):
    frame = lines_frame(spark, ["1.8,0,1", "0.5,0.5,0.5", "1,2,1e0"])
    rows = {r["signal_id"]: r for r in csv_lines.csv_label_split(frame, dim=3).collect()}
    assert rows[1]["signal"] == [1.8, 0.0] and rows[1]["label"] == 1
    assert rows[2]["label"] is None
    assert rows[3]["label"] == 1


def test_scan_and_quarantine_match_plain_python_on_whole_table(spark, tables):
    lines = read_table(spark, tables, "beat_lines")
    expected_valid, expected_bad = {}, {}
    for r in lines.collect():
        reason, n_fields, values = parse_line(r["line"])
        if reason is None:
            expected_valid[r["line_id"]] = values
        else:
            expected_bad[r["line_id"]] = (reason, n_fields)
    valid = {r["signal_id"]: r["signal"] for r in csv_lines.csv_signal_scan(lines).collect()}
    bad = {
        r["line_id"]: (r["reason"], r["n_fields"])
        for r in csv_lines.csv_line_quarantine(lines).collect()
    }
    assert valid == expected_valid
    assert bad == expected_bad
    assert len(valid) + len(bad) == lines.count()
    assert expected_bad, "the table is expected to hold rejected lines"


def test_odd_lines_are_each_valid_or_rejected_once(spark, odd_tables):
    lines = read_table(spark, odd_tables, "beat_lines")
    valid = csv_lines.csv_signal_scan(lines).select(F.col("signal_id").alias("line_id"))
    bad = csv_lines.csv_line_quarantine(lines).select("line_id")
    both = valid.unionByName(bad)
    assert both.count() == lines.count() == both.distinct().count()


def test_ingest_files_then_scan(spark, tmp_path):
    # Beat files made up for the test: a CR line ending, an empty line, a bad field.
    (tmp_path / "normal").mkdir()
    (tmp_path / "normal" / "s1.csv").write_bytes(b"1,2\r\n\n3,x\n")
    (tmp_path / "abnormal").mkdir()
    (tmp_path / "abnormal" / "s2.csv").write_bytes(b"5, 6e0")
    lines = csv_lines.ingest_beat_files(spark, str(tmp_path))
    got = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got == {
        ("normal/s1.csv", 1): "1,2\r",
        ("normal/s1.csv", 2): "",
        ("normal/s1.csv", 3): "3,x",
        ("abnormal/s2.csv", 1): "5, 6e0",
    }
    assert lines.select("line_id").distinct().count() == 4
    signals = {r["file_name"]: r["signal"] for r in csv_lines.scan_signals(lines, dim=2).collect()}
    assert signals == {"normal/s1.csv": [1.0, 2.0], "abnormal/s2.csv": [5.0, 6.0]}
    kept = csv_lines.scan_signals(lines, dim=2, on_error="keep")
    assert sorted(r["reason"] or "" for r in kept.collect()) == ["", "", "empty", "not_a_number"]
    with pytest.raises(ValueError):
        csv_lines.scan_signals(lines, dim=2, on_error="fail")
    labelled = csv_lines.scan_signals(lines, dim=2, label_last=True).collect()
    assert sorted((r["signal"], r["label"]) for r in labelled) == [([1.0], 2), ([5.0], 6)]
