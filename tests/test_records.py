import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.sources import records as rec
from beatwise.sources import topics
from beatwise.sources.tables import read_table
from oracles import decode_value

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def records_frame(spark, values):
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [
        (b"k", None if v is None else v.encode(), "t", 0, i, t, 0) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_rules_with_dimension_two(spark):
    values = [
        '{"signal_values": ["1.5", 2]}',
        "{bad",
        '{"timestamp": "a"}',
        None,
        '{"timestamp": "05/03/2024 08:25:14", "signal_values": [1, NaN]}',
        '{"signal_values": [1, null]}',
        '{"signal_values": [1, 2, 3]}',
        '{"signal_values": [1, "x", 3]}',
        '[1, 2]',
        '{"signal_values": {"a": 1}}',
        '{ "signal_values" : [ 1.0 , 2.0 ] , "timestamp" : "05/03/2024 08:25:14" }',
        '{"timestamp": "2024-05-03T10:00:01", "signal_values": [1, 2]}',
    ]
    out = {r["offset"]: r for r in rec.decode_messages(records_frame(spark, values), dim=2).collect()}
    assert out[0]["reason"] is None and out[0]["signal"] == [1.5, 2.0] and out[0]["msg_time"] is None
    assert out[1]["reason"] == "bad_json"
    assert out[2]["reason"] == "no_signal"
    assert out[3]["reason"] == "null_value"
    assert out[4]["reason"] == "not_finite"
    assert out[5]["reason"] == "not_a_number"
    assert out[6]["reason"] == "wrong_length" and out[6]["n_values"] == 3
    assert out[7]["reason"] == "not_a_number"
    assert out[8]["reason"] == "bad_json"
    assert out[9]["reason"] == "no_signal"
    assert out[10]["reason"] is None
    assert out[10]["msg_time"] == dt.datetime(2024, 5, 3, 8, 25, 14)
    assert out[11]["reason"] is None and out[11]["msg_time"] is None


def test_message_time_is_utc_whatever_the_session_zone(spark):
    frame = records_frame(spark, ['{"timestamp": "05/03/2024 08:25:14", "signal_values": [1, 2]}'])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = rec.decode_messages(frame, dim=2).select(F.unix_seconds("msg_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2024, 5, 3, 8, 25, 14, tzinfo=dt.timezone.utc).timestamp())


def test_decode_and_quarantine_match_plain_python_on_whole_table(spark, tables):
    raw = read_table(spark, tables, "ekg_records")
    expected_ok, expected_bad = {}, {}
    for r in raw.collect():
        reason, n, values, msg_time = decode_value(r["value"])
        key = (r["topic"], r["partition"], r["offset"])
        if reason is None:
            expected_ok[key] = (values, msg_time)
        else:
            expected_bad[key] = (reason, n)
    ok = {
        (r["topic"], r["partition"], r["offset"]): (
            r["signal"],
            None if r["msg_time"] is None else r["msg_time"].replace(tzinfo=dt.timezone.utc),
        )
        for r in rec.message_decode(raw).collect()
    }
    bad = {
        (r["topic"], r["partition"], r["offset"]): (r["reason"], r["n_values"])
        for r in rec.message_quarantine(raw).collect()
    }
    assert ok == expected_ok
    assert bad == expected_bad
    assert {r["reason"] for r in rec.message_quarantine(raw).collect()} >= {"null_value", "bad_json"}


def test_each_record_appears_once(spark, odd_tables):
    raw = read_table(spark, odd_tables, "ekg_records")
    ok = rec.message_decode(raw).select(*rec.RECORD_ID)
    bad = rec.message_quarantine(raw).select(*rec.RECORD_ID)
    both = ok.unionByName(bad)
    distinct = raw.select(*rec.RECORD_ID).distinct().count()
    assert both.count() == both.distinct().count() == distinct


def test_float32_rounds_each_value_and_rejects_quoted_numbers(spark, tables):
    raw = read_table(spark, tables, "ekg_records")
    wide = {
        (r["topic"], r["partition"], r["offset"]): r["signal"]
        for r in rec.message_decode(raw).collect()
    }
    narrow = rec.message_decode_float32(raw).collect()
    assert 0 < len(narrow) < len(wide)
    for r in narrow:
        key = (r["topic"], r["partition"], r["offset"])
        expected = np.array(wide[key], dtype=np.float32).astype(np.float64)
        assert np.array_equal(np.array(r["signal"]), expected)
    quoted = [
        (r["topic"], r["partition"], r["offset"])
        for r in raw.collect()
        if r["value"] is not None and b'"0.' in r["value"].split(b"signal_values")[-1]
    ]
    kept = {(r["topic"], r["partition"], r["offset"]) for r in narrow}
    assert quoted and not (set(quoted) & kept)


def test_encode_then_decode_is_the_identity(spark):
    signals = spark.createDataFrame(
        [(1, [0.1, 1e-4, 6.7594e-01, 1.0, 0.0]), (2, [1 / 3, 2.5e-300, 123456.789, -0.0, 7.0])],
        "signal_id bigint, signal array<double>",
    )
    encoded = topics.message_encode(
        signals, F.lit("k"), topics.seconds_after("2024-05-01 00:00:00", F.col("signal_id"))
    )
    rows = encoded.collect()
    for r in rows:
        message = json.loads(r["value"])
        assert list(message) == ["timestamp", "signal_values"]
        assert message["timestamp"] == f"05/01/2024 00:00:0{r['signal_id']}"
    as_records = topics.as_records(encoded, "t", partition=0).select(
        F.col("signal_id").alias("offset"),
        "key",
        "value",
        "topic",
        "partition",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    back = {r["offset"]: r["signal"] for r in rec.decode_messages(as_records, dim=5).collect()}
    original = {r["signal_id"]: r["signal"] for r in signals.collect()}
    assert back == original


def test_message_signals_error_modes(spark):
    import pytest

    frame = records_frame(spark, ['{"signal_values": [1, 2]}', "{bad", '{"signal_values": [1, 2]}'])
    assert rec.message_signals(frame, dim=2).count() == 2
    kept = {r["offset"]: r["reason"] for r in rec.message_signals(frame, dim=2, on_error="keep").collect()}
    assert kept == {0: None, 1: "bad_json", 2: None}
    with pytest.raises(ValueError):
        rec.message_signals(frame, dim=2, on_error="fail")


@pytest.mark.parametrize(
    ("text", "reason", "shown"),
    [  # made-up messages of two values, most of them broken on purpose
        ('{"signal_values":[1.0,2.0]}', None, [1.0, 2.0]),
        ('{"signal_values":[1.0,"2.5"]} \n', None, [1.0, 2.5]),
        (' {"x":{"y":"}"},"signal_values":[1,2]}', None, [1.0, 2.0]),
        ('{"signal_values":"[1.0,2.0]"}', "no_signal", None),
        ('{"signal_values":{"a":1}}', "no_signal", None),
        ('{"signal_values":[1.0,2.0]} x', "bad_json", None),
        ('{"signal_values":[1.0,2.0]} {"a":1}', "bad_json", None),
        ('{"signal_values":[1.0,2.0]},{"a":1}', "bad_json", None),
        ('{"signal_values":[1.0,2.0]}] x', "bad_json", None),
        ('[{"signal_values":[1.0,2.0]}]', "bad_json", None),
        ('{"signal_values":[1.0,"NaN"]}', "not_a_number", None),
        ('{"signal_values":[NaN,"-Infinity"]}', "not_a_number", None),
        ('{"signal_values":[1.0,-Infinity]}', "not_finite", [1.0, float("-inf")]),
        ('{"signal_values":[1.0,null]}', "not_a_number", [1.0, None]),
        ('{"signal_values":[1.0]}', "wrong_length", [1.0]),
    ],
)
def test_messages_are_one_object_with_an_array_of_numbers(spark, text, reason, shown):
    records = records_frame(spark, [text])
    found = rec.decode_messages(records, 2).first()
    assert found["reason"] == reason and found["signal"] == (shown if reason is None else None)
    assert rec.console_rows(records).first()["signal_values"] == shown
