"""Stream records carrying JSON messages, decoded into typed signal rows.

A record has the columns a topic read gives: ``key, value, topic, partition,
offset, timestamp, timestamp_type``. ``value`` holds a UTF-8 JSON message
``{"timestamp": "MM/dd/yyyy HH:mm:ss", "signal_values": [...]}``.
``(topic, partition, offset)`` names a record; a redelivered record is an
identical copy.

Every function here is a per-row projection, so it applies unchanged to a
batch table or to a streaming DataFrame.

Validation, in order of precedence (the first that applies is the reason):

- ``null_value``: ``value`` is NULL
- ``bad_json``: not a JSON object (NaN and Infinity tokens are allowed)
- ``no_signal``: ``signal_values`` missing or not an array
- ``not_a_number``: an element is null, or text that is not a decimal number
- ``not_finite``: an element is NaN or infinite
- ``wrong_length``: the array does not hold ``dim`` elements
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.numbers import all_finite, is_decimal, is_finite

DIMENSION = 188
RECORD_ID = ["topic", "partition", "offset"]
MESSAGE_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"

# Fast parse: numbers straight to doubles. A message with a quoted number or
# another irregularity fails it and takes the slow parse, which keeps
# signal_values as raw JSON text so each element can be inspected.
_FAST_SCHEMA = "timestamp string, signal_values array<double>, _corrupt string"
_SLOW_SCHEMA = "timestamp string, signal_values string, _corrupt string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "true"}
# How the JSON reader gives a NaN or Infinity token as text; quoted ones come without quotes.
_NON_FINITE_TOKEN = r'^"[+-]?(?:NaN|Infinity|INF)"\z'


def parse_message_time(text: Column) -> Column:
    """Message time ``MM/dd/yyyy HH:mm:ss`` read as UTC; NULL when unparsable.

    The zone is appended explicitly so the instant does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(MESSAGE_TIME_FORMAT + " X")
    )


def key_text(key: Column) -> Column:
    return key.cast("string")


def _is_number(element: Column) -> Column:
    """Whether an array element is a number, in quotes or not, or a NaN or Infinity token."""
    return is_decimal(element) | element.rlike(_NON_FINITE_TOKEN)


def _as_double(element: Column) -> Column:
    return F.btrim(element, F.lit('"')).try_cast("double")


def _is_one_object(text: Column) -> Column:
    """Whether nothing but white space is around the object that the JSON reader finds.

    The reader stops at the object's end. As an element before a mark, the text
    has to be the whole element.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", _JSON_OPTIONS)
    whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == "end")
    return F.coalesce(text.rlike(r"^\s*\{") & whole, F.lit(False))


def decode_messages(records: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Add the decoded message to every record, valid or not.

    Added columns: ``msg_timestamp`` (the field as text), ``msg_time``,
    ``n_values``, ``reason`` (NULL when valid), ``signal`` (array<double>, set
    only when valid) and ``elements`` (the array as text elements, set only
    for messages that fail the fast parse).

    Most messages are regular, so each is first parsed with numbers read
    straight into doubles and accepted when the array has the right length
    and only finite values. Only the others are parsed again element by
    element, to accept quoted numbers and to name the first failure.
    """
    text = F.col("value").cast("string")
    fast = F.col("_fast")
    fast_values = fast["signal_values"]
    fast_ok = (
        fast.isNotNull()
        & fast["_corrupt"].isNull()
        & fast_values.isNotNull()
        & (F.size(fast_values) == dim)
        & all_finite(fast_values)
        # The only closing brace is the last character, so nothing follows the object.
        & (F.instr(text, "}") == F.length(F.rtrim(text)))
    )
    slow = F.col("_slow")
    elements = F.col("elements")
    bad_element = F.exists("elements", lambda e: e.isNull() | ~_is_number(e))
    values = F.transform("elements", _as_double)
    reason = (
        F.when(F.col("_ok"), F.lit(None).cast("string"))
        .when(F.col("value").isNull(), "null_value")
        .when(slow.isNull() | slow["_corrupt"].isNotNull() | ~F.col("_whole"), "bad_json")
        .when(elements.isNull(), "no_signal")
        .when(bad_element, "not_a_number")
        .when(F.exists(values, lambda v: ~is_finite(v)), "not_finite")
        .when(F.size(elements) != dim, "wrong_length")
    )
    timestamp_text = F.when(F.col("_ok"), fast["timestamp"]).when(F.col("_whole"), slow["timestamp"])
    return (
        records.withColumn("_fast", F.from_json(text, _FAST_SCHEMA, _JSON_OPTIONS))
        .withColumn("_ok", F.coalesce(fast_ok, F.lit(False)))
        .withColumn("_slow", F.when(~F.col("_ok"), F.from_json(text, _SLOW_SCHEMA, _JSON_OPTIONS)))
        .withColumn("_whole", F.when(~F.col("_ok"), _is_one_object(text)))
        .withColumn(
            "elements",
            F.when(
                F.col("_whole") & slow["_corrupt"].isNull(),
                F.from_json(text, "signal_values array<string>", _JSON_OPTIONS)["signal_values"],
            ),
        )
        .withColumn("msg_timestamp", timestamp_text)
        .withColumn("msg_time", parse_message_time(F.col("msg_timestamp")))
        .withColumn(
            "n_values",
            F.when(F.col("_ok"), F.size(fast_values)).when(
                elements.isNotNull(), F.size(elements)
            ),
        )
        .withColumn("reason", reason)
        .withColumn(
            "signal",
            F.when(F.col("_ok"), fast_values).when(F.col("reason").isNull(), values),
        )
        .drop("_fast", "_slow", "_ok", "_whole")
    )


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies of a record are identical, so any copy may stay. Callers apply this
    to the narrowest projection they need, so the shuffle it costs carries
    scores rather than raw payloads.
    """
    return df.dropDuplicates(RECORD_ID)


def record_dedupe(records: DataFrame) -> DataFrame:
    """Distinct records with the number of times each was delivered."""
    return records.groupBy(*RECORD_ID).agg(
        F.any_value("key").alias("key"),
        F.any_value("value").alias("value"),
        F.any_value("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def message_decode(records: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Valid records as typed signals, each record once.

    Columns: ``topic, partition, offset, key, msg_time, record_time, signal``.
    Copies are removed before the validity filter: a filter directly over the
    decoding projection would be pushed beneath it and decode every message
    twice.
    """
    rows = decode_messages(records, dim).select(
        *RECORD_ID,
        key_text(F.col("key")).alias("key"),
        "msg_time",
        F.col("timestamp").alias("record_time"),
        "reason",
        "signal",
    )
    return dedupe_records(rows).where(F.col("reason").isNull()).drop("reason")


def message_signals(records: DataFrame, dim: int = DIMENSION, on_error: str = "drop") -> DataFrame:
    """Decoded signals with a choice of what to do with bad records.

    ``on_error``: ``drop`` leaves bad records out (see ``message_quarantine``),
    ``fail`` raises on the first bad record found, ``keep`` keeps every record
    with its ``reason`` (NULL signal where invalid). Each record once.
    """
    if on_error not in ("drop", "fail", "keep"):
        raise ValueError(f"unknown on_error {on_error!r}; use 'drop', 'fail' or 'keep'")
    rows = dedupe_records(
        decode_messages(records, dim).select(
            *RECORD_ID,
            key_text(F.col("key")).alias("key"),
            "msg_time",
            F.col("timestamp").alias("record_time"),
            "reason",
            "signal",
        )
    )
    if on_error == "fail":
        bad = rows.where(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(
                f"record {r['topic']}/{r['partition']}/{r['offset']} is invalid: {r['reason']}"
            )
    if on_error == "keep":
        return rows
    return rows.where(F.col("reason").isNull()).drop("reason")


def message_quarantine(records: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Rejected records with the first reason each fails, each record once.

    Only rejected records carry their payload into the deduplication shuffle.
    """
    rows = decode_messages(records, dim).select(
        *RECORD_ID,
        "reason",
        F.col("n_values").cast("int").alias("n_values"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )
    return dedupe_records(rows).where(F.col("reason").isNotNull())


def message_decode_float32(records: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Decode with single-precision samples, widened back to double.

    Each number is rounded to the nearest float (ties to even) as it is
    parsed. Numbers written as strings are not accepted here, so a message
    with any quoted number is rejected.
    """
    floats = F.from_json(
        F.col("value").cast("string"), "signal_values array<float>", _JSON_OPTIONS
    )["signal_values"]
    rows = decode_messages(records, dim).select(
        *RECORD_ID,
        "msg_time",
        "reason",
        F.when(F.col("reason").isNull(), floats).alias("floats"),
    )
    kept = F.col("reason").isNull() & F.col("floats").isNotNull() & (
        F.size(F.array_compact("floats")) == F.size("floats")
    )
    return (
        dedupe_records(rows)
        .where(kept)
        .select(
            *RECORD_ID,
            "msg_time",
            F.transform("floats", lambda v: v.cast("double")).alias("signal"),
        )
    )


def console_rows(records: DataFrame) -> DataFrame:
    """Each record parsed leniently, as a console preview shows it.

    ``signal_values`` accepts quoted numbers, keeps null elements as NULL and
    reads NaN and Infinity tokens as NaN and infinity; it is NULL when the
    value is NULL, not a JSON object, lacks the array, or holds other text.
    ``n_values`` is the array length whenever there is an array.
    """
    decoded = decode_messages(records)
    other_text = F.exists("elements", lambda e: e.isNotNull() & ~_is_number(e))
    lenient = F.when(
        F.col("elements").isNotNull() & ~other_text,
        F.transform("elements", _as_double),
    )
    return decoded.select(
        *RECORD_ID,
        F.col("msg_timestamp").alias("timestamp"),
        F.coalesce(F.col("signal"), lenient).alias("signal_values"),
        F.col("n_values").cast("int").alias("n_values"),
    )
