"""Headerless CSV beat files read as signal tables.

Input is a table of raw lines, ``(line_id, file_name, line_no, line)``, one
row per line as ingested. Each valid line is one signal; every field is a
sample unless ``label_last`` moves the last field to a ``label`` column.
Line ids are assigned once at ingest and kept, since ids generated at read
time would depend on how the files were split.

Validation, in order of precedence (the first that applies is the reason):

- ``empty``: nothing but spaces once one trailing carriage return is removed
- ``not_a_number``: some trimmed field is not a decimal number
  (``nan`` and ``inf`` spellings count as numbers here)
- ``not_finite``: some value is NaN or infinite
- ``wrong_length``: the field count is not the dimension
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.numbers import (
    all_finite,
    DECIMAL_LINE_CHARS,
    is_decimal,
    is_finite,
    is_non_finite_spelling,
)

DIMENSION = 188


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(
        line
    )


def parse_lines(lines: DataFrame, dim: int = DIMENSION, line_col: str = "line") -> DataFrame:
    """Add ``reason``, ``n_fields`` and ``values`` to a table of raw CSV lines.

    ``reason`` is NULL for a valid line, whose ``values`` then holds ``dim``
    finite doubles in field order.

    A regular line holds only the characters of decimals, spaces and commas;
    it is split and cast as a whole array, and accepted when it has ``dim``
    finite values. Only other lines are checked field by field to name the
    first failure.
    """
    text = F.col("_text")
    regular = text.rlike(DECIMAL_LINE_CHARS)
    fields = F.transform(F.split(text, ",", -1), lambda f: F.trim(f))
    fast = F.split(text, ",", -1).try_cast("array<double>")
    values = F.transform("_fields", lambda f: f.try_cast("double"))
    bad_field = F.exists("_fields", lambda f: ~(is_decimal(f) | is_non_finite_spelling(f)))
    reason = (
        F.when(F.col("_ok"), F.lit(None).cast("string"))
        .when(F.trim(text) == "", "empty")
        .when(bad_field, "not_a_number")
        .when(F.exists(values, lambda v: ~is_finite(v)), "not_finite")
        .when(F.size("_fields") != dim, "wrong_length")
    )
    return (
        lines.withColumn("_text", _strip_one_cr(F.col(line_col)))
        .withColumn("_fast", F.when(regular, fast))
        .withColumn(
            "_ok",
            F.coalesce(
                (F.size("_fast") == dim) & all_finite(F.col("_fast")), F.lit(False)
            ),
        )
        .withColumn("_fields", F.when(~F.col("_ok"), fields))
        .withColumn("reason", reason)
        .withColumn(
            "n_fields",
            F.when(F.col("_ok"), F.lit(dim)).otherwise(F.size("_fields")),
        )
        .withColumn("values", F.when(F.col("_ok"), F.col("_fast")))
        .drop("_text", "_fast", "_ok", "_fields")
    )


def valid_signals(parsed: DataFrame) -> DataFrame:
    """The valid rows of ``parse_lines`` output as signals."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("signal_id"),
        "file_name",
        "line_no",
        F.col("values").alias("signal"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The rejected rows of ``parse_lines`` output with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id",
        "file_name",
        "line_no",
        "reason",
        F.col("n_fields").cast("int").alias("n_fields"),
        "line",
    )


def csv_signal_scan(lines: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Valid lines as signals: ``signal_id, file_name, line_no, signal``.

    Every field is a sample, the last included. Copies of a line are separate
    lines and each gives a row.
    """
    return valid_signals(parse_lines(lines, dim))


def csv_line_quarantine(lines: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Rejected lines with the first reason each fails."""
    return rejected_lines(parse_lines(lines, dim))


def whole_label(value: Column) -> Column:
    """A finite double that is a whole number, as an int; otherwise NULL."""
    return F.when(
        (value == F.floor(value)) & (F.abs(value) <= F.lit(2147483647.0)), value.cast("int")
    )


def csv_label_split(lines: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Valid lines with the last field moved out of the signal into ``label``.

    ``dim`` counts the label field; the signal keeps the first ``dim - 1``.
    A last value that is not a whole number gives label NULL.
    """
    return (
        parse_lines(lines, dim)
        .where(F.col("reason").isNull())
        .select(
            F.col("line_id").alias("signal_id"),
            "file_name",
            F.slice("values", 1, dim - 1).alias("signal"),
            whole_label(F.element_at("values", -1)).alias("label"),
        )
    )


def training_lines(lines: DataFrame, prefix: str = "normal/") -> DataFrame:
    """Lines of the files whose name starts with ``prefix``.

    The condition is a plain ``LIKE 'prefix%'`` on the file name, so it is
    pushed into the parquet scan as a string-prefix filter.
    """
    return lines.where(F.col("file_name").startswith(prefix))


def ingest_beat_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the headerless CSV beat files below ``path``.

    Returns ``line_id, file_name, line_no, line`` with ``file_name`` relative
    to ``path`` and 1-based line numbers within each file. Each file is read
    whole (a beat file holds one recording session) and split into lines, so
    line numbers are exact however the files are spread over tasks; a final
    newline ends the last line, and carriage returns are kept for the scan.
    ``line_id`` is a hash of (file name, line number), stable across reruns;
    store the result so later jobs keep the same ids.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toString().rstrip("/") + "/"
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"), "value"
    )
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(
        parts
    )
    file_name = F.when(
        F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")
    ).otherwise(F.col("path"))
    exploded = files.select(file_name.alias("file_name"), F.posexplode(lines).alias("pos", "line"))
    return exploded.select(
        F.xxhash64("file_name", "pos").alias("line_id"),
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def scan_signals(
    lines: DataFrame, dim: int = DIMENSION, label_last: bool = False, on_error: str = "drop"
) -> DataFrame:
    """CSV lines as signals, with a choice of what to do with bad lines.

    ``on_error``: ``drop`` leaves bad lines out (see ``csv_line_quarantine``
    for them), ``fail`` raises on the first bad line found, ``keep`` keeps
    every line with its ``reason`` (NULL signal where invalid). With
    ``label_last`` the last field becomes an integer ``label`` and the signal
    keeps the first ``dim - 1`` values.
    """
    if on_error not in ("drop", "fail", "keep"):
        raise ValueError(f"unknown on_error {on_error!r}; use 'drop', 'fail' or 'keep'")
    parsed = parse_lines(lines, dim)
    if on_error == "fail":
        bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").limit(1).collect()
        if bad:
            raise ValueError(f"line {bad[0]['line_id']} is invalid: {bad[0]['reason']}")
    if on_error != "keep":
        parsed = parsed.where(F.col("reason").isNull())
    cols = [F.col("line_id").alias("signal_id"), "file_name", "line_no"]
    if label_last:
        cols += [
            F.slice("values", 1, dim - 1).alias("signal"),
            whole_label(F.element_at("values", -1)).alias("label"),
        ]
    else:
        cols.append(F.col("values").alias("signal"))
    if on_error == "keep":
        cols.append("reason")
    return parsed.select(*cols)
