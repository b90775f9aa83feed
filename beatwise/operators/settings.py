"""Checking run settings before a run.

Settings arrive as raw text (from configuration files). Each row is parsed
into typed values with defaults for NULLs, and the first problem is named so
that a run can refuse bad settings before it reads any data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.numbers import finite_decimal_or_null, whole_number_or_null

KNOWN_MODES = ("basic", "streaming")

# Defaults for settings left NULL.
DEFAULTS = {
    "min_num_of_clusters": 5,
    "max_num_of_clusters": 20,
    "boundary_ratio": 0.8,
    "threshold": 2.0,
    "batch_duration": 1,
    "training_duration": 20,
}


def run_config_check(configs: DataFrame, *keep: str) -> DataFrame:
    """Typed settings per run with ``is_valid`` and the first ``error``.

    Errors, in order: ``unknown_mode`` (only ``basic`` and ``streaming``
    exactly as written), ``bad_number`` (counts and durations must be whole
    numbers; boundary and threshold finite decimals), ``bad_duration`` (a
    duration below 1) and ``no_training_path`` (basic mode without a folder of
    normal data). An empty k range is not an error. Columns named in ``keep``
    follow unchanged.
    """
    def typed(name, parse, default):
        raw = F.col(name)
        return F.when(raw.isNull(), F.lit(default)).otherwise(parse(raw))

    def bad(name, parse):
        return F.col(name).isNotNull() & parse(F.col(name)).isNull()

    ints = ["min_num_of_clusters", "max_num_of_clusters", "batch_duration", "training_duration"]
    decs = ["boundary_ratio", "threshold"]
    any_bad = F.lit(False)
    for c in ints:
        any_bad = any_bad | bad(c, whole_number_or_null)
    for c in decs:
        any_bad = any_bad | bad(c, finite_decimal_or_null)

    batch = typed("batch_duration", whole_number_or_null, DEFAULTS["batch_duration"])
    training = typed("training_duration", whole_number_or_null, DEFAULTS["training_duration"])
    mode = F.col("clustering_mode")
    error = (
        F.when(mode.isNull() | ~mode.isin(*KNOWN_MODES), "unknown_mode")
        .when(any_bad, "bad_number")
        .when((batch < 1) | (training < 1), "bad_duration")
        .when((mode == "basic") & F.col("normal_path").isNull(), "no_training_path")
    )
    return configs.select(
        "run_id",
        mode.alias("mode"),
        typed("min_num_of_clusters", whole_number_or_null, DEFAULTS["min_num_of_clusters"])
        .cast("int")
        .alias("min_k"),
        typed("max_num_of_clusters", whole_number_or_null, DEFAULTS["max_num_of_clusters"])
        .cast("int")
        .alias("max_k"),
        typed("boundary_ratio", finite_decimal_or_null, DEFAULTS["boundary_ratio"])
        .cast("double")
        .alias("boundary_ratio"),
        typed("threshold", finite_decimal_or_null, DEFAULTS["threshold"])
        .cast("double")
        .alias("threshold"),
        batch.cast("int").alias("batch_duration"),
        training.cast("int").alias("training_duration"),
        error.isNull().alias("is_valid"),
        error.alias("error"),
        *keep,
    )
