"""Diagnostic tables over scored signals: the data behind plots and reports.

All of these are aggregations with partial (map-side) combining, so one
monitor key holding a large share of the rows never lands whole in one task.
The exception that needs ordering within a key, episode building, is split by
time first and merged on the much smaller table of partial episodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.operators.scoring import nearest_center
from beatwise.sources.models import bounded_model, collect_model


def signal_series(signals: DataFrame, id_col: str = "signal_id") -> DataFrame:
    """One row per signal and sample position, from 0."""
    return signals.select(id_col, F.posexplode("signal").alias("pos", "value")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "value"
    )


def center_profiles(centre_sets: DataFrame) -> DataFrame:
    """Each stored model's centre count and every centre's waveform."""
    kept = centre_sets.where(F.col("center").isNotNull())
    counts = kept.groupBy("model_name").agg(F.count(F.lit(1)).cast("int").alias("n_clusters"))
    return (
        kept.join(counts, "model_name")
        .select(
            "model_name",
            "n_clusters",
            F.col("cluster_id").cast("int").alias("cluster_id"),
            F.posexplode("center").alias("pos", "value"),
        )
        .select(
            "model_name", "n_clusters", "cluster_id", F.col("pos").cast("int").alias("pos"), "value"
        )
    )


def cluster_stats(flagged: DataFrame, model: DataFrame) -> DataFrame:
    """Members, anomalies, mean and largest distance and cost per centre.

    Every centre of ``model`` gets a row, members or not (mean and largest
    distance NULL, cost 0). The model is size-checked before it is broadcast.
    """
    cluster_ids = bounded_model(model)
    stats = flagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_signals"),
        F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"),
    )
    return (
        F.broadcast(cluster_ids.select("cluster_id"))
        .join(stats, "cluster_id", "left")
        .select(
            "cluster_id",
            F.coalesce("n_signals", F.lit(0)).cast("bigint").alias("n_signals"),
            F.coalesce("n_anomalies", F.lit(0)).cast("bigint").alias("n_anomalies"),
            "mean_distance",
            "max_distance",
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )
    )


def model_drift(from_model: DataFrame, to_model: DataFrame) -> DataFrame:
    """Match each centre of one model to the nearest centre of another."""
    matched = nearest_center(
        from_model.select(F.col("cluster_id").alias("from_cluster_id"), F.col("center").alias("signal")),
        to_model,
    ).select(
        "from_cluster_id", F.col("cluster_id").alias("to_cluster_id"), "distance"
    )
    return matched.withColumn(
        "to_matches", F.count(F.lit(1)).over(Window.partitionBy("to_cluster_id"))
    )


def top_anomalies(scored: DataFrame, n: int, id_cols: list[str]) -> DataFrame:
    """The ``n`` signals farthest from their centre, ranked from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n with a merge of
    at most n rows per task, never a full sort. Ties in distance go to the
    smaller identity.
    """
    order = [F.col("distance").desc()] + [F.col(c).asc() for c in id_cols]
    top = scored.where(F.col("distance").isNotNull()).orderBy(*order).limit(n)
    # The ranked set holds at most n rows, so a global window over it is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def threshold_sweep(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """Anomaly counts at several thresholds in one pass over the scores."""
    aggs = [F.count(F.lit(1)).alias("n_scored")] + [
        F.count_if(F.col("distance") > F.lit(float(t))).alias(f"n_{i}")
        for i, t in enumerate(thresholds)
    ]
    totals = scored.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"n_{i}").alias("n_anomalies"))
            for i, t in enumerate(thresholds)
        ]
    )
    return (
        totals.select("n_scored", F.explode(pairs).alias("t"))
        .select(
            "t.threshold",
            "n_scored",
            F.col("t.n_anomalies").alias("n_anomalies"),
        )
        .withColumn("share", F.try_divide(F.col("n_anomalies"), F.col("n_scored")).cast("double"))
    )


def distance_quantiles(
    scored: DataFrame, levels: list[float], accuracy: int = 100_000
) -> DataFrame:
    """Approximate quantiles of the distances with a bounded rank error.

    ``percentile_approx`` keeps a mergeable sketch per task, so the estimate
    needs one pass and no sort; its rank error is at most 1 / ``accuracy``.
    """
    stats = scored.where(F.col("distance").isNotNull()).agg(
        F.percentile_approx("distance", [float(q) for q in levels], accuracy).alias("qs"),
        F.count(F.lit(1)).alias("n"),
    )
    level_array = F.array(*[F.lit(float(q)) for q in levels])
    return stats.select(
        F.posexplode(F.arrays_zip(level_array.alias("q"), F.col("qs").alias("d"))).alias("i", "z"),
        "n",
    ).select(F.col("z.q").alias("q"), F.col("z.d").alias("distance"), "n")


def distance_histogram(flagged: DataFrame, width_tenths: int = 1) -> DataFrame:
    """Signals per distance bin (multiples of ``width_tenths``/10), by flag."""
    k = F.floor(F.col("distance") * F.lit(10.0 / width_tenths))
    return (
        flagged.where(F.col("distance").isNotNull())
        .groupBy((k * width_tenths).alias("_k"), "is_anomaly")
        .agg(F.count(F.lit(1)).alias("n"))
        .select((F.col("_k") / F.lit(10.0)).alias("bin_start"), "is_anomaly", "n")
    )


def rate_per_key(flagged: DataFrame) -> DataFrame:
    """Scored beats, anomalies and the anomaly share per monitor key."""
    return (
        flagged.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
        )
        .withColumn("rate", F.col("n_anomalies") / F.col("n_scored"))
    )


def first_anomaly_per_key(flagged: DataFrame) -> DataFrame:
    """Each key's earliest anomalous record; ties to the smaller position.

    ``min`` over a struct ordered (time, partition, offset) is a partial
    aggregate, so a hot key is reduced inside every task before the shuffle.
    """
    first = (
        flagged.where(F.col("is_anomaly") & F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min(
                F.struct("record_time", "partition", "offset", "distance")
            ).alias("r")
        )
    )
    return first.select(
        "key", "r.partition", "r.offset", "r.record_time", "r.distance"
    )


def anomaly_episodes(
    flagged: DataFrame, gap_seconds: int = 60, split_seconds: int = 3600
) -> DataFrame:
    """Group each key's anomalous records into episodes split by quiet gaps.

    Consecutive records (by ``record_time``) belong to one episode when the
    second follows the first within ``gap_seconds`` (a gap of exactly that
    length joins). Normal records do not break an episode.

    Built in two phases so that a key holding a large share of the records is
    spread over many tasks. Episodes are first formed inside each (key, time
    slice of ``split_seconds``). An episode strictly inside its slice is
    already final: the slice's first and last episodes lie between it and
    any other slice. Only those first and last episodes can join across a
    slice boundary, so the second phase merges two rows per slice, and its
    work per key is bounded by the time the key spans, not by its records.
    """
    gap_us = gap_seconds * 1_000_000
    rows = flagged.where(F.col("is_anomaly") & F.col("key").isNotNull()).select(
        "key",
        "distance",
        F.unix_micros("record_time").alias("t"),
    )
    rows = rows.withColumn("slice", F.floor(F.col("t") / F.lit(split_seconds * 1_000_000)))
    part = _episodes(rows, ["key", "slice"], gap_us, "t", "t", "distance", 1)
    in_slice = Window.partitionBy("key", "slice")
    part = part.withColumn(
        "_edge",
        (F.col("start") == F.min("start").over(in_slice)) | (F.col("end") == F.max("end").over(in_slice)),
    )
    interior = part.where(~F.col("_edge")).drop("_edge", "slice")
    merged = _episodes(
        part.where(F.col("_edge")).drop("_edge"),
        ["key"],
        gap_us,
        "start",
        "end",
        "max_distance",
        "n_anomalies",
    )
    return merged.unionByName(interior).select(
        "key",
        F.timestamp_micros("start").alias("episode_start"),
        F.timestamp_micros("end").alias("episode_end"),
        F.col("n_anomalies").cast("bigint").alias("n_anomalies"),
        "max_distance",
    )


def _episodes(rows, keys, gap_us, start_col, end_col, dist_col, count):
    """Merge time-ordered intervals of each key group whose gap is <= gap_us."""
    w = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_end = F.max(end_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col(start_col) - prev_end > gap_us), 1).otherwise(0)
    counted = F.lit(1) if count == 1 else F.col(count)
    tagged = rows.withColumn("_new", new).withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return tagged.groupBy(*keys, "_episode").agg(
        F.min(start_col).alias("start"),
        F.max(end_col).alias("end"),
        F.sum(counted).alias("n_anomalies"),
        F.max(dist_col).alias("max_distance"),
    ).drop("_episode")


def records_per_key(records: DataFrame) -> DataFrame:
    """Distinct records per topic and key, first and last arrival, partitions."""
    distinct = records.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"), "timestamp"
    ).dropDuplicates(["topic", "partition", "offset"])
    return distinct.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.countDistinct("partition").alias("n_partitions"),
    )


def late_records(decoded: DataFrame, max_lag_seconds: float = 300.0) -> DataFrame:
    """Messages whose send time is more than the limit before their arrival."""
    lag = (F.unix_micros("record_time") - F.unix_micros("msg_time")) / F.lit(1e6)
    return (
        decoded.where(F.col("msg_time").isNotNull())
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > F.lit(float(max_lag_seconds)))
    )


def duplicate_signals(signals: DataFrame) -> DataFrame:
    """Signals held by two or more lines, however each number was written.

    Grouping is on the parsed array, so 0.5 and 5.000e-01 are one value. Map
    side partial aggregation collapses a repeated signal inside each task.
    """
    return (
        signals.groupBy("signal")
        .agg(
            F.min("signal_id").alias("first_signal_id"),
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("file_name").alias("n_files"),
        )
        .where(F.col("n_lines") >= 2)
        .select("first_signal_id", "n_lines", "n_files")
    )


def distinct_signal_count(signals: DataFrame) -> DataFrame:
    """Signals, distinct signals and files with at least one signal."""
    return signals.agg(
        F.count(F.lit(1)).alias("n_signals"),
        F.countDistinct("signal").alias("n_distinct"),
        F.countDistinct("file_name").alias("n_files"),
    )


def model_separation(
    signals: DataFrame, models: dict[str, DataFrame], threshold: float, group_col: str
) -> DataFrame:
    """How well each model separates groups of beats, from one pass over them.

    Every beat is scored against every model (one scoring step per model,
    chained in the same stage); a model with shorter centres scores the
    beat's leading samples. Rows per (model, group): ``n``, mean and median
    distance, and the share of beats above ``threshold``.
    """
    names = sorted(models)
    scored = signals.select(group_col, "signal")
    for i, name in enumerate(names):
        centres = collect_model(models[name])
        cut = scored.withColumn("_cut", F.slice("signal", 1, centres.dim))
        scored = (
            nearest_center(cut, centres, signal_col="_cut")
            .drop("_cut", "cluster_id")
            .withColumnRenamed("distance", f"_d{i}")
        )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("model_name"), F.col(f"_d{i}").alias("d")) for i, n in enumerate(names)]
    )
    long = scored.select(group_col, F.explode(pairs).alias("p")).select(
        "p.model_name", group_col, F.col("p.d").alias("distance")
    )
    return long.groupBy("model_name", group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance").alias("mean_distance"),
        F.percentile_approx("distance", 0.5, 100_000).alias("median_distance"),
        F.avg((F.col("distance") > F.lit(float(threshold))).cast("double")).alias("share_above"),
    )


def calibrated_threshold(
    normal_scored: DataFrame, q: float, accuracy: int = 100_000
) -> float | None:
    """The ``q`` quantile of normal beats' distances (rank error 1/accuracy).

    One pass with a mergeable sketch per task; only the quantile, a single
    number, reaches the driver.
    """
    row = normal_scored.where(F.col("distance").isNotNull()).agg(
        F.percentile_approx("distance", float(q), accuracy).alias("t")
    ).first()
    return None if row is None else row["t"]


def flag_summary(scored: DataFrame, threshold: float) -> DataFrame:
    """Scored signals and those strictly above ``threshold``, with the share."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("distance") > F.lit(float(threshold))).alias("n_anomalies"),
    ).withColumn("share", F.try_divide(F.col("n_anomalies"), F.col("n_scored")).cast("double"))

