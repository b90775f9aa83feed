"""Scoring signals against a k-means model.

Nearest-centre search is a one-to-k comparison per signal against a model of
bounded size. The model is collected once (after a size check) and shipped to
every task, so the signals are never shuffled and no join pairs rows with
centres. Two interchangeable kernels compute it:

- ``arrow`` (default): ``mapInArrow`` over Arrow record batches, comparing a
  whole batch of signals with each centre in NumPy. The signal column is read
  straight from Arrow's flat value buffer.
- ``sql``: JVM-side higher-order functions (``zip_with`` and ``aggregate``)
  against the centres inlined as literals.

Both use the smallest squared Euclidean distance, ties to the lowest
cluster_id, and return NULL for a signal whose length differs from the
centres' or which holds a NULL or NaN.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.kernels import nearest, release, signal_matrix, slices
from beatwise.functions.vectors import (
    array_mean,
    correlation_distance,
    residual,
    squared_distance,
)
from beatwise.sources.models import Centres, bounded_model, collect_model

DEFAULT_THRESHOLD = 2.0


def _arrow_kernel(df: DataFrame, models: dict[str, Centres], signal_col: str, keep_signal: bool = True) -> DataFrame:
    """Add the columns ``cluster_id`` and ``distance`` for each model, with its name in front."""
    kept = [c for c in df.columns if keep_signal or c != signal_col]
    added = [
        field
        for prefix in models
        for field in (T.StructField(f"{prefix}cluster_id", T.IntegerType()), T.StructField(f"{prefix}distance", T.DoubleType()))
    ]
    out_schema = T.StructType([df.schema[c] for c in kept] + added)
    sig_idx, kept_idx = df.columns.index(signal_col), [df.columns.index(c) for c in kept]
    centres = [(m.ids, m.matrix, m.dim) for m in models.values()]
    names = out_schema.fieldNames()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = [part.column(i) for i in kept_idx]
                for ids, matrix, dim in centres:
                    signals, ok = signal_matrix(part.column(sig_idx), dim)
                    best, d2 = nearest(signals, matrix)
                    good = ok & ~np.isnan(d2)
                    columns.append(pa.array(ids[best], type=pa.int32(), mask=~good))
                    columns.append(pa.array(np.sqrt(d2), type=pa.float64(), mask=~good))
                yield pa.RecordBatch.from_arrays(columns, names=names)
        release()

    return df.mapInArrow(score, out_schema)


def _sql_kernel(df: DataFrame, model: Centres, signal_col: str) -> DataFrame:
    sig = F.col(signal_col)
    candidates = [
        F.struct(
            squared_distance(sig, F.lit([float(v) for v in c])).alias("d2"),
            F.lit(int(i)).alias("cid"),
        )
        for i, c in zip(model.ids, model.matrix)
    ]
    fits = (F.size(sig) == model.dim) & ~F.exists(sig, lambda v: v.isNull() | F.isnan(v))
    best = F.when(fits, F.array_min(F.array(*candidates)))
    return (
        df.withColumn("_best", best)
        .withColumn("cluster_id", F.col("_best.cid").cast("int"))
        .withColumn("distance", F.sqrt(F.col("_best.d2")))
        .drop("_best")
    )


def nearest_center(
    signals: DataFrame,
    model: DataFrame | Centres,
    signal_col: str = "signal",
    method: str = "arrow",
    keep_signal: bool = True,
) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (to that centre) to every signal.

    ``model`` is a model table or centres already on the driver. Other columns
    pass through unchanged; without ``keep_signal`` the signal is left out.
    """
    centres = model if isinstance(model, Centres) else collect_model(model)
    if method == "arrow":
        return _arrow_kernel(signals, {"": centres}, signal_col, keep_signal)
    if method == "sql":
        scored = _sql_kernel(signals, centres, signal_col)
        return scored if keep_signal else scored.drop(signal_col)
    raise ValueError(f"unknown method {method!r}; use 'arrow' or 'sql'")


def nearest_centers(signals: DataFrame, models: dict[str, DataFrame | Centres], signal_col: str = "signal") -> DataFrame:
    """Put ``NAME_cluster_id`` and ``NAME_distance`` for each named model in the signal's place, in one pass."""
    centres = {f"{name}_": m if isinstance(m, Centres) else collect_model(m) for name, m in models.items()}
    return _arrow_kernel(signals, centres, signal_col, keep_signal=False)


def model_distances(signals: DataFrame, models: list[Centres], signal_col: str = "signal") -> DataFrame:
    """Put ``distances``, from each signal to the nearest centre of each model, in the signal's place.

    All models are served by one pass. A signal that doesn't fit a model (see
    ``nearest_center``) has NULL there.
    """
    names = [c for c in signals.columns if c != signal_col]
    schema = T.StructType([signals.schema[c] for c in names] + [T.StructField("distances", T.ArrayType(T.DoubleType()))])
    matrices = [m.matrix for m in models]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = np.full((batch.num_rows, len(matrices)), np.nan)
            for i, matrix in enumerate(matrices):
                rows, ok = signal_matrix(batch.column(signal_col), matrix.shape[1])
                found[ok, i] = np.sqrt(nearest(rows[ok], matrix)[1])
            values = pa.array(found.ravel(), mask=np.isnan(found.ravel()))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(matrices))
            columns = [*(batch.column(c) for c in names), pa.ListArray.from_arrays(offsets, values)]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())
        release()

    return signals.select(*names, signal_col).mapInArrow(score, schema)


# Versions whose centres are shipped with tasks at once, by the values they hold.
VERSION_VALUES = 25_000_000


def nearest_version(signals: DataFrame, start: Centres, versions: DataFrame) -> DataFrame:
    """Score each signal against the newest model version from before its time bucket.

    ``signals`` has a ``bucket`` and a ``signal``; ``versions`` has rows of
    ``bucket, cluster_id, center, weight`` for the model after each bucket, and
    ``start`` is the model before all of them. The signal column is replaced by
    ``version_bucket`` (NULL for the start model), ``cluster_id`` and
    ``distance``. Signals aren't shuffled: versions go to the tasks, in blocks
    of bounded size, and each block scores the signals of its own time.
    """
    buckets = [r[0] for r in versions.select("bucket").distinct().orderBy("bucket").collect()]
    step = max(1, VERSION_VALUES // max(start.matrix.size, 1))
    names = [c for c in signals.columns if c != "signal"]
    schema = T.StructType(
        [signals.schema[c] for c in names]
        + [
            T.StructField("version_bucket", T.LongType()),
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("distance", T.DoubleType()),
        ]
    )
    scored = None
    for at in range(0, max(len(buckets), 1), step):
        own = buckets[at : at + step]
        rows = versions.where(F.col("bucket").between(own[0], own[-1])).collect() if own else []
        models = {b: [] for b in own}
        for r in rows:
            models[r["bucket"]].append((r["cluster_id"], r["center"]))
        matrices = [np.array([c for _, c in sorted(models[b])]) for b in own]
        part = signals
        if at:
            part = part.where(F.col("bucket") > own[0])
        if at + step < len(buckets):
            part = part.where(F.col("bucket") <= buckets[at + step])
        kernel = _version_kernel(own, [start.matrix, *matrices], start.ids, names, schema.fieldNames())
        part = part.select(*names, "signal").mapInArrow(kernel, schema)
        scored = part if scored is None else scored.unionAll(part)
    return scored


def _version_kernel(buckets: list[int], models: list[np.ndarray], ids: np.ndarray, kept: list[str], names: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signals, ok = signal_matrix(batch.column("signal"), models[0].shape[1])
            which = np.searchsorted(buckets, batch.column("bucket").to_numpy(), "left") if buckets else np.zeros(len(ok), int)
            best, d2 = np.zeros(len(ok), int), np.full(len(ok), np.nan)
            for i in np.unique(which):
                own = which == i
                best[own], d2[own] = nearest(signals[own], models[i])
            good = ok & ~np.isnan(d2)
            used = np.array([0, *buckets])[which]
            columns = [
                pa.array(used, pa.int64(), mask=which == 0),
                pa.array(ids[best], pa.int32(), mask=~good),
                pa.array(np.sqrt(d2), pa.float64(), mask=~good),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names)

    return score


def anomaly_score(signals: DataFrame, model: DataFrame | Centres, **kw) -> DataFrame:
    """Euclidean distance of each signal to its nearest centre."""
    return nearest_center(signals, model, **kw)


def anomaly_flag(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``is_anomaly``: distance strictly above the threshold. Keeps every row."""
    return scored.withColumn("is_anomaly", F.col("distance") > F.lit(float(threshold)))


def verdict(is_anomaly: Column) -> Column:
    """Folder name of a verdict: ``anomalies`` or ``normal``."""
    return F.when(is_anomaly, F.lit("anomalies")).otherwise(F.lit("normal"))


def record_name(id_cols: list[str]) -> Column:
    """A row's name from its identity columns, joined by ``-``."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in id_cols])


def anomaly_report(
    flagged: DataFrame, location: str, id_cols: list[str] | None = None
) -> DataFrame:
    """A three-line report per signal: distance, outcome, where it is stored.

    The stored name is ``location/<verdict>/<id parts joined by ->``, so rows
    are named by their record and never by the time of day.
    """
    id_cols = id_cols or ["topic", "partition", "offset"]
    first = F.concat(
        F.lit("Euclidean distance between closest cluster center and signal: "),
        F.format_string("%.6f", F.col("distance")),
    )
    second = F.when(F.col("is_anomaly"), F.lit("ANOMALY DETECTED!")).otherwise(
        F.lit("Heartbeat is in normal range ")
    )
    path = F.concat_ws("/", F.lit(location), verdict(F.col("is_anomaly")), record_name(id_cols))
    third = F.concat(F.lit("Signal saved to: "), path)
    return flagged.select(*id_cols, F.concat_ws("\n", first, second, third).alias("report"))


def center_lookup(assigned: DataFrame, model: DataFrame | Centres) -> DataFrame:
    """Attach the assigned centre's values as ``center``.

    The model is rebuilt from its size-checked driver copy and broadcast, so
    the signals are not shuffled.
    """
    centres = bounded_model(model, assigned.sparkSession).select("cluster_id", "center")
    return assigned.join(F.broadcast(centres), "cluster_id", "left")


def correlation_score(matched: DataFrame) -> DataFrame:
    """``corr_distance``: 1 minus the Pearson correlation with the centre."""
    return matched.withColumn(
        "corr_distance", correlation_distance(F.col("signal"), F.col("center"))
    )


def residual_score(matched: DataFrame) -> DataFrame:
    """``residual``: centre minus signal, position by position."""
    return matched.withColumn("residual", residual(F.col("center"), F.col("signal")))


def mean_residual(matched: DataFrame) -> DataFrame:
    """``mean_residual``: the signed mean of centre minus signal."""
    return matched.withColumn(
        "mean_residual", array_mean(residual(F.col("center"), F.col("signal")))
    )


def signal_overlay(matched: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per signal and position with the centre's value beside it."""
    return matched.select(
        *id_cols,
        F.posexplode(F.arrays_zip(F.col("signal").alias("v"), F.col("center").alias("c"))),
        "distance",
        "is_anomaly",
    ).select(
        *id_cols,
        F.col("pos").cast("int").alias("pos"),
        F.col("col.v").alias("value"),
        F.col("col.c").alias("center_value"),
        "distance",
        "is_anomaly",
    )
