"""k-means models stored as small tables.

A model is a DataFrame ``(cluster_id int, center array<double>, weight double)``
with one row per centre. Stored sets of models keep a ``model_name`` column.
A model is small (k centres of one signal each), so it is the one thing that
may be collected to the driver; ``collect_model`` checks that bound first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("weight", T.DoubleType(), False),
    ]
)

# Upper bounds on what a model may hold before it is refused, so that the
# centres shipped to every task stay small.
MAX_CENTRES = 100_000
MAX_MODEL_VALUES = 25_000_000


@dataclass(frozen=True)
class Centres:
    """A model on the driver: ids in ascending order and a k x dim matrix."""

    ids: np.ndarray
    matrix: np.ndarray
    weights: np.ndarray

    @property
    def k(self) -> int:
        return int(self.ids.shape[0])

    @property
    def dim(self) -> int:
        return int(self.matrix.shape[1]) if self.matrix.ndim == 2 else 0


def load_model(centre_sets: DataFrame, model_name: str) -> DataFrame:
    """The centres of one stored model; rows whose centre was lost are left out."""
    return centre_sets.where(
        (F.col("model_name") == model_name) & F.col("center").isNotNull()
    ).select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "center",
        F.col("weight").cast("double").alias("weight"),
    )


def collect_model(model: DataFrame) -> Centres:
    """Bring a model to the driver after checking it is model-sized."""
    rows = (
        model.select("cluster_id", "center", "weight")
        .where(F.col("center").isNotNull())
        .limit(MAX_CENTRES + 1)
        .collect()
    )
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"a model may hold at most {MAX_CENTRES} centres")
    if not rows:
        raise ValueError("the model has no centres")
    rows.sort(key=lambda r: r["cluster_id"])
    lengths = {len(r["center"]) for r in rows}
    if len(lengths) != 1:
        raise ValueError(f"centres of one model differ in length: {sorted(lengths)}")
    if len(rows) * lengths.pop() > MAX_MODEL_VALUES:
        raise ValueError(f"a model may hold at most {MAX_MODEL_VALUES} values")
    ids = np.array([r["cluster_id"] for r in rows], dtype=np.int32)
    if len(set(ids.tolist())) != len(ids):
        raise ValueError("cluster ids of a model must be distinct")
    matrix = np.array([r["center"] for r in rows], dtype=np.float64)
    weights = np.array(
        [1.0 if r["weight"] is None else r["weight"] for r in rows], dtype=np.float64
    )
    return Centres(ids, matrix, weights)


def model_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """A model table from centres held on the driver."""
    rows = [
        (int(i), [float(v) for v in c], float(w))
        for i, c, w in zip(centres.ids, centres.matrix, centres.weights)
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def bounded_model(model: DataFrame | Centres, spark: SparkSession | None = None) -> DataFrame:
    """A model table rebuilt from its size-checked driver copy.

    Its size is proven (see ``collect_model``), so it is safe to broadcast.
    """
    if isinstance(model, Centres):
        if spark is None:
            raise ValueError("centres on the driver need a session to become a table")
        return model_frame(spark, model)
    return model_frame(model.sparkSession, collect_model(model))
