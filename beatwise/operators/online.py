"""Online k-means: folding batches of signals into weighted centres.

The update follows the streaming k-means rule with a decay factor ``a``: a
centre ``c`` of weight ``w`` that receives ``m`` signals summing to ``s``
becomes ``(a*w*c + s) / (a*w + m)`` with weight ``a*w + m``. With ``a = 1``
nothing is forgotten; with ``a < 1`` older batches fade.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from beatwise.functions.kernels import online_update
from beatwise.operators.training import cluster_stats
from beatwise.sources.models import Centres, collect_model


def random_centres(k: int, dim: int, weight: float = 1.0, seed: int = 0) -> Centres:
    """``k`` centres of standard normal values drawn row by row with the seed.

    NumPy's legacy generator (Mersenne Twister with the polar method) gives
    the same start as the streaming k-means of Spark's RDD library.
    """
    matrix = np.random.RandomState(seed).randn(k, dim)
    return Centres(np.arange(k, dtype=np.int32), matrix, np.full(k, float(weight)))


def online_kmeans_update(
    batch: DataFrame, model: DataFrame | Centres, decay: float = 1.0
) -> tuple[Centres, int]:
    """Fold one batch of signals into a model; returns the model and batch size.

    Assignment and per-centre sums run distributed (one job, partial sums per
    task); only the k-row model is updated on the driver.
    """
    centres = model if isinstance(model, Centres) else collect_model(model)
    (stats,) = cluster_stats(batch, [centres])
    matrix, weights = online_update(
        centres.matrix, centres.weights, stats.counts.astype(float), stats.sums, decay
    )
    return Centres(centres.ids, matrix, weights), stats.n
