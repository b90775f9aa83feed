"""Running a streaming query to the end of the available data or for a while."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    stop_after_batches: int | None = None,
    duration_seconds: float | None = None,
    interval_seconds: float = 1.0,
    output_mode: str = "append",
) -> int:
    """Run ``process`` on every micro-batch, with offsets kept in ``checkpoint``.

    By default the query processes all data available at start and stops.
    With ``stop_after_batches`` it is stopped as soon as that many batches have
    completed in this run, if the data lasts so long. With ``duration_seconds``
    it also waits for new data, triggers every ``interval_seconds`` and is
    stopped when the time is up. A batch already under way then
    is cut short without being committed; a restart with the same checkpoint
    runs it again, so every sink must rewrite a replayed batch in place.
    ``output_mode`` is the stream's output mode (``update`` for running
    aggregates). Returns the number of batches this run completed.
    """
    done = {"n": 0, "last": -1}

    def counted(df: DataFrame, batch_id: int) -> None:
        process(df, batch_id)
        done["n"] += 1
        done["last"] = batch_id

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(counted)
        .option("checkpointLocation", checkpoint)
    )
    if stop_after_batches is None and duration_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return done["n"]

    trigger = {"availableNow": True} if duration_seconds is None else {"processingTime": f"{interval_seconds} seconds"}
    query = writer.trigger(**trigger).start()
    started = time.monotonic()
    while query.isActive:
        elapsed = time.monotonic() - started
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            break
        if duration_seconds is not None and elapsed >= duration_seconds:
            break
        query.awaitTermination(0.05)
    _await_commit(query, done["last"])
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return done["n"]


def _await_commit(query, batch_id: int) -> None:
    """Wait until the query reports progress for ``batch_id`` (it is committed)."""
    while query.isActive:
        progress = query.lastProgress
        if batch_id < 0 or (progress is not None and progress["batchId"] >= batch_id):
            return
        time.sleep(0.01)
