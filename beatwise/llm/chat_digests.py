"""Reads formatted conversations back and gives digests of what they hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from beatwise.llm import chat


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digests(rows: DataFrame) -> DataFrame:
    """Format conversations, then read turns and loss mask back from the output alone."""
    formatted = chat.format_conversations(rows).select("conv_id", "formatted", "loss")
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [T.LongType(), T.StringType(), T.LongType(), T.StringType(), T.LongType()]
    schema = T.StructType([rows.schema["conv_id"], *map(T.StructField, names, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns = chat.read_turns(text)
                learned = "".join(chat.unescape(text[a:b]) for a, b in loss)
                found.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            columns = zip(*found, strict=True) if found else [[] for _ in names]
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, types)], schema.names)

    return formatted.mapInArrow(run, schema)
