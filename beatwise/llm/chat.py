"""Formats conversations for training with any chat template, and finds the texts to learn from.

A template is a function from turns to text, and nothing is known of its
inside. It is called with one turn more each time; what the output gains is
the new turn. A template that changes what it wrote before is reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Make a text free of control strings and backslashes that stand alone."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, which are escaped inside roles and texts."""
    role = lambda r: escape(r).replace("\n", "\\n")
    return "".join(f"<|im_start|>{role(r)}\n{escape(t)}<|im_end|>\n" for r, t in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    return [(unescape(r), unescape(t)) for r, t in TURN.findall(formatted)]


@dataclass
class Rendered:
    text: str
    #: Begin and end of each turn in the text, and of what was said in it.
    turns: list[tuple[int, int]]
    said: list[tuple[int, int]]
    #: Whether the template changed earlier output when a turn was added.
    rewrites: bool


def render(turns: list[Turn], template: Template) -> Rendered:
    """Render successive prefixes of a conversation and compare them.

    The place of a text within its turn is where renderings of two texts
    without a common character part, and from where they are equal again. If
    the template rewrites history, no spans are given.
    """
    before, spans, said = template([]), [], []
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            return Rendered(template(turns), [], [], True)
        # What stands around a text may depend on its role, its number and all turns before it.
        a, b = (template([*turns[:i], (role, probe)]) for probe in ("x", "y"))
        head = len(commonprefix([a, b]))
        spans.append((len(before), len(now)))
        said.append((head, len(now) - (len(a) - head - 1)))
        before = now
    return Rendered(before, spans, said, False)


FIELDS = T.StructType(
    [
        T.StructField("formatted", T.StringType()),
        T.StructField("turns", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("loss", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("rewrites", T.BooleanType()),
    ]
)


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """Format all conversations; ``rows`` has conv_id, turn, role and text.

    Returns for each conversation ``formatted``, the begin and end of each of
    its ``turns``, those of each text of the role ``learn_from`` as the
    ``loss`` mask (in code points, end exclusive), and whether the template
    ``rewrites`` history, in which case both lists are empty.

    Null roles and texts are empty. Turns stand by number, nulls first, equal
    numbers by role and text; repeated rows stay. Rows without conv_id form
    one conversation. Other columns are ignored. A conversation is formatted
    in one piece, and the work for it grows with the square of its length.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    schema = T.StructType([rows.schema["conv_id"], *FIELDS.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                done = []
                for said in batch.column("said").to_pylist():
                    turns = [(t["role"], t["text"]) for t in said]
                    out = render(turns, template)
                    loss = [s for s, (role, _) in zip(out.said, turns, strict=False) if role == learn_from]
                    done.append((out.text, out.turns, loss, out.rewrites))
                pair = pa.list_(pa.list_(pa.int32()))
                columns = [pa.array(x, t) for x, t in zip(zip(*done, strict=True), (pa.string(), pair, pair, pa.bool_()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], schema.names)

    return grouped.mapInArrow(run, schema)
