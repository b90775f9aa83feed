"""Finds secrets in texts: credentials by pattern, and other strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, give the log-likelihood ratio of each long token. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

#: What credentials look like: the pattern, and the group and least length that count.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string>>"


def spans_of(text: Column, pattern: str, kind: str, number: int, group: int = 0, least: int = 0) -> Column:
    """Begin and end, in code points, of the leftmost non-overlapping matches of a pattern.

    Matches whose ``group`` is shorter than ``least`` are dropped after matching.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("before"), F.concat(matches, F.array(F.lit(""))).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["match"])
        long = F.length(F.regexp_extract(pair["match"], pattern, group)) >= max(least, 1)
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(long, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(F.array().cast(SPAN))


def pattern_spans(text: Column) -> Column:
    """Spans of all credentials that have a known form, by begin, then in the order of ``PATTERNS``."""
    found = [spans_of(text, p, kind, i, group, least) for i, (kind, (p, group, least)) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*found))


def cut(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def samples(docs: DataFrame, text: str = "text", order: str = "doc_id", most_rows: int = 5000) -> DataFrame:
    """Labelled strings for :func:`train`: (value, random).

    Random ones are the values of credentials with a known form, ordinary ones
    all other tokens of the same texts. They come from at most ``most_rows``
    documents with such credentials, chosen by a hash of ``order``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = "|".join(f"(?:{p})" for p, _, _ in PATTERNS.values())
    chosen = docs.where(body.rlike(known)).select(F.xxhash64(order, text).alias("at"), body.alias("body")).orderBy("at", "body").limit(most_rows)
    spans = chosen.withColumn("spans", pattern_spans(F.col("body")))
    random = F.transform("spans", lambda s: F.regexp_extract(cut(F.col("body"), s), r"([A-Za-z0-9+/_-]+)[.=]*$", 1))
    ordinary = F.regexp_extract_all(F.regexp_replace("body", known, " "), F.lit(r"[A-Za-z0-9+/_-]{4,}"), F.lit(0))
    rows = spans.select(F.explode(F.concat(F.transform(random, lambda v: F.struct(v.alias("value"), F.lit(True).alias("random"))), F.transform(ordinary, lambda v: F.struct(v.alias("value"), F.lit(False).alias("random"))))).alias("s"))
    return rows.select("s.value", "s.random")


def pairs(value: Column) -> Column:
    """Numbers of the pairs of successive characters; other characters share number 0."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    both = F.zip_with(F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value) - 1), lambda a, b: a * (len(ALPHABET) + 1) + b)
    return F.when(F.length(value) > 1, both).otherwise(F.array().cast("array<int>"))


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios, random to ordinary, of all pairs of successive characters.

    ``labelled`` has the columns value and random. Each model gives the
    probability of a character after another, with half a count added to every
    pair. Without samples of a kind, its model is uniform.
    """
    size = len(ALPHABET) + 1
    counted = labelled.where("value IS NOT NULL AND random IS NOT NULL").select("random", F.explode(pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    counts = {kind: [0.5] * (size * size) for kind in (True, False)}
    for row in counted:  # at most two for each pair of characters
        counts[row["random"]][row["pair"]] += row["count"]
    logs = {}
    for kind, table in counts.items():
        totals = [sum(table[a * size : (a + 1) * size]) for a in range(size)]
        logs[kind] = [math.log(n / totals[i // size]) for i, n in enumerate(table)]
    return [a - b for a, b in zip(logs[True], logs[False], strict=True)]


def ratio(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string: above 0, it looks random rather than ordinary."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(pairs(value), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1))


def scan(docs: DataFrame, model: list[float], text: str = "text", name: str = "secrets", least_ratio: float = 12.0) -> DataFrame:
    """Append the spans of all secrets of each text: kind, start and end in code points (exclusive).

    Spans of the kinds in ``PATTERNS`` follow these patterns alone. The kind
    ``random`` adds tokens of 16 and more characters which hold a digit, touch
    no other span, and have a log-likelihood ratio of at least
    ``least_ratio``. Null and empty texts have no spans. An existing column
    called ``name`` is replaced; repeated rows stay.
    """
    body, known, tokens = "secret scan text", "secret scan known", "secret scan tokens"
    rows = docs.withColumn(body, F.coalesce(F.col(f"`{text}`"), F.lit("")))
    rows = rows.withColumn(known, pattern_spans(F.col(body))).withColumn(tokens, spans_of(F.col(body), TOKEN, "random", len(PATTERNS)))
    free = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    looks_random = lambda v: v.rlike("[0-9]") & (ratio(v, model) >= least_ratio)
    added = F.filter(tokens, lambda s: free(s) & looks_random(cut(F.col(body), s)))
    return rows.withColumn(name, F.array_sort(F.concat(known, added))).drop(body, known, tokens)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every run of overlapping spans replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], before).alias("out"))

    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
