"""Scores texts with a Katz backoff model of word pairs.

Counts of words and word pairs are discounted by Good and Turing's rule. What
the discounts free in the distribution after a word goes to the words never
seen there, in proportion to their own probability; each word's backoff weight
makes its distribution sum to exactly 1. Words never seen in training count as
one unknown word. The tables of words, pairs and weights are spread over the
cluster by hash, and each block of documents asks them for what it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm import exchange as ex
from beatwise.llm import text as tx

#: Stand for the end of a text, which is a token, and for its begin, which only others follow.
END, BEGIN = np.uint64(1), np.uint64(2)
#: Counts up to this one are discounted by Good and Turing's rule.
MOST_DISCOUNTED = 5
WORDS, PAIRS = 0, 1
#: Text in a block: its tokens and pairs need some forty times the memory.
BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class Counts:
    """How often n-grams occur in training: their total, the distinct ones, and how many occur once, twice, ..."""

    total: int
    distinct: int
    times: tuple[int, ...]

    def discounts(self) -> np.ndarray:
        """What is taken off a count of 0, 1, ..., and as the last entry off any larger one."""
        n = [0, *self.times]
        spare = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        taken = [0.0] + [spare] * (MOST_DISCOUNTED + 1)
        large = (MOST_DISCOUNTED + 1) * n[MOST_DISCOUNTED + 1] / n[1] if n[1] else 1.0
        for r in range(1, MOST_DISCOUNTED + 1):
            if n[r] and large < 1:
                kept = ((r + 1) * n[r + 1] / n[r] / r - large) / (1 - large)
                if 0 < kept < 1:  # else there are too few n-grams for the rule
                    taken[r] = r * (1 - kept)
        return np.array(taken)


def taken(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, MOST_DISCOUNTED + 1)]


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return tx.mixed(first * np.uint64(0xD6E8FEB86659FD93) + second)


def word_probability(counts: np.ndarray, words: Counts, discounts: np.ndarray) -> np.ndarray:
    """Probability of words by their count; those of count 0 are one word together."""
    n, rest = np.array(words.times[:MOST_DISCOUNTED]), words.distinct - sum(words.times[:MOST_DISCOUNTED])
    unknown = (n * discounts[1 : MOST_DISCOUNTED + 1]).sum() + rest * discounts[-1]
    return np.where(counts > 0, counts - taken(counts, discounts), unknown or 1.0) / max(words.total, 1)


def _summary(kept: list[str], text: str, train: str):
    def summarise(parts: list[pa.RecordBatch]) -> tuple[int, bytes]:
        words, sizes, learn = [], [], []
        for part in parts:
            found, rows = tx.word_hashes(*tx.flatten(part.column(text)), tx.NOT_SPACE)
            words.append(np.insert(found, rows[1:], END))
            sizes.append(np.diff(rows) + 1)
            learn.append(np.asarray(part.column(train).fill_null(False)))
        vocabulary, tokens = np.unique(np.concatenate(words), return_inverse=True)
        table = pa.Table.from_batches([p.select(kept) for p in parts])
        return len(tokens), ex.dump((table, vocabulary, ex.narrow(tokens), np.concatenate(sizes), np.concatenate(learn)))

    return summarise


class Block:
    """The tokens of a block of documents, as numbers in its own vocabulary, and its distinct word pairs."""

    def __init__(self, data: pa.Scalar) -> None:
        self.table, words, tokens, self.sizes, learn = ex.load(data)
        self.words = np.append(words, BEGIN)
        self.tokens = tokens.astype(np.int64)
        self.row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.learn = learn[self.row]
        before = np.append(np.int64(len(words)), self.tokens[:-1])
        before[np.cumsum(self.sizes)[:-1]] = len(words)
        self.before = before
        both, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(both, len(self.words))
        names = pair_names(self.words[self.first], self.words[self.second])
        self.order = np.argsort(names)  # pairs stand by name in questions and answers
        self.names = names[self.order]


def score(docs: DataFrame, train: str, text: str = "text") -> DataFrame:
    """Score all texts with a model of those where the column ``train`` holds.

    Appends ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens`` (all tokens of training), ``base_score`` (log10
    probability by word counts with one added to each) and ``score`` (log10
    probability by the backoff model). Tokens are the words between white
    space, A-Z in lower case, and the end of the text.

    Null and empty texts have the end alone; ``train`` null means no. Repeated
    rows count each. Columns with the name of a new one are replaced. Without
    training texts all words are unknown, with the score 0.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in {*names, text.lower(), train.lower()}]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], F.col(text).alias("scored text"), F.col(train).alias("learn from"))
    spark = docs.sparkSession
    schema = T.StructType([*docs.select(*[docs[f"`{c}`"] for c in kept]).schema.fields, *(T.StructField(n, T.LongType() if i < 3 else T.DoubleType()) for i, n in enumerate(names))])

    blocks = ex.blocks(source, "scored text", _summary(kept, "scored text", "learn from"), "katz-blocks", BLOCK_BYTES)
    bits = ex.bucket_bits(blocks.agg(F.sum("size")).first()[0] or 0)
    answers = ex.stored(ex.answered(blocks.mapInArrow(_ask_counts(bits), ex.ASKED), _count), "katz-counts")
    words, pairs = _totals(answers)

    state = ex.stored(
        blocks.select("block", "data").groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(_evaluate(words, pairs, bits), "bucket int, block long, data binary"),
        "katz-state",
    )
    ex.forget(spark, blocks)
    ex.forget(spark, answers)
    weights = ex.answered(state.where("bucket >= 0"), _weigh)
    final = state.where("bucket < 0").groupBy("block").cogroup(weights.groupBy("block"))
    return final.applyInArrow(_finish(schema.names, words.total), schema)


def _ask_counts(bits: int):
    def run(batches):
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                b = Block(data)
                words = len(b.words) - 1
                learned = np.bincount(b.tokens[b.learn], minlength=words)
                asked = np.bincount(b.before[~b.learn], minlength=words + 1)[:words] > 0
                yield ex.questions(number, bits, b.words[:-1], learned, asked.astype(np.uint8), kind=WORDS)
                yield ex.questions(number, bits, b.names, np.bincount(b.pair[b.learn], minlength=len(b.names))[b.order], kind=PAIRS)

    return run


def _count(kind: int, asked: list[list[np.ndarray]]) -> tuple[list, tuple]:
    """Total counts of all keys asked for. Words: whether texts to be scored have it. Pairs: whether the block is the first to have it."""
    sizes = [len(a[0]) for a in asked]
    names, which = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    counts = np.concatenate([a[1].astype(np.int64) for a in asked])
    totals = np.bincount(which, counts, len(names)).astype(np.int64)
    if kind == WORDS:
        mark = np.bincount(which, np.concatenate([a[2] for a in asked]), len(names))[which] > 0
    else:
        learned = np.flatnonzero(counts)
        mark = np.zeros(len(which), bool)
        mark[learned[np.unique(which[learned], return_index=True)[1]]] = True
    known = totals[totals > 0]
    times = tuple(int((known == r).sum()) for r in range(1, MOST_DISCOUNTED + 2))
    ends = np.cumsum(sizes)[:-1]
    answers = [(ex.narrow(c), np.packbits(m), len(m)) for c, m in zip(np.split(totals[which], ends), np.split(mark, ends), strict=True)]
    return answers, (kind, int(known.sum()), len(known), times)


def _totals(answers: DataFrame) -> tuple[Counts, Counts]:
    found = [ex.load(bytes(r["data"])) for r in answers.where("block = -1").select("data").collect()]  # a few numbers for each bucket
    total = lambda kind: [f[1:] for f in found if f[0] == kind] or [(0, 0, (0,) * (MOST_DISCOUNTED + 1))]
    return tuple(Counts(sum(t[0] for t in total(k)), sum(t[1] for t in total(k)), tuple(map(sum, zip(*(t[2] for t in total(k)), strict=True)))) for k in (WORDS, PAIRS))


def _parts(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    found = ex.joined(answers, kind)
    return np.concatenate([f[0].astype(np.int64) for f in found]), np.concatenate([np.unpackbits(m, count=n).astype(bool) for _, m, n in found])


def _evaluate(words: Counts, pairs: Counts, bits: int):
    """Score what a block can score by itself; ask for the backoff weights of the rest, and tell what they sum over."""
    less, less_pair = words.discounts(), pairs.discounts()

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        number, b = rows.column("block")[0].as_py(), Block(rows.column("data")[0])
        count, asked = _parts(answers, WORDS)
        named, first_here = _parts(answers, PAIRS)
        pair_count, owned = np.empty_like(named), np.empty_like(first_here)
        pair_count[b.order], owned[b.order] = named, first_here
        probability = word_probability(count, words, less)
        # The begin of a text is followed by as many words as there are texts, that is ends.
        end = np.searchsorted(b.words[:-1], END)
        history = np.append(count, count[end])
        asked = np.append(asked, True)

        seen = pair_count > 0
        n = len(b.sizes)
        log = np.log10(probability[b.second])
        log[seen] = np.log10((pair_count[seen] - taken(pair_count[seen], less_pair)) / history[b.first[seen]])
        sums = np.bincount(b.row, log[b.pair], n)
        base = np.bincount(b.row, np.log10((count[b.tokens] + 1) / (words.total + words.distinct + 1)), n)
        known = np.bincount(b.row, count[b.tokens] > 0, n)

        back = np.flatnonzero(~seen[b.pair] & (history[b.before] > 0))  # tokens that need their history's weight
        need = np.zeros(len(b.words), bool)
        need[b.before[back]] = True
        mine = owned & asked[b.first]
        size = len(b.words)
        freed = np.bincount(b.first[mine], taken(pair_count[mine], less_pair), size)
        covered = np.bincount(b.first[mine], probability[b.second[mine]], size)
        tell = np.flatnonzero(need | (freed > 0))
        tell = tell[np.argsort(b.words[tell])]
        ask = ex.questions(number, bits, b.words[tell], freed[tell], covered[tell], np.where(need, history, 0)[tell])
        place = np.full(size, -1)
        place[tell[need[tell]]] = np.arange(need.sum())
        rest = ex.dump((b.table, b.sizes, known, base, sums, ex.narrow(b.row[back]), ex.narrow(place[b.before[back]])))
        own = pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([number]), pa.array([rest], pa.binary())], ask.schema.names)
        return pa.Table.from_batches([own, ask])

    return run


def _weigh(_: int, asked: list[list[np.ndarray]]) -> tuple[list, None]:
    """Backoff weights, as logarithms, for the blocks that need them."""
    names, which = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    freed = np.bincount(which, np.concatenate([a[1] for a in asked]), len(names))
    covered = np.bincount(which, np.concatenate([a[2] for a in asked]), len(names))
    ends = np.cumsum([len(a[0]) for a in asked])[:-1]
    answers = []
    for (_, _, _, count), at in zip(asked, np.split(which, ends), strict=True):
        need = count > 0
        at = at[need]
        answers.append(np.log10(freed[at] / count[need] / np.maximum(1 - covered[at], 1e-12)) if len(at) else None)
    return answers, None


def _finish(names: list[str], train_tokens: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        table, sizes, known, base, sums, row, place = ex.load(rows.column("data")[0])
        if len(row):
            weights = np.concatenate(ex.joined(answers))
            sums = sums + np.bincount(row, weights[place], len(sizes))
        own = [pa.array(sizes, pa.int64()), pa.array(known.astype(np.int64)), pa.array(np.full(len(sizes), train_tokens), pa.int64()), pa.array(base), pa.array(sums)]
        return pa.table([*table.columns, *own], names)

    return run
