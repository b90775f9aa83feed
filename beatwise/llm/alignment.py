"""Aligns the tokens that two vocabularies make of the same text.

One is a byte-level vocabulary of ``tokenizers``, the other one of
``sentencepiece``. Each library tells which characters a token covers. That
gives most cuts between tokens; where a character is spread over several
tokens, the bytes they stand for give the rest. Cuts that both have in common
divide a text into groups, and all tokens of a group are linked.

No token reaches past a blank between two words, so each distinct word is
encoded once by a worker and looked up from then on. How many documents link a
pair of ids is counted over the whole corpus: each block of documents asks for
the pairs it has.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from beatwise.llm import exchange as ex
from beatwise.llm import text as tx
from beatwise.llm.tokens import byte_letters

#: Text in a block: tokens need some twenty times the memory.
BLOCK_BYTES = 2 << 20
#: Distinct words remembered by a worker before it forgets those that came up in one chunk of text only.
MOST_REMEMBERED = 300_000
#: Distinct words encoded as one text.
WORDS_AT_ONCE = 1000
LAST_BLANK = 0x3000
#: An id takes so many bits of a pair.
ID = 20

COLUMNS = [*((n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups", T.StringType())]


@lru_cache(maxsize=1)
def blanks() -> np.ndarray:
    """Which characters are white space to either vocabulary; none is after ``LAST_BLANK``."""
    return np.array([bool(regex.match(r"\s", chr(i))) for i in range(LAST_BLANK + 2)])


def cuts(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    A token that covers whole characters by itself ends with its span. If a
    character is spread over several, the bytes of each token tell.
    """
    alone = begins < ends
    alone[1:] &= ends[:-1] == begins[1:]
    alone[:-1] &= begins[1:] == ends[:-1]
    found, size = np.where(alone, ends, 0), np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(alone, np.arange(len(ends)), -1))  # the last such token before each one
    return np.where(last >= 0, found[last] + size - size[last], size)


def spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of several runs of the lengths ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and how often each occurs."""
    values = np.sort(values)
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[new], np.diff(new, append=len(values))


class Aligner:
    """Aligns texts that begin with the blank which ``piece_model`` puts before every text."""

    def __init__(self, byte_tokenizer: str, piece_model: str) -> None:
        self.a, self.b = Tokenizer.from_file(byte_tokenizer), SentencePieceProcessor(model_file=piece_model)
        self.a.encode_special_tokens = True
        of = {letter: byte for byte, letter in enumerate(byte_letters())}
        entries = {i: bytes(map(of.get, t)) if all(x in of for x in t) else t.encode() for t, i in self.a.get_vocab().items()}
        self.bytes_a = [entries.get(i, b"") for i in range(max(entries) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(pieces)))]
        self.apart = not any("▁" in p.lstrip("▁") for p in pieces)  # no piece goes on past a blank
        self.places: dict[int, int] = {}
        self.shown: list[str] = []
        self.sizes = array("q")  # tokens of either side, groups and links of each text; no tokens: not aligned
        self.begins, self.pairs, self.links = array("q", [0]), array("q"), array("q")
        self.chunks = np.zeros(0, np.int64)  # how many chunks of text each was in

    def forget(self) -> None:
        """Keep the words that came up again, or none if those are too many."""
        used = self.chunks > 1
        if 2 * used.sum() > MOST_REMEMBERED:
            used[:] = False
        place = np.cumsum(used) - 1
        self.places = {name: int(place[i]) for name, i in self.places.items() if used[i]}
        kept, count = np.flatnonzero(used), np.diff(self.begins)
        index = np.repeat(np.array(self.begins)[kept], count[kept]) + spread(count[kept])
        self.shown = [self.shown[i] for i in kept.tolist()]
        self.sizes = array("q", np.array(self.sizes).reshape(-1, 4)[kept].tobytes())
        self.begins = array("q", np.append(0, np.cumsum(count[kept])).tobytes())
        self.pairs, self.links = (array("q", np.array(x, np.int64)[index].tobytes()) for x in (self.pairs, self.links))
        self.chunks = np.ones(len(kept), np.int64)

    def learn(self, texts: list[str]) -> None:
        """Align texts and append what is found. Words are encoded many at a time."""
        step = WORDS_AT_ONCE if self.apart else 1
        for at in range(0, len(texts), step):
            part = texts[at : at + step]
            if any(t[1:2].isspace() or t[-1].isspace() for t in part) or not self.together(part):
                for text in part:
                    if not self.together([text]):
                        self.shown.append("")
                        self.sizes.extend((0, 0, 0, 0))
                        self.begins.append(len(self.pairs))

    def together(self, texts: list[str]) -> bool:
        """Align texts as one; whether both vocabularies give back all their bytes."""
        text = "".join(texts)
        if len(text) < 2:
            return False
        raw, a, b = text.encode(), self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping")
        ids_a, ids_b = a.ids, b["ids"]
        pieces_a, pieces_b = [*map(self.bytes_a.__getitem__, ids_a)], [*map(self.bytes_b.__getitem__, ids_b)]
        if b"".join(pieces_a) != raw or b"".join(pieces_b) != raw:
            return False
        a_ids, b_ids = np.array(ids_a), np.array(ids_b)
        bytes_ = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        spans_a, spans_b = (np.fromiter(chain.from_iterable(s), np.int64, 2 * len(s)).reshape(-1, 2) for s in (a.offsets, b["offsets"]))
        spans_b += 1
        spans_b[0, 0] = 0
        spans_a, spans_b = bytes_[spans_a], bytes_[spans_b]
        ends_a = cuts(*spans_a.T, np.fromiter(map(len, pieces_a), np.int64))
        ends_b = cuts(*spans_b.T, np.fromiter(map(len, pieces_b), np.int64))
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a, in_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)

        # Each distinct id of a group with each one of the other side.
        (one, times), (two, more) = (counted(g << ID | i) for g, i in ((in_a, a_ids), (in_b, b_ids)))
        begin = np.searchsorted(two >> ID, np.arange(len(common) + 1))
        count = np.diff(begin)[one >> ID]
        other = np.repeat(begin[one >> ID], count) + spread(count)
        group, links = np.repeat(one >> ID, count), np.repeat(times, count) * more[other]
        pairs = np.repeat(one & (1 << ID) - 1, count) << ID | two[other] & (1 << ID) - 1

        sizes = np.fromiter((len(t.encode()) for t in texts), np.int64)
        edges = np.searchsorted(common, np.cumsum(sizes)) + 1  # groups up to the end of each text
        of = np.searchsorted(edges, np.arange(len(common)), "right")  # the text of each group
        side = np.concatenate([2 * in_a, 2 * in_b + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a_ids, b_ids])[order]
        mark = np.where(np.diff(side, prepend=-1) == 0, 0, 2 - side % 2)
        mark[np.searchsorted(side, 2 * np.append(0, edges[:-1]))] = 3
        shown = [*map(add, map((",", "|", ";", "").__getitem__, mark.tolist()), map(self.names.__getitem__, ids.tolist()))]
        last = np.searchsorted(side, 2 * edges).tolist()
        self.shown += ["".join(shown[i:j]) for i, j in zip([0, *last], last)]
        n = len(texts)
        found = [np.bincount(of[in_a], minlength=n), np.bincount(of[in_b], minlength=n), np.bincount(of, minlength=n), np.bincount(of[group], links, n).astype(np.int64)]
        self.sizes.extend(np.column_stack(found).ravel().tolist())
        self.begins.extend((len(self.pairs) + np.searchsorted(group, edges)).tolist())
        self.pairs.extend(pairs.tolist())
        self.links.extend(links.tolist())
        return True

    def words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the parts of the texts begin that can be encoded by themselves."""
        heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        space = blanks()[np.minimum(points, LAST_BLANK + 1)]
        alone = np.zeros(len(points), bool)
        if self.apart:
            alone[1:-1] = (points[1:-1] == 0x20) & ~space[:-2] & ~space[2:]
        return np.union1d(heads[:-1][alone], offsets[:-1])

    def align(self, column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Of each text four sizes and the groups as text; of all texts, the linked pairs: (row, pair, links)."""
        empty, blank = (pa.scalar(t, pa.large_string()) for t in ("", " "))
        data, offsets = tx.flatten(pc.binary_join_element_wise(empty, column.cast(pa.large_string()).fill_null(""), blank))
        raw, starts = data.tobytes(), self.words(data, offsets)
        ends = np.append(starts[1:], len(data))
        if len(self.shown) > MOST_REMEMBERED:
            self.chunks = np.append(self.chunks, np.zeros(len(self.shown) - len(self.chunks), np.int64))
            self.forget()
        names, first, which = np.unique(tx.Rolling(data).of(starts, ends), return_index=True, return_inverse=True)
        new = [i for i, name in enumerate(names.tolist()) if name not in self.places]
        self.places.update(zip(names[new].tolist(), range(len(self.shown), len(self.shown) + len(new))))
        self.learn([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        word = np.fromiter(map(self.places.__getitem__, names.tolist()), np.int64, len(names))
        self.chunks = np.append(self.chunks, np.zeros(len(self.shown) - len(self.chunks), np.int64))
        self.chunks[word] += 1
        word = word[which]
        rows = np.searchsorted(starts, offsets)
        row = np.repeat(np.arange(len(column)), np.diff(rows))
        # Where a word doesn't come back byte by byte, its whole text has to, or has no tokens.
        odd = np.unique(row[np.array(self.sizes)[::4][word] == 0])
        if len(odd):
            begin = len(self.shown)  # these have no name, so they go when words are forgotten
            self.learn([raw[a:b].decode() for a, b in zip(offsets[odd].tolist(), offsets[odd + 1].tolist())])
            whole = ~np.isin(row, odd)
            word, row = np.append(word[whole], np.arange(begin, len(self.shown))), np.append(row[whole], odd)
            order = np.argsort(row, kind="stable")
            word, row = word[order], row[order]
            rows = np.searchsorted(row, np.arange(len(column) + 1))
        sizes = np.array(self.sizes).reshape(-1, 4)
        sizes = np.column_stack([np.bincount(row, sizes[word, i], len(column)) for i in range(4)]).astype(np.int64)
        used = list(map(self.shown.__getitem__, word.tolist()))
        shown = [";".join(used[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]

        at, times = np.unique(row * len(self.shown) + word, return_counts=True)
        row, word = np.divmod(at, len(self.shown))
        begins = np.array(self.begins)
        count = np.diff(begins)[word]
        index = np.repeat(begins[word], count) + spread(count)
        row, pairs, links = np.repeat(row, count), np.array(self.pairs)[index], np.array(self.links)[index] * np.repeat(times, count)
        order = np.argsort(row << 2 * ID | pairs)
        row, pairs, links = row[order], pairs[order], links[order]
        new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (pairs[1:] != pairs[:-1])])[: len(row)])
        return sizes, shown, row[new], pairs[new], np.add.reduceat(links, new) if len(new) else links


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text") -> DataFrame:
    """Append how the tokens of two vocabularies correspond in each text.

    The first vocabulary (a) encodes a blank and the text, the second one (b)
    the text, to which it adds the blank itself. Appended are the numbers of
    tokens ``n_a`` and ``n_b``, of ``n_groups`` and of links, ``n_links``;
    ``count_sum``, the sum over all links of the number of documents with that
    pair of ids; and ``n_best``, how many links have the largest such number of
    any pair with their first id. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that either vocabulary can't give back
    byte by byte, have no tokens: zeros and an empty list. Repeated rows count
    as documents of their own. Columns with the name of a new one are replaced.
    """
    new = {n for n, _ in COLUMNS}
    kept = [c for c in docs.columns if c.lower() not in new and c != text]
    source = docs.select(*[docs[f"`{c}`"] for c in kept], F.col(f"`{text}`").alias("text to align"))
    blocks = ex.blocks(source, "text to align", _summary(byte_tokenizer, piece_model, kept), "alignment-blocks", BLOCK_BYTES)
    bits = ex.bucket_bits(blocks.agg(F.sum("size")).first()[0] or 0)
    answers = ex.stored(ex.answered(blocks.mapInArrow(_ask(bits), ex.ASKED), _count), "alignment-counts")
    tops = answers.where("block < 0").mapInArrow(_tops, "a int, top long").groupBy("a").agg(F.max("top").alias("top")).collect()  # a row for each id
    top = np.zeros(max((r["a"] for r in tops), default=0) + 1, np.int64)
    for r in tops:
        top[r["a"]] = r["top"]
    schema = T.StructType([*source.drop("text to align").schema.fields, *(T.StructField(n, t) for n, t in COLUMNS)])
    return blocks.select("block", "data").groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(_finish(top, schema.names), schema)


def _summary(byte_tokenizer: str, piece_model: str, kept: list[str]):
    def summarise(parts: list[pa.RecordBatch]) -> tuple[int, bytes]:
        found = [aligner(byte_tokenizer, piece_model).align(p.column("text to align")) for p in parts]
        sizes, shown, rows, pairs, links = zip(*found)
        begin = np.cumsum([0, *map(len, sizes)])
        names, which = np.unique(np.concatenate(pairs), return_inverse=True)
        row = np.concatenate([r + b for r, b in zip(rows, begin)])
        table = pa.Table.from_batches([p.select(kept) for p in parts]).append_column("groups", pa.array([t for s in shown for t in s], pa.string()))
        return len(names), ex.dump((table, np.concatenate(sizes), names, np.bincount(row, minlength=begin[-1]), ex.narrow(which), ex.narrow(np.concatenate(links))))

    return summarise


def _ask(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                _, _, pairs, _, which, _ = ex.load(data)
                names = tx.mixed(pairs.astype(np.uint64))
                order = np.argsort(names)
                yield ex.questions(number, bits, names[order], np.bincount(which, minlength=len(pairs))[order], (pairs >> ID)[order])

    return run


def _count(_: int, asked: list[list[np.ndarray]]) -> tuple[list, tuple]:
    """Documents with each pair of ids, and for each first id the largest such number."""
    names, first, which = np.unique(np.concatenate([a[0] for a in asked]), return_index=True, return_inverse=True)
    counts = np.bincount(which, np.concatenate([a[1] for a in asked]), len(names)).astype(np.int64)
    ids = np.concatenate([a[2].astype(np.int64) for a in asked])[first]
    order = np.lexsort((-counts, ids))
    ids, new = np.unique(ids[order], return_index=True)
    return [ex.narrow(c) for c in np.split(counts[which], np.cumsum([len(a[0]) for a in asked])[:-1])], (ids, counts[order][new])


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("data"):
            ids, tops = ex.load(data)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(tops)], ["a", "top"])


def _finish(top: np.ndarray, names: list[str]):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        table, sizes, pairs, count, which, links = ex.load(rows.column("data")[0])
        row = np.repeat(np.arange(len(sizes)), count)
        known = np.concatenate([np.empty(0, np.int64), *ex.joined(answers)]).astype(np.int64)
        counts = np.empty_like(known)
        counts[np.argsort(tx.mixed(pairs.astype(np.uint64)))] = known
        best = counts == top[pairs >> ID]
        total = lambda values: np.bincount(row, values[which] * links.astype(np.int64), len(sizes)).astype(np.int64)
        own = [*sizes.T, total(best), total(counts)]
        return pa.table([*table.columns[:-1], *map(pa.array, own), table.column("groups")], names)

    return run
