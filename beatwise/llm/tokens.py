"""Token ids of many texts at once, for byte-level BPE vocabularies.

Most words of a corpus occur again and again. Texts are cut into the
vocabulary's pre-tokens with NumPy, the pairs of each distinct pre-token are
merged once, and the ids are gathered from there. The result equals
``Tokenizer.encode(text, add_special_tokens=False)`` for a vocabulary whose ids
follow the order of its merges.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from beatwise.llm import text as tx

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
#: English endings that are pre-tokens of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct pre-tokens remembered by a worker before it starts afresh.
MOST_REMEMBERED = 250_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found = "".join(regex.findall(pattern, every))
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def pretoken_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Indexes of the characters that begin a pre-token; ``rows``: where non-empty texts begin."""
    kind = character_classes()[points]
    n = len(points)
    first = np.zeros(n + 1, bool)  # begins a text
    first[rows] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # White space before a word: its last character stands apart, and a blank joins the word.
    space = kind == SPACE
    last = np.zeros(n, bool)
    last[:-1] = space[:-1] & ~space[1:]
    last &= ~first[1:]
    start |= last
    joined = np.flatnonzero(last & (points == 0x20)) + 1
    start[joined] = False
    # An apostrophe by itself takes an English ending with it.
    quote = np.flatnonzero((points == 0x27) & start)
    quote = quote[(quote + 1 < n)]
    quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
    if len(quote):
        padded = np.append(points, [0, 0])
        taken = np.zeros(len(quote), np.int64)
        for ending in ENDINGS:
            same = taken == 0
            for i, letter in enumerate(ending, 1):
                same &= padded[quote + i] == ord(letter)
                same &= (i == 1) | ~first[np.minimum(quote + i, n)]
            taken[same] = len(ending)
        quote, taken = quote[taken > 0], taken[taken > 0]
        start[quote + 1] = False
        after = quote + 1 + taken
        start[after[after < n]] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes columns of text with the vocabulary of one ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(of[x] for x in t): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if all(x in of for x in t)}
        ranks = {t: i for t, i in ranks.items() if t not in self.special}
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        # Hashes of remembered pre-tokens in order, and which of them each is: arrays, as a dict takes many times their memory.
        self.names, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.starts, self.ids = array("q", [0]), array("i")

    def learn(self, names: np.ndarray, pieces: list[str]) -> None:
        """Remember new pre-tokens; ``names`` are their hashes in order."""
        found = [self.merge(p) for p in pieces]
        at, first = np.searchsorted(self.names, names), len(self.starts) - 1
        self.names = np.insert(self.names, at, names)
        self.places = np.insert(self.places, at, np.arange(first, first + len(names)))
        self.starts.extend(accumulate(map(len, found), initial=self.starts.pop()))
        self.ids.extend(chain.from_iterable(found))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of text, and the offsets where rows begin and end."""
        data, offsets = tx.flatten(column)
        raw = data.tobytes()
        if any(s in raw for s in self.special):  # rare: these strings have ids of their own
            rows = [self.tokenizer.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]
            return np.array([i for r in rows for i in r], np.int32), np.cumsum([0, *map(len, rows)])
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # bytes that begin a character
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        begins = np.searchsorted(heads, np.unique(offsets[:-1][np.diff(offsets) > 0]))
        starts = heads[pretoken_starts(points, begins)]
        ends = np.append(starts[1:], len(data))
        names, where, which = np.unique(tx.Rolling(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self.names) > MOST_REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(names, self.names, assume_unique=True))
        if len(new):
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)
            self.learn(names[new], [raw[a:b].decode() for a, b in spans])
        places = self.places[np.searchsorted(self.names, names)]
        known = np.array(self.starts, copy=True)
        first, sizes = known[places][which], np.diff(known)[places][which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        index = np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)
        return np.frombuffer(self.ids, np.int32)[index], total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
