"""Slow restatements of the corpus operators in plain Python, for whole texts."""

import hashlib
import re
from collections import Counter

import xxhash

KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


def lower(text):
    """A-Z in lower case, nothing else."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secret_spans(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p, g, n) in enumerate(KINDS) for m in p.finditer(text or "") if len(m[g]) >= n]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def overlap(texts, items, size=13):
    """Per text: number of words, of words hit, ids of the items found."""
    windows = {}
    for item, text in items:
        words = benchmark_words(text)
        for i in range(max(len(words) - size + 1, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for text in texts:
        words, hit, found = benchmark_words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        out.append((len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def classes(rows, size, percent):
    """Smallest reachable id of each (id, text), linked when 100 * common >= percent * all."""
    sets = [(key, shingles(text, size)) for key, text in rows]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(sets):
        least[find(i)] = min(key, least.get(find(i), key))
    return [(key, len(s), least[find(i)]) for i, (key, s) in enumerate(sets)]


def without_repeats(texts, size):
    """Per text: its bytes, kept bytes and number of removed runs, when repeated strings of ``size`` bytes go."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - size + 1):
            seen[d[i : i + size]] = seen.get(d[i : i + size], 0) + 1
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g), len(re.findall(b"\1+", bytes(gone)))))
    return out


def backoff_scores(texts, learn, check_sums=True):
    """Per text: tokens, known tokens, base score, and log10 probability by a Katz model of word pairs.

    Also returns the largest distance from 1 of any distribution's sum.
    """
    import math
    from collections import Counter

    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + ["\n"] for t in texts]
    pairs = lambda ws: list(zip(["\t", *ws], ws))
    one = Counter(w for ws, use in zip(tokens, learn) if use for w in ws)
    two = Counter(p for ws, use in zip(tokens, learn) if use for p in pairs(ws))

    def discount(counter):
        n = Counter(counter.values())
        spare = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        large = 6 * n[6] / n[1] if n[1] else 1
        off = {}
        for r in range(1, 6):
            kept = ((r + 1) * n[r + 1] / n[r] / r - large) / (1 - large) if n[r] and large < 1 else 0
            off[r] = r * (1 - kept) if 0 < kept < 1 else spare
        return lambda c: off.get(c, spare)

    off_one, off_two = discount(one), discount(two)
    total = sum(one.values())
    single = {w: (c - off_one(c)) / total for w, c in one.items()}
    unknown = sum(map(off_one, one.values())) / total
    after = {}
    for (h, w), c in two.items():
        after.setdefault(h, {})[w] = c
    weight, worst = {}, abs(sum(single.values()) + unknown - 1)
    for h, follow in after.items():
        n = sum(follow.values())
        weight[h] = sum(map(off_two, follow.values())) / n / (1 - sum(single[w] for w in follow))
        if not check_sums:
            continue
        sum_ = sum((c - off_two(c)) / n for c in follow.values()) + weight[h] * (unknown + sum(p for w, p in single.items() if w not in follow))
        worst = max(worst, abs(sum_ - 1))
    out = []
    for ws in tokens:
        score = 0
        for h, w in pairs(ws):
            follow = after.get(h, {})
            p = (follow[w] - off_two(follow[w])) / sum(follow.values()) if w in follow else weight.get(h, 1) * single.get(w, unknown)
            score += math.log10(p)
        out.append((len(ws), sum(w in one for w in ws), sum(math.log10((one[w] + 1) / (total + len(one) + 1)) for w in ws), score))
    return out, worst


def fingerprint(text, size):
    """SimHash of the runs of ``size`` words, and of all words if there are fewer."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(keys, close):
    """The smallest key that each row reaches, where ``close`` tells whether two rows are linked."""
    root = list(range(len(keys)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(keys)):
        for j in range(i):
            if close(i, j):
                root[top(i)] = top(j)
    least = {}
    for i, key in enumerate(keys):
        if key is not None:
            least[top(i)] = min(key, least.get(top(i), key))
    return [least.get(top(i)) for i in range(len(keys))]


def alignment(texts, a, b, bytes_a, bytes_b):
    """Per text: numbers of tokens, groups and links, best links, the sum of counts, and the groups."""
    found = []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text, return_type=int)) if text else ([], [])
        sides = [[table[i] for i in side] for side, table in zip(ids, (bytes_a, bytes_b), strict=True)]
        if any(b"".join(s) != (" " + (text or "")).encode() for s in sides):
            found.append(([], []))
            continue
        ends = [[len(b"".join(s[: i + 1])) for i in range(len(s))] for s in sides]
        cuts, groups, low = sorted({*ends[0]} & {*ends[1]}), [], 0
        for cut in cuts:
            groups.append([[t for t, e in zip(i, end, strict=True) if low < e <= cut] for i, end in zip(ids, ends, strict=True)])
            low = cut
        found.append((ids, groups))
    links = [[(x, y) for one, two in groups for x in one for y in two] for _, groups in found]
    count = Counter(pair for own in links for pair in {*own})
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    return [
        (len(ids[0]) if ids else 0, len(ids[1]) if ids else 0, len(groups), len(own), sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own),
         ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
        for (ids, groups), own in zip(found, links, strict=True)
    ]
