"""The corpus jobs done the plain way, on lists of rows, to compare with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, lower: bool = False) -> list[str]:
    return WORD.findall((text or "").translate(LOWER) if lower else text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_passages(docs: list[dict], size: int = 13) -> list[tuple]:
    first: dict[tuple, float] = {}
    rank = lambda d: math.inf if d["doc_id"] is None else d["doc_id"]
    for d in docs:
        own = words(d["text"])
        for i in range(len(own) - size + 1):
            run = tuple(own[i:i + size])
            first[run] = min(first.get(run, math.inf), rank(d))
    found = []
    for d in docs:
        own = words(d["text"])
        gone = {j for i in range(len(own) - size + 1) if first[tuple(own[i:i + size])] < rank(d) for j in range(i, i + size)}
        found.append((d["doc_id"], len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone))))
    return found


def near_copy_groups(docs: list[dict]) -> list[tuple]:
    def shingles(text: str | None) -> frozenset:
        own = words(text, lower=True)
        return frozenset(tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))) if own else frozenset()

    sets = [shingles(d["text"]) for d in docs]
    having = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            having[x].append(i)
    above = list(range(len(docs)))

    def top(i: int) -> int:
        while above[i] != i:
            i = above[i]
        return i

    for i, s in enumerate(sets):
        for j, common in Counter(j for x in s for j in having[x] if j < i).items():
            if 100 * common >= 75 * (len(s) + len(sets[j]) - common):
                above[top(i)] = top(j)
    groups = defaultdict(list)
    for i, d in enumerate(docs):
        if d["doc_id"] is not None:
            groups[top(i)].append(d["doc_id"])
    return [(d["doc_id"], len(sets[i]), min(groups[top(i)], default=None)) for i, d in enumerate(docs)]


def benchmark_contamination(docs: list[dict], items: list[dict], size: int = 13) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda text: word.findall((text or "").translate(LOWER))
    windows, lengths = defaultdict(set), set()
    for item in items:
        own = cut(item["text"])
        for i in range(max(len(own) - size + 1, 1) if own else 0):
            windows[tuple(own[i:i + size])].add(item["item_id"])
            lengths.add(len(own[i:i + size]))
    found = []
    for d in docs:
        own, hit, ids = cut(d["text"]), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if tuple(own[i:i + length]) in windows:
                    hit |= set(range(i, i + length))
                    ids |= windows[tuple(own[i:i + length])]
        found.append((d["doc_id"], len(own), len(hit), len(ids), sha(",".join(sorted(map(str, ids)))), bool(hit) and 20 * len(hit) >= len(own)))
    return found


def personal_data(docs: list[dict]) -> list[tuple]:
    def luhn(digits: str) -> bool:
        twice = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
        return sum(x - 9 * (x > 9) for x in twice) % 10 == 0

    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = []
    for d in docs:
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, (pattern, valid)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, d["text"] or "") if valid(m[0]))
        count = Counter(kind for _, _, kind, _ in spans)
        found.append((d["doc_id"], *(count[k] for k in kinds), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in spans))))
    return found


def word_count_scores(docs: list[dict]) -> list[tuple]:
    held_out = lambda d: zlib.crc32(str(d["doc_id"] if d["doc_id"] is not None else "").encode()) % 7 == 2
    tokens = lambda d: [*words(d["text"], lower=True), None]
    counts = Counter(t for d in docs if not held_out(d) for t in tokens(d))
    total = sum(counts.values())
    return [(d["doc_id"], held_out(d), len(tokens(d)), sum(t in counts for t in tokens(d)), total,
             round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(d)), 4)) for d in docs]


def nearest_vectors(rows: list[dict], k: int = 20) -> list[tuple]:
    real = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    vectors = {}
    for r in rows:
        if r["vec_id"] is not None and real(r["embedding"]):
            whole = [math.floor(64 * x) for x in r["embedding"]]
            vectors[r["vec_id"]] = min(vectors.get(r["vec_id"], whole), whole)
    found = []
    for q, a in vectors.items():
        if q % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)[:k]
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return found


def source_targets(sizes: dict[str | None, int], weights: tuple = (5, 2, 1), epochs: int = 3) -> dict[str | None, float]:
    """Share out, cut what is too much, share that again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        target |= {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if target[s] > epochs * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = epochs * sizes[s]
            full.add(s)
            left -= target[s]


def token_ids(docs: list[dict], tokenizer) -> list[tuple]:
    found, start = [], 0
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 2]
        found.append((d["doc_id"], start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return found


def periodic_runs(own: list[str], least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(own) // repeats + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            if end - start + period >= max(least, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def hash_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings from the bottom up."""
    nodes, below, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        parents, under = [], []
        for start in range(0, len(nodes), 16):
            run, own = nodes[start:start + 16], below[start:start + 16]
            for i, inside in enumerate(own):
                for leaf in inside:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(sha("".join(run)))
            under.append([leaf for inside in own for leaf in inside])
        nodes, below = parents, under
    return nodes[0], paths
