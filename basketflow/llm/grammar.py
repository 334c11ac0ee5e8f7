"""Grammar compression of id sequences: frequent pairs become new symbols."""

from __future__ import annotations

import numpy as np

SYMBOLS = 1 << 16
# A rule takes eight bytes with its length, a replaced pair saves two.
LEAST_COUNT = 5
# Pairs that come at least this fraction as often as the most frequent one are replaced with it.
NEARLY = 8


def compress(ids: np.ndarray, terminals: int, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs of neighbours by new symbols until no pair pays for its rule.

    Returns the remaining symbols and the rules: row i is the pair that symbol
    ``terminals + i`` stands for. It also ends when all ``symbols`` (65,536 at
    most) are taken. A round replaces many pairs at once, the most frequent and
    those that come nearly as often. To keep their places from overlapping, a
    symbol that ends one of them can't begin another in that round. Pairs of
    equal symbols are replaced from left to right.
    """
    text, rules = ids.astype(np.uint32), []
    while len(text) > 1 and terminals + len(rules) < symbols:
        codes = text[:-1] << np.uint32(16) | text[1:]
        ordered = np.sort(codes)
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= max(LEAST_COUNT, counts.max() // NEARLY))
        often = often[np.argsort(-counts[often], kind="stable")]
        begins, ends, chosen = set(), set(), []
        for code in ordered[edges[often]].tolist():
            left, right = code >> 16, code & 0xFFFF
            if left not in ends and right not in begins and (left != right or left not in begins and left not in ends):
                begins.add(left)
                ends.add(right)
                chosen.append(code)
        if not chosen:
            break
        table = np.sort(np.array(chosen[:symbols - terminals - len(rules)], np.uint32))
        begin, end = np.zeros(1 << 16, bool), np.zeros(1 << 16, bool)
        begin[table >> np.uint32(16)] = True
        end[table & np.uint32(0xFFFF)] = True
        at = np.flatnonzero(begin[text[:-1]] & end[text[1:]])
        rule = np.minimum(np.searchsorted(table, codes[at]), len(table) - 1)
        real = table[rule] == codes[at]
        at, rule = at[real], rule[real]
        # Neighbouring places are those of an equal pair in a longer run; every other one counts.
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        free = (place - first) % 2 == 0
        at, rule = at[free], rule[free]
        text[at] = (terminals + len(rules) + rule).astype(np.uint32)
        kept = np.ones(len(text), bool)
        kept[at + 1] = False
        text = text[kept]
        rules += zip((table >> np.uint32(16)).tolist(), (table & np.uint32(0xFFFF)).tolist())
    return text.astype(np.uint16), np.array(rules, np.uint16).reshape(-1, 2)


def expansion_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = np.ones(terminals + len(rules), np.int64)
    for place, (left, right) in enumerate(rules.tolist()):
        lengths[terminals + place] = lengths[left] + lengths[right]
    return lengths[terminals:]


def expand_all(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids of a whole shard; each rule is expanded once, into a table.

    The rules of one round stood for different places of the shard, five or
    more each, so the table stays in proportion to the shard.
    """
    lengths = np.concatenate((np.ones(terminals, np.int64), expansion_lengths(rules, terminals)))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    table = np.arange(ends[-1], dtype=np.uint32)
    begin, end = starts.tolist(), ends.tolist()
    for rule, (left, right) in enumerate(rules.tolist(), terminals):
        middle = begin[rule] + end[left] - begin[left]
        table[begin[rule]:middle] = table[begin[left]:end[left]]
        table[middle:end[rule]] = table[begin[right]:end[right]]
    count = lengths[symbols]
    ends = np.cumsum(count)
    return table[np.arange(count.sum()) + np.repeat(starts[symbols] - ends + count, count)]


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that a few symbols stand for."""
    symbols = symbols.astype(np.uint32)
    while len(rules):
        new = symbols >= terminals
        if not new.any():
            break
        places = np.cumsum(new) - new + np.arange(len(symbols))
        wider = np.empty(len(symbols) + int(new.sum()), np.uint32)
        wider[places] = np.where(new, rules[np.where(new, symbols - terminals, 0), 0], symbols)
        wider[places[new] + 1] = rules[symbols[new] - terminals, 1]
        symbols = wider
    return symbols


def read_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, terminals: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on, expanding only the symbols that hold them."""
    sizes = np.concatenate((np.ones(terminals, np.int64), lengths))[symbols]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left") + 1
    skip = start - (int(ends[first - 1]) if first else 0)
    return expand(symbols[first:last], rules, terminals)[skip:skip + count]
