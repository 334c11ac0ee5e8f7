"""Removing passages that an earlier document has word for word.

A repeat of 13 words holds, wherever it starts, one of the blocks of seven
words that its first document is cut into. So only these blocks are indexed,
and every rolling run of seven words probes them. Where a block is shared, the
windows of 13 words around it are compared, and neighbouring repeats merge into
the longest ones.

Documents are spread over chunks of a few megabytes. A chunk sends each
different run once, however many of its documents share it, and gets an answer
for all of them; so a passage that a third of the corpus holds costs a task no
more than one entry per chunk.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import (Words, array_of, found_in, groups_of, pack48, part_cuts, parts_for, runs_of, short_key, unpack48,
                                  with_part, words_of)

WINDOW_WORDS = 13
CHUNK_BYTES = 6_000_000
LEAST_CHUNKS = 128
_LAST = np.iinfo(np.int64).max


def _read(table: pa.Table) -> tuple[Words, np.ndarray]:
    """Words of a chunk's documents and the documents' ids; null comes last."""
    return words_of(array_of(table["text"]), lower=False), table["id"].fill_null(_LAST).to_numpy()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def without_repeats(documents: DataFrame, row_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Drop the words of every window that also starts in a document with a smaller id.

    Returns one row per document: ``row_id``, ``n_words``, ``n_removed``,
    ``repeats`` (the dropped stretches as word places, end exclusive) and
    ``kept`` (the other words, joined by spaces). All windows are judged on the
    texts as given. Null and empty texts have no words. Rows with the same id
    don't count as earlier than each other; a null id is later than all others.
    """
    block = (window + 1) // 2
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits, chunks = parts_for(size), max(LEAST_CHUNKS, size // CHUNK_BYTES)
    docs = documents.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"),
                            F.pmod(F.xxhash64(row_id, text), F.lit(chunks)).alias("chunk"))

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        """Each different run of a chunk: is it an indexed block, and do several documents have it?"""
        words, _ = _read(table)
        runs, starts = runs_of(words, block)
        owner = words.owner[starts]
        order = np.argsort(runs, kind="stable")
        runs, owner, indexed = runs[order], owner[order], ((starts - words.offsets[owner]) % block == 0)[order]
        first = groups_of(runs)
        if not len(first):
            return pa.table({"part": pa.array([], pa.int32()), "chunk": pa.array([], pa.int64()), "runs": pa.array([], pa.binary()),
                             "flags": pa.array([], pa.binary())})
        last = np.append(first[1:], len(runs)) - 1
        flags = np.logical_or.reduceat(indexed, first).astype(np.uint8) | (owner[first] != owner[last]).astype(np.uint8) << 1
        runs = runs[first]
        cuts = part_cuts(runs, bits)
        runs = short_key(runs, bits)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"part": pa.array(full, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(full), pa.int64()),
                         "runs": [pack48(runs[cuts[p]:cuts[p + 1]]) for p in full],
                         "flags": [flags[cuts[p]:cuts[p + 1]].tobytes() for p in full]})

    def share(key: tuple, table: pa.Table) -> pa.Table:
        """Tell each chunk which of its runs are indexed blocks that another document has."""
        runs = [unpack48(x) for x in table["runs"].to_pylist()]
        sender = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
        runs, flags = np.concatenate(runs), _joined(table["flags"], "u1")
        order = np.argsort(runs, kind="stable")
        first = groups_of(runs[order])
        counts = np.diff(np.append(first, len(runs)))
        flag = np.bitwise_or.reduceat(flags[order], first)
        shared = np.repeat((flag & 1 > 0) & ((flag & 2 > 0) | (counts > 1)), counts)
        runs, sender = with_part(runs[order][shared], key[0].as_py(), bits), sender[order][shared]
        order = np.argsort(sender, kind="stable")
        runs, sender = runs[order], sender[order]
        cuts = np.searchsorted(sender, np.arange(len(table) + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"chunk": table["chunk"].take(full), "runs": pa.array([runs[cuts[x]:cuts[x + 1]].tobytes() for x in full], pa.binary())})

    def candidates(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        """The windows around shared blocks, with the smallest id that has them here and its distance to the largest (0 mostly)."""
        words, ids = _read(table)
        runs, starts = runs_of(words, block)
        hits = np.zeros(len(words.hashes) + 1, np.int64)
        hits[starts + 1] = found_in(short_key(runs, bits), np.sort(_joined(shared["runs"], "u8")))[0]
        hits = np.cumsum(hits)
        windows, starts = runs_of(words, window)
        near = hits[starts + window - block + 1] > hits[starts]
        windows, ids = windows[near], ids[words.owner[starts[near]]]
        order = np.lexsort((ids, windows))
        windows, ids = windows[order], ids[order]
        first = groups_of(windows)
        last = np.append(first[1:], len(windows)) - 1 if len(first) else first
        windows, low, high = windows[first], ids[first], ids[last]
        cuts = part_cuts(windows, bits)
        full = np.flatnonzero(np.diff(cuts))
        cut = lambda values: pa.array([values[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())
        return pa.table({"part": pa.array(full, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(full), pa.int64()),
                         "windows": cut(windows), "low": cut(low), "span": cut(high - low)})

    def earliest(table: pa.Table) -> pa.Table:
        """Tell each chunk the first document of those windows that a later document has there."""
        windows, low, span = (_joined(table[c], kind) for c, kind in (("windows", "u8"), ("low", "i8"), ("span", "i8")))
        high = low + span
        sender = np.repeat(np.arange(len(table)), [len(x) // 8 for x in table["windows"].to_pylist()])
        order = np.lexsort((low, windows))
        windows, low, high, sender = windows[order], low[order], high[order], sender[order]
        first = groups_of(windows)
        low = np.repeat(low[first], np.diff(np.append(first, len(windows))))
        order = np.flatnonzero(low < high)
        order = order[np.argsort(sender[order], kind="stable")]
        cuts = np.searchsorted(sender[order], np.arange(len(table) + 1))
        full = np.flatnonzero(np.diff(cuts))
        cut = lambda values: pa.array([values[order[cuts[x]:cuts[x + 1]]].tobytes() for x in full], pa.binary())
        return pa.table({"chunk": table["chunk"].take(full), "windows": cut(windows), "low": cut(low)})

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        words, ids = _read(table)
        known, low = _joined(earlier["windows"], "u8"), _joined(earlier["low"], "i8")
        order = np.argsort(known)
        known, low = known[order], low[order]
        windows, starts = runs_of(words, window)
        found, places = found_in(windows, known)
        starts, places = starts[found], places[found]
        starts = starts[low[places] < ids[words.owner[starts]]] if len(starts) else starts
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        steps[starts] += 1
        steps[starts + window] -= 1
        dropped = np.cumsum(steps)[:-1] > 0
        kept, removed, repeats = [], [], []
        for text_, start, end in zip(table["text"].to_pylist(), words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            own = dropped[start:end]
            count = int(own.sum())
            split = (text_ or "").encode().split()
            kept.append(b" ".join(compress(split, (~own).tolist()) if count else split).decode())
            removed.append(count)
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist() if count else []
            repeats.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.table({"id": table["id"], "n_words": np.diff(words.offsets), "n_removed": pa.array(removed, pa.int64()),
                         "repeats": pa.array(repeats, pa.list_(span)), "kept": pa.array(kept, pa.string())})

    by_chunk = docs.groupBy("chunk")
    shared = (by_chunk.applyInArrow(probe, "part int, chunk long, runs binary, flags binary")
              .groupBy("part").applyInArrow(share, "chunk long, runs binary"))
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        candidates, "part int, chunk long, windows binary, low binary, span binary")
    earlier = windows.groupBy("part").applyInArrow(earliest, "chunk long, windows binary, low binary")
    found = by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(
        remove, "id long, n_words long, n_removed long, repeats array<struct<start:int,end:int>>, kept string")
    return found.withColumnRenamed("id", row_id)
