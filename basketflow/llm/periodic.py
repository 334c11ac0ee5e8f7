"""Stretches of text that repeat with a period, such as a line said over and over.

The text is read word by word. At each level k a catcher waits on every
completed block of 2^k words: each appended word compares the last 2^k words
with the one block that began 2^k to 2^(k+1) - 1 words before them. Where they
are equal, a square with that distance as its period begins to build; squares
that follow each other without a gap merge, and are extended to both sides
until a word differs. As each word costs one comparison a level, numpy makes
those of all words of a slice of texts in one step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import array_of, mixed, slices, words_of

LEAST_WORDS = 6
LEAST_REPEATS = 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Found:
    """Runs known so far; tells which stretches lie within one."""

    def __init__(self) -> None:
        self.runs = np.zeros((0, 3), np.int64)

    def add(self, runs: list[tuple[int, int, int]]) -> None:
        self.runs = np.concatenate((self.runs, np.array(runs, np.int64).reshape(-1, 3)))
        self.runs = self.runs[np.argsort(self.runs[:, 0], kind="stable")]
        self.reach = np.maximum.accumulate(self.runs[:, 0] + self.runs[:, 1])

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(self.runs):
            return np.zeros(len(starts), bool)
        before = np.searchsorted(self.runs[:, 0], starts, "right")
        return (before > 0) & (self.reach[before - 1] >= ends)


def runs_in(codes: np.ndarray, longest: int, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """(start, length, period) of the longest stretches that hold their smallest period ``repeats`` times or more.

    ``codes`` has a 64-bit number for each word, the texts being parted by
    numbers that come only once; ``longest`` is the length of the longest text.
    """
    if repeats < 3:
        raise ValueError("a period has to come three times or more")  # the blocks could miss shorter ones
    found, hashes, size = _Found(), codes, 1
    while repeats * size <= longest:
        blocks = np.repeat(hashes[::size], size)[:len(hashes) - size]
        last = np.flatnonzero(hashes[size:] == blocks) + size
        block = last // size - 1
        # Within a known run only multiples of its period can show.
        new = ~found.cover(block * size, last + size)
        last, block = last[new], block[new]
        period = last - block * size
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(period) != 0) | (np.diff(block) != 1)))) if len(block) else block
        count = np.diff(np.append(first, len(block)))
        # The stretch reaches less than a block beyond the equal blocks on either side.
        enough = (count + 2) * size > (repeats - 1) * period[first]
        runs = []
        for start, blocks_, step in zip((block[first] * size)[enough].tolist(), count[enough].tolist(), period[first][enough].tolist()):
            end = start + blocks_ * size
            reach = min(size, start)
            differ = np.flatnonzero(codes[start - reach:start] != codes[start - reach + step:start + step])
            start -= reach - 1 - int(differ[-1]) if len(differ) else reach
            reach = min(size, len(codes) - step - end)
            differ = np.flatnonzero(codes[end:end + reach] != codes[end + step:end + step + reach])
            end += int(differ[0]) if len(differ) else reach
            if end - start + step >= repeats * step:
                runs.append((start, end - start + step, step))
        if runs:
            found.add(runs)
        left, right = hashes[:-size], hashes[size:]
        hashes = left * np.uint64(0xD6E8FEB86659FD93) + right
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    return found.runs


def without_loops(documents: DataFrame, row_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                  repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find the periodic runs of each text and keep only the first period of each.

    Returns one row per document: ``row_id``, ``runs`` (``start``, ``length``
    and ``period`` in words, by start, then period) and ``collapsed`` (the
    words outside the repeats, joined by spaces). A run has ``least_words``
    words or more and holds its smallest period ``repeats`` times or more
    (three at least). A word goes if any run has it after its first period.
    Null and empty texts have no runs and collapse to an empty text; repeated
    rows are judged each on their own.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _collapse(part, least_words, repeats)

    rows = documents.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(find, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", row_id)


def _collapse(part: pa.RecordBatch, least_words: int, repeats: int) -> pa.RecordBatch:
    texts = array_of(part["text"])
    words = words_of(texts, lower=False)
    counts = np.diff(words.offsets)
    # A number of its own after each text keeps runs within one.
    codes = np.empty(len(words.hashes) + len(texts), np.uint64)
    codes[np.arange(len(words.hashes)) + words.owner] = words.hashes
    begins = words.offsets[:-1] + np.arange(len(texts))
    codes[begins + counts] = mixed(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 63))
    runs = runs_in(codes, int(counts.max(initial=0)), repeats)
    runs = runs[runs[:, 1] >= least_words]
    steps = np.zeros(len(codes) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(steps)[:-1] > 0
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    own = np.searchsorted(owner, np.arange(len(texts) + 1))
    collapsed = []
    for place, text in enumerate(texts.to_pylist()):
        kept = (text or "").encode().split()
        if own[place] < own[place + 1]:
            kept = compress(kept, (~dropped[begins[place]:begins[place] + counts[place]]).tolist())
        collapsed.append(b" ".join(kept).decode())
    items = pa.StructArray.from_arrays([runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2]], fields=list(_RUN))
    return pa.RecordBatch.from_arrays([part["id"], pa.ListArray.from_arrays(pa.array(own, pa.int32()), items), pa.array(collapsed, pa.string())],
                                      names=["id", "runs", "collapsed"])


def loop_report(found: DataFrame) -> DataFrame:
    """Describe the result of ``without_loops``: the number of runs, the one with most repeats, and checksums.

    The strongest run has the greatest length by period; ties go to the
    smallest start, then period. Without a run its columns are null.
    """
    strength = lambda run: F.struct((run["length"] / run["period"]).alias("repeats"), (-run["start"]).alias("start"),
                                    (-run["period"]).alias("period"), run["length"].alias("length"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = F.col("best")
    described = found.withColumn("best", F.array_max(F.transform("runs", strength)))
    return described.select(
        *[c for c in found.columns if c not in ("runs", "collapsed")], F.size("runs").cast("long").alias("n_runs"),
        (-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
