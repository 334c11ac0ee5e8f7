"""An n-gram language model in a Bloom filter of log-frequencies.

Counts are quantised on a logarithmic scale, and an n-gram of level q is put
into the filter with each of the numbers 1 to q. Asking for one number after
the other until the first miss gives the level back. The filter grows with the
corpus and holds every n-gram. It is cut into segments by hash, each of bounded
size; n-grams are sent to their segments, and only their levels come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import (Words, array_of, found_in, groups_of, mixed, pack48, part_cuts, parts_for, runs_of, short_key, slices,
                                  unpack48, words_of)

BITS_PER_ENTRY = 10
PROBES = 5
LEVEL_BASE = 1.5
# Share of the bigram estimate in a word's probability.
BIGRAM_SHARE = 0.1
# The most frequent words, whose exact counts are sent to all tasks. The counts of the others are joined.
FREQUENT_WORDS = 1_000_000
COUNT_BATCH = 3_000_000
_END = np.uint64(0x5DEECE66D1234567)


class Model(NamedTuple):
    """``words`` has a row (word, count) for each different token, ``segments`` a row (part, bits) for each part of the filter."""

    words: DataFrame
    tokens: int
    types: int
    singles: int
    segments: DataFrame
    part_bits: int


def _tokens(texts: pa.Array) -> Words:
    """Lower-cased words of each text, and an end token."""
    words = words_of(texts, lower=True)
    return Words(np.insert(words.hashes, words.offsets[1:], _END), words.offsets + np.arange(len(words.offsets)))


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _level_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    low = np.ceil(LEVEL_BASE ** (levels - 1.0) - 1e-9)
    high = np.maximum(np.ceil(LEVEL_BASE ** levels - 1e-9) - 1, low)
    return np.where(levels > 0, (low + high) / 2, 0)


def _spread(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes of each n-gram begin, and their distance, as shares of 2^32."""
    values = mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    return values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)


def _bit(first: np.ndarray, step: np.ndarray, probe: int, size: int) -> np.ndarray:
    return ((first + np.uint64(probe) * step & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def _filter_key(short: np.ndarray, part_bits: int) -> np.ndarray:
    """The 32 bits after the part, from a ``short_key`` with or without its part; a segment tells its n-grams apart by them."""
    return short >> np.uint64(min(48, 64 - part_bits) - 32) & np.uint64(0xFFFFFFFF)


def filter_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter with all the n-grams, as large as their levels need."""
    levels = _levels(counts)
    size = 8 * max(8, int(levels.sum()) * BITS_PER_ENTRY // 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        first, step = _spread(keys, level)
        for probe in range(PROBES):
            bits[_bit(first, step, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def levels_in(segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each n-gram: the numbers it is found with before the first miss."""
    levels, open_, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(open_):
        level += 1
        first, step = _spread(keys[open_], level)
        for probe in range(PROBES):
            at = _bit(first, step, probe, len(segment) * 8)
            hit = segment[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
            open_, first, step = open_[hit], first[hit], step[hit]
        levels[open_] = level
    return levels


def fit(training: DataFrame, text: str = "text") -> Model:
    """Count all words and bigrams of the texts and build the filter.

    Null and empty texts have an end token only.
    """
    part_bits = parts_for(training.agg(F.sum(F.octet_length(text))).first()[0] or 0)

    def counted(order: int, arrays: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(arrays), return_counts=True)
        cuts = part_cuts(hashes, part_bits)
        sent = [hashes[a:b].tobytes() if order == 1 else pack48(short_key(hashes[a:b], part_bits)) for a, b in zip(cuts, cuts[1:])]
        full = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_pydict({
            "part": pa.array(full, pa.int32()), "order": pa.array([order] * len(full), pa.int32()), "hashes": [sent[p] for p in full],
            "counts": [counts[cuts[p]:cuts[p + 1]].astype("<u4").tobytes() for p in full]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, double, held = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = _tokens(array_of(part["text"]))
                single.append(words.hashes)
                double.append(runs_of(words, 2)[0])
                held += len(words.hashes)
                if held >= COUNT_BATCH:
                    yield counted(1, single)
                    yield counted(2, double)
                    single, double, held = [], [], 0
        if held:
            yield counted(1, single)
            if sum(map(len, double)):
                yield counted(2, double)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        found = []
        for order in (1, 2):
            rows = table.filter(pc.equal(table["order"], order))
            sent = rows["hashes"].to_pylist()
            hashes = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) if order == 1 else unpack48(x) for x in sent]])
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").astype(np.int64)
            order_ = np.argsort(hashes)
            hashes, counts = hashes[order_], counts[order_]
            first = groups_of(hashes)
            found.append((hashes[first], np.add.reduceat(counts, first) if len(first) else counts))
        (words, word_counts), (pairs, pair_counts) = found
        segment = filter_segment(_filter_key(np.concatenate((short_key(words, part_bits), pairs)), part_bits),
                                 np.concatenate((word_counts, pair_counts)))
        return pa.table({"word": pa.array([*words.view(np.int64), None], pa.int64()), "count": pa.array([*word_counts, key[0].as_py()], pa.int64()),
                         "bits": pa.array([None] * len(words) + [segment.tobytes()], pa.binary())})

    merged = (training.select(F.col(text).alias("text")).mapInArrow(count, "part int, order int, hashes binary, counts binary")
              .groupBy("part").applyInArrow(merge, "word long, count long, bits binary")).checkpoint()
    words = merged.filter(F.col("bits").isNull()).select("word", "count")
    tokens, types, singles = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1)).first()
    segments = merged.filter(F.col("bits").isNotNull()).select(F.col("count").cast("int").alias("part"), "bits")
    return Model(words, tokens, types, singles, segments, part_bits)


def _frequent(model: Model, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sorted hashes and counts of the words whose count reaches the least power of two that ``most`` words reach; are they all?"""
    sizes = dict(model.words.groupBy(F.floor(F.log2("count")).alias("size")).count().collect())
    least, room = 64, most
    while least > 0 and sizes.get(least - 1, 0) <= room:
        room -= sizes.get(least - 1, 0)
        least -= 1
    rows = model.words.filter(F.col("count") >= 2**least).toArrow()
    words, counts = rows["word"].to_numpy().view(np.uint64), rows["count"].to_numpy()
    order = np.argsort(words)
    return words[order], counts[order], least == 0


def _ngrams(texts: pa.Table) -> tuple[list[tuple[pa.Table, Words]], np.ndarray]:
    """Slices of the texts with their words, and the sorted hashes of all different words and bigrams."""
    found = [(part, _tokens(array_of(part["text"]))) for part in slices(texts, "text")]
    hashes = np.sort(np.concatenate([x for _, words in found for x in (words.hashes, runs_of(words, 2)[0])]))
    return found, hashes[groups_of(hashes)]


def _with_levels(blocks: DataFrame, model: Model) -> DataFrame:
    """Levels of the different n-grams of each block of texts: rows (block, part, levels), within a part in the order of the hashes."""
    part_bits = model.part_bits

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        hashes = _ngrams(texts)[1]
        cuts, keys = part_cuts(hashes, part_bits), _filter_key(short_key(hashes, part_bits), part_bits).astype("<u4")
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"part": pa.array(full, pa.int32()), "block": pa.array([key[0].as_py()] * len(full), pa.int64()),
                         "bits": pa.array([keys[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, segment = None, np.zeros(8, np.uint8)
        for batch in batches:
            parts = batch["part"].to_numpy()
            cuts = groups_of(parts).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(parts)]):
                rows = batch.slice(start, end - start)
                if not rows["block"][0].is_valid:
                    held, segment, rows = parts[start], np.frombuffer(rows["bits"][0].as_py(), np.uint8), rows.slice(1)
                sent = rows["bits"].to_pylist()
                keys = np.frombuffer(b"".join(sent), "<u4").astype(np.uint64)
                levels = levels_in(segment, keys) if parts[start] == held else np.zeros(len(keys), np.uint8)
                ends = np.cumsum([0, *(len(x) // 4 for x in sent)])
                yield pa.RecordBatch.from_pydict({"block": rows["block"], "part": rows["part"], "levels": pa.array(
                    [levels[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    asked = blocks.groupBy("block").applyInArrow(ask, "part int, block long, bits binary")
    # A part's segment comes before what is looked up in it.
    return (model.segments.select("part", F.lit(None).cast("long").alias("block"), "bits").union(asked)
            .repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first())
            .mapInArrow(answer, "block long, part int, levels binary"))


def score(documents: DataFrame, model: Model, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under the model and under smoothed word counts.

    Returns ``row_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (word counts plus one) and ``score``: a word's probability
    is its share of the training tokens, mixed with its share after the word
    before; new words share the probability that words seen once have. Null and
    empty texts are an end token. Repeated rows are scored alike.
    """
    words, counts, complete = _frequent(model)
    sent = documents.sparkSession.sparkContext.broadcast((words, counts))
    tokens, new = max(model.tokens, 1), max(model.singles, 1) / (model.tokens + 1)

    def rate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, frequent_counts = sent.value
        parts, ngrams = _ngrams(texts)
        levels = np.frombuffer(b"".join(answers.sort_by("part")["levels"].to_pylist()), np.uint8)
        level_counts = _level_counts(np.arange(256))
        times_seen = lambda hashes: level_counts[levels[np.searchsorted(ngrams, hashes)]]
        rated = []
        for part, found in parts:
            owner, size = found.owner, len(part)
            types, place = np.unique(found.hashes, return_inverse=True)
            known, at = found_in(types, frequent)
            exact = np.where(known, frequent_counts[at], 0) if len(frequent) else np.zeros(len(types), np.int64)
            seen = times_seen(types)
            single = np.where(seen > 0, (1 - new) * seen / tokens, new)[place]
            runs, starts = runs_of(found, 2)
            after = times_seen(runs) / np.maximum(seen[place][starts], 1)
            chance = single.copy()
            mixed_in = seen[place][starts] > 0
            chance[starts[mixed_in] + 1] = ((1 - BIGRAM_SHARE) * single[starts[mixed_in] + 1]
                                            + BIGRAM_SHARE * np.minimum(after[mixed_in], 1))
            total = lambda values: np.bincount(owner, values, size)
            rare = np.zeros(0, np.int64) if complete else np.flatnonzero(~known[place])
            cuts = np.searchsorted(owner[rare], np.arange(size + 1))
            rated.append(pa.table({
                **{c: array_of(part[c]) for c in row}, "n_tokens": pa.array(np.diff(found.offsets), pa.int64()),
                "n_known": pa.array(total((exact > 0)[place]).astype(np.int64)), "base": pa.array(total(np.log10(exact + 1.0)[place])),
                "score": pa.array(total(np.log10(chance))),
                "rare": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.hashes[rare].view(np.int64)))}))
        return pa.concat_tables(rated)

    row = ["row_a", "row_b"]
    rows = documents.select(F.col(row_id).alias("id"), F.xxhash64(F.lit(1), row_id, text).alias("row_a"),
                            F.xxhash64(F.lit(2), row_id, text).alias("row_b"), F.col(text).alias("text"))
    count = 1 << parts_for(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    blocks = (rows.select(F.pmod("row_a", F.lit(count)).alias("block"), *row, "text").repartition("block")
              .dropDuplicates(["block", *row]))
    rated = (blocks.groupBy("block").cogroup(_with_levels(blocks, model).groupBy("block"))
             .applyInArrow(rate, "row_a long, row_b long, n_tokens long, n_known long, base double, score double, rare array<long>").checkpoint())
    rare = (rated.select(*row, F.explode("rare").alias("word")).join(model.words, "word")
            .groupBy(*row).agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("count") + 1)).alias("_base")))
    none: Column = F.lit(0)
    return rows.select("id", *row).join(rated.drop("rare").join(rare, row, "left"), row).select(
        F.col("id").alias(row_id), "n_tokens", (F.col("n_known") + F.coalesce("_known", none)).alias("n_known"),
        (F.col("base") + F.coalesce("_base", none) - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))).alias("base_score"),
        "score")
