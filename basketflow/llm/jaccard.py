"""Near copies: an exact join of shingle sets by Jaccard similarity.

Two similar sets differ in few shingles. All possible shingles are dealt into
more segments than that difference allows, so at least one segment is equal in
both sets, and its hash brings them together. Which segments a set is entered
with depends on its size band; small sets have fewer segments and are entered
with all variants that lack one shingle as well, if that costs less. Every pair
found is verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import components
from basketflow.llm.tables import gathered
from basketflow.llm.words import (Words, array_of, groups_of, mixed, pack48, part_cuts, parts_for, runs_of, short_key, slices, unpack48,
                                  words_of)

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
SKETCH_WORDS = 16
# Sets that share a segment are paired at once up to this number. Beyond it,
# they are first tied to one of them, and only those still apart are paired.
PAIRED_AT_ONCE = 32
BLOCK_SETS = 2048
# A text is frequent if more than one in so many rows has it; so there are fewer such texts than this.
OFTEN = 1000
# Bits of the map of texts to be read again.
MARKS = 1 << 26
# What a chance match of a segment costs, in entries to be sent.
MATCH_COST = 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> Words:
    """Distinct shingle hashes of each text, sorted; a text with fewer words is one shingle."""
    words = words_of(texts, lower=True)
    hashes, starts = runs_of(words, length)
    owner = words.owner[starts]
    counts = np.diff(words.offsets)
    for short in range(1, length):
        texts_ = np.flatnonzero(counts == short)
        whole = np.full(len(texts_), short, np.uint64)
        for step in range(short):
            whole = mixed(whole * _PRIME + words.hashes[words.offsets[texts_] + step])
        hashes, owner = np.concatenate((hashes, whole)), np.concatenate((owner, texts_))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    kept = np.ones(len(hashes), bool)
    kept[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[kept], np.searchsorted(owner[kept], np.arange(len(counts) + 1)))


def set_keys(sets: Words) -> np.ndarray:
    """A hash of each whole set; 0 for an empty one."""
    sizes = np.diff(sets.offsets)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(sets.hashes + _PRIME), dtype=np.uint64)))
    return np.where(sizes > 0, mixed(sums[sets.offsets[1:]] - sums[sets.offsets[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def sketches(sets: Words) -> list[bytes]:
    """Parity bits of each set: two sketches differ in no more bits than the sets have shingles apart.

    Larger sets have longer sketches, else all bits would be as good as random.
    """
    sizes, found = np.diff(sets.offsets), np.empty(len(sets.offsets) - 1, object)
    doublings = np.ceil(np.log2(np.maximum(sizes / (SKETCH_WORDS * 64), 1))).astype(np.int64)
    for doubling in np.unique(doublings):
        own = doublings == doubling
        bits = SKETCH_WORDS * 64 << int(doubling)
        row, values = np.repeat(np.arange(own.sum()), sizes[own]), sets.hashes[np.repeat(own, sizes)]
        ones = np.bincount(row * bits + (mixed(values) % np.uint64(bits)).astype(np.int64), minlength=int(own.sum()) * bits)
        packed = np.packbits((ones & 1).astype(bool).reshape(-1, bits), axis=1, bitorder="little")
        found[own] = [x.tobytes() for x in packed]
    return found.tolist()


def as_long(found: list[bytes], length: int) -> np.ndarray:
    """Sketches as rows of numbers, the longer ones folded to ``length`` bytes."""
    folded = np.empty((len(found), length // 8), np.uint64)
    lengths = np.array([len(x) for x in found])
    for own in np.unique(lengths):
        rows = np.flatnonzero(lengths == own)
        folded[rows] = np.bitwise_xor.reduce(np.frombuffer(b"".join(found[i] for i in rows), np.uint64).reshape(len(rows), -1, length // 8), axis=1)
    return folded


def bits_apart(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """In how many bits the sketches of each pair differ, at the shorter one's length."""
    lengths, apart = np.array([min(len(a), len(b)) for a, b in zip(one, other)]), np.zeros(len(one), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        left, right = (as_long([side[i] for i in rows], length) for side in (one, other))
        apart[rows] = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
    return apart


def most_apart(one: np.ndarray, other: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Shingles that only one of two similar sets of these sizes has, at most."""
    return (one + other) * (100 - similarity) // (100 + similarity)


@cache
def _bands(similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size, number of segments and use of one-deletion variants for each size band.

    Similar sets lie in the same band or in neighbouring ones. A segment of s
    shingles meets another by chance with a probability that falls by 10 with
    each shingle; the cheaper way of entering the band's sets is chosen.
    """
    lower = np.array([math.ceil((100 / similarity) ** band - 1e-9) for band in range(90)], np.float64)
    top = lower[1:] - 1
    apart = most_apart(top, top, similarity)
    whole, varied = np.ceil(1.25 * (apart + 1)), np.ceil((apart + 1) / 2)
    cost = apart + 1 + MATCH_COST * (apart + 1) * np.exp(-0.9 * top / whole)
    cost_varied = top + varied + MATCH_COST * top * np.exp(-0.9 * top / varied)
    use = cost_varied < cost
    return lower, np.where(use, varied, whole), use


def entered(sizes: np.ndarray, band: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """With how many segments sets of these sizes are entered in a band.

    That is an eighth more than similar sets may differ in, so that they meet
    in several segments and chance pairs, which meet in few, need no look.
    """
    lower, segments, varied = _bands(similarity)
    partner = np.minimum(lower[band + 1] - 1, sizes * 100 // similarity)
    apart = most_apart(sizes, partner, similarity) + 1
    return np.where(varied[band], segments[band], np.minimum(apart + apart // 8, segments[band])).astype(np.int64)


def least_met(one: np.ndarray, other: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """In how many entries two sets of these sizes meet at least if they are similar."""
    lower, _, varied = _bands(similarity)
    band = np.searchsorted(lower, np.maximum(one, other), "right") - 1
    common = np.minimum(entered(one, band, similarity), entered(other, band, similarity)) - most_apart(one, other, similarity)
    return np.where(varied[band], 1, np.maximum(common, 1)).astype(np.int64)


def segment_entries(sets: Words, shift: int, similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """(entry, set) for all sets: as members of their band (shift 0) or as small partners in the next (1)."""
    lower, segments, varied = _bands(similarity)
    sizes = np.diff(sets.offsets)
    band = np.searchsorted(lower, np.maximum(sizes, 1), "right") - 1 + shift
    count = np.where(sizes > 0, segments[band], 0).astype(np.int64)
    base = np.concatenate(([0], np.cumsum(count)))
    owner = sets.owner
    place = base[owner] + (mixed(sets.hashes ^ _PRIME) % np.maximum(count[owner], 1).astype(np.uint64)).astype(np.int64)
    values = mixed(sets.hashes)
    sums = np.zeros(base[-1], np.uint64)
    np.add.at(sums, place, values)
    held = np.bincount(place, minlength=base[-1])
    of_set = np.repeat(np.arange(len(sizes)), count)
    salt = (np.arange(base[-1]) - base[of_set]).astype(np.uint64) * _PRIME + mixed(band[of_set].astype(np.uint64) + np.uint64(1))
    entries = mixed(sums + salt)
    # Equal segments rank alike in both sets, and only differing ones can come before the first of them.
    room = entered(sizes, band, similarity)
    order = np.lexsort((entries, -held, of_set))
    kept = order[np.arange(len(order)) - base[of_set] < room[of_set]]
    lacking = np.flatnonzero(varied[band][owner])
    lack = mixed(sums[place[lacking]] - values[lacking] + salt[place[lacking]])
    return np.concatenate((entries[kept], lack)), np.concatenate((of_set[kept], owner[lacking]))


def _pairs_of(first: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """All pairs within small groups of sorted members."""
    found = [np.zeros((0, 2), np.int64)]
    for size in np.unique(sizes[(sizes > 1) & (sizes <= PAIRED_AT_ONCE)]):
        group = members[first[sizes == size][:, None] + np.arange(size)]
        left, right = np.triu_indices(size, 1)
        found.append(np.stack((group[:, left].ravel(), group[:, right].ravel()), axis=1))
    return np.concatenate(found)


def _unique_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs, and how often each was there."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    kept = np.ones(len(pairs), bool)
    kept[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    first = np.flatnonzero(kept)
    return pairs[first], np.diff(np.append(first, len(pairs)))


class NearCopies:
    """Near copies among documents; see ``near_copies``."""

    def __init__(self, documents: DataFrame, row_id: str, text: str, similarity: int) -> None:
        self.similarity = similarity
        self.texts = documents.select(F.col(row_id).alias("id"), F.xxhash64(F.lit(1), row_id, text).alias("row"), F.col(text).alias("text"))
        self.part_bits = parts_for(documents.agg(F.sum(F.octet_length(text))).first()[0] or 0)
        kind = self.texts.schema["id"].dataType.simpleString()
        self.rows = gathered(self.texts.mapInArrow(self._describe, f"id {kind}, row long, n_shingles long, key long, sketch binary").checkpoint())
        # One row per different set: equal sets need no comparing.
        self.sets = gathered(self.rows.filter("n_shingles > 0").groupBy("key").agg(
            F.min("row").alias("row"), F.min("id").alias("first_id"), F.first("n_shingles").alias("size"),
            F.first("sketch").alias("sketch")).checkpoint())

    @staticmethod
    def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sets = shingle_sets(array_of(part["text"]))
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"], "row": part["row"], "n_shingles": pa.array(np.diff(sets.offsets)),
                    "key": pa.array(set_keys(sets).view(np.int64)), "sketch": pa.array(sketches(sets), pa.binary())})

    def candidates(self) -> DataFrame:
        """(a, b, entry, size): pairs to compare, and with an entry the members (a) of a large group.

        Similar sets that share no large group meet in as many small ones as
        ``least_met`` says; other pairs are left out.
        """
        bits, similarity = self.part_bits, self.similarity

        def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(0, np.uint64)
            for batch in batches:
                for part in slices(batch, "text"):
                    sets = shingle_sets(array_of(part["text"]))
                    keys = set_keys(sets)
                    # Equal sets are entered once per task.
                    new = np.zeros(len(keys), bool)
                    new[np.unique(keys, return_index=True)[1]] = True
                    new &= (keys != 0) & ~np.isin(keys, seen)
                    seen = np.concatenate((seen, keys[new]))
                    sets = Words(sets.hashes[np.repeat(new, np.diff(sets.offsets))], np.concatenate(([0], np.cumsum(np.diff(sets.offsets)[new]))))
                    keys, sizes = keys[new], np.diff(sets.offsets)
                    entries, owner = map(np.concatenate, zip(*(segment_entries(sets, shift, similarity) for shift in (0, 1))))
                    order = np.lexsort((owner, entries >> np.uint64(64 - bits)))
                    entries, owner = entries[order], owner[order]
                    cuts = np.searchsorted(entries >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                    rows = []
                    for number in np.flatnonzero(np.diff(cuts)).tolist():
                        own = owner[cuts[number]:cuts[number + 1]]
                        first = groups_of(own)
                        rows.append({"part": number, "keys": keys[own[first]].tobytes(), "sizes": sizes[own[first]].astype("<u4").tobytes(), "counts": np.diff(np.append(first, len(own))).astype("<u4").tobytes(),
                                     "entries": pack48(short_key(entries[cuts[number]:cuts[number + 1]], bits))})
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("sizes", pa.binary()), ("counts", pa.binary()), ("entries", pa.binary())]))

        def meet(table: pa.Table) -> pa.Table:
            joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
            entries = np.concatenate([unpack48(x) for x in table["entries"].to_pylist()])
            keys = np.repeat(joined("keys", "i8"), joined("counts", "<u4"))
            order = np.argsort(entries, kind="stable")
            entries = entries[order]
            first = groups_of(entries)
            sizes = np.diff(np.append(first, len(entries)))
            shared = np.repeat(sizes > 1, sizes)
            entries, keys = entries[shared], keys[order][shared]
            order = np.lexsort((keys, entries))
            entries, keys = entries[order], keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (entries[1:] != entries[:-1])
            entries, keys = entries[new], keys[new]
            first = groups_of(entries)
            sizes = np.diff(np.append(first, len(entries)))
            large = np.flatnonzero(np.repeat(sizes > PAIRED_AT_ONCE, sizes))
            heads = np.repeat(keys[first], sizes)[large] if len(first) else keys
            ties, _ = _unique_pairs(np.stack((heads, keys[large]), axis=1))
            ties = ties[ties[:, 0] != ties[:, 1]]
            pairs, met = _unique_pairs(_pairs_of(first, sizes, keys))
            names, at = np.unique(joined("keys", "i8"), return_index=True)
            size_of = lambda column: joined("sizes", "<u4")[at].astype(np.int64)[np.searchsorted(names, column)]
            needed = least_met(size_of(pairs[:, 0]), size_of(pairs[:, 1]), similarity)
            count = len(pairs) + len(ties)
            missing = lambda values, before: pa.array(np.concatenate((np.zeros(before, np.int64), values)), mask=np.arange(before + len(values)) < before)
            ends = np.concatenate((pairs[:, 1], ties[:, 1], np.zeros(len(large), np.int64)))
            return pa.table({"a": np.concatenate((pairs[:, 0], ties[:, 0], keys[large])), "b": pa.array(ends, mask=np.arange(len(ends)) >= count),
                             "entry": missing(entries[large].view(np.int64), count), "size": missing(np.repeat(sizes, sizes)[large], count),
                             "met": np.concatenate((met, np.ones(len(ties) + len(large), np.int64))),
                             "needed": np.concatenate((needed, np.zeros(len(ties) + len(large), np.int64)))})

        # A tie needs no more than itself, whatever the same pair needs elsewhere.
        return (self.texts.select("text").mapInArrow(enter, "part int, keys binary, sizes binary, counts binary, entries binary")
                .groupBy("part").applyInArrow(meet, "a long, b long, entry long, size long, met long, needed long")
                .groupBy("a", "b", "entry").agg(F.max("size").alias("size"), F.sum("met").alias("met"), F.min("needed").alias("needed"))
                .filter("met >= needed").select("a", "b", "entry", "size"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar."""
        info = self.sets.select("key", "size", "sketch")
        described = pairs.distinct()
        for side in ("a", "b"):
            described = described.join(info.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
        similarity = self.similarity

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart = bits_apart(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())
                kept = apart <= most_apart(batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), similarity)
                yield batch.select(["a", "b"]).filter(pa.array(kept))

        close = gathered(described.mapInArrow(near, "a long, b long").checkpoint())
        needed = close.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(self.sets.select("key", "row"), "key")
        # A bit map of fixed size says which texts to read again; other texts that it lets through do no harm.
        mark = F.pmod(F.col("row"), F.lit(MARKS))
        maps = (needed.groupBy(F.floor(mark / 32768).alias("bucket"))
                .agg(F.bitmap_construct_agg(mark % 32768).alias("bits")).collect())
        marks = np.zeros((MARKS // 32768, 4096), np.uint8)
        for bucket, bits in maps:
            marks[bucket] = np.frombuffer(bits, np.uint8)
        marks = marks.ravel()
        sent = pairs.sparkSession.sparkContext.broadcast(marks)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch["mark"].to_numpy()
                for part in slices(batch.filter(pa.array(sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0)), "text"):
                    sets = shingle_sets(array_of(part["text"]))
                    yield pa.RecordBatch.from_pydict({"key": pa.array(set_keys(sets).view(np.int64)),
                                                      "shingles": pa.ListArray.from_arrays(pa.array(sets.offsets, pa.int32()), pa.array(sets.hashes.view(np.int64)))})

        sets = (self.texts.select(mark.alias("mark"), "text").mapInArrow(read, "key long, shingles array<long>")
                .groupBy("key").agg(F.first("shingles").alias("shingles")))
        both = close.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("one")), "a").join(
            sets.select(F.col("key").alias("b"), F.col("shingles").alias("other")), "b")
        common = F.size(F.array_intersect("one", "other"))
        return both.filter(common * 100 >= similarity * (F.size("one") + F.size("other") - common)).select("a", "b")

    def apart(self, members: DataFrame, joined: DataFrame, closest: bool) -> DataFrame:
        """Pairs within large groups that ``joined`` (node, component) doesn't connect and whose sketches are close.

        With ``closest``, a set is paired with the closest one of each other
        component only: most links are found so, and few pairs are left for a
        second call that returns them all.
        """
        blocks = F.ceil(F.col("size") / BLOCK_SETS)
        rows = (members.select(F.col("a").alias("key"), "entry", blocks.alias("blocks"))
                .join(self.sets.select("key", F.col("size").alias("n"), "sketch"), "key")
                .join(joined.select(F.col("node").alias("key"), "component"), "key", "left")
                .withColumn("component", F.coalesce("component", "key")).withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("key", "n", "sketch", "component", F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
        similarity, parts = self.similarity, 1 << self.part_bits

        def compare(table: pa.Table) -> pa.Table:
            table = table.sort_by("group")
            keys, sizes, component, group = (table[c].to_numpy() for c in ("key", "n", "component", "group"))
            sent = table["sketch"].to_pylist()
            first, found = groups_of(group), [np.zeros((0, 2), np.int64)]
            for start, end in zip(first.tolist(), [*first[1:].tolist(), len(keys)]):
                names, counts = np.unique(component[start:end], return_counts=True)
                if len(names) == 1:
                    continue
                bits = as_long(sent[start:end], min(map(len, sent[start:end])))
                # Two sets apart can't both be in the largest component.
                for one in np.flatnonzero(component[start:end] != names[counts.argmax()]):
                    apart = np.bitwise_count(bits ^ bits[one]).sum(axis=1, dtype=np.int64)
                    near = (apart <= most_apart(sizes[start:end], sizes[start + one], similarity)) & (component[start:end] != component[start + one])
                    near = np.flatnonzero(near)
                    if closest:
                        near = near[np.lexsort((apart[near], component[start:end][near]))]
                        near = near[groups_of(component[start:end][near])]
                    others = keys[start:end][near]
                    if len(others):
                        found.append(np.stack((np.minimum(others, keys[start + one]), np.maximum(others, keys[start + one])), axis=1))
            pairs, _ = _unique_pairs(np.concatenate(found))
            return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

        return rows.groupBy(F.pmod("group", F.lit(parts)).alias("part")).applyInArrow(compare, "a long, b long")


def near_copies(documents: DataFrame, row_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar, directly or through others.

    Returns one row per document: ``row_id``, ``row`` (a hash of id and text),
    ``n_shingles`` and ``component_id``, the smallest id of its group. Null
    and empty texts have no shingles and are groups of their own. Repeated
    rows are in one group; null ids are never a group's smallest.
    """
    found = NearCopies(documents, row_id, text, similarity)
    candidates = gathered(found.candidates().checkpoint())
    joined = components(found.verified(candidates.filter("entry is null").select("a", "b")))
    members = candidates.filter("entry is not null")
    for closest in (True, False):
        # A set's link to its component stands for all links found before.
        joined = components(joined.toDF("a", "b").unionAll(found.verified(found.apart(members, joined, closest))))
    groups = found.sets.join(joined.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(smallest, "component").select("key", "component_id")
    # Texts that many rows repeat get their group by broadcast (there are few of them), and spread over all tasks below.
    often = found.rows.groupBy("key").count().filter(F.col("count") * OFTEN > documents.count()).select("key")
    often = F.broadcast(groups.join(often, "key", "left_semi").select("key", F.col("component_id").alias("_known")))
    rows = found.rows.join(often, "key", "left").withColumn("key", F.when(F.col("_known").isNull() & (F.col("n_shingles") > 0), F.col("key")).otherwise(F.xxhash64("id", F.lit(2))))
    return rows.join(groups, "key", "left").select(
        F.col("id").alias(row_id), "row", "n_shingles", F.coalesce("_known", "component_id", "id").alias("component_id"))


def without_near_copies(documents: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the first document of each group, with all its columns; repeated rows count once."""
    first = near_copies(documents, row_id, text).filter(F.col(row_id).eqNullSafe(F.col("component_id")))
    kept = first.select(F.col("row").alias("_first")).distinct()
    row = F.xxhash64(F.lit(1), row_id, text)
    return documents.withColumn("_first", row).join(kept, "_first", "left_semi").dropDuplicates(["_first"]).drop("_first")
