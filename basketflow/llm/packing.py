"""Packing token sequences of a fixed length with whole documents.

Pieces, longest first, go to the fullest sequence that has room for them. Then a local search
empties sequences: from the emptiest one, pieces move to others, or are
exchanged one for one or two for one, always so that the fuller sequence
gains. The sum of the squared fills grows with each step, until what is left
of the sequence is gone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.llm.encoding import SLICE_BYTES, piece_ids
from basketflow.llm.words import array_of, slices

TOKENS = 1024
PIECES_PER_GROUP = 30_000


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, tokens: int = TOKENS, row_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those that are longer than ``tokens``.

    Returns ``row_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids`` (little-endian 32-bit numbers). All
    pieces of a cut document but the first have ``tokens`` ids. Null and empty
    texts have the end id alone.
    """
    names = ["id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = piece_ids(tokenizer_json)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = words.encode(array_of(part["text"]))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                count = -(-sizes // tokens)
                owner = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                # Counted from the end, so that the first piece is the short one.
                end = sizes[owner] - (count[owner] - 1 - piece) * tokens
                start = np.maximum(end - tokens, 0)
                # The pieces lie one after the other in the ids of the slice.
                edges = pa.array(np.append(bounds[owner] + start, len(ids)) * 4, pa.int64())
                data = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, edges.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start),
                                                  data.cast(pa.binary())], names=names)

    rows = documents.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", row_id)


class Sequences:
    """Sequences of ``size`` tokens and the pieces in them, as places in ``lengths``.

    Sequences with the same room left are found together. A number whose bits
    are the lengths of their pieces (or the sums of two) tells at once which
    exchanges fit; bits of pieces that have left go when they are met.
    """

    def __init__(self, lengths: list[int], size: int) -> None:
        self.lengths, self.size = lengths, size
        self.held: list[list[int]] = []
        self.room: list[int] = []
        self.with_room: dict[int, set[int]] = defaultdict(set)
        self.rooms = 0
        self.single: dict[int, int] = defaultdict(int)
        self.double: dict[int, int] = defaultdict(int)
        for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
            self._put_fullest(piece, lengths[piece])

    def _put_fullest(self, piece: int, length: int) -> None:
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = next(iter(self.with_room[room]))
            self._set_room(sequence, room - length)
        else:
            sequence = len(self.held)
            self.held.append([])
            self.room.append(0)
            self._set_room(sequence, self.size - length, new=True)
        self.held[sequence].append(piece)

    def _set_room(self, sequence: int, room: int, new: bool = False) -> None:
        if not new:
            self._take_out(sequence)
        self.room[sequence] = room
        self.with_room[room].add(sequence)
        self.rooms |= 1 << room

    def _take_out(self, sequence: int) -> None:
        room = self.room[sequence]
        self.with_room[room].discard(sequence)
        if not self.with_room[room]:
            self.rooms &= ~(1 << room)

    def _masks(self, sequence: int) -> tuple[int, int]:
        single = double = 0
        own = [self.lengths[piece] for piece in self.held[sequence]]
        for length in own:
            double |= single << length
            single |= 1 << length
        return single, double

    def _index(self, sequence: int) -> None:
        single, double = self._masks(sequence)
        self.single[self.room[sequence]] |= single
        self.double[self.room[sequence]] |= double

    def improve(self) -> None:
        """Empty sequences until the pieces couldn't fit into fewer, or no exchange helps."""
        least = -(-sum(self.lengths) // self.size)
        count = len(self.held)
        for sequence, room in enumerate(self.room):
            if room:
                self._index(sequence)
        for sequence in sorted(range(count), key=lambda s: -self.room[s]):
            if count <= least:
                break
            self._take_out(sequence)
            while self.held[sequence] and self._exchange(sequence):
                pass
            if self.held[sequence]:
                self._set_room(sequence, self.size - sum(self.lengths[p] for p in self.held[sequence]), new=True)
                self._index(sequence)
            else:
                count -= 1

    def _exchange(self, source: int) -> bool:
        """Let a fuller sequence gain as much as it can from ``source``."""
        held = self.held[source]
        fill = sum(self.lengths[p] for p in held)
        offers = {self.lengths[p]: (p,) for p in held}
        pairs = {self.lengths[a] + self.lengths[b]: (a, b) for a, b in combinations(held, 2)} if len(held) <= 64 else {}
        while True:
            best = (0, None)
            rooms = self.rooms & (2 << self.size - fill) - 2
            while rooms:
                room = rooms.bit_length() - 1
                rooms ^= 1 << room
                if room <= best[0]:  # no gain is greater than the room
                    break
                for given, masks in ((offers, (self.single, self.double)), (pairs, (self.single,))):
                    for length, pieces in given.items():
                        if room >= length:
                            if length > best[0]:
                                best = (length, (pieces, room, 0, None))
                            continue
                        for mask in masks:
                            fitting = mask[room] >> (length - room)
                            back = length - room + (fitting & -fitting).bit_length() - 1
                            if fitting and length - back > best[0]:
                                best = (length - back, (pieces, room, back, mask))
            if best[1] is None:
                return False
            pieces, room, back, mask = best[1]
            target, returned = self._holder(room, back, mask)
            if target is not None:
                break
        self._take_out(target)
        self.held[source] = [p for p in held if p not in pieces] + returned
        self.held[target] = [p for p in self.held[target] if p not in returned] + list(pieces)
        self._set_room(target, room - best[0], new=True)
        if self.room[target]:
            self._index(target)
        return True

    def _holder(self, room: int, back: int, mask: dict[int, int] | None) -> tuple[int | None, list[int]]:
        """A sequence with this room that can give back a piece, or two, of ``back`` tokens."""
        if mask is None:
            return next(iter(self.with_room[room])), []
        renewed = 0
        for sequence in self.with_room[room]:
            own = self._masks(sequence)[mask is self.double]
            if own >> back & 1:
                held = self.held[sequence]
                found = ([p] for p in held) if mask is self.single else map(list, combinations(held, 2))
                return sequence, next(pieces for pieces in found if sum(self.lengths[p] for p in pieces) == back)
            renewed |= own
        mask[room] = renewed
        return None, []


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there."""
    sequences = Sequences(lengths.tolist(), size)
    sequences.improve()
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for sequence, held in enumerate(sequences.held):
        place = 0
        for piece in held:
            number[piece], offset[piece] = sequence, place
            place += int(lengths[piece])
    return number, offset


def pack(pieces: DataFrame, rows: int, tokens: int = TOKENS, length: str = "length", per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: which sequence of ``tokens`` holds a piece, and where.

    Pieces are dealt into groups of about ``per_group`` by their content, and
    each group is packed by one task; ``rows`` is the number of pieces shorter
    than ``tokens``, roughly. Each group leaves about one sequence unfilled.
    The same pieces are always packed alike. All other columns are kept; no
    piece may be longer than ``tokens``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    seed = F.xxhash64(*pieces.columns)
    groups = max(1, -(-rows // per_group))

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_seed")
        number, offset = pack_lengths(table[length].to_numpy(), tokens)
        table = table.drop_columns(["_seed", "_group"])
        return (table.append_column("sequence_id", pa.array(number + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("_seed", seed).withColumn("_group", F.pmod("_seed", F.lit(groups)))
            .groupBy("_group").applyInArrow(place, schema))
