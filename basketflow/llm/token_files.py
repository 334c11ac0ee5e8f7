"""Token ids of a corpus in compressed files that allow random access.

A file row holds a shard: the documents' ids one after the other, compressed
by ``grammar``, with the rules, the number of ids that each rule stands for
and the documents' lengths. Rows in order of ``block`` hold the documents in
ascending order of their ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from basketflow.llm.encoding import SLICE_BYTES, piece_ids
from basketflow.llm.grammar import SYMBOLS, compress, expand_all, expansion_lengths, read_range
from basketflow.llm.words import array_of, slices

END_ID = 2
SHARD_IDS = 2_000_000
FILE_SCHEMA = ("block long, ids long, terminals int, doc_ids array<long>, lengths array<int>, rules binary, "
               "rule_lengths binary, symbols binary")


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, row_id: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode whole texts, end each document with ``end_id``, and write the files to a new folder.

    Documents are written in ascending order of their ids, null first;
    repeated ids are separate documents. Null and empty texts have the end id
    alone. See ``encoding`` for the tokenizers it takes; they must have fewer
    than 65,536 ids.
    """
    terminals = piece_ids(tokenizer_json).tokenizer.get_vocab_size(with_added_tokens=True)
    if terminals >= SYMBOLS:
        raise ValueError("token files hold ids below 65536")

    def shard(number: int, ids: list[np.ndarray], doc_ids: list) -> pa.RecordBatch:
        stream = np.concatenate(ids)
        symbols, rules = compress(stream, terminals)
        row = {"block": (TaskContext.get().partitionId() << 32) + number, "ids": len(stream), "terminals": terminals,
               "doc_ids": doc_ids, "lengths": list(map(len, ids)), "rules": rules.tobytes(),
               "rule_lengths": expansion_lengths(rules, terminals).astype(np.int32).tobytes(), "symbols": symbols.tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("block", pa.int64()), ("ids", pa.int64()), ("terminals", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())), ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = piece_ids(tokenizer_json)
        number, held, ids, doc_ids = 0, 0, [], []
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, bounds = words.encode(array_of(part["text"]))
                found = np.insert(found, bounds[1:], end_id)
                bounds = (bounds + np.arange(len(bounds))).tolist()
                for doc_id, start, end in zip(part["id"].to_pylist(), bounds, bounds[1:]):
                    ids.append(found[start:end])
                    doc_ids.append(doc_id)
                    held += end - start
                    if held >= shard_ids:
                        yield shard(number, ids, doc_ids)
                        number, held, ids, doc_ids = number + 1, 0, [], []
        if ids:
            yield shard(number, ids, doc_ids)

    rows = documents.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(write, FILE_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = batch.slice(row, 1).to_pydict()
                rules = np.frombuffer(x["rules"][0], np.uint16).reshape(-1, 2)
                ids = memoryview(expand_all(np.frombuffer(x["symbols"][0], np.uint16), rules, x["terminals"][0]).astype("<u4")).cast("B")
                ends = np.cumsum(x["lengths"][0], dtype=np.int64)
                starts = ends - x["lengths"][0]
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([x["block"][0]] * len(ends), pa.int64()), "doc_id": pa.array(x["doc_ids"][0], pa.int64()),
                    "place": pa.array(starts), "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(sums, pa.int64())})

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.select("block", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    found = (files.select("block", "terminals", "doc_ids", "lengths", "rules", "symbols")
             .mapInArrow(read, "block long, doc_id long, place long, n_tokens long, ids_crc32 long"))
    return found.join(blocks, "block").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of some documents, as ``doc_id, ids``; only what holds them is expanded."""
    wanted = set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                symbols, rules = np.frombuffer(x["symbols"], np.uint16), np.frombuffer(x["rules"], np.uint16).reshape(-1, 2)
                sizes, start = np.frombuffer(x["rule_lengths"], np.int32), 0
                for doc_id, length in zip(x["doc_ids"], x["lengths"]):
                    if doc_id in wanted:
                        ids = read_range(symbols, rules, sizes, x["terminals"], start, length)
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_id], pa.int64()), "ids": [ids.astype(np.int32)]})
                    start += length

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    return files.filter(F.arrays_overlap("doc_ids", F.lit(doc_ids).cast("array<long>"))).mapInArrow(read, "doc_id long, ids array<int>")
