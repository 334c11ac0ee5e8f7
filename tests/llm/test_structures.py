"""Periodic runs, the hash tree, packed sequences and token files against plain versions."""

import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import plain
from basketflow.llm import jobs, merkle, packing, periodic, token_files
from basketflow.llm.encoding import PieceIds
from basketflow.llm.grammar import compress, expand_all, expansion_lengths, read_range
from basketflow.llm.packing import pack_lengths
from basketflow.llm.tables import prepare
from basketflow.llm.topk import block_scores

ODD_TEXTS = [None, "", " ", "  a", "a  b ", "a \n b\n\n c", "\n \nb", "x 　y", "it's I'll we'RE 12 345.67, ok!!  \t z", "a\x1cb \x1c c",
             "İstanbul ΑΣ", "é x", "日本 語", "<|endoftext|> a", "\U0001f600 a", "x\x85y \x85", "x\xa0y \xa0z"]


def tokenizer_json(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def ordinary(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def looping_text(pick: random.Random) -> str:
    own = []
    while len(own) < pick.choice([5, 40, 150]):
        own += pick.choices("abc", k=pick.randint(1, 9)) * pick.randint(1, 7)
    return " ".join(own)


def test_periodic_runs(spark):
    prepare(spark)
    pick = random.Random(5)
    texts = [None, "", "  ", "a", "a a a a a", "a a a a a a", "ab " * 9000, "a b c " * 2000 + "x"] + [looping_text(pick) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2 * 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    want = []
    for i, text in enumerate(texts):
        own = plain.words(text)
        runs = plain.periodic_runs(own) if len(own) < 1000 else [(0, 9000, 1)] if len(own) == 9000 else [(0, 6000, 3)]
        start, length, period = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        gone = {j for a, n, p in runs for j in range(a + p, a + n)}
        want.append((i // 2 * 2, len(runs), start, length, period, length and 1000 * length // period,
                     plain.sha("".join(f"{a},{n},{p}\n" for a, n, p in sorted(runs, key=lambda r: (r[0], r[2])))),
                     plain.sha(" ".join(w for j, w in enumerate(own) if j not in gone))))
    assert Counter(map(tuple, periodic.loop_report(periodic.without_loops(docs)).collect())) == Counter(want)
    assert periodic.without_loops(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic.runs_in(np.zeros(4, np.uint64), 4, repeats=2)


@pytest.mark.parametrize("sizes", [{None: 1}, {None: 17, "a": 1, "b": 16, "": 290}, {str(i): 1 + i % 3 for i in range(20)}])
def test_hash_tree_proves_every_row(spark, sizes):
    prepare(spark)
    rows, doc_id = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            doc_id += 7
            rows.append((doc_id % 1009, source, "de", None, f"Text {doc_id} é" if doc_id % 5 else None, "old"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, root string")
    size = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda r, text: plain.sha("".join(map(size, (*r[:4], text))))
    groups = defaultdict(list)
    for r in sorted(rows):
        groups[r[1]].append(r) if r[1] is not None else None
    groups |= {None: sorted((r for r in rows if r[1] is None), key=lambda r: r[0])} if None in sizes else {}
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain.hash_tree([leaf(r, r[4]) for r in sorted(groups[s], key=lambda r: r[0])]) for s in names}
    root, above = plain.hash_tree([trees[s][0] for s in names])
    want = []
    for s, upper in zip(names, above):
        for r, path in zip(sorted(groups[s], key=lambda r: r[0]), trees[s][1]):
            node = leaf(r, r[4] and r[4].lower())
            for left, right in path + upper:
                node = plain.sha(left + node + right)
            want.append((r[0], leaf(r, r[4]), trees[s][0], root, plain.sha("".join(a + b for a, b in path + upper)), node, r[4] is None))
    assert Counter(map(tuple, merkle.copy_report(docs.withColumn("received", F.lower("text"))).collect())) == Counter(want)


def test_hash_tree_of_nothing(spark):
    prepare(spark)
    assert merkle.with_proofs(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    pick = random.Random(2)
    parts = [" ", " ", "  ", "\n", "\t", "a", "B", "é", "'s", "1", "!", " ", "x."]
    texts = ODD_TEXTS + ["".join(pick.choices(parts, k=12)) for _ in range(2000)]
    ids, bounds = PieceIds(tokenizer_json(name)).encode(pa.array(texts))
    want = ordinary(name).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [x.ids for x in want]


def test_packed_sequences(spark, tmp_path):
    pick = random.Random(4)
    texts = ODD_TEXTS + [" ".join(pick.choices(["one", "two", "bakery"], k=pick.choice([3, 300, 1022, 1023, 1024, 5000]))) for _ in range(150)]
    docs = [(i, t, 5) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, offset int").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer, want, total = ordinary(jobs.PACKED_TOKENIZER_FILE), Counter(), 0
    for i, text, _ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        ends = range(len(ids), 0, -1024)
        for piece, end in enumerate(reversed(ends)):
            part = ids[max(end - 1024, 0):end]
            want[i, piece, end - len(part), len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows, places = jobs.packed_sequences(spark, str(tmp_path)).collect(), defaultdict(list)
    assert Counter(tuple(r)[:5] for r in rows) == want
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= 1.02 * total / 1024 + 1


def test_exchanges_empty_sequences():
    lengths = np.random.default_rng(3).integers(330, 360, 3000)
    sequences = packing.Sequences(lengths.tolist(), 1024)
    before = len(sequences.held)
    number, offset = pack_lengths(lengths, 1024)
    fill = np.bincount(number, lengths)
    assert fill.max() <= 1024 and len(np.unique(number)) < before
    assert pack_lengths(np.zeros(0, np.int64), 1024)[0].size == 0


def test_packing_groups_keep_all_pieces(spark):
    prepare(spark)
    pieces = spark.range(2000).select("id", (1 + F.col("id") % 1024).alias("length"))
    packed = packing.pack(pieces, rows=2000, per_group=300)
    fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.select("id").distinct().count() == 2000 and fills.filter("fill > 1024 or fill != end").count() == 0


def test_grammar_round_trip():
    draw = np.random.default_rng(1)
    for _ in range(200):
        ids = np.concatenate([draw.integers(0, draw.integers(2, 6), draw.integers(0, 400)), np.repeat(draw.integers(0, 9, 2), 60)]).astype(np.uint16)
        symbols, rules = compress(ids, 10)
        start = int(draw.integers(0, len(ids)))
        assert (expand_all(symbols, rules, 10) == ids).all() and len(symbols) < len(ids)
        assert (read_range(symbols, rules, expansion_lengths(rules, 10), 10, start, 30) == ids[start:start + 30]).all()


def test_reading_one_document(spark, tmp_path):
    prepare(spark)
    texts = [f"the same old line {i % 3} " * (i + 1) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/ids", tokenizer_json(jobs.TOKENIZER_FILE), shard_ids=2000)
    found = {r.doc_id: r.ids for r in token_files.read_documents(spark, f"{tmp_path}/ids", [7, 41, 999]).collect()}
    tokenizer = ordinary(jobs.TOKENIZER_FILE)
    assert found == {i: [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2] for i in (7, 41)}


@pytest.mark.parametrize("share", [1, 0.6, 0.05])
def test_scores_of_full_and_sparse_terms(share):
    draw = np.random.default_rng(6)
    queries, rows = (draw.integers(-60, 60, (n, 12)) * (draw.random((n, 12)) < share) for n in (70, 300))
    assert (block_scores(queries, rows) == queries @ rows.T).all()
