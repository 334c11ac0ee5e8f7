"""The corpus jobs against plain versions, on small tables with odd rows."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
import plain
from basketflow.llm import jobs, ngram_lm, pii

# Made up for the tests: contact data, a test card number and an account number with a right checksum.
CONTACTS = "Mail a.b@c.example, call +49 (30) 1234-5678 or 10.0.0.255; card 4111 1111 1111 1111, iban GB82 WEST 1234 5698 7654 32."


def made_documents() -> list[dict]:
    pick = random.Random(3)
    vocabulary = [a + b + c for a in "bdkmt" for b in "aeioué" for c in ("n", "r", "st", ",")]
    text = lambda size: " ".join(pick.choices(vocabulary, k=size))
    base, passage = text(120), text(30)
    texts = [None, "", "  \n", "one", "One two three four", "one two three four", CONTACTS, "1" * 5000 + " " + "a." * 5000, base, base, base.upper()]
    texts += [" ".join("new" if pick.random() < share else w for w in base.split()) for share in (0.01, 0.02, 0.03, 0.05) for _ in range(14)]
    texts += [f"{text(60)} {passage} {text(40)}" for _ in range(40)] + [text(pick.randint(1, 300)) for _ in range(60)]
    rows = [{"doc_id": i, "text": t, "source": [None, "a", "a", "b", "é"][i % 5], "shard": "x", "size": i} for i, t in enumerate(texts)]
    return rows + rows[8:10]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, docs = str(tmp_path_factory.mktemp("corpus")), made_documents()
    items = [{"item_id": i, "text": t} for i, t in enumerate([None, "", "one two", docs[70]["text"], docs[-5]["text"], docs[-5]["text"]])]
    vectors = [{"vec_id": i, "embedding": [((i * k) % 7 - 3) / 8 for k in range(1, 9)]} for i in range(90)]
    vectors += [{"vec_id": 91, "embedding": None}, {"vec_id": 100, "embedding": [math.nan] * 8}, {"vec_id": None, "embedding": [1.0] * 8}, vectors[3]]
    labels = [{"doc_id": d["doc_id"], "quality": int(d["doc_id"] % 3 > 0)} for d in docs[:150]]
    schemas = {"documents": "doc_id long, text string, source string, shard string, size long", "benchmark": "item_id long, text string",
               "embeddings": "vec_id long, embedding array<double>", "labels": "doc_id long, quality int"}
    rows = {"documents": docs, "benchmark": items, "embeddings": vectors, "labels": labels}
    for name, schema in schemas.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder, rows


def rows_of(frame, columns: str) -> Counter:
    return Counter(tuple(row) for row in frame.select(*columns.split()).collect())


@pytest.mark.parametrize("name, columns, inputs", [
    ("repeated_passages", "doc_id n_words n_removed kept_sha256", ["documents"]),
    ("near_copy_groups", "doc_id n_shingles component_id", ["documents"]),
    ("benchmark_contamination", "doc_id n_words n_hit n_items items_sha256 contaminated", ["documents", "benchmark"]),
    ("personal_data", "doc_id n_email n_ip n_card n_phone base_sha256", ["documents"]),
    ("nearest_vectors", "query_id rank vec_id score", ["embeddings"]),
])
def test_job_equals_plain_version(spark, tables, name, columns, inputs):
    folder, rows = tables
    assert rows_of(getattr(jobs, name)(spark, folder), columns) == Counter(getattr(plain, name)(*(rows[i] for i in inputs)))


def test_account_number_needs_its_checksum(spark, tables):
    spans = {r.doc_id: r.spans for r in jobs.personal_data(spark, tables[0]).collect()}
    assert "iban:" in spans[6] and spans[0] == spans[1] == ""


def test_account_number_ends_where_its_country_says(spark):
    # Made up for the test: example account numbers with right checksums.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "GB82WEST12345698765432"]
    texts = [(f"IBAN {number} {after}", number) for number in numbers for after in ("BIC GKCCBEBB", "12", "2024 A", "")]
    found = pii.find_pii(spark.createDataFrame(texts, "text string, number string")).collect()
    assert all([r.text[x.start:x.end] for x in r.pii if x.kind == "iban"] == [r.number] for r in found)


def test_secrets_need_a_word_before_them(spark):
    # Made up for the test: not a real token.
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [(f'api_key = "{secret}"',), (f"commit {secret}",), ("token abcdefghijklmnopqrstuvwxyz",)]
    found = pii.find_pii(spark.createDataFrame(texts, "text string")).collect()
    assert [[(x.kind, r.text[x.start:x.end]) for x in r.pii] for r in found] == [[("secret", secret)], [], []]


def test_places_in_a_text_with_many_matches(spark):
    """Lists and texts longer than the pieces they are taken in, with characters of two and four bytes."""
    pick = random.Random(9)
    parts = [pick.choice(["é" * pick.randint(1, 90), "🙂 words ", "\n"]) + f" a{i}@b.example " for i in range(1000)]
    text = "".join(parts) + "account " + "x" * 20 + " GB82WEST12345698765432"
    row = pii.find_pii(spark.createDataFrame([(text,)], "text string")).first()
    mails = [x for x in row.pii if x.kind == "email"]
    assert [text[x.start:x.end] for x in mails] == [f"a{i}@b.example" for i in range(1000)]
    assert [text[x.start:x.end] for x in row.pii if x.kind == "iban"] == ["GB82WEST12345698765432"]


def test_running_sums(spark):
    sizes = [0, 1, 127, 128, 129, 256, 1000]
    frame = spark.createDataFrame([(list(range(size)),) for size in sizes], "x array<int>")
    assert [r[0] for r in frame.select(pii.running_sums(F.col("x"))).collect()] == [[i * (i + 1) // 2 for i in range(size)] for size in sizes]


def test_word_count_scores(spark, tables):
    found = sorted(map(tuple, jobs.language_model_scores(spark, tables[0]).drop("score").collect()))
    for got, want in zip(found, sorted(plain.word_count_scores(tables[1]["documents"])), strict=True):
        assert got[:5] == want[:5] and got[5] == pytest.approx(want[5], abs=1e-3)


def test_filter_segment_keeps_all_ngrams():
    keys = np.arange(600_000, dtype=np.uint64)
    counts = 1 + np.arange(600_000) % 5
    found = ngram_lm.levels_in(ngram_lm.filter_segment(keys, counts), keys)
    assert (found >= 1 + np.floor(np.log(counts) / np.log(1.5))).all() and (ngram_lm.levels_in(np.zeros(8, np.uint8), keys) == 0).all()


def test_shards_are_even_and_gapless(spark, tables):
    slots = {}
    for row in jobs.balanced_shards(spark, tables[0]).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_mixture_meets_targets(spark, tables):
    docs = tables[1]["documents"]
    sizes, source, taken, longest = Counter(), {d["doc_id"]: d["source"] for d in docs}, Counter(), Counter()
    for d in docs:
        size = len(plain.words(d["text"]))
        sizes[d["source"]] += size
        longest[d["source"]] = max(longest[d["source"]], size)
    targets = plain.source_targets(sizes)
    for row in jobs.source_mixture(spark, tables[0]).collect():
        assert row.target == pytest.approx(targets[source[row.doc_id]]) and row.taken <= 3 * row.size
        taken[source[row.doc_id]] += row.taken
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in targets)


def test_token_files_round_trip(spark, tables):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)))
    want = plain.token_ids(tables[1]["documents"], tokenizer)
    assert rows_of(jobs.token_id_files(spark, tables[0]), "doc_id start n_tokens ids_crc32") == Counter(want)


def test_quality_on_held_out_documents(spark, small_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    held_out = [r for r in jobs.quality_scores(spark, small_dir).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held_out) >= 0.9 * len(held_out) > 0


@pytest.mark.parametrize("name", ["balanced_shards", "language_model_scores", "benchmark_contamination", "source_mixture", "personal_data",
                                  "repeated_passages", "nearest_vectors", "near_copy_groups", "quality_scores", "token_id_files"])
def test_empty_tables(spark, tables, name):
    assert getattr(jobs, name)(spark, f"{tables[0]}/empty").count() == 0


def test_pipeline_keeps_texts_and_fills_slots(spark, tables):
    out = corpus_pipeline.run(spark, tables[0]).collect()
    assert out
    known = {d["doc_id"]: d["text"] for d in tables[1]["documents"]}
    slots = {}
    for row in out:
        assert row.text == known[row.doc_id]
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_pipeline_on_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables[0]}/empty").count() == 0


def test_copies_of_a_document_are_dealt_apart(spark, tables):
    docs = spark.createDataFrame([(i // 3, f"text {i // 3}", "a") for i in range(3000)], "doc_id long, text string, source string")
    places = {}
    for row in corpus_pipeline.deal_shards(spark, docs, tables[0]).collect():
        places.setdefault(row.doc_id, []).append((row.shard, row.slot))
    near = sum(a[0] == b[0] and abs(a[1] - b[1]) == 1 for own in places.values() for a, b in zip(sorted(own), sorted(own)[1:]))
    assert len(places) == 1000 and near < 100
