"""The operators applied to the corpus tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns one row per document (or
per query of the vector search) with the figures that describe the result.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import decontaminate, jaccard, mixing, ngram_lm, packing, pii, quality, repeats, sharding, token_files, topk
from basketflow.llm.tables import read
from basketflow.session import checkpoint_root

TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_CUT = 0.7


def _remainder(parts: int) -> F.Column:
    """A fold that depends on the document's id alone; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of three quarters of the documents; the others are held out."""
    return read(spark, tables_dir, "labels").filter(_remainder(4) != 2)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards that hold every source's share; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.stratified_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a bigram model learnt from six sevenths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder(7) == 2
    model = ngram_lm.fit(docs.filter(~held_out))
    return ngram_lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items these belong to."""
    found = decontaminate.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places."""
    found = pii.find_pii(read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("pii", lambda x: x["kind"].isin("email", "ip", "card", "phone"))
    count = lambda kind: F.size(F.filter("pii", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("pii")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that an earlier one has in the same order, 13 or more in a row."""
    found = repeats.without_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return topk.top_k(read(spark, tables_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.near_copies(read(spark, tables_dir, "documents")).drop("row")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by rules learnt from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, training_labels(spark, tables_dir))
    return quality.with_quality(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text()


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to compressed files and describe what is read back from them."""
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, tables_dir, "documents"), path, _tokenizer(tokenizer_dir, TOKENIZER_FILE), end_id=token_files.END_ID)
    return token_files.read_tokens(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; a row tells where a document, or a piece of it, lies."""
    docs = read(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, _tokenizer(tokenizer_dir, PACKED_TOKENIZER_FILE), token_files.END_ID)
    placed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(placed, rows=docs.count())
