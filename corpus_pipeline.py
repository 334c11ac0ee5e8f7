"""From raw documents to training shards.

Low-quality documents, near copies and benchmark passages go; the rest is mixed
by source and dealt into shards. Each stage's result is written to the shared
checkpoint folder and read again by the next, so a lost executor costs the
work of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import decontaminate, jaccard, jobs, mixing, quality, sharding
from basketflow.llm.tables import prepare, read


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the rules learnt from the labels reject."""
    prepare(spark)
    model = quality.fit_quality(docs, jobs.training_labels(spark, tables_dir))
    return quality.with_quality(docs, model, into="_quality").filter(F.col("_quality") >= jobs.QUALITY_CUT).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    prepare(spark)
    return jaccard.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more lies in benchmark passages."""
    return decontaminate.without_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their share of the words."""
    prepare(spark)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixing.mix(docs).filter("copies > 0").select(*docs.columns, copies.alias("_copy")).drop("_copy")


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its shard and its place there; copies of a document are dealt apart."""
    prepare(spark)
    numbered = docs.withColumn("_row_number", F.monotonically_increasing_id())
    return sharding.stratified_shards(numbered, row_id="_row_number").drop("_row_number")


STAGES = [
    ("quality", keep_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the documents with ``shard`` and ``slot``."""
    docs = read(spark, tables_dir, "documents")
    folder = f"{jobs.checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
