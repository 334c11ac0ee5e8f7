"""Finding benchmark passages in documents.

A benchmark item is cut into windows of 13 consecutive words. A document
contains a window only if it contains each of the window's shingles (runs of
three words), so one shingle is enough to find it: the rarest one in the
documents. The join looks up only these anchors, checks by their position that
the window fits into the document, and then compares the words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Benchmark windows are sent to the tasks in blocks of about this many rows
# (some 300 bytes each), whatever the size of the benchmark.
BLOCK_ROWS = 100_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def letter_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    plain = F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                 size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item, window) pairs; an item with fewer words than ``size`` is one window."""
    words = items.select(F.col(item_id).alias("item"), letter_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.filter(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), size).alias("window"))
            .withColumn("window_id", F.xxhash64("window")).distinct())


def _shingle(words: str, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(length)])


def _probes(documents: DataFrame, length: int) -> DataFrame:
    """One row per shingle of each document. The outer form keeps the words from being split twice."""
    return (documents.select("*", F.posexplode_outer("words").alias("at", "word"))
            .filter(F.col("at") + length <= F.size("words"))
            .withColumn("shingle", _shingle("words", F.col("at"), length)))


def _blocks(frame: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """Cut a frame by a hash key into parts of about ``rows`` rows."""
    parts = -(-frame.count() // rows)
    return [frame.filter(F.pmod(F.col(key), F.lit(parts)) == part) for part in range(parts)]


def passage_hits(documents: DataFrame, windows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Where the windows occur: distinct (row_a, row_b, start, end, window_id).

    ``documents`` has the row key ``row_a, row_b`` and ``words``; ``windows``
    has ``window_id`` and ``window``.
    """
    windows = windows.select("window_id", "window").distinct()
    length = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    lengths = [r[0] for r in windows.select(length).distinct().collect()]  # 3 values at most
    found = []
    for size in lengths:
        own = windows.filter(length == size)
        offsets = own.select("*", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
        shingles = offsets.withColumn("shingle", _shingle("window", F.col("offset"), size))
        probes = _probes(documents, size)
        counts = reduce(DataFrame.unionAll, [
            probes.select("shingle").join(F.broadcast(block), "shingle").groupBy("shingle").agg(F.count("*").alias("seen"))
            for block in _blocks(shingles.select("shingle").distinct(), "shingle", block_rows * 10)])
        rarest = F.min_by(F.struct("shingle", "offset", "window"),
                          F.struct(F.coalesce("seen", F.lit(0)), F.col("shingle"), F.col("offset")))
        anchors = (shingles.join(counts, "shingle", "left").groupBy("window_id").agg(rarest.alias("anchor"))
                   .select("window_id", "anchor.*").checkpoint())
        start = F.col("at") - F.col("offset")
        for block in _blocks(anchors, "window_id", block_rows):
            fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
            same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
            found.append(probes.join(F.broadcast(block), "shingle").filter(fits & same)
                         .select("row_a", "row_b", start.alias("start"),
                                 (start + F.size("window")).alias("end"), "window_id"))
    if not found:
        return documents.select("row_a", "row_b", F.lit(0).alias("start"), F.lit(0).alias("end"),
                                F.lit(0).cast("long").alias("window_id")).limit(0)
    return reduce(DataFrame.unionAll, found).distinct()


def contamination(documents: DataFrame, items: DataFrame, row_id: str = "doc_id", text: str = "text",
                  size: int = WINDOW_WORDS, share: float = 0.05) -> DataFrame:
    """Judge each document by the share of its words that lie in benchmark windows.

    Returns one row per input row: ``row_id``, ``row_a``, ``row_b`` (the key of
    ``row_keys``), ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as
    sorted text) and ``contaminated``. Null and empty texts have no words and
    are clean; repeated rows are judged alike; items that are null or have no
    words match nothing; other columns are not read.
    """
    key_a, key_b = row_keys(row_id, text)
    docs = documents.select(F.col(row_id), key_a.alias("row_a"), key_b.alias("row_b"),
                            letter_words(F.col(text)).alias("words"))
    windows = item_windows(items, size=size).checkpoint()
    hits = passage_hits(docs.drop(row_id), windows).checkpoint()
    row = ["row_a", "row_b"]
    before = Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (hits.select(*row, "start", "end").distinct().withColumn("fresh", F.greatest(fresh, F.lit(0)))
               .groupBy(*row).agg(F.sum("fresh").alias("n_hit")))
    matched = (hits.select(*row, "window_id").distinct().join(windows.select("window_id", "item"), "window_id")
               .groupBy(*row).agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.select(row_id, *row, F.size("words").cast("long").alias("n_words"))
            .join(covered.join(matched, row, "left"), row, "left")
            .select(row_id, *row, "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit >= share * F.col("n_words"))).alias("contaminated")))


def row_keys(row_id: str, text: str) -> tuple[Column, Column]:
    """A 128-bit key of a row's id and text; repeated rows share it."""
    return F.xxhash64(F.lit(1), row_id, text), F.xxhash64(F.lit(2), row_id, text)


def without_contaminated(documents: DataFrame, items: DataFrame, row_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contamination(documents, items, row_id, text).filter("contaminated")
    key_a, key_b = row_keys(row_id, text)
    bad = found.select(F.col("row_a").alias("_bad_a"), F.col("row_b").alias("_bad_b")).distinct()
    return documents.join(bad, (key_a == F.col("_bad_a")) & (key_b == F.col("_bad_b")), "left_anti")
