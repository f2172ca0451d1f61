"""Benchmark passages in training documents, found by spaced-seed hashing.

A mask looks at some words of a window and ignores the others, so a passage in
which an ignored word was replaced still gets the same hash. Documents and
benchmark items that share a hash are laid over each other at that place and
compared word by word. All of it is SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketledger.llm.text import document_key

#: Positions that each mask looks at.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 2, 3, 5, 6, 8), (0, 1, 4, 5, 6))
SPAN = 9
BLOCK_WORDS = 1_000_000


def _words(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D]", " ")), " +")


def _seeds(words: str, at: Column) -> Column:
    """The hash of every mask over the window that starts at position ``at``."""
    return F.array(*[F.xxhash64(F.lit(i), *[F.get(words, at + k) for k in mask]) for i, mask in enumerate(MASKS)])


def _windows(table: DataFrame, words: str, at: str) -> DataFrame:
    """One row per mask and position at which a whole window fits."""
    rows = table.select("*", F.posexplode(words).alias(at, "_word")).where(F.col(at) <= F.size(words) - SPAN)
    return rows.select("*", F.posexplode(_seeds(words, F.col(at))).alias("mask", "seed")).drop("_word")


def _seed_before(words: str, at: str) -> Column:
    """The hash of the same mask one word earlier; NULL at the first word."""
    return F.when(F.col(at) > 0, F.get(_seeds(words, F.col(at) - 1), F.col("mask")))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, item_words, shared_words, start_word)`` for every document
    that holds at least ``min_share`` of a benchmark item's words in place.

    ``start_word`` is where the item would begin in the document, below 0 if its
    start is missing. Case is ignored. Items of fewer than nine words are never
    reported, as ordinary text holds them too; NULL and empty texts match nothing,
    and a repeated item or document counts once. Documents without a ``doc_id`` are
    reported under NULL.

    The documents are read once for each million words of the benchmark. Only such
    a block of the benchmark is ever broadcast, so its size is bounded, and the
    documents are compared where they are read: only matches are shuffled.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", _words("text").alias("item")).where(F.size("item") >= SPAN)
    n_words = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = max(1, math.ceil(n_words / BLOCK_WORDS))
    found = [_matches(docs, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i), min_share) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where ``items`` may be in the documents, with the words that are ``there``.

    Of windows that match one after another only the first counts, as all lay the item
    at the same place. A place takes along the words that the item would cover, not the
    whole text, so a text that repeats an item throughout stays small in memory.
    """
    place = F.struct("number", "item_at", F.size("item").alias("n"), _seed_before("item", "item_at").alias("before"))
    seeds = _windows(items, "item", "item_at").groupBy("seed").agg(F.collect_set(place).alias("places"))
    words = docs.select("doc_id", _words("text").alias("words"))
    found = _windows(words, "words", "at").join(F.broadcast(seeds), "seed").select("doc_id", "words", "at", "mask", F.explode("places").alias("place"))
    found = found.where(F.coalesce(F.col("place.before") != _seed_before("words", "at"), F.lit(True)))
    start = F.col("at") - F.col("place.item_at")
    there = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("place.n") + F.least(start, F.lit(0)))
    return found.select("doc_id", "place.number", start.alias("start_word"), there.alias("there"))


def _matches(docs: DataFrame, items: DataFrame, min_share: float) -> DataFrame:
    items = items.distinct().withColumn("number", F.xxhash64("item_id", "item"))
    placed = _places(docs, items).join(F.broadcast(items), "number")
    missing = F.least(F.col("start_word"), F.lit(0))
    in_place = F.filter("item", lambda word, i: word == F.get("there", i + missing))
    return (
        placed.select("doc_id", "item_id", F.size("item").alias("item_words"), F.size(in_place).alias("shared_words"), "start_word")
        .where(F.col("shared_words") >= min_share * F.col("item_words"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("shared_words", "item_words", -F.col("start_word"))).alias("best"))
        .select("doc_id", "item_id", "best.item_words", "best.shared_words", (-F.col("best.col3")).alias("start_word"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    leaks = contaminated(keyed, benchmark, min_share).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, document_key() == F.col("_leak"), "left_anti")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """``benchmark`` items found in ``documents``."""
    read = spark.read.parquet
    return contaminated(read(f"{sf_dir}/documents.parquet"), read(f"{sf_dir}/benchmark.parquet"))
