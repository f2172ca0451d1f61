"""Documents dealt to shards by jump consistent hashing.

A key's shard depends on the key and the number of shards only. There is no ring
table to keep, and one more shard takes its share of the rows while no row moves
between the old ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_STEP = np.uint64(2862933555777941757)  # multiplier of the published jump hash
ROWS_PER_BLOCK = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    keys = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(keys), dtype=np.int64)
    jump = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * _STEP + np.uint64(1)
        chance = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64) / (1 << 31)
        jump[moving] = np.floor((shard[moving] + 1) / chance).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards - 1``; NULL keys count as one key."""

    @pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def number_in_shard(rows: DataFrame, order: list[str], n_rows: int) -> DataFrame:
    """Add ``slot``: 0, 1, ... without gaps inside each ``shard``.

    Shards are numbered in blocks of rows with near hashes, and each block starts
    where the earlier blocks of its shard end, so no task holds a whole shard.
    """
    blocks = max(1, n_rows // ROWS_PER_BLOCK)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_block")
        .count()
        .select("shard", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(*order)) - 1
    return rows.withColumn("slot", inside).join(starts, ["shard", "_block"]).withColumn("slot", F.col("slot") + F.col("_start")).drop("_block", "_start")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` per document.

    ``size`` is the UTF-8 bytes of the text plus 8, ``slot`` the row's place in its
    shard, and ``grown_shard`` its shard if there were one more. A NULL text has no
    bytes; rows with the same or no ``doc_id`` share a shard and get slots of their
    own. Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    numbered = number_in_shard(rows, ["doc_id", "text_crc32", "size"], docs.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` dealt to 24 shards."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards=24)
