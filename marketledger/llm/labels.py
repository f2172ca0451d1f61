"""Labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts by the CRC-32 of its id.
    Documents without an id belong to none."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, holdout: tuple[int, int]) -> DataFrame:
    """``(doc_id, text, label)`` for at most ``most`` labelled documents per class.

    The sample takes the labelled ids with the smallest hashes, without the part
    that ``holdout`` names. It has a fixed bound, so it is broadcast and the texts
    are picked where they are read.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(*holdout)).select("doc_id", F.col(label).alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == k).orderBy(*order).limit(most) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1]).dropDuplicates(["doc_id"])), "doc_id")
