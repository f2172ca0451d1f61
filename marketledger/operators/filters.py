"""Row filters over the purchase log. Each predicate is a built-in expression
that reaches the Parquet scan as a pushed filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.columns import APPROVED, in_year, status_is


def approved(purchase: DataFrame, status: str = APPROVED) -> DataFrame:
    """Rows whose status is exactly ``status``."""
    return purchase.where(status_is(status))


def released(purchase: DataFrame) -> DataFrame:
    """Rows whose money has a release date."""
    return purchase.where(F.col("release_date").isNotNull())


def approved_released_in_year(purchase: DataFrame, year: int = 2021, status: str = APPROVED) -> DataFrame:
    """Approved rows released in calendar ``year``."""
    return purchase.where(status_is(status) & in_year(year))


def release_year(purchase: DataFrame) -> DataFrame:
    """(purchase_id, release_year) for every row; NULL year when not released."""
    return purchase.select("purchase_id", F.year("release_date").alias("release_year"))
