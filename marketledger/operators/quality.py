"""Data quality of the change logs: validation into clean and quarantined rows,
re-delivered rows, orphans and purchases without items.

Validation tags every row with the first rule it fails (or none) in one pass
and writes both outcomes with a single partitioned write: ``<out>/outcome=clean``
and ``<out>/outcome=quarantine``. Clean plus quarantined rows are the input,
row for row, by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketledger.functions.columns import PURCHASE_STATUSES, SUBSIDIARIES

CLEAN = "clean"
QUARANTINE = "quarantine"


def _date_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_date", F.col("transaction_date").isNull()),
        (
            "date_mismatch",
            F.col("transaction_date") != F.to_date(F.col("transaction_datetime")),
        ),
    ]


def purchase_rules() -> list[tuple[str, Column]]:
    """Rules for the purchase log, in the order they are checked."""
    status = F.col("purchase_status")
    return _date_rules() + [
        ("unknown_status", status.isNull() | ~status.isin(*PURCHASE_STATUSES)),
        (
            "missing_reference",
            F.col("buyer_id").isNull() | F.col("prod_item_id").isNull() | F.col("producer_id").isNull(),
        ),
    ]


def product_item_rules() -> list[tuple[str, Column]]:
    """Rules for the item log. Negative values pass: they are corrections."""
    return _date_rules() + [
        ("missing_value", F.col("purchase_value").isNull()),
        ("missing_quantity", F.col("item_quantity").isNull()),
    ]


def purchase_extra_info_rules() -> list[tuple[str, Column]]:
    """Rules for the subsidiary log: the subsidiary must be spelled exactly."""
    sub = F.col("subsidiary")
    return _date_rules() + [("unknown_subsidiary", sub.isNull() | ~sub.isin(*SUBSIDIARIES))]


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing rule, NULL when every rule passes.

    A rule whose condition is NULL (e.g. comparing with a NULL) does not fail.
    """
    return F.coalesce(*[F.when(cond, F.lit(reason)) for reason, cond in rules])


def tag(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """All input columns plus ``reason`` (NULL for clean rows)."""
    return df.withColumn("reason", first_failure(rules))


def quarantined(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Failing rows with their reason, one per failing row occurrence."""
    return tag(df, rules).where(F.col("reason").isNotNull())


def write_split(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str) -> None:
    """Write clean and quarantined rows under ``out`` in one write."""
    reason = first_failure(rules)
    outcome = F.when(reason.isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    (
        df.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(out)
    )


def read_outcome(spark: SparkSession, out: str, outcome: str, schema: T.StructType) -> DataFrame:
    """One side of a split written by :func:`write_split`, read with the
    input's schema plus ``reason``; the outcome folder is pruned by partition."""
    full = T.StructType(schema.fields + [T.StructField("outcome", T.StringType())])
    df = spark.read.schema(full).parquet(out).where(F.col("outcome") == F.lit(outcome))
    return df.drop("outcome")


def validate(
    spark: SparkSession, df: DataFrame, rules: Sequence[tuple[str, Column]], out: str
) -> DataFrame:
    """Split ``df`` into the clean and quarantine tables under ``out`` and
    return the quarantine table read back."""
    write_split(df, rules, out)
    schema = T.StructType(df.schema.fields + [T.StructField("reason", T.StringType())])
    return read_outcome(spark, out, QUARANTINE, schema)


def duplicate_counts(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, distinct rows, repeated rows and keys with versions.

    Rows are first grouped on all columns (NULL equal to NULL), map-side
    combined, so each distinct row becomes one row with its multiplicity;
    then per key the number of distinct rows; then one global aggregate.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), F.lit(1))).alias(
            "keys_with_versions"
        ),
    ).select(
        "table_name",
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "keys_with_versions",
    )


def orphan_item_lines(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Item rows whose purchase_id appears in no purchase row."""
    known = purchase.select("purchase_id").distinct()
    return product_item.join(known, "purchase_id", "left_anti").select(*product_item.columns)


def purchases_without_items(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Purchases with no item line: whether released, and their latest day."""
    per_purchase = purchase.groupBy("purchase_id").agg(
        F.max(F.col("release_date").isNotNull()).alias("released"),
        F.max(F.struct("transaction_datetime", "transaction_date"))
        .getField("transaction_date")
        .alias("latest_transaction_date"),
    )
    with_items = product_item.select("purchase_id").distinct()
    return per_purchase.join(with_items, "purchase_id", "left_anti")
