"""Daily GMV of a stream with bounded state: final days only.

The three logs are joined as they arrive. Item and subsidiary rows count for a purchase
row if they were recorded at most ``lateness_days`` before or after it. Spark's watermark
follows the slowest log at that distance: rows behind it are dropped, joined rows leave
the state once nothing can match them any more, and a day is written once, when it can't
change any more: three times ``lateness_days`` after it. So the state holds a few weeks
of rows, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.session import read_stored
from marketledger.sources.schemas import MONEY_SUM, PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA
from marketledger.streaming.sources import read_log_stream

FINAL_SCHEMA = "transaction_date date, subsidiary string, daily_gmv decimal(28,2)"


def final_days(purchase: DataFrame, product_item: DataFrame, extra: DataFrame, lateness_days: int = 7) -> DataFrame:
    """``(transaction_date, subsidiary, daily_gmv)`` of three log streams, or of three tables.

    ``transaction_date`` is the day on which a released purchase row was recorded. As in the
    daily GMV of the tables, versions multiply; purchases without items give NULL and those
    without a subsidiary row fall under a NULL subsidiary.
    """
    allowance = F.expr(f"INTERVAL {int(lateness_days)} DAYS")

    def recorded(log: DataFrame, day: str, *columns: str) -> DataFrame:
        rows = log.select(*columns, F.col("transaction_datetime").cast("date").cast("timestamp").alias(day))
        return rows.withWatermark(day, f"{int(lateness_days)} days")

    bought = recorded(purchase.where(F.col("release_date").isNotNull()), "day", "purchase_id")
    items = recorded(product_item.withColumnRenamed("purchase_id", "item_of"), "item_day", "item_of", "purchase_value")
    booked = recorded(extra.withColumnRenamed("purchase_id", "booking_of"), "booking_day", "booking_of", "subsidiary")

    def near(key: str, day: str):
        return (F.col("purchase_id") == F.col(key)) & F.col(day).between(F.col("day") - allowance, F.col("day") + allowance)

    joined = bought.join(items, near("item_of", "item_day"), "left").join(booked, near("booking_of", "booking_day"), "left")
    days = joined.groupBy("day", "subsidiary").agg(F.sum("purchase_value").cast(MONEY_SUM).alias("daily_gmv"))
    return days.select(F.col("day").cast("date").alias("transaction_date"), "subsidiary", "daily_gmv")


def start_watermarked_gmv(
    spark: SparkSession,
    purchase_dir: str,
    item_dir: str,
    extra_dir: str,
    work_dir: str,
    lateness_days: int = 7,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the query. Its final days go to ``work_dir/days``, its state to
    ``work_dir/checkpoint``; started again there, it goes on where it stopped.

    Each of the ``state_partitions`` keeps nine stores and every micro-batch writes files
    for all of them, so there is one partition per core unless told otherwise. The number
    of the first start holds for later ones."""
    folders = ((purchase_dir, PURCHASE_SCHEMA), (item_dir, PRODUCT_ITEM_SCHEMA), (extra_dir, PURCHASE_EXTRA_INFO_SCHEMA))
    logs = [read_log_stream(spark, folder, schema, max_files_per_trigger) for folder, schema in folders]
    writer = final_days(*logs, lateness_days).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", f"{work_dir}/days").option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def watermarked_gmv_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The days that are final by now."""
    return read_stored(spark, f"{work_dir}/days", FINAL_SCHEMA)
