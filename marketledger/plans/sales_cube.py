"""Approved sales by month, producer and subsidiary, with all totals.

Purchases and sales add up over the cells of a report, but buyers don't: one buyer may buy
in several months. So every level of totals is computed here for dashboards to pick from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.columns import status_is
from marketledger.plans.sales_fact import SALES_FACT_SQL, sales_fact_build_job
from marketledger.sources.schemas import MONEY_SUM

DIMENSIONS = {"by_month": "month", "by_producer": "producer_id", "by_subsidiary": "subsidiary"}

# Reference SQL: purchases, distinct buyers and sales at every level of totals.
SALES_CUBE_SQL = f"""
WITH sold AS (
  SELECT *, CAST(date_trunc('month', release_date) AS DATE) AS month FROM ({SALES_FACT_SQL}) f WHERE purchase_status = 'APROVADA'
)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(producer_id) = 0 AS by_producer, GROUPING(subsidiary) = 0 AS by_subsidiary,
       month, producer_id, subsidiary, COUNT(DISTINCT purchase_id) AS purchases, COUNT(DISTINCT buyer_id) AS buyers,
       CAST(SUM(purchase_value) AS DECIMAL(28,2)) AS sales_value
FROM sold GROUP BY CUBE (month, producer_id, subsidiary) HAVING COUNT(*) > 0
"""


def sales_cube(sales: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and sales value per level of totals and cell of it.

    ``sales`` has one row per item line. A purchase lies in one cell of each level, so
    purchases are counted and summed once, at full detail per buyer, and only those sums
    go into the eight levels. There each buyer is reduced to one row per cell before the
    buyers are counted, which combines on the map side and leaves no cell to one task.
    """
    cell = list(DIMENSIONS.values())
    approved = sales.where(status_is()).withColumn("month", F.trunc("release_date", "month"))
    bought = approved.groupBy("purchase_id", "buyer_id", *cell).agg(F.sum("purchase_value").alias("value"))
    detail = bought.groupBy("buyer_id", *cell).agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("value"))

    def level(place: int) -> Column:
        split = {flag: bool(place >> i & 1) for i, flag in enumerate(DIMENSIONS)}
        values = [F.when(F.lit(split[flag]), F.col(name)).alias(name) for flag, name in DIMENSIONS.items()]
        return F.struct(*[F.lit(on).alias(flag) for flag, on in split.items()], *values)

    levels = detail.select(F.explode(F.array(*[level(i) for i in range(2 ** len(cell))])).alias("cell"), "buyer_id", "purchases", "value")
    per_buyer = levels.select("cell.*", "buyer_id", "purchases", "value").groupBy(*DIMENSIONS, *cell, "buyer_id")
    per_buyer = per_buyer.agg(F.sum("purchases").alias("purchases"), F.sum("value").alias("value"))
    return per_buyer.groupBy(*DIMENSIONS, *cell).agg(
        F.sum("purchases").alias("purchases"), F.count("buyer_id").alias("buyers"), F.sum("value").cast(MONEY_SUM).alias("sales_value")
    )


def sales_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube over the clean sales table, built anew from the three logs."""
    return sales_cube(sales_fact_build_job(spark, tables_dir))
