"""Buyers by the month of their first purchase: who comes back, and what they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import status_is
from marketledger.operators.versions import latest_per_key
from marketledger.plans.gmv import item_sums
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import MONEY_SUM

# Reference SQL: retention and revenue of buyer cohorts by months since the first purchase.
COHORT_RETENTION_SQL = """
WITH bought AS (
  SELECT * FROM (SELECT * FROM purchase QUALIFY ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) = 1) n
  WHERE purchase_status = 'APROVADA' AND buyer_id IS NOT NULL AND order_date IS NOT NULL
), line AS (
  SELECT * FROM product_item QUALIFY ROW_NUMBER() OVER (PARTITION BY prod_item_id ORDER BY transaction_datetime DESC) = 1
), paid AS (SELECT purchase_id, SUM(purchase_value) AS value FROM line GROUP BY 1),
cohort AS (SELECT buyer_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month FROM bought GROUP BY 1),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, b.order_date) AS INTEGER) AS months_since,
       ANY_VALUE(s.cohort_size) AS cohort_size, COUNT(DISTINCT b.buyer_id) AS active_buyers,
       CAST(COUNT(DISTINCT b.buyer_id) AS DOUBLE) / ANY_VALUE(s.cohort_size) AS retention,
       COUNT(*) AS purchases, CAST(SUM(p.value) AS DECIMAL(28,2)) AS revenue
FROM bought b JOIN cohort c USING (buyer_id) JOIN size s USING (cohort_month) LEFT JOIN paid p USING (purchase_id)
GROUP BY 1, 2
"""


def cohort_retention(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Per cohort and months since its first purchase: active buyers, purchases, revenue.

    Purchases are summed per buyer and month first, so a buyer has at most one row per
    calendar month when cohorts are found, however much they buy.
    """
    bought = latest_per_key(purchase, "purchase_id").where(status_is() & F.col("buyer_id").isNotNull() & F.col("order_date").isNotNull())
    paid = item_sums(latest_per_key(product_item, "prod_item_id"))
    monthly = (
        bought.select("purchase_id", "buyer_id", F.trunc("order_date", "month").alias("month"))
        .join(paid, "purchase_id", "left")
        .groupBy("buyer_id", "month")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("item_sum").alias("revenue"))
    )
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = (
        monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("purchases").alias("purchases"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )
    # Every buyer of a cohort is active in its first month, so that row holds its size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    sized = active.withColumn("cohort_size", size)
    return sized.select(
        "cohort_month", "months_since", "cohort_size", "active_buyers", (F.col("active_buyers") / F.col("cohort_size")).alias("retention"), "purchases", "revenue"
    )


def buyer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of all buyer cohorts."""
    t = SalesTables(spark, tables_dir)
    return cohort_retention(t.purchase, t.product_item)
