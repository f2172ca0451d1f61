"""Reporting over daily GMV and the purchase log: monthly roll-ups, running
and moving figures, calendar gaps, and per-producer and per-buyer metrics.

Time-series windows are partitioned by subsidiary over daily GMV rows, i.e.
one row per (day, subsidiary): a series is bounded by the calendar, not by
the size of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import APPROVED, REVERSED_STATUSES
from marketledger.operators.versions import latest_per_key
from marketledger.plans.gmv import GMV_ROWS_SQL, gmv_by_day_subsidiary
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import MONEY_TOTAL

DAY = "transaction_date"

# Reference SQL: monthly GMV per subsidiary plus a month total.
GMV_MONTHLY_SQL = (
    "WITH g AS (SELECT date_trunc('month', transaction_date)::DATE AS month, subsidiary, daily_gmv "
    "FROM (" + GMV_ROWS_SQL + ") x WHERE transaction_date IS NOT NULL) "
    "SELECT month, subsidiary, false AS is_total, CAST(SUM(daily_gmv) AS DECIMAL(38,2)) AS monthly_gmv "
    "FROM g GROUP BY month, subsidiary "
    "UNION ALL SELECT month, NULL, true, CAST(SUM(daily_gmv) AS DECIMAL(38,2)) FROM g GROUP BY month"
)

# Reference SQL: cumulative GMV per subsidiary.
GMV_RUNNING_TOTAL_SQL = (
    "SELECT transaction_date, subsidiary, daily_gmv, CAST(SUM(daily_gmv) OVER ("
    "PARTITION BY subsidiary ORDER BY transaction_date RANGE BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_gmv FROM ("
    + GMV_ROWS_SQL
    + ") g WHERE transaction_date IS NOT NULL"
)

# Reference SQL: seven-day moving average of daily GMV per subsidiary.
GMV_MOVING_AVERAGE_SQL = (
    "SELECT transaction_date, subsidiary, daily_gmv, CAST(SUM(daily_gmv) OVER ("
    "PARTITION BY subsidiary ORDER BY transaction_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING "
    "AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d FROM ("
    + GMV_ROWS_SQL
    + ") g WHERE transaction_date IS NOT NULL"
)

# Reference SQL: calendar days between the first and last GMV day with no GMV row.
GMV_MISSING_DAYS_SQL = (
    "WITH g AS (SELECT DISTINCT transaction_date FROM (" + GMV_ROWS_SQL + ") x "
    "WHERE transaction_date IS NOT NULL) "
    "SELECT CAST(d AS DATE) AS transaction_date FROM (SELECT min(transaction_date) lo, "
    "max(transaction_date) hi FROM g) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) s(d) "
    "WHERE b.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT transaction_date FROM g)"
)

# Reference SQL: buyers with two or more purchases.
REPEAT_BUYERS_SQL = """
SELECT buyer_id, COUNT(DISTINCT purchase_id) AS purchases, COUNT(DISTINCT producer_id) AS producers
FROM purchase WHERE buyer_id IS NOT NULL
GROUP BY buyer_id HAVING COUNT(DISTINCT purchase_id) >= 2
"""

# Reference SQL: refund and chargeback rate per producer over current states.
REFUND_RATE_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id
             ORDER BY transaction_datetime DESC) AS rn FROM purchase) t WHERE rn = 1)
SELECT producer_id, COUNT(*) AS paid_purchases,
       COUNT(*) FILTER (WHERE purchase_status IN ('REEMBOLSADA', 'CHARGEBACK')) AS refunded,
       CAST(COUNT(*) FILTER (WHERE purchase_status IN ('REEMBOLSADA', 'CHARGEBACK')) AS DOUBLE)
         / COUNT(*) AS refund_rate
FROM cur WHERE purchase_status IN ('APROVADA', 'REEMBOLSADA', 'CHARGEBACK')
GROUP BY producer_id
"""

# Reference SQL: order-to-release lag per producer over current states.
RELEASE_LAG_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id
             ORDER BY transaction_datetime DESC) AS rn FROM purchase) t WHERE rn = 1)
SELECT producer_id, COUNT(*) AS released_purchases,
       AVG(release_date - order_date) AS avg_lag_days,
       CAST(MAX(release_date - order_date) AS INTEGER) AS max_lag_days
FROM cur WHERE release_date IS NOT NULL AND order_date IS NOT NULL
GROUP BY producer_id
"""


def _dated(gmv: DataFrame) -> DataFrame:
    return gmv.where(F.col(DAY).isNotNull())


def monthly_by_subsidiary(gmv: DataFrame) -> DataFrame:
    """Monthly GMV per subsidiary (``is_total`` false) plus one total row per
    month (subsidiary NULL, ``is_total`` true), as one grouping-sets aggregate."""
    g = _dated(gmv).withColumn("month", F.trunc(DAY, "month"))
    rolled = g.groupingSets([["month", "subsidiary"], ["month"]], "month", "subsidiary").agg(
        F.sum("daily_gmv").cast(MONEY_TOTAL).alias("monthly_gmv"),
        (F.grouping("subsidiary") == 1).alias("is_total"),
    )
    return rolled.select("month", "subsidiary", "is_total", "monthly_gmv")


def running_total(gmv: DataFrame) -> DataFrame:
    """Cumulative GMV per subsidiary up to and including each day."""
    w = (
        Window.partitionBy("subsidiary")
        .orderBy(F.col(DAY))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _dated(gmv).select(
        DAY, "subsidiary", "daily_gmv", F.sum("daily_gmv").over(w).cast(MONEY_TOTAL).alias("cumulative_gmv")
    )


def moving_average_7d(gmv: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average per subsidiary; missing days count as zero."""
    day_number = F.unix_date(F.col(DAY))
    w = Window.partitionBy("subsidiary").orderBy(day_number).rangeBetween(-6, 0)
    return _dated(gmv).select(
        DAY,
        "subsidiary",
        "daily_gmv",
        (F.sum("daily_gmv").over(w).cast("double") / F.lit(7.0)).alias("avg_7d"),
    )


def missing_days(gmv: DataFrame) -> DataFrame:
    """Calendar days between the first and last GMV day that have no GMV row.

    The calendar is generated from one row (the date bounds), so it grows
    with the date range only.
    """
    days = _dated(gmv).select(DAY).distinct()
    bounds = days.agg(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias(DAY))
    return calendar.join(days, DAY, "left_anti")


def refund_rate_by_producer(purchase: DataFrame) -> DataFrame:
    """Share of each producer's paid purchases (current state) that ended
    refunded or charged back."""
    paid = (APPROVED,) + REVERSED_STATUSES
    current = latest_per_key(purchase, "purchase_id").where(F.col("purchase_status").isin(*paid))
    return current.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("paid_purchases"),
        F.count(F.when(F.col("purchase_status").isin(*REVERSED_STATUSES), F.lit(1))).alias("refunded"),
    ).withColumn("refund_rate", F.col("refunded").cast("double") / F.col("paid_purchases").cast("double"))


def release_lag_by_producer(purchase: DataFrame) -> DataFrame:
    """Days from order to release of money per producer, current state."""
    current = latest_per_key(purchase, "purchase_id").where(
        F.col("release_date").isNotNull() & F.col("order_date").isNotNull()
    )
    lag = F.datediff("release_date", "order_date")
    return current.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("released_purchases"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def repeat_buyers(purchase: DataFrame) -> DataFrame:
    """Buyers with two or more distinct purchases, with their producer count.

    Purchase ids and producers per buyer are deduplicated map-side first
    (one row per buyer, purchase and producer), so a heavy buyer's rows are
    combined before any shuffle.
    """
    pairs = (
        purchase.where(F.col("buyer_id").isNotNull())
        .select("buyer_id", "purchase_id", "producer_id")
        .distinct()
    )
    return (
        pairs.groupBy("buyer_id")
        .agg(
            F.countDistinct("purchase_id").alias("purchases"),
            F.countDistinct("producer_id").alias("producers"),
        )
        .where(F.col("purchases") >= 2)
    )


# ---- jobs -----------------------------------------------------------------------------


def _gmv(spark, tables_dir):
    t = SalesTables(spark, tables_dir)
    return gmv_by_day_subsidiary(t.purchase, t.product_item, t.purchase_extra_info)


def gmv_monthly_by_subsidiary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly GMV per subsidiary with month totals."""
    return monthly_by_subsidiary(_gmv(spark, tables_dir))


def gmv_running_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative GMV per subsidiary."""
    return running_total(_gmv(spark, tables_dir))


def gmv_moving_average_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily GMV per subsidiary."""
    return moving_average_7d(_gmv(spark, tables_dir))


def gmv_missing_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days inside the GMV range without any GMV row."""
    return missing_days(_gmv(spark, tables_dir))


def refund_rate_by_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund and chargeback rate per producer."""
    return refund_rate_by_producer(SalesTables(spark, tables_dir).purchase)


def release_lag_by_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-to-release lag per producer."""
    return release_lag_by_producer(SalesTables(spark, tables_dir).purchase)


def repeat_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers with more than one purchase."""
    return repeat_buyers(SalesTables(spark, tables_dir).purchase)
