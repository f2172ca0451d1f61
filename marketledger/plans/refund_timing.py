"""How long after approval refunds and chargebacks still come.

Recent purchases have had little time to be taken back, so a plain share would make late
refunds look rarer than they are. Each purchase therefore counts only for the ages that it
has been watched for, and the shares kept at each age are multiplied (Kaplan-Meier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import REVERSED_STATUSES, status_is
from marketledger.operators.versions import VERSION_TIME
from marketledger.sources.logs import SalesTables

# Reference SQL: share of approved purchases taken back by age in days.
REFUND_TIMING_SQL = """
WITH approved AS (
  SELECT purchase_id, MIN(transaction_datetime) AS since FROM purchase
  WHERE purchase_status = 'APROVADA' AND purchase_id IS NOT NULL GROUP BY 1
), reversed AS (
  SELECT a.purchase_id, MIN(p.transaction_datetime) AS at_time FROM approved a JOIN purchase p USING (purchase_id)
  WHERE p.purchase_status IN ('REEMBOLSADA', 'CHARGEBACK') AND p.transaction_datetime > a.since GROUP BY 1
), watched AS (
  SELECT r.at_time IS NOT NULL AS back,
         CAST(floor(epoch(COALESCE(r.at_time, (SELECT MAX(transaction_datetime) FROM purchase)) - a.since) / 86400) AS INTEGER) AS age
  FROM approved a LEFT JOIN reversed r USING (purchase_id)
), step AS (
  SELECT age AS age_days, COUNT(*) AS taken_back, (SELECT COUNT(*) FROM watched o WHERE o.age >= w.age) AS at_risk
  FROM watched w WHERE back GROUP BY age
)
SELECT s.age_days, s.at_risk, s.taken_back,
       1 - (SELECT product(1 - CAST(e.taken_back AS DOUBLE) / e.at_risk) FROM step e WHERE e.age_days <= s.age_days) AS share_taken_back
FROM step s
"""


def watched_purchases(purchase: DataFrame) -> DataFrame:
    """``(age_days, back)`` of every purchase that was ever approved: the full days from its
    first approval to the first refund or chargeback after it, or to the log's newest row.

    A purchase's reversals are first counted per instant, so a purchase with very many rows
    is combined before the shuffle.
    """
    newest = purchase.agg(F.max(VERSION_TIME))
    steps = purchase.where(F.col("purchase_id").isNotNull() & F.col(VERSION_TIME).isNotNull())
    approved = steps.where(status_is()).groupBy("purchase_id").agg(F.min(VERSION_TIME).alias("since"))
    reversals = steps.where(F.col("purchase_status").isin(*REVERSED_STATUSES)).select("purchase_id", VERSION_TIME)
    after = F.min(F.when(F.col(VERSION_TIME) > F.col("since"), F.col(VERSION_TIME)))
    until = approved.join(reversals, "purchase_id", "left").groupBy("purchase_id", "since").agg(after.alias("taken_back"))
    age = F.timestamp_diff("DAY", F.col("since"), F.coalesce("taken_back", newest.scalar()))
    return until.select(age.cast("int").alias("age_days"), F.col("taken_back").isNotNull().alias("back"))


def refund_timing(purchase: DataFrame) -> DataFrame:
    """Per age in days at which purchases were taken back: how many were still watched, how
    many were taken back, and the share taken back up to that age."""
    ages = watched_purchases(purchase).groupBy("age_days").agg(F.count(F.lit(1)).alias("watched"), F.count_if("back").alias("taken_back"))
    # One row per day of age, so both windows are small whatever the log holds.
    older = Window.orderBy(F.desc("age_days"))
    steps = ages.withColumn("at_risk", F.sum("watched").over(older)).where("taken_back > 0")
    all_back = F.max(F.col("taken_back") == F.col("at_risk")).over(Window.orderBy("age_days"))
    kept = F.sum(F.log1p(-F.col("taken_back") / F.col("at_risk"))).over(Window.orderBy("age_days"))
    share = F.when(all_back, F.lit(1.0)).otherwise(-F.expm1(kept))
    return steps.select("age_days", "at_risk", "taken_back", share.alias("share_taken_back"))


def refund_timing_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When approved purchases are taken back, over the whole purchase log."""
    return refund_timing(SalesTables(spark, tables_dir).purchase)
