"""Why reported GMV and reported approved revenue differ, month by month.

Both reports count the same sales, but GMV takes every released purchase on its sale day,
with versions multiplied, while revenue takes approved purchases on their release date and
only the line that the purchase row names. The bridge walks from one figure to the other
over the current lines: repeated versions out, unapproved sales out, other lines out, sale
month to release month, repeated versions of the revenue report in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.columns import status_is
from marketledger.operators.versions import latest_per_key
from marketledger.plans.gmv import DAY, GMV_ROWS_SQL, gmv_by_day_subsidiary
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import MONEY_TOTAL

STEPS = ("gmv", "gmv_versions", "not_approved", "other_lines", "other_month", "revenue_versions", "revenue")

# Reference SQL: the two reports and the sums over current lines, each computed by itself.
RECONCILIATION_SQL = f"""
WITH released AS (SELECT * FROM purchase WHERE release_date IS NOT NULL),
months AS (
  SELECT date_trunc('month', transaction_date) AS month FROM released WHERE transaction_date IS NOT NULL
  UNION SELECT date_trunc('month', release_date) FROM released
), g AS (
  SELECT date_trunc('month', transaction_date) AS month, SUM(daily_gmv) AS v FROM ({GMV_ROWS_SQL}) d GROUP BY 1
), r AS (
  SELECT date_trunc('month', p.release_date) AS month, SUM(i.purchase_value) AS v
  FROM released p JOIN product_item i ON i.prod_item_id = p.prod_item_id WHERE p.purchase_status = 'APROVADA' GROUP BY 1
), line AS (
  SELECT date_trunc('month', p.transaction_date) AS sold, date_trunc('month', p.release_date) AS paid, i.purchase_value AS v,
         p.purchase_status IS NOT DISTINCT FROM 'APROVADA' AS ok, p.prod_item_id IS NOT DISTINCT FROM i.prod_item_id AS own
  FROM (SELECT * FROM purchase QUALIFY ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) = 1) p
  JOIN (SELECT * FROM product_item QUALIFY ROW_NUMBER() OVER (PARTITION BY prod_item_id ORDER BY transaction_datetime DESC) = 1) i
    ON i.purchase_id = p.purchase_id
  WHERE p.release_date IS NOT NULL
), part AS (
  SELECT m.month, COALESCE((SELECT v FROM g WHERE g.month = m.month), 0) AS gmv, COALESCE((SELECT v FROM r WHERE r.month = m.month), 0) AS revenue,
         COALESCE((SELECT SUM(v) FROM line WHERE sold = m.month), 0) AS now,
         COALESCE((SELECT SUM(v) FROM line WHERE sold = m.month AND NOT ok), 0) AS unapproved,
         COALESCE((SELECT SUM(v) FROM line WHERE sold = m.month AND ok AND NOT own), 0) AS other,
         COALESCE((SELECT SUM(v) FROM line WHERE sold = m.month AND ok AND own), 0) AS by_sale,
         COALESCE((SELECT SUM(v) FROM line WHERE paid = m.month AND ok AND own), 0) AS by_release
  FROM months m
)
SELECT CAST(month AS DATE) AS month, CAST(gmv AS DECIMAL(38,2)) AS gmv, CAST(now - gmv AS DECIMAL(38,2)) AS gmv_versions,
       CAST(-unapproved AS DECIMAL(38,2)) AS not_approved, CAST(-other AS DECIMAL(38,2)) AS other_lines,
       CAST(by_release - by_sale AS DECIMAL(38,2)) AS other_month, CAST(revenue - by_release AS DECIMAL(38,2)) AS revenue_versions,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM part
"""


def _month(day: str) -> Column:
    return F.trunc(day, "month").alias("month")


def _revenue_by_month(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Approved revenue by release month, from purchase rows counted and item values summed
    per line before they are joined."""
    rows = purchase.where(status_is() & F.col("release_date").isNotNull() & F.col("prod_item_id").isNotNull())
    counts = rows.groupBy("prod_item_id", _month("release_date")).agg(F.count(F.lit(1)).alias("versions"))
    values = product_item.groupBy("prod_item_id").agg(F.sum("purchase_value").alias("value"))
    return counts.join(values, "prod_item_id").select("month", (F.col("value") * F.col("versions").cast("decimal(10,0)")).alias("amount"))


def _current_lines(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Signed amounts of each released current line in the steps that it takes part in."""
    bought = latest_per_key(purchase, "purchase_id").where(F.col("release_date").isNotNull())
    bought = bought.select("purchase_id", "release_date", F.col(DAY).alias("sold"), "purchase_status", F.col("prod_item_id").alias("own_line"))
    lines = latest_per_key(product_item, "prod_item_id").select("purchase_id", "prod_item_id", F.col("purchase_value").alias("value"))

    approved = status_is().eqNullSafe(F.lit(True))
    own = F.col("own_line").eqNullSafe(F.col("prod_item_id"))
    left_out = F.when(~approved, F.lit("not_approved")).when(~own, F.lit("other_lines")).otherwise(F.lit("other_month"))

    def amount(step: Column | str, day: str, sign: int) -> Column:
        return F.struct((F.lit(step) if isinstance(step, str) else step).alias("step"), _month(day), (F.col("value") * sign).cast("decimal(20,2)").alias("amount"))

    taken = F.when(
        approved & own,
        F.array(amount("other_month", "release_date", 1), amount("revenue_versions", "release_date", -1)),
    ).otherwise(F.array().cast("array<struct<step:string,month:date,amount:decimal(20,2)>>"))
    always = F.array(amount("gmv_versions", "sold", 1), amount(left_out, "sold", -1))
    return bought.join(lines, "purchase_id").select(F.explode(F.concat(always, taken)).alias("part")).select("part.*")


def gmv_to_revenue(purchase: DataFrame, product_item: DataFrame, extra: DataFrame) -> DataFrame:
    """Per month GMV, five differences, and approved revenue, which is the sum of the rest.

    A month is reported if a released purchase row was sold or released in it.
    """
    gmv = gmv_by_day_subsidiary(purchase, product_item, extra).select(_month(DAY), F.col("daily_gmv").alias("amount"))
    revenue = _revenue_by_month(purchase, product_item)

    def entries(rows: DataFrame, step: str, correction: str) -> DataFrame:
        """The amounts of a report, and their effect on the difference next to it."""
        sign = -1 if step == "gmv" else 1
        total = rows.groupBy("month").agg(F.sum("amount").alias("amount"))
        both = F.array(F.struct(F.lit(step).alias("step"), F.col("amount")), F.struct(F.lit(correction).alias("step"), (F.col("amount") * sign).alias("amount")))
        return total.select("month", F.explode(both).alias("entry")).select("entry.step", "month", "entry.amount")

    parts = _current_lines(purchase, product_item).unionByName(entries(gmv, "gmv", "gmv_versions")).unionByName(entries(revenue, "revenue", "revenue_versions"))
    sums = parts.groupBy("month").agg(*[F.sum(F.when(F.col("step") == step, F.col("amount"))).alias(step) for step in STEPS])
    dates = F.explode(F.array(_month(DAY), _month("release_date"))).alias("month")
    months = purchase.where(F.col("release_date").isNotNull()).select(dates).where(F.col("month").isNotNull()).distinct()
    return months.join(sums, "month", "left").select("month", *[F.coalesce(step, F.lit(0)).cast(MONEY_TOTAL).alias(step) for step in STEPS])


def gmv_revenue_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bridge from GMV to approved revenue for every month of the logs."""
    t = SalesTables(spark, tables_dir)
    return gmv_to_revenue(t.purchase, t.product_item, t.purchase_extra_info)
