"""Daily gross merchandise value (GMV) per subsidiary.

GMV joins the three logs on ``purchase_id`` as they are, versions and
re-delivered rows included: a purchase with p purchase rows, i item rows and e
subsidiary rows yields p*i*e joined rows, and each item value is counted once
per (purchase row, subsidiary row) pair. Purchases without items contribute a
NULL value; purchases without a subsidiary row fall into the NULL subsidiary.

The plan never materialises the p*i*e rows. Each log is first aggregated per
``purchase_id`` (map-side combined before its shuffle):

* released purchase rows counted per (purchase_id, transaction_date) -> ``n_p``
* item values summed per purchase_id -> ``item_sum`` (NULL if none non-NULL)
* subsidiary rows counted per (purchase_id, subsidiary) -> ``n_e``

and ``daily_gmv(d, s) = sum over purchases of n_p * n_e * item_sum``, with a
missing subsidiary side counting as one NULL-subsidiary row. This is the same
number the row-level join gives, including NULL sums, but the join inputs
hold at most a handful of rows per purchase, so a purchase holding a large
share of all rows cannot blow up a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.columns import history_pk, is_incomplete, to_date
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import MONEY_SUM

DAY = "transaction_date"



def gmv_rows_sql(purchase="purchase", item="product_item", extra="purchase_extra_info") -> str:
    """Reference SQL (DuckDB or Spark SQL) for GMV over the named relations:
    the row-level join chain the aggregation above equals."""
    return f"""
SELECT p.transaction_date, e.subsidiary,
       CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS daily_gmv
FROM {purchase} p
LEFT JOIN {item} i ON p.purchase_id = i.purchase_id
LEFT JOIN {extra} e ON p.purchase_id = e.purchase_id
WHERE p.release_date IS NOT NULL
GROUP BY p.transaction_date, e.subsidiary
"""


# Reference SQL: GMV rows over the views purchase, product_item and purchase_extra_info.
GMV_ROWS_SQL = gmv_rows_sql()

# Reference SQL for daily GMV in presentation order.
DAILY_GMV_SQL = (
    GMV_ROWS_SQL + "ORDER BY p.transaction_date ASC NULLS FIRST, e.subsidiary ASC NULLS FIRST\n"
)

# Reference SQL: GMV rows with the history key.
DAILY_GMV_WITH_PK_SQL = (
    "SELECT *, concat_ws('_', strftime(transaction_date, '%Y-%m-%d'), subsidiary) AS pk FROM ("
    + GMV_ROWS_SQL
    + ") g"
)

# Reference SQL: GMV rows lacking a subsidiary or a value.
GMV_INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM (" + GMV_ROWS_SQL + ") g WHERE subsidiary IS NULL OR daily_gmv IS NULL"
)

# Reference SQL: distinct GMV days.
GMV_DISTINCT_DAYS_SQL = "SELECT DISTINCT transaction_date FROM (" + GMV_ROWS_SQL + ") g"

# Reference SQL: GMV rows of 2022-11-25.
GMV_FOR_DAY_SQL = (
    "SELECT * FROM (" + GMV_ROWS_SQL + ") g WHERE transaction_date = DATE '2022-11-25'"
)


def released_purchase_counts(purchase: DataFrame) -> DataFrame:
    """(purchase_id, transaction_date, n_p) over purchase rows with a release date."""
    return (
        purchase.where(F.col("release_date").isNotNull())
        .groupBy("purchase_id", DAY)
        .agg(F.count(F.lit(1)).alias("n_p"))
    )


def item_sums(product_item: DataFrame) -> DataFrame:
    """(purchase_id, item_sum): sum of the purchase's item values, NULL if all NULL."""
    return product_item.groupBy("purchase_id").agg(F.sum("purchase_value").alias("item_sum"))


def subsidiary_counts(extra: DataFrame) -> DataFrame:
    """(purchase_id, subsidiary, n_e): subsidiary rows per purchase and exact text."""
    return extra.groupBy("purchase_id", "subsidiary").agg(F.count(F.lit(1)).alias("n_e"))


def gmv_from_parts(p_counts: DataFrame, i_sums: DataFrame, e_counts: DataFrame) -> DataFrame:
    """Combine per-purchase aggregates into (transaction_date, subsidiary, daily_gmv)."""
    joined = p_counts.join(i_sums, "purchase_id", "left").join(e_counts, "purchase_id", "left")
    weight = F.col("n_p") * F.coalesce(F.col("n_e"), F.lit(1))
    contribution = F.col("item_sum") * weight.cast("decimal(20,0)")
    return joined.groupBy(DAY, "subsidiary").agg(
        F.sum(contribution).cast(MONEY_SUM).alias("daily_gmv")
    )


def gmv_by_day_subsidiary(purchase: DataFrame, product_item: DataFrame, extra: DataFrame) -> DataFrame:
    """Daily GMV rows, unordered."""
    return gmv_from_parts(
        released_purchase_counts(purchase), item_sums(product_item), subsidiary_counts(extra)
    )


def sort_day_subsidiary(gmv: DataFrame) -> DataFrame:
    """Ascending day, then subsidiary, NULLs first (presentation order)."""
    return gmv.orderBy(F.col(DAY).asc_nulls_first(), F.col("subsidiary").asc_nulls_first())


def daily_gmv(purchase: DataFrame, product_item: DataFrame, extra: DataFrame) -> DataFrame:
    """Daily GMV per subsidiary over released purchases, sorted by day and subsidiary."""
    return sort_day_subsidiary(gmv_by_day_subsidiary(purchase, product_item, extra))


def daily_gmv_with_pk(gmv: DataFrame) -> DataFrame:
    """GMV rows plus the history key ``pk``."""
    return gmv.withColumn("pk", history_pk())


def incomplete_rows(gmv: DataFrame) -> DataFrame:
    """GMV rows lacking a subsidiary or a value: they keep their day open."""
    return gmv.where(is_incomplete())


def distinct_days(gmv: DataFrame) -> DataFrame:
    """The days present in ``gmv`` (a NULL day included if present)."""
    return gmv.select(DAY).distinct()


def rows_of_day(gmv: DataFrame, day) -> DataFrame:
    """GMV rows of one day; NULL days never match."""
    return gmv.where(F.col(DAY) == F.lit(to_date(day)))


# ---- jobs: (spark, tables_dir) -> DataFrame -------------------------------------


def _gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SalesTables(spark, tables_dir)
    return gmv_by_day_subsidiary(t.purchase, t.product_item, t.purchase_extra_info)


def daily_gmv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GMV per subsidiary from the three logs, day and subsidiary order."""
    return sort_day_subsidiary(_gmv(spark, tables_dir))


def daily_gmv_with_pk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GMV with the history row key appended."""
    return daily_gmv_with_pk(_gmv(spark, tables_dir))


def gmv_incomplete_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly computed GMV rows lacking a subsidiary or a value."""
    return incomplete_rows(_gmv(spark, tables_dir))


def gmv_distinct_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days present in freshly computed GMV."""
    return distinct_days(_gmv(spark, tables_dir))


def gmv_for_day_job(spark: SparkSession, tables_dir: str, day="2022-11-25") -> DataFrame:
    """GMV rows of one chosen day (default 2022-11-25)."""
    return rows_of_day(_gmv(spark, tables_dir), day)
