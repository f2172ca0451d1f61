"""Version-aware views of the logs: current state, state as of an instant,
version-aware GMV, change feeds and a merge-maintained current-state table.

The reference GMV job joins every version of every log, so one purchase with
several versions is counted several times. These plans count each purchase,
item line and subsidiary once, in its newest version (or newest as of a
cutoff), and compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketledger.functions.columns import at_or_before, to_instant
from marketledger.operators.versions import VERSION_TIME, latest_per_key, previous_within_key
from marketledger.plans.gmv import GMV_ROWS_SQL, gmv_by_day_subsidiary
from marketledger.session import read_stored
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import MONEY_TOTAL, PURCHASE_SCHEMA

DAY = "transaction_date"

# Reference SQL: newest version of every purchase (ties broken arbitrarily).
LATEST_PURCHASE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) AS rn
  FROM purchase
) t WHERE rn = 1
"""


# Reference SQL: newest version of every item line.
LATEST_ITEM_LINE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY prod_item_id ORDER BY transaction_datetime DESC) AS rn
  FROM product_item
) t WHERE rn = 1
"""

# Reference SQL: newest subsidiary row of every purchase.
LATEST_SUBSIDIARY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) AS rn
  FROM purchase_extra_info
) t WHERE rn = 1
"""

# Reference SQL: every purchase as known at 2023-01-01 00:00:00.
PURCHASE_STATE_AS_OF_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) AS rn
  FROM purchase WHERE transaction_datetime <= TIMESTAMP '2023-01-01 00:00:00'
) t WHERE rn = 1
"""


def _version_aware_gmv_sql(cut: str) -> str:
    def newest(table: str, key: str) -> str:
        return (
            f"(SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} "
            f"ORDER BY transaction_datetime DESC) AS rn FROM {table} {cut}) t WHERE rn = 1)"
        )

    return (
        "SELECT p.transaction_date, e.subsidiary, CAST(SUM(i.purchase_value) AS DECIMAL(28,2)) AS daily_gmv "
        f"FROM {newest('purchase', 'purchase_id')} p "
        f"LEFT JOIN {newest('product_item', 'prod_item_id')} i ON p.purchase_id = i.purchase_id "
        f"LEFT JOIN {newest('purchase_extra_info', 'purchase_id')} e ON p.purchase_id = e.purchase_id "
        "WHERE p.release_date IS NOT NULL GROUP BY p.transaction_date, e.subsidiary"
    )


# Reference SQL: version-aware daily GMV (newest version of every key).
DAILY_GMV_LATEST_SQL = _version_aware_gmv_sql("")

# Reference SQL: version-aware daily GMV as known at 2023-01-01 00:00:00.
DAILY_GMV_AS_OF_SQL = _version_aware_gmv_sql(
    "WHERE transaction_datetime <= TIMESTAMP '2023-01-01 00:00:00'"
)

# Reference SQL: status change feed.
STATUS_CHANGES_SQL = """
SELECT purchase_id, transaction_datetime, previous_status, purchase_status FROM (
  SELECT purchase_id, transaction_datetime, purchase_status,
         LAG(purchase_status) OVER w AS previous_status, ROW_NUMBER() OVER w AS n
  FROM (SELECT DISTINCT * FROM purchase) d
  WINDOW w AS (PARTITION BY purchase_id ORDER BY transaction_datetime)
) t WHERE n = 1 OR previous_status IS DISTINCT FROM purchase_status
"""

# Reference SQL: purchases that switched subsidiary.
SUBSIDIARY_SWITCHES_SQL = """
SELECT purchase_id, COUNT(DISTINCT subsidiary) AS n_subsidiaries,
       arg_min_null(subsidiary, transaction_datetime) AS first_subsidiary,
       arg_max_null(subsidiary, transaction_datetime) AS latest_subsidiary
FROM purchase_extra_info GROUP BY purchase_id HAVING COUNT(DISTINCT subsidiary) >= 2
"""


def latest_purchase(purchase: DataFrame) -> DataFrame:
    """Newest row per purchase_id."""
    return latest_per_key(purchase, "purchase_id")


def latest_item_line(product_item: DataFrame) -> DataFrame:
    """Newest row per prod_item_id."""
    return latest_per_key(product_item, "prod_item_id")


def latest_subsidiary(extra: DataFrame) -> DataFrame:
    """Newest subsidiary row per purchase_id (a NULL subsidiary stays NULL)."""
    return latest_per_key(extra, "purchase_id")


def version_aware_gmv(purchase: DataFrame, product_item: DataFrame, extra: DataFrame) -> DataFrame:
    """Daily GMV counting each purchase, item line and subsidiary once, newest version.

    Each latest purchase pairs with every latest item line of its purchase
    and with its single latest subsidiary row; the per-purchase aggregation
    of :func:`marketledger.plans.gmv.gmv_from_parts` does the rest.
    """
    return gmv_by_day_subsidiary(
        latest_purchase(purchase), latest_item_line(product_item), latest_subsidiary(extra)
    )


def version_aware_gmv_as_of(purchase, product_item, extra, cutoff) -> DataFrame:
    """Version-aware GMV as known at ``cutoff`` (rows recorded at or before it)."""
    keep = at_or_before(VERSION_TIME, to_instant(cutoff))
    return version_aware_gmv(purchase.where(keep), product_item.where(keep), extra.where(keep))


def status_changes(purchase: DataFrame) -> DataFrame:
    """Each version at which a purchase's status changed, NULL compared as a value.

    Exact repeats are dropped first; the first version of each purchase
    always appears with ``previous_status`` NULL. The previous version is
    found without gathering a purchase's versions into one task, so a
    purchase with a large share of the log does not stall the job.
    """
    distinct = purchase.distinct()
    rest = [c for c in purchase.columns if c not in ("purchase_id", VERSION_TIME)]
    with_prev = previous_within_key(
        distinct, "purchase_id", [VERSION_TIME, *rest], "purchase_status", "previous_status", "_first"
    )
    changed = F.col("_first") | ~F.col("previous_status").eqNullSafe(F.col("purchase_status"))
    return with_prev.where(changed).select("purchase_id", VERSION_TIME, "previous_status", "purchase_status")


def subsidiary_switches(extra: DataFrame) -> DataFrame:
    """Purchases whose rows carry two or more different non-NULL subsidiaries."""
    counts = extra.groupBy("purchase_id").agg(
        F.countDistinct("subsidiary").alias("n_subsidiaries"),
        F.min(F.struct(VERSION_TIME, "subsidiary")).getField("subsidiary").alias("first_subsidiary"),
        F.max(F.struct(VERSION_TIME, "subsidiary")).getField("subsidiary").alias("latest_subsidiary"),
    )
    return counts.where(F.col("n_subsidiaries") >= 2)


def gmv_version_inflation(purchase, product_item, extra) -> DataFrame:
    """Per day: GMV over all versions against version-aware GMV, and their ratio."""
    def per_day(gmv: DataFrame, name: str) -> DataFrame:
        return (
            gmv.where(F.col(DAY).isNotNull())
            .groupBy(DAY)
            .agg(F.sum("daily_gmv").cast(MONEY_TOTAL).alias(name))
        )

    all_versions = per_day(gmv_by_day_subsidiary(purchase, product_item, extra), "gmv_all_versions")
    latest = per_day(version_aware_gmv(purchase, product_item, extra), "gmv_latest")
    ratio = F.when(
        F.col("gmv_latest") != 0,
        F.col("gmv_all_versions").cast("double") / F.col("gmv_latest").cast("double"),
    )
    return all_versions.join(latest, DAY, "full_outer").select(
        DAY, "gmv_all_versions", "gmv_latest", ratio.alias("ratio")
    )


# Reference SQL: per day, GMV over all versions against version-aware GMV.
GMV_VERSION_INFLATION_SQL = (
    "WITH a AS (SELECT transaction_date, CAST(SUM(daily_gmv) AS DECIMAL(38,2)) AS g FROM ("
    + GMV_ROWS_SQL
    + ") x WHERE transaction_date IS NOT NULL GROUP BY 1), "
    "l AS (SELECT transaction_date, CAST(SUM(daily_gmv) AS DECIMAL(38,2)) AS g FROM ("
    + DAILY_GMV_LATEST_SQL
    + ") y WHERE transaction_date IS NOT NULL GROUP BY 1) "
    "SELECT coalesce(a.transaction_date, l.transaction_date) AS transaction_date, "
    "a.g AS gmv_all_versions, l.g AS gmv_latest, "
    "CASE WHEN l.g <> 0 THEN CAST(a.g AS DOUBLE) / CAST(l.g AS DOUBLE) END AS ratio "
    "FROM a FULL OUTER JOIN l ON a.transaction_date = l.transaction_date"
)


# ---- merge-maintained current state -----------------------------------------------


WRITERS_PER_BUCKET = 8  # by ranges of ids, known without looking at the rows first


def current_state(spark: SparkSession, root: str, schema=PURCHASE_SCHEMA) -> DataFrame:
    """The current-state table at ``root``: every bucket in its newest complete
    version. A missing location is an empty table."""
    return _newest_buckets(spark, root, schema).select(*schema.names)


def _newest_buckets(spark: SparkSession, root: str, schema) -> DataFrame:
    rows = read_stored(spark, f"{root}/rows", T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("bucket", T.LongType())]))
    newest = _versions(spark, root).groupBy("bucket").agg(F.max_by("version", "number").alias("version"))
    return rows.join(newest, ["version", "bucket"], "left_semi").drop("version")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/versions", "bucket bigint, version string, number bigint")


def merge_latest(
    spark: SparkSession, batch: DataFrame, root: str, key: str = "purchase_id", keys_per_bucket: int = 1_000_000
) -> None:
    """Upsert ``batch`` into the current-state table at ``root``.

    A bucket holds a range of ids, so recent purchases touch few buckets. Those
    are read, merged (newest version per key wins, ties broken deterministically)
    and written as a new version beside the old one; the others keep their files.
    The new version counts once it is listed in ``versions``, which is one small
    file: a merge that stops before that changes nothing. Applying the same
    batch again picks the same rows. Several tasks write a large bucket.
    """
    bucket = F.floor(F.col(key) / keys_per_bucket).alias("bucket")
    candidates = latest_per_key(batch, key).select("*", bucket)
    touched = batch.where(F.col(key).isNotNull()).select(bucket).distinct()
    stored = _newest_buckets(spark, root, batch.schema).join(touched, "bucket", "left_semi")
    merged = latest_per_key(stored.unionByName(candidates), key)
    version = uuid.uuid4().hex
    number = (_versions(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    part = F.floor(F.col(key) * WRITERS_PER_BUCKET / keys_per_bucket)
    merged.withColumn("version", F.lit(version)).repartition(part).write.mode("append").partitionBy("version", "bucket").parquet(f"{root}/rows")
    listed = touched.select("bucket", F.lit(version).alias("version"), F.lit(number).cast("long").alias("number"))
    listed.coalesce(1).write.mode("append").parquet(f"{root}/versions")


# ---- jobs -----------------------------------------------------------------------------


def latest_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every purchase."""
    return latest_purchase(SalesTables(spark, tables_dir).purchase)


def latest_item_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every item line."""
    return latest_item_line(SalesTables(spark, tables_dir).product_item)


def latest_subsidiary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current subsidiary row of every purchase."""
    return latest_subsidiary(SalesTables(spark, tables_dir).purchase_extra_info)


def purchase_state_as_of_job(spark: SparkSession, tables_dir: str, cutoff="2023-01-01 00:00:00"):
    """Every purchase as known at ``cutoff``."""
    from marketledger.operators.versions import state_as_of

    return state_as_of(SalesTables(spark, tables_dir).purchase, "purchase_id", to_instant(cutoff))


def daily_gmv_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version-aware daily GMV."""
    t = SalesTables(spark, tables_dir)
    return version_aware_gmv(t.purchase, t.product_item, t.purchase_extra_info)


def daily_gmv_as_of_job(spark: SparkSession, tables_dir: str, cutoff="2023-01-01 00:00:00"):
    """Version-aware daily GMV as known at ``cutoff``."""
    t = SalesTables(spark, tables_dir)
    return version_aware_gmv_as_of(t.purchase, t.product_item, t.purchase_extra_info, cutoff)


def purchase_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of purchase status."""
    return status_changes(SalesTables(spark, tables_dir).purchase)


def subsidiary_switches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose subsidiary changed between versions."""
    return subsidiary_switches(SalesTables(spark, tables_dir).purchase_extra_info)


def gmv_version_inflation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, GMV over all versions against version-aware GMV."""
    t = SalesTables(spark, tables_dir)
    return gmv_version_inflation(t.purchase, t.product_item, t.purchase_extra_info)

