"""Jobs over log quality: validation splits, re-delivered rows, orphan item
lines, purchases without items, approximate reach and value distribution,
row-level join views and single-table filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketledger.operators import filters, joins, quality, sketches
from marketledger.session import fresh_location
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import LOG_VERSION_KEYS

# Reference SQL: item rows of purchases absent from the purchase log.
ORPHAN_ITEM_LINES_SQL = """
SELECT * FROM product_item i
WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.purchase_id = i.purchase_id)
"""

# Reference SQL: quarantined purchase rows with the first failing rule.
VALIDATE_PURCHASE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN transaction_date IS NULL THEN 'missing_date'
    WHEN transaction_date <> CAST(transaction_datetime AS DATE) THEN 'date_mismatch'
    WHEN purchase_status IS NULL OR purchase_status NOT IN
         ('APROVADA', 'PENDENTE', 'CANCELADA', 'REEMBOLSADA', 'CHARGEBACK') THEN 'unknown_status'
    WHEN buyer_id IS NULL OR prod_item_id IS NULL OR producer_id IS NULL THEN 'missing_reference'
  END AS reason FROM purchase) t
WHERE reason IS NOT NULL
"""

# Reference SQL: quarantined item rows with the first failing rule.
VALIDATE_PRODUCT_ITEM_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN transaction_date IS NULL THEN 'missing_date'
    WHEN transaction_date <> CAST(transaction_datetime AS DATE) THEN 'date_mismatch'
    WHEN purchase_value IS NULL THEN 'missing_value'
    WHEN item_quantity IS NULL THEN 'missing_quantity'
  END AS reason FROM product_item) t
WHERE reason IS NOT NULL
"""

# Reference SQL: quarantined subsidiary rows with the first failing rule.
VALIDATE_PURCHASE_EXTRA_INFO_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN transaction_date IS NULL THEN 'missing_date'
    WHEN transaction_date <> CAST(transaction_datetime AS DATE) THEN 'date_mismatch'
    WHEN subsidiary IS NULL OR subsidiary NOT IN ('nacional', 'internacional') THEN 'unknown_subsidiary'
  END AS reason FROM purchase_extra_info) t
WHERE reason IS NOT NULL
"""

# Reference SQL: re-delivered rows and versioned keys per log.
LOG_DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, SUM(n) AS row_count, COUNT(*) AS distinct_rows, "
    f"SUM(n) - COUNT(*) AS repeated_rows, "
    f"(SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) d "
    f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) >= 2) v) AS keys_with_versions "
    f"FROM (SELECT *, COUNT(*) AS n FROM {name} GROUP BY ALL) g"
    for name, key in LOG_VERSION_KEYS.items()
)

# Reference SQL: purchases without any item line.
PURCHASES_WITHOUT_ITEMS_SQL = """
SELECT purchase_id, bool_or(release_date IS NOT NULL) AS released,
       arg_max_null(transaction_date, transaction_datetime) AS latest_transaction_date
FROM purchase p
WHERE NOT EXISTS (SELECT 1 FROM product_item i WHERE i.purchase_id = p.purchase_id)
GROUP BY purchase_id
"""

# Reference SQL: approved purchase rows.
APPROVED_PURCHASES_SQL = "SELECT * FROM purchase WHERE purchase_status = 'APROVADA'"

# Reference SQL: approved purchase rows released in 2021.
APPROVED_RELEASED_IN_YEAR_SQL = (
    "SELECT * FROM purchase WHERE purchase_status = 'APROVADA' "
    "AND release_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'"
)

# Reference SQL: released purchase rows.
RELEASED_PURCHASES_SQL = "SELECT * FROM purchase WHERE release_date IS NOT NULL"

# Reference SQL: release year of every purchase row.
PURCHASE_RELEASE_YEAR_SQL = (
    "SELECT purchase_id, CAST(YEAR(release_date) AS INTEGER) AS release_year FROM purchase"
)

# Reference SQL: purchase rows paired with item rows on the item line key.
PURCHASE_ITEMS_INNER_SQL = """
SELECT p.prod_item_id, p.producer_id, i.product_id, i.purchase_value
FROM purchase p JOIN product_item i ON p.prod_item_id = i.prod_item_id
"""

# Reference SQL: purchase rows with all item rows of their purchase.
PURCHASE_ITEMS_LEFT_SQL = """
SELECT p.purchase_id, i.product_id, i.purchase_value
FROM purchase p LEFT JOIN product_item i ON p.purchase_id = i.purchase_id
"""

# Reference SQL: the GMV join chain before filtering.
PURCHASE_ITEM_SUBSIDIARY_SQL = """
SELECT p.purchase_id, p.transaction_date, p.release_date, e.subsidiary, i.purchase_value
FROM purchase p
LEFT JOIN product_item i ON p.purchase_id = i.purchase_id
LEFT JOIN purchase_extra_info e ON p.purchase_id = e.purchase_id
"""

# Reference SQL: the purchase log as stored.
LOAD_PURCHASE_SQL = "SELECT * FROM purchase"

# Reference SQL: the item log as stored.
LOAD_PRODUCT_ITEM_SQL = "SELECT * FROM product_item"

# Reference SQL: the subsidiary log as stored.
LOAD_PURCHASE_EXTRA_INFO_SQL = "SELECT * FROM purchase_extra_info"


def _validate(spark, tables_dir, name, rules, out):
    df = getattr(SalesTables(spark, tables_dir), name)
    out = out or fresh_location(spark, f"validated-{name}")
    return quality.validate(spark, df, rules, out)


def validate_purchase_log_job(spark: SparkSession, tables_dir: str, out: str | None = None):
    """Write clean and quarantined purchase rows; return the quarantine."""
    return _validate(spark, tables_dir, "purchase", quality.purchase_rules(), out)


def validate_product_item_log_job(spark: SparkSession, tables_dir: str, out: str | None = None):
    """Write clean and quarantined item rows; return the quarantine."""
    return _validate(spark, tables_dir, "product_item", quality.product_item_rules(), out)


def validate_purchase_extra_info_log_job(spark: SparkSession, tables_dir: str, out: str | None = None):
    """Write clean and quarantined subsidiary rows; return the quarantine."""
    return _validate(
        spark, tables_dir, "purchase_extra_info", quality.purchase_extra_info_rules(), out
    )


def log_duplicate_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-delivered rows and versioned keys in each of the three logs."""
    t = SalesTables(spark, tables_dir)
    parts = [
        quality.duplicate_counts(getattr(t, name), name, key)
        for name, key in LOG_VERSION_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_item_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows whose purchase never appears in the purchase log."""
    t = SalesTables(spark, tables_dir)
    return quality.orphan_item_lines(t.purchase, t.product_item)


def purchases_without_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with no item line at all."""
    t = SalesTables(spark, tables_dir)
    return quality.purchases_without_items(t.purchase, t.product_item)


def approx_distinct_buyers_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per business day."""
    p = SalesTables(spark, tables_dir).purchase
    return sketches.approx_distinct_per(p, "transaction_date", "buyer_id", "distinct_buyers")


def approx_distinct_buyers_per_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per producer."""
    p = SalesTables(spark, tables_dir).purchase
    return sketches.approx_distinct_per(p, "producer_id", "buyer_id", "distinct_buyers")


def approx_purchase_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item line values."""
    i = SalesTables(spark, tables_dir).product_item
    return sketches.approx_quantiles(i, "purchase_value", [0.5, 0.9, 0.99])


def approx_top_products_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent products of the item log."""
    i = SalesTables(spark, tables_dir).product_item
    return sketches.heavy_hitters(i, "product_id", k)


def purchase_items_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows matched to item rows on the item line key."""
    t = SalesTables(spark, tables_dir)
    return joins.purchase_items_inner(t.purchase, t.product_item)


def purchase_items_left_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase row with all item rows of its purchase."""
    t = SalesTables(spark, tables_dir)
    return joins.purchase_items_left(t.purchase, t.product_item)


def purchase_item_subsidiary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GMV join chain before filtering."""
    t = SalesTables(spark, tables_dir)
    return joins.purchase_item_subsidiary(t.purchase, t.product_item, t.purchase_extra_info)


def approved_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows with status exactly approved."""
    return filters.approved(SalesTables(spark, tables_dir).purchase)


def approved_released_in_year_job(spark: SparkSession, tables_dir: str, year: int = 2021):
    """Approved purchase rows released in ``year``."""
    return filters.approved_released_in_year(SalesTables(spark, tables_dir).purchase, year)


def released_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows with a release date."""
    return filters.released(SalesTables(spark, tables_dir).purchase)


def purchase_release_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year of every purchase row."""
    return filters.release_year(SalesTables(spark, tables_dir).purchase)
