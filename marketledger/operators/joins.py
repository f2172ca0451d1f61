"""Row-level joins of the logs, for inspection and for callers that need the
pairs themselves. The ranking and GMV plans do not use these: they join
per-key aggregates instead (see :mod:`marketledger.plans.gmv`).

These joins emit one row per matching pair, which is their meaning. Both
sides are shuffled on the join key; adaptive execution splits a skewed key's
partition across tasks (``spark.sql.adaptive.skewJoin.enabled``), and in the chain
of two joins if ``spark.sql.adaptive.forceOptimizeSkewedJoin`` is on too, as in
:data:`marketledger.session.RECOMMENDED_CONF`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_items_inner(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Purchase rows paired with item rows of the same non-NULL prod_item_id."""
    p = purchase.where(F.col("prod_item_id").isNotNull()).select("prod_item_id", "producer_id")
    i = product_item.where(F.col("prod_item_id").isNotNull()).select(
        "prod_item_id", "product_id", "purchase_value"
    )
    return p.join(i, "prod_item_id", "inner")


def purchase_items_left(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """Every purchase row with each item row of its purchase, or once with NULLs."""
    p = purchase.select("purchase_id")
    i = product_item.select("purchase_id", "product_id", "purchase_value")
    return p.join(i, "purchase_id", "left")


def purchase_item_subsidiary(
    purchase: DataFrame, product_item: DataFrame, extra: DataFrame
) -> DataFrame:
    """The GMV join chain before filtering, projected to the columns GMV reads:
    the purchase's own dates, the subsidiary and the item value."""
    p = purchase.alias("purchase").select("purchase_id", "transaction_date", "release_date")
    i = product_item.alias("product_item").select("purchase_id", "purchase_value")
    e = extra.alias("extra").select("purchase_id", "subsidiary")
    return (
        p.join(i, "purchase_id", "left")
        .join(e, "purchase_id", "left")
        .select("purchase_id", "transaction_date", "release_date", "subsidiary", "purchase_value")
    )
