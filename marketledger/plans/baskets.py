"""Products bought together, for offers at checkout.

The products of one purchase are paired by a join on the purchase. A purchase with very
many products is first dealt into blocks, and its blocks meet pair by pair, so that its
pairs spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.operators.versions import latest_per_key
from marketledger.session import materialize
from marketledger.sources.logs import SalesTables

BLOCK = 500  # products of one purchase that a task pairs with as many others

# Reference SQL: pairs of products in the same purchase with their lift.
BOUGHT_TOGETHER_SQL = """
WITH line AS (SELECT * FROM product_item QUALIFY ROW_NUMBER() OVER (PARTITION BY prod_item_id ORDER BY transaction_datetime DESC) = 1),
     basket AS (SELECT DISTINCT purchase_id, product_id FROM line),
     bought AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS purchases_together,
       ANY_VALUE(x.n) AS purchases_a, ANY_VALUE(y.n) AS purchases_b,
       COUNT(*) * (SELECT COUNT(DISTINCT purchase_id) FROM basket) / CAST(ANY_VALUE(x.n) * ANY_VALUE(y.n) AS DOUBLE) AS lift
FROM basket a JOIN basket b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id
JOIN bought x ON x.product_id = a.product_id JOIN bought y ON y.product_id = b.product_id
GROUP BY 1, 2
"""


def pairs_in_baskets(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(purchase_id, product_a, product_b)`` for every two products of a purchase, the
    smaller id first. ``baskets`` has one row per purchase and product."""
    sizes = baskets.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dealt = baskets.join(sizes, "purchase_id").withColumn("_blocks", F.ceil(F.col("_n") / block))
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    # A product meets those of block j as the smaller one in cell (own, j) and as the
    # larger one in cell (j, own), so every pair comes up once.
    smaller = dealt.select("purchase_id", F.col("product_id").alias("product_a"), F.col("_own").alias("_i"), others.alias("_j"))
    larger = dealt.select("purchase_id", F.col("product_id").alias("product_b"), others.alias("_i"), F.col("_own").alias("_j"))
    return smaller.join(larger, ["purchase_id", "_i", "_j"]).where("product_a < product_b").select("purchase_id", "product_a", "product_b")


def bought_together(product_item: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products with the purchases that contain both or each, and the ``lift``:
    how many times more often they come together than if buyers chose them independently."""
    lines = latest_per_key(product_item.select("transaction_datetime", "transaction_date", "purchase_id", "prod_item_id", "product_id", "item_quantity", "purchase_value"), "prod_item_id")
    baskets = materialize(lines.select("purchase_id", "product_id").where("product_id IS NOT NULL").distinct(), "baskets")
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    purchases = baskets.agg(F.count_distinct("purchase_id")).scalar()
    together = pairs_in_baskets(baskets, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("purchases_together"))
    counted = together.join(bought.toDF("product_a", "purchases_a"), "product_a").join(bought.toDF("product_b", "purchases_b"), "product_b")
    lift = (F.col("purchases_together") * purchases).cast("double") / (F.col("purchases_a") * F.col("purchases_b")).cast("double")
    return counted.select("product_a", "product_b", "purchases_together", "purchases_a", "purchases_b", lift.alias("lift"))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products that some purchase contains."""
    return bought_together(SalesTables(spark, tables_dir).product_item)
