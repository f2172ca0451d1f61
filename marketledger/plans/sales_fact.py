"""The clean sales table that reports read: one row per current item line with its
purchase and subsidiary.

One pass over the joined lines writes both the sales and the quarantine, the lines whose
purchase never arrived. Spark counts the rows on the way, and the job fails if the lines
written don't add up to those that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.columns import PURCHASE_STATUSES, SUBSIDIARIES
from marketledger.operators.versions import latest_per_key
from marketledger.session import fresh_location, read_stored
from marketledger.sources.logs import SalesTables

FROM_PURCHASE = ("producer_id", "buyer_id", "transaction_date", "order_date", "release_date", "purchase_status")
SALES_SCHEMA = (
    "prod_item_id bigint, purchase_id bigint, product_id bigint, producer_id bigint, buyer_id bigint, transaction_date date, "
    "order_date date, release_date date, purchase_status string, subsidiary string, item_quantity bigint, purchase_value decimal(18,2)"
)

# Reference SQL: current item lines of known purchases with repaired spellings.
SALES_FACT_SQL = """
WITH p AS (SELECT * FROM purchase QUALIFY ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) = 1),
     i AS (SELECT * FROM product_item QUALIFY ROW_NUMBER() OVER (PARTITION BY prod_item_id ORDER BY transaction_datetime DESC) = 1),
     e AS (SELECT * FROM purchase_extra_info QUALIFY ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC) = 1)
SELECT i.prod_item_id, i.purchase_id, i.product_id, p.producer_id, p.buyer_id, p.transaction_date, p.order_date, p.release_date,
       CASE WHEN upper(trim(p.purchase_status)) IN ('APROVADA', 'PENDENTE', 'CANCELADA', 'REEMBOLSADA', 'CHARGEBACK')
            THEN upper(trim(p.purchase_status)) END AS purchase_status,
       CASE WHEN lower(trim(e.subsidiary)) IN ('nacional', 'internacional') THEN lower(trim(e.subsidiary)) END AS subsidiary,
       i.item_quantity, i.purchase_value
FROM i JOIN p ON i.purchase_id = p.purchase_id LEFT JOIN e ON i.purchase_id = e.purchase_id
"""


class LostLinesError(RuntimeError):
    """The lines written do not add up to the lines read."""


def repaired(text: str, spellings: tuple[str, ...]) -> Column:
    """The one of ``spellings`` that ``text`` means, whatever its ASCII case and outer
    spaces; NULL for any other text."""
    # Comparing both cases keeps letters out that only Unicode rules map to ASCII.
    bare = F.trim(text)
    plain = F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(*[F.when(plain == s.lower(), F.lit(s)) for s in spellings])


def sales_lines(lines: DataFrame, purchases: DataFrame, subsidiaries: DataFrame) -> DataFrame:
    """Every line with its purchase and subsidiary; ``known`` tells if the purchase exists."""
    bought = purchases.select("purchase_id", *FROM_PURCHASE, F.lit(True).alias("known"))
    joined = lines.drop("transaction_date").join(bought, "purchase_id", "left").join(subsidiaries.select("purchase_id", "subsidiary"), "purchase_id", "left")
    return joined.withColumns(
        {
            "known": F.coalesce("known", F.lit(False)),
            "purchase_status": repaired("purchase_status", PURCHASE_STATUSES),
            "subsidiary": repaired("subsidiary", SUBSIDIARIES),
        }
    )


def build_sales_fact(purchase: DataFrame, product_item: DataFrame, extra: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the sales below ``root/known=true`` and the quarantined lines below
    ``root/known=false``, and return both tables.

    Raises :class:`LostLinesError` if a line was lost or doubled.
    """
    spark = purchase.sparkSession
    read, written = Observation("lines read"), Observation("lines written")
    lines = latest_per_key(product_item, "prod_item_id")
    joined = sales_lines(lines.observe(read, F.count(F.lit(1)).alias("n")), latest_per_key(purchase, "purchase_id"), latest_per_key(extra, "purchase_id"))
    columns = [field.split()[0] for field in SALES_SCHEMA.split(", ")]
    joined.select(*columns, "known").observe(written, F.count(F.lit(1)).alias("n")).write.partitionBy("known").parquet(root)

    sales, quarantine = (read_stored(spark, f"{root}/known={known}", SALES_SCHEMA) for known in ("true", "false"))
    if read.get["n"] != written.get["n"]:
        # Tasks that run again after a lost executor are observed twice, so count for sure.
        expected, found = product_item.agg(F.count_distinct("prod_item_id")).first()[0], sales.count() + quarantine.count()
        if expected != found:
            raise LostLinesError(f"{expected} item lines were read, but {found} written to {root}")
    return sales, quarantine


def sales_fact_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table, built anew from the three logs."""
    t = SalesTables(spark, tables_dir)
    return build_sales_fact(t.purchase, t.product_item, t.purchase_extra_info, fresh_location(spark, "sales-fact"))[0]
