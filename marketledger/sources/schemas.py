"""Declared schemas of the three sales change logs and of the daily GMV history.

Every reader applies these schemas instead of inferring types, so a file whose
column cannot be read as the declared type fails the read instead of turning
into NULLs downstream. Money is an exact decimal end to end.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sum of MONEY values: Spark widens decimal(18,2) by ten digits for SUM.
MONEY_SUM = T.DecimalType(28, 2)
# Sum of MONEY_SUM values (monthly totals, running totals).
MONEY_TOTAL = T.DecimalType(38, 2)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("purchase_status", T.StringType()),
    ]
)

PRODUCT_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.LongType()),
        T.StructField("purchase_value", MONEY),
    ]
)

PURCHASE_EXTRA_INFO_SCHEMA = T.StructType(
    [
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("subsidiary", T.StringType()),
    ]
)

GMV_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("daily_gmv", MONEY_SUM),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("daily_gmv", MONEY_SUM),
        T.StructField("pk", T.StringType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

LOG_SCHEMAS = {
    "purchase": PURCHASE_SCHEMA,
    "product_item": PRODUCT_ITEM_SCHEMA,
    "purchase_extra_info": PURCHASE_EXTRA_INFO_SCHEMA,
}

# Version key of each log: a later row with the same key supersedes an earlier one.
LOG_VERSION_KEYS = {
    "purchase": "purchase_id",
    "product_item": "prod_item_id",
    "purchase_extra_info": "purchase_id",
}
