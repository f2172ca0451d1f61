"""Log readers: a file that lacks a declared column is an error, wherever it lies."""

from __future__ import annotations

import os

import pytest

from marketledger.plans.risk import purchase_features
from marketledger.sources import logs
from marketledger.sources.schemas import PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA

from conftest import data_dir

READERS = {
    "purchase": (logs.read_purchase, "purchase_status"),
    "product_item": (logs.read_product_item, "purchase_value"),
    "purchase_extra_info": (logs.read_purchase_extra_info, "subsidiary"),
}


@pytest.mark.parametrize("name", READERS)
def test_one_file_without_a_column(spark, scratch, name):
    read, column = READERS[name]
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    folder = os.path.join(scratch, "with space")
    rows.coalesce(1).write.parquet(folder)
    rows.coalesce(1).write.mode("append").parquet(folder)
    assert read(spark, folder).count() == 2 * rows.count()
    rows.drop(column).coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(logs.SchemaMismatchError, match=column):
        read(spark, folder)


def test_later_purchases_change_no_feature(spark):
    # Made-up log: buyer 5 buys on three days.
    def features(n):
        days = [f"2024-0{m}-01" for m in range(1, 4)][:n]
        rows = ", ".join(f"(timestamp_ntz'{d} 10:00:00', date'{d}', {i}L, 5L, {i}L, date'{d}', date'{d}', 7L, 'APROVADA')" for i, d in enumerate(days))
        purchase = spark.sql(f"SELECT * FROM VALUES {rows} AS t({', '.join(PURCHASE_SCHEMA.names)})")
        empty = [spark.createDataFrame([], s) for s in (PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA)]
        found = purchase_features(purchase, *empty).collect()
        return {r.purchase_id: r.log_buyer_purchases for r in found}

    two, three = features(2), features(3)
    assert two == {k: three[k] for k in two} and three[0] < three[1] < three[2]
