"""The feed of GMV changes against GMV computed anew after every batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketledger.plans import change_feed, versions
from marketledger.sources.logs import SalesTables

from conftest import data_dir, rows_of


def quarters(log):
    """The log in made-up batches: a row comes in its quarter, one in five a year later."""
    late = F.pmod(F.xxhash64(*log.columns), F.lit(5)) == 0
    quarter = F.trunc("transaction_datetime", "quarter")
    return log.withColumn(change_feed.BATCH, F.when(late, F.add_months(quarter, 12)).otherwise(quarter))


def test_changes_lead_to_the_gmv_after_each_batch(spark, scratch):
    t = SalesTables(spark, data_dir("odd"))
    logs = [quarters(log).cache() for log in (t.purchase, t.product_item, t.purchase_extra_info)]
    feed = sorted(change_feed.follow_batches(*logs, f"{scratch}/gmv").collect(), key=lambda r: r.batch_month)
    batches = sorted({r.batch_month for r in feed})
    assert {r.change for r in feed} == {"insert", "update", "delete"}

    cells = {}
    for batch in batches:
        for r in (r for r in feed if r.batch_month == batch):
            cell = (r.transaction_date, r.subsidiary)
            assert (cell in cells) == (r.change != "insert") and cells.get(cell) == r.previous_gmv
            if r.change == "delete":
                del cells[cell]
            else:
                assert r.change == "insert" or r.daily_gmv != r.previous_gmv
                cells[cell] = r.daily_gmv
        if batch in (batches[2], batches[len(batches) // 2], batches[-1]):
            arrived = [log.where(F.col(change_feed.BATCH) <= F.lit(batch)).drop(change_feed.BATCH) for log in logs]
            assert {(r[0], r[1]): r[2] for r in versions.version_aware_gmv(*arrived).collect()} == cells
    stored = change_feed.stored_gmv(spark, f"{scratch}/gmv")
    assert sorted(rows_of(stored), key=str) == sorted(rows_of(versions.version_aware_gmv(t.purchase, t.product_item, t.purchase_extra_info)), key=str)


def test_only_changed_days_are_written(spark, scratch):
    schema = "transaction_date date, subsidiary string, change string, daily_gmv decimal(28,2)"

    def batch(*rows):
        return spark.createDataFrame([(dt.date(2023, 1, day), "nacional", change, value) for day, change, value in rows], schema)

    root = f"{scratch}/gmv"
    change_feed.apply_changes(batch((1, "insert", Decimal(1)), (2, "insert", Decimal(2))), root)
    first = {f for f in spark.read.parquet(root).inputFiles() if "2023-01-01" in f}
    change_feed.apply_changes(batch((2, "delete", None)), root)
    assert first < set(spark.read.parquet(root).inputFiles())
    assert [r.transaction_date.day for r in change_feed.stored_gmv(spark, root).collect()] == [1]
