"""Streaming jobs against their batch counterparts.

Small hand-built logs (versioned purchases, a re-delivered row, a purchase
without items, a NULL item value, an item of an unknown purchase, a switched
subsidiary) are staged as several files per log, so the file streams see
several micro-batches with rows of one purchase spread over them. Each stream
runs to completion and must equal the batch job over all rows; a restart from
the checkpoint must land on the same result; and days that a lateness allowance
made final must be right, with state that stays level.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from marketledger.operators.quality import purchase_rules, quarantined
from marketledger.plans import gmv, versions
from marketledger.sources.schemas import PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA
from marketledger.streaming import gmv as SG
from marketledger.streaming import tables as ST
from marketledger.streaming import watermarked as SW

from conftest import rows_of

D = dt.date
TS = dt.datetime.fromisoformat

# Made-up logs in three deliveries. Purchase 1 gets a later version with another
# buyer and one with another status, 3 has no item line, 4 is never released, and
# the last row of the second delivery comes again in the third.
PURCHASES = [
    [
        (TS("2024-04-02 09:30:00"), D(2024, 4, 2), 1, 31, 101, D(2024, 4, 2), D(2024, 4, 3), 7001, "APROVADA"),
        (TS("2024-04-04 12:00:00"), D(2024, 4, 4), 2, 32, 102, D(2024, 4, 4), None, 7002, "PENDENTE"),
    ],
    [
        (TS("2024-04-09 15:45:00"), D(2024, 4, 9), 1, 33, 101, D(2024, 4, 2), D(2024, 4, 3), 7001, "APROVADA"),
        (TS("2024-04-10 08:00:00"), D(2024, 4, 10), 5, 34, 105, D(2024, 4, 10), D(2024, 4, 11), 7003, "APROVADA"),
        (TS("2024-04-11 18:20:00"), D(2024, 4, 11), 3, 35, 103, D(2024, 4, 11), D(2024, 4, 12), 7003, "APROVADA"),
    ],
    [
        (TS("2024-04-11 18:20:00"), D(2024, 4, 11), 3, 35, 103, D(2024, 4, 11), D(2024, 4, 12), 7003, "APROVADA"),
        (TS("2024-06-01 10:10:00"), D(2024, 6, 1), 1, 33, 101, D(2024, 4, 2), D(2024, 4, 20), 7001, "REEMBOLSADA"),
        (TS("2024-06-03 11:00:00"), D(2024, 6, 3), 4, 36, 104, D(2024, 6, 3), None, 7001, "CANCELADA"),
    ],
]

# The second value of purchase 1 arrives last, item 106 belongs to a purchase that
# the purchase log never holds, and item 102 has no value.
ITEMS = [
    [
        (TS("2024-04-02 09:31:00"), D(2024, 4, 2), 1, 101, 901, 3, Decimal("12.30")),
        (TS("2024-04-10 08:01:00"), D(2024, 4, 10), 5, 105, 902, 1, Decimal("410.00")),
    ],
    [
        (TS("2024-04-04 12:01:00"), D(2024, 4, 4), 2, 102, 903, 8, None),
        (TS("2024-06-03 11:01:00"), D(2024, 6, 3), 4, 104, 902, 1, Decimal("6.50")),
        (TS("2024-05-05 05:05:00"), D(2024, 5, 5), 99, 106, 902, 1, Decimal("8.25")),
    ],
    [
        (TS("2024-05-28 16:00:00"), D(2024, 5, 28), 1, 101, 901, 3, Decimal("14.10")),
    ],
]

# Purchase 5 switches its subsidiary; 3 has a row without one.
EXTRAS = [
    [
        (TS("2024-04-03 07:00:00"), D(2024, 4, 3), 1, "nacional"),
    ],
    [
        (TS("2024-04-11 07:00:00"), D(2024, 4, 11), 5, "nacional"),
        (TS("2024-04-12 07:00:00"), D(2024, 4, 12), 3, None),
    ],
    [
        (TS("2024-04-25 07:00:00"), D(2024, 4, 25), 5, "internacional"),
        (TS("2024-04-05 07:00:00"), D(2024, 4, 5), 2, "internacional"),
    ],
]


def stage(spark, folder, schema, deliveries):
    """Append each delivery as its own file, oldest first."""
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def run(query):
    query.awaitTermination()
    assert query.exception() is None, query.exception()


def batch_logs(spark, n=3):
    def flat(deliveries):
        return [r for rows in deliveries[:n] for r in rows]

    return (
        spark.createDataFrame(flat(PURCHASES), PURCHASE_SCHEMA),
        spark.createDataFrame(flat(ITEMS), PRODUCT_ITEM_SCHEMA),
        spark.createDataFrame(flat(EXTRAS), PURCHASE_EXTRA_INFO_SCHEMA),
    )


def staged(spark, root, n=3, start=0):
    return (
        stage(spark, os.path.join(root, "purchase"), PURCHASE_SCHEMA, PURCHASES[start:n]),
        stage(spark, os.path.join(root, "product_item"), PRODUCT_ITEM_SCHEMA, ITEMS[start:n]),
        stage(spark, os.path.join(root, "purchase_extra_info"), PURCHASE_EXTRA_INFO_SCHEMA, EXTRAS[start:n]),
    )


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(a, b):
    assert sorted(rows_of(a), key=_order) == sorted(rows_of(b), key=_order)


def test_streaming_gmv_equals_batch(spark, scratch):
    p, i, e = staged(spark, os.path.join(scratch, "logs"))
    run(SG.start_streaming_gmv(spark, p, i, e, os.path.join(scratch, "work"), max_files_per_trigger=1))
    got = SG.streaming_gmv_result(spark, os.path.join(scratch, "work"))
    same_rows(got, gmv.gmv_by_day_subsidiary(*batch_logs(spark)))


def test_streaming_gmv_restart_converges(spark, scratch):
    logs, work = os.path.join(scratch, "logs"), os.path.join(scratch, "work")
    p, i, e = staged(spark, logs, n=1)
    run(SG.start_streaming_gmv(spark, p, i, e, work))
    same_rows(SG.streaming_gmv_result(spark, work), gmv.gmv_by_day_subsidiary(*batch_logs(spark, 1)))
    staged(spark, logs, n=3, start=1)
    run(SG.start_streaming_gmv(spark, p, i, e, work))
    expected = gmv.gmv_by_day_subsidiary(*batch_logs(spark))
    same_rows(SG.streaming_gmv_result(spark, work), expected)
    run(SG.start_streaming_gmv(spark, p, i, e, work))
    same_rows(SG.streaming_gmv_result(spark, work), expected)


def test_stop_inside_a_micro_batch_neither_loses_nor_repeats_rows(spark, scratch, monkeypatch):
    p, i, e = staged(spark, os.path.join(scratch, "logs"))
    work, write = os.path.join(scratch, "work"), SG.TotalsSink._write

    def failing(self, rows, name, epoch, *parts):
        if name == "totals" and epoch == 1:
            raise OSError("stopped for the test")
        write(self, rows, name, epoch, *parts)

    monkeypatch.setattr(SG.TotalsSink, "_write", failing)
    with pytest.raises(StreamingQueryException):
        SG.start_streaming_gmv(spark, p, i, e, work, max_files_per_trigger=1).awaitTermination()
    monkeypatch.setattr(SG.TotalsSink, "_write", write)
    run(SG.start_streaming_gmv(spark, p, i, e, work, max_files_per_trigger=1))
    same_rows(SG.streaming_gmv_result(spark, work), gmv.gmv_by_day_subsidiary(*batch_logs(spark)))


def test_history_follows_the_streams(spark, scratch):
    p, i, e = staged(spark, os.path.join(scratch, "logs"))
    root = os.path.join(scratch, "history")
    run(ST.start_streaming_history_refresh(spark, p, i, e, root, os.path.join(scratch, "work"), max_files_per_trigger=1))
    stored = {(r.transaction_date, r.subsidiary): r.daily_gmv for r in ST.streaming_history_result(spark, root).collect()}
    # 2024-04-02 looked complete after the first delivery and was frozen before the
    # second item value came; 2024-04-11 has no item and stays incomplete.
    assert stored[D(2024, 4, 2), "nacional"] == Decimal("12.30")
    assert stored[D(2024, 4, 11), None] is None


def test_streaming_latest_purchase_equals_batch(spark, scratch):
    p, _, _ = staged(spark, os.path.join(scratch, "logs"))
    run(ST.start_streaming_latest_purchase(spark, p, os.path.join(scratch, "work"), max_files_per_trigger=1))
    got = ST.streaming_latest_purchase_result(spark, os.path.join(scratch, "work"))
    bp, _, _ = batch_logs(spark)
    same_rows(got.select(*PURCHASE_SCHEMA.names), versions.latest_purchase(bp).select(*PURCHASE_SCHEMA.names))


def test_streaming_validation_equals_batch(spark, scratch):
    p, _, _ = staged(spark, os.path.join(scratch, "logs"))
    run(ST.start_streaming_validation(spark, p, os.path.join(scratch, "work"), max_files_per_trigger=1))
    got = ST.streaming_quarantine_result(spark, os.path.join(scratch, "work"))
    bp, _, _ = batch_logs(spark)
    same_rows(got, quarantined(bp, purchase_rules()))


def monthly_delivery(month: int):
    """Made-up rows of one month: a purchase a day, every third without an item, with a
    subsidiary row a day later."""
    first = dt.datetime(2023, 1, 1) + dt.timedelta(days=30 * month)
    times = [(30 * month + day, first + dt.timedelta(days=day, hours=9)) for day in range(30)]
    purchases = [(t, t.date(), n, 1, n, t.date(), t.date(), 500, "APROVADA") for n, t in times]
    items = [(t, t.date(), n, n, 90, 1, Decimal(n)) for n, t in times if n % 3]
    extras = [(t + dt.timedelta(days=1), t.date(), n, ("nacional", "internacional")[n % 2]) for n, t in times]
    return purchases, items, extras


def test_final_days_with_bounded_state(spark, scratch):
    """Eight months, one in each micro-batch, with a few late rows in the last one."""
    deliveries = [list(part) for part in zip(*(monthly_delivery(month) for month in range(8)))]
    purchases, items, extras = deliveries
    # On time for purchase 205, too late for purchase 10.
    items[7] = [*items[7], (TS("2023-07-28 20:00:00"), None, 205, 900, 90, 1, Decimal("0.50")), (TS("2023-01-12 20:00:00"), None, 10, 901, 90, 1, Decimal("0.25"))]
    names = ("purchase", "product_item", "purchase_extra_info")
    schemas = (PURCHASE_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA)
    folders = [stage(spark, os.path.join(scratch, name), schema, rows) for name, schema, rows in zip(names, schemas, deliveries)]
    work = os.path.join(scratch, "work")
    query = SW.start_watermarked_gmv(spark, *folders, work, max_files_per_trigger=1)
    run(query)

    held = [sum(state.numRowsTotal for state in p.stateOperators) for p in query.recentProgress if p.numInputRows]
    assert len(held) == 8 and max(held[2:]) <= 1.1 * min(held[2:])

    got = {r.transaction_date: (r.subsidiary, r.daily_gmv) for r in SW.watermarked_gmv_result(spark, work).collect()}
    assert got[D(2023, 1, 11)] == ("nacional", Decimal("10"))
    expected = {t.date(): (("nacional", "internacional")[n % 2], Decimal(n) if n % 3 else None) for month in range(8) for t, _, n, *_ in monthly_delivery(month)[0]}
    expected[TS("2023-07-25 09:00:00").date()] = ("internacional", Decimal("205.50"))
    last = max(got)
    assert last == D(2023, 8, 6)  # three allowances before the newest row
    assert got == {day: row for day, row in expected.items() if day <= last}

    run(SW.start_watermarked_gmv(spark, *folders, work, max_files_per_trigger=1))
    assert SW.watermarked_gmv_result(spark, work).count() == len(got)


def test_state_has_one_partition_per_core(spark, scratch):
    folders, partitions = staged(spark, os.path.join(scratch, "logs"), n=1), spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    assert cores != int(partitions)
    query = SW.start_watermarked_gmv(spark, *folders, os.path.join(scratch, "work"))
    run(query)
    assert {state.numShufflePartitions for p in query.recentProgress for state in p.stateOperators} == {cores}
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_a_large_batch_leaves_one_file_in_each_range_of_keys(spark, scratch, monkeypatch):
    """Made-up rows of 40 keys in 4 ranges, summed in 8 tasks; a purchase without a key still counts."""
    monkeypatch.setattr(SG, "KEYS_PER_BUCKET", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [row for n in range(40) for row in ((SG.LEFT, n, "2024-01-01", None), (SG.ITEM, n, None, Decimal(n)))]
        rows += [(SG.LEFT, None, "2024-01-02", None), (SG.ITEM, None, None, Decimal(5))]
        sink = SG.gmv_sink(spark, scratch)
        sink(spark.createDataFrame(rows, "side string, key bigint, part string, value decimal(28,2)"), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(f"{scratch}/partials").where("key IS NOT NULL").inputFiles()) == 5
    assert sorted(rows_of(sink.latest("daily_gmv"))) == [(D(2024, 1, 1), None, Decimal(780)), (D(2024, 1, 2), None, None)]
