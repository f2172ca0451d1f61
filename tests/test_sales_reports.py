"""The clean sales table, products bought together and the forecast's backtest."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketledger.plans import baskets, forecast, reconciliation, refund_timing, sales_cube, sales_fact
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import PRODUCT_ITEM_SCHEMA, PURCHASE_SCHEMA

from conftest import data_dir, rows_of


def built(spark, scratch, purchase=None, extra=None):
    t = SalesTables(spark, data_dir("odd"))
    return sales_fact.build_sales_fact(purchase or t.purchase, t.product_item, extra or t.purchase_extra_info, f"{scratch}/sales")


def test_every_line_is_sold_or_quarantined(spark, scratch):
    sales, quarantine = built(spark, scratch)
    t = SalesTables(spark, data_dir("odd"))
    assert quarantine.count() > 0
    assert sales.count() + quarantine.count() == t.product_item.select("prod_item_id").distinct().count()
    assert quarantine.join(t.purchase, "purchase_id", "left_semi").isEmpty()
    assert {r[0] for r in sales.select("subsidiary").distinct().collect()} == {"nacional", "internacional", None}


def test_spelling_does_not_matter(spark, scratch):
    t = SalesTables(spark, data_dir("odd"))
    shouted = t.purchase.withColumn("purchase_status", F.concat(F.lit("  "), F.lower("purchase_status"), F.lit(" ")))
    respelt = t.purchase_extra_info.withColumn("subsidiary", F.concat(F.upper("subsidiary"), F.lit("   ")))
    as_is, changed = built(spark, scratch)[0], built(spark, f"{scratch}/again", shouted, respelt)[0]
    assert sorted(rows_of(as_is), key=str) == sorted(rows_of(changed), key=str)


def test_a_lost_line_fails_the_build(spark, scratch, monkeypatch):
    whole = sales_fact.sales_lines
    monkeypatch.setattr(sales_fact, "sales_lines", lambda *tables: whole(*tables).where("prod_item_id % 1000 != 1"))
    with pytest.raises(sales_fact.LostLinesError):
        built(spark, scratch)


def test_pairs_of_a_very_large_purchase(spark):
    """One made-up purchase of 230 products in blocks of 50, among small ones."""
    bought = {0: range(230), 1: [3], 2: [3, 5], 3: [5, 3, 400], 4: [400, 401]}
    lines = [(purchase, product) for purchase, products in bought.items() for product in products]
    lines += [(2, 3)]  # another line of the same product
    at = dt.datetime(2023, 1, 1)
    rows = [(at, at.date(), purchase, n, product, 1, Decimal(1)) for n, (purchase, product) in enumerate(lines)]
    got = baskets.bought_together(spark.createDataFrame(rows, PRODUCT_ITEM_SCHEMA), block=50).collect()

    single = Counter(product for products in bought.values() for product in set(products))
    pairs = Counter(pair for products in bought.values() for pair in combinations(sorted(set(products)), 2))
    expected = {(a, b, n, single[a], single[b], n * len(bought) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_forecast_beats_last_week(spark):
    rows = forecast.forecast_accuracy_job(spark, data_dir("sf0.01")).collect()
    days = {r.transaction_date for r in rows}
    assert len(days) == 112 and len(rows) == 112 * len({r.subsidiary for r in rows})
    actual = [float(r.actual_gmv) for r in rows]
    error = {name: sum((float(r[name]) - a) ** 2 for r, a in zip(rows, actual)) for name in ("forecast_gmv", "naive_gmv")}
    assert error["forecast_gmv"] <= error["naive_gmv"]


def test_forecast_sees_nothing_of_its_fold(spark):
    """Changing all that was recorded later leaves the first fold's forecast as it is."""
    t = SalesTables(spark, data_dir("sf0.001"))
    first = dt.date(2023, 9, 11)

    def forecasts(item, history):
        rows = forecast.forecast_accuracy(t.purchase, item, t.purchase_extra_info, history, first, folds=1)
        return {(r.transaction_date, r.subsidiary): (r.naive_gmv, round(r.forecast_gmv, 6)) for r in rows.collect()}

    later = F.col("transaction_datetime") >= F.lit(first).cast("timestamp_ntz")
    item = t.product_item.withColumn("purchase_value", F.when(later, F.lit(Decimal("1000000.00"))).otherwise(F.col("purchase_value")))
    history = t.gmv_history.where(F.col("transaction_date") < F.lit(first))
    assert forecasts(item, history) == forecasts(t.product_item, t.gmv_history)


def test_differences_lead_from_gmv_to_revenue(spark):
    rows = reconciliation.gmv_revenue_reconciliation_job(spark, data_dir("odd")).collect()
    assert rows and any(r.other_month for r in rows)
    for r in rows:
        assert r.gmv + r.gmv_versions + r.not_approved + r.other_lines + r.other_month + r.revenue_versions == r.revenue


def test_every_level_of_the_cube_adds_up(spark):
    cells = sales_cube.sales_cube_job(spark, data_dir("odd")).collect()
    total = next(r for r in cells if not (r.by_month or r.by_producer or r.by_subsidiary))
    levels = {(r.by_month, r.by_producer, r.by_subsidiary) for r in cells}
    assert len(levels) == 8
    for level in levels:
        own = [r for r in cells if (r.by_month, r.by_producer, r.by_subsidiary) == level]
        assert sum(r.purchases for r in own) == total.purchases
        assert sum(r.sales_value or 0 for r in own) == total.sales_value
        assert max(r.buyers for r in own) <= total.buyers <= sum(r.buyers for r in own)


def test_refunds_are_weighed_by_the_purchases_still_watched(spark):
    """Made-up purchases: one taken back after a day, one after three, one bought later."""
    start = dt.datetime(2023, 1, 1)
    steps = [(1, 0, "APROVADA"), (1, 1, "CHARGEBACK"), (2, 0, "APROVADA"), (2, 3, "REEMBOLSADA"), (3, 2, "APROVADA"), (4, 3, "REEMBOLSADA"), (2, 3, "REEMBOLSADA")]
    log = []
    for purchase, day, status in steps:
        values = {"transaction_datetime": start + dt.timedelta(days=day), "purchase_id": purchase, "purchase_status": status}
        log.append(tuple(values.get(name) for name in PURCHASE_SCHEMA.names))
    got = refund_timing.refund_timing(spark.createDataFrame(log, PURCHASE_SCHEMA)).collect()
    assert [(r.age_days, r.at_risk, r.taken_back, round(r.share_taken_back, 9)) for r in sorted(got)] == [(1, 3, 1, round(1 / 3, 9)), (3, 1, 1, 1.0)]
