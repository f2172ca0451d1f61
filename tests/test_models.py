"""Queries without a fixed answer, checked by brute force, round trips and
held-out accuracy: the approximate dashboard metrics, the refund-risk model
and the GMV forecast."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketledger.plans import forecast, quality, risk
from marketledger.plans.gmv import gmv_by_day_subsidiary
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import HISTORY_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA

from conftest import data_dir, duck_for

D = dt.date
SF = "sf0.01"


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir(SF))


# ---- approximate metrics ---------------------------------------------------------


@pytest.mark.parametrize("job,group", [
    (quality.approx_distinct_buyers_per_day_job, "transaction_date"),
    (quality.approx_distinct_buyers_per_producer_job, "producer_id"),
])
def test_approx_distinct_buyers_within_five_percent(spark, duck, job, group):
    exact = dict(duck.execute(
        f"SELECT {group}, COUNT(DISTINCT buyer_id) FROM purchase WHERE {group} IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in job(spark, data_dir(SF)).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n), (k, got[k], n)


def test_approx_quantiles_within_rank_error(spark, duck):
    values = [r[0] for r in duck.execute(
        "SELECT purchase_value FROM product_item WHERE purchase_value IS NOT NULL ORDER BY 1"
    ).fetchall()]
    n = len(values)
    got = {r[0]: r[1] for r in quality.approx_purchase_value_quantiles_job(spark, data_dir(SF)).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        # The value's rank range must reach within 1% of the target rank.
        assert below / n - 0.01 <= q <= at_or_below / n + 0.01, (q, v, below / n, at_or_below / n)


def test_top_products_equal_exact_counts(spark, duck):
    exact = duck.execute(
        "SELECT product_id, COUNT(*) FROM product_item GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 20"
    ).fetchall()
    got = [tuple(r) for r in quality.approx_top_products_job(spark, data_dir(SF)).collect()]
    assert got == [tuple(r) for r in exact]


# ---- refund risk -----------------------------------------------------------------


def test_risk_scores_exactly_the_newly_approved(spark, duck):
    expected = {r[0] for r in duck.execute("""
        WITH cur AS (SELECT purchase_id, arg_max(purchase_status, transaction_datetime) AS status
                     FROM purchase GROUP BY 1),
             ok AS (SELECT purchase_id, MIN(transaction_datetime) AS at FROM purchase
                    WHERE purchase_status = 'APROVADA' GROUP BY 1),
             lim AS (SELECT MAX(transaction_datetime) - INTERVAL 60 DAY AS t FROM purchase)
        SELECT ok.purchase_id FROM ok JOIN cur USING (purchase_id), lim
        WHERE cur.status = 'APROVADA' AND ok.at >= lim.t
    """).fetchall()}
    scored = risk.refund_risk_score_job(spark, data_dir(SF)).collect()
    assert {r.purchase_id for r in scored} == expected
    assert len(scored) == len(expected)
    assert all(0.0 <= r.refund_probability <= 1.0 for r in scored)


def planted_logs(spark):
    """Made-up logs with a planted effect: producer 1 reverses most of its
    purchases, producer 2 few. Each purchase is approved on its order day;
    reversed ones get a refund version 20 days later. The log ends in 2024,
    so every outcome is known except three purchases approved at the end."""
    p, i, e = [], [], []
    start = dt.datetime(2023, 1, 1, 12)
    for k in range(600):
        pid = 10_000 + k
        producer = 1 if k % 2 else 2
        approved = start + dt.timedelta(hours=7 * k)
        reversed_ = (k * 7919) % 100 < (80 if producer == 1 else 10)
        p.append((approved, approved.date(), pid, 5_000 + k % 97, pid, approved.date(), approved.date(), producer, "APROVADA"))
        if reversed_:
            later = approved + dt.timedelta(days=20)
            status = "REEMBOLSADA" if k % 3 else "CHARGEBACK"
            p.append((later, later.date(), pid, 5_000 + k % 97, pid, approved.date(), approved.date(), producer, status))
        i.append((approved, approved.date(), pid, pid, 70 + k % 5, 1, Decimal(10 + k % 13)))
        e.append((approved, approved.date(), pid, "nacional" if k % 4 else "internacional"))
    end = dt.datetime(2024, 6, 1)
    for k in range(3):
        pid = 90_000 + k
        p.append((end, end.date(), pid, 1, pid, end.date(), end.date(), 1 + k % 2, "APROVADA"))
        i.append((end, end.date(), pid, pid, 70, 1, Decimal(10)))
    return (
        spark.createDataFrame(p, PURCHASE_SCHEMA),
        spark.createDataFrame(i, PRODUCT_ITEM_SCHEMA),
        spark.createDataFrame(e, PURCHASE_EXTRA_INFO_SCHEMA),
    )


def test_risk_scores_are_plain_arithmetic(spark):
    features = risk.purchase_features(*planted_logs(spark))
    model, scored = risk.train_and_score(features)
    assert "UDF" not in scored._jdf.queryExecution().toString()
    known = features.where(F.col("label").isNotNull())
    rows = risk.with_producer_rate(features, known).where("newly_approved")
    expected = {r.purchase_id: r.probability[1] for r in model.transform(rows).collect()}
    assert {r.purchase_id: r.refund_probability for r in scored.collect()} == pytest.approx(expected)


def test_risk_model_learns_a_planted_effect(spark):
    p, i, e = planted_logs(spark)
    features = risk.purchase_features(p, i, e)
    assert risk.holdout_auc(features) > 0.75
    scored = {r.purchase_id: r.refund_probability for r in risk.refund_risk_score(p, i, e).collect()}
    assert set(scored) == {90_000, 90_001, 90_002}
    # Producer 1 (purchases 90_000 and 90_002) is the risky one.
    assert scored[90_000] > scored[90_001] and scored[90_002] > scored[90_001]


def test_risk_features_ignore_what_happens_after_approval(spark):
    """A refund version must not change the features of its purchase."""
    p, i, e = planted_logs(spark)
    before_refunds = p.where(F.col("purchase_status") == "APROVADA")
    cols = ["purchase_id"] + [c for c in risk.FEATURES if c != "producer_reversal_rate"]
    a = risk.purchase_features(p, i, e).select(*cols)
    b = risk.purchase_features(before_refunds, i, e).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# ---- forecast ----------------------------------------------------------------------


def test_forecast_reproduces_a_weekly_series(spark):
    """A series that depends only on the weekday forecasts itself exactly."""
    bases = {"nacional": 100, "internacional": 10, "latam": 1}
    first = D(2023, 1, 2)
    rows = []
    for n in range(8 * 7):
        day = first + dt.timedelta(days=n)
        for sub, base in bases.items():
            gmv = Decimal(base * (day.isoweekday() + 1))
            rows.append((day, sub, gmv, f"{day.isoformat()}_{sub}"))
    series = spark.createDataFrame(rows, HISTORY_SCHEMA)
    last = first + dt.timedelta(days=8 * 7 - 1)
    got = forecast.seasonal_forecast(series, horizon=14, weeks=4, last_day=last).collect()
    assert len(got) == 14 * len(bases)
    for r in got:
        assert r.forecast_gmv == pytest.approx(bases[r.subsidiary] * (r.forecast_date.isoweekday() + 1))
        assert last < r.forecast_date <= last + dt.timedelta(days=14)
        assert r.history_days == 4


def test_forecast_starts_after_last_complete_day(spark):
    t = SalesTables(spark, data_dir(SF))
    out = forecast.daily_gmv_forecast_job(spark, data_dir(SF))
    days = sorted({r.forecast_date for r in out.select("forecast_date").collect()})
    assert len(days) == 28
    assert days == [days[0] + dt.timedelta(days=n) for n in range(28)]
    last_order = t.purchase.agg(F.max("order_date")).collect()[0][0]
    assert days[0] <= last_order + dt.timedelta(days=1)
    series = forecast.refreshed_series(gmv_by_day_subsidiary(t.purchase, t.product_item, t.purchase_extra_info), t.gmv_history)
    recent = series.where(F.col("transaction_date").between(days[0] - dt.timedelta(days=56), days[0] - dt.timedelta(days=1)))
    known = {r.subsidiary for r in recent.where("subsidiary IS NOT NULL AND daily_gmv IS NOT NULL").collect()}
    assert {r.subsidiary for r in out.select("subsidiary").distinct().collect()} == known


def test_backtest_error_is_finite(spark):
    first = D(2023, 1, 2)
    rows = [
        (first + dt.timedelta(days=n), "nacional", Decimal(100 + (n % 7) * 10 + (n % 3)), None)
        for n in range(120)
    ]
    series = spark.createDataFrame(rows, HISTORY_SCHEMA)
    r = forecast.backtest_error(series, first + dt.timedelta(days=89), horizon=28).collect()[0]
    assert r.points == 28
    assert 0.0 <= r.mape < 0.05
