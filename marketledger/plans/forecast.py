"""Daily GMV forecast per subsidiary.

The series is the history as a refresh would leave it now: stored rows of
complete days, fresh GMV for new and incomplete days (computed without
writing). The forecast starts the day after the last complete day and uses
a weekly seasonal profile: for each subsidiary and weekday, the mean GMV of
that weekday over the preceding ``weeks`` weeks is the estimate for every
later day with that weekday.

Everything is one aggregation over a bounded window of days plus a join
with a generated calendar, all per subsidiary: sizes depend on the number of
subsidiaries and the horizon, not on the logs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.columns import before, is_incomplete
from marketledger.operators.versions import VERSION_TIME
from marketledger.plans.gmv import gmv_by_day_subsidiary
from marketledger.plans.history import day_summary, days_to_write
from marketledger.session import materialize
from marketledger.sources.history import with_pk
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import MONEY_SUM

DAY = "transaction_date"


def refreshed_series(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The history a refresh would produce, without writing it."""
    decided = days_to_write(incoming, stored).select(DAY)
    kept = stored.join(decided, DAY, "left_anti")
    fresh = with_pk(incoming.join(decided, DAY, "left_semi"))
    return kept.unionByName(fresh)


def last_complete_day(series: DataFrame, last_order_day: DataFrame | None = None) -> DataFrame:
    """One row: the latest day whose rows all carry a subsidiary and a value,
    no later than the last order day when given (after it only late versions
    arrive, so days are sparse rather than representative)."""
    complete = day_summary(series).where(F.col("incomplete_rows") == 0)
    if last_order_day is not None:
        complete = complete.where(F.col(DAY) <= last_order_day.select("last_order").scalar())
    return complete.agg(F.max(DAY).alias("last_day"))


def seasonal_forecast(
    series: DataFrame, horizon: int = 28, weeks: int = 8, last_day=None, last_order_day=None
) -> DataFrame:
    """(subsidiary, forecast_date, forecast_gmv, history_days) per subsidiary
    for ``horizon`` days after ``last_day`` (default: last complete day)."""
    clean = series.where(~is_incomplete())
    if last_day is None:
        bounds = last_complete_day(series, last_order_day)
    else:
        bounds = series.sparkSession.createDataFrame([(last_day,)], "last_day date")
    last = bounds.select("last_day").scalar()
    window = clean.where((F.col(DAY) <= last) & (F.col(DAY) > F.date_sub(last, 7 * weeks)))
    profile = window.groupBy("subsidiary", F.dayofweek(DAY).alias("weekday")).agg(
        F.avg(F.col("daily_gmv").cast("double")).alias("forecast_gmv"),
        F.count(F.lit(1)).alias("history_days"),
    )
    calendar = bounds.select(
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return calendar.join(profile, "weekday").select(
        "subsidiary", "forecast_date", "forecast_gmv", "history_days"
    )


def daily_gmv_forecast(purchase, product_item, extra, stored, horizon: int = 28) -> DataFrame:
    """Forecast per subsidiary for ``horizon`` days after the last complete day."""
    series = materialize(refreshed_series(gmv_by_day_subsidiary(purchase, product_item, extra), stored), "gmv-series")
    last_order = purchase.agg(F.max("order_date").alias("last_order"))
    return seasonal_forecast(series, horizon, last_order_day=last_order)


def backtest_error(series: DataFrame, cutoff: dt.date, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Mean absolute percentage error of the forecast made at ``cutoff``
    against the actual values of the following ``horizon`` days."""
    past = series.where(F.col(DAY) <= F.lit(cutoff))
    fc = seasonal_forecast(past, horizon, weeks, last_day=cutoff)
    actual = series.where(~is_incomplete()).select(
        F.col(DAY).alias("forecast_date"), "subsidiary", F.col("daily_gmv").cast("double").alias("actual")
    )
    joined = fc.join(actual, ["forecast_date", "subsidiary"]).where(F.col("actual") > 0)
    return joined.agg(
        F.avg(F.abs(F.col("forecast_gmv") - F.col("actual")) / F.col("actual")).alias("mape"),
        F.count(F.lit(1)).alias("points"),
    )


def forecast_accuracy(
    purchase: DataFrame, product_item: DataFrame, extra: DataFrame, stored: DataFrame, first: dt.date, folds: int = 4, horizon: int = 28, weeks: int = 8
) -> DataFrame:
    """Actual, forecast and naive GMV for ``folds`` times ``horizon`` days from ``first`` on.

    Each fold is forecast from the history and logs as they were before its first day. The
    naive forecast repeats the week before the fold. A subsidiary without rows counts as 0.
    """
    logs = (purchase, product_item, extra)
    forecasts = []
    for fold in range(folds):
        start = first + dt.timedelta(days=horizon * fold)
        recent = (F.col(DAY) < F.lit(start)) & (F.col(DAY) >= F.lit(start - dt.timedelta(weeks=weeks)))
        bought, items, booked = (log.where(before(VERSION_TIME, dt.datetime.combine(start, dt.time()))) for log in logs)
        known = materialize(gmv_by_day_subsidiary(bought.where(recent), items, booked), "known-gmv")
        series = refreshed_series(known, stored.where(recent))
        forecast = seasonal_forecast(series, horizon, weeks, last_day=start - dt.timedelta(days=1))
        last_week = known.where(F.col(DAY) >= F.lit(start - dt.timedelta(weeks=1)))
        repeated = F.explode(F.sequence(F.date_add(DAY, 7), F.lit(start + dt.timedelta(days=horizon - 1)), F.expr("INTERVAL 7 DAYS")))
        naive = last_week.select("subsidiary", repeated.alias(DAY), F.col("daily_gmv").alias("naive_gmv"))
        forecasts.append(naive.join(forecast.withColumnRenamed("forecast_date", DAY), ["subsidiary", DAY], "full_outer"))
    predicted = reduce(DataFrame.unionByName, forecasts)

    last = first + dt.timedelta(days=horizon * folds - 1)
    actual = gmv_by_day_subsidiary(purchase.where(F.col(DAY).between(F.lit(first), F.lit(last))), product_item, extra)
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    rows = extra.where(F.col("subsidiary").isNotNull()).select("subsidiary").distinct().select(days.alias(DAY), "subsidiary")
    rows = rows.join(actual, [DAY, "subsidiary"], "left").join(predicted, [DAY, "subsidiary"], "left")
    money = [F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(name) for c, name in (("daily_gmv", "actual_gmv"), ("naive_gmv", "naive_gmv"))]
    return rows.select(DAY, "subsidiary", *money, F.coalesce("forecast_gmv", F.lit(0.0)).alias("forecast_gmv"))


def forecast_accuracy_job(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2023, 9, 11)) -> DataFrame:
    """Backtest of the daily GMV forecast over the last 16 weeks of 2023."""
    t = SalesTables(spark, tables_dir)
    return forecast_accuracy(t.purchase, t.product_item, t.purchase_extra_info, t.gmv_history, first)


def daily_gmv_forecast_job(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Four-week daily GMV forecast per subsidiary."""
    t = SalesTables(spark, tables_dir)
    return daily_gmv_forecast(t.purchase, t.product_item, t.purchase_extra_info, t.gmv_history, horizon)
