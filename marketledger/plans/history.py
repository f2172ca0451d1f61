"""Loading daily GMV into the day-partitioned history.

Refresh rules, per incoming day (NULL days are never stored):

* not stored -> insert its incoming rows;
* stored with any row lacking a subsidiary or a value (incomplete) -> replace
  the whole day, complete rows included, by its incoming rows;
* stored and complete -> frozen: keep the stored rows, whatever comes in.

Stored days without incoming rows are untouched. The decision is one left
join of the incoming days onto a per-day summary of the stored history (both
one row per day, so the join is small and adaptive execution broadcasts it
once sizes are measured). The rows to write are selected by a semi-join on
the decided days, and all of them go out in one dynamic-partition-overwrite
write: frozen and untouched days keep their files.

Rerunning a refresh is safe. A day written by an earlier (complete or
interrupted) run holds its incoming rows; if they are complete the day is now
frozen with exactly those rows, otherwise it is rewritten with the same rows.
Days the earlier run did not reach are still in their old state and get the
decision they would have had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import before, is_incomplete, to_date, to_instant
from marketledger.plans.gmv import GMV_ROWS_SQL, gmv_by_day_subsidiary, gmv_rows_sql, rows_of_day
from marketledger.session import materialize
from marketledger.sources.history import read_history, with_pk, write_days
from marketledger.sources.logs import SalesTables
from marketledger.sources.schemas import HISTORY_COLUMNS, MONEY_SUM

DAY = "transaction_date"
INSERT = "insert"
REPAIR = "repair"

# Reference SQL: days of the stored history holding an incomplete row.
INCOMPLETE_DAYS_SQL = """
SELECT transaction_date,
       COUNT(*) FILTER (WHERE subsidiary IS NULL OR daily_gmv IS NULL) AS incomplete_rows,
       COUNT(*) AS total_rows
FROM gmv_history
GROUP BY transaction_date
HAVING COUNT(*) FILTER (WHERE subsidiary IS NULL OR daily_gmv IS NULL) > 0
"""


# Reference SQL: the refresh decision for fresh GMV against gmv_history.
DAYS_TO_WRITE_SQL = (
    "WITH inc AS (SELECT DISTINCT transaction_date FROM (" + GMV_ROWS_SQL + ") g "
    "WHERE transaction_date IS NOT NULL), "
    "sd AS (SELECT transaction_date, bool_or(subsidiary IS NULL OR daily_gmv IS NULL) AS open "
    "FROM gmv_history GROUP BY transaction_date) "
    "SELECT inc.transaction_date, CASE WHEN sd.transaction_date IS NULL THEN 'insert' "
    "ELSE 'repair' END AS action FROM inc LEFT JOIN sd USING (transaction_date) "
    "WHERE sd.transaction_date IS NULL OR sd.open"
)

# Reference SQL: fresh GMV days not stored yet.
NEW_DAYS_SQL = "SELECT transaction_date FROM (" + DAYS_TO_WRITE_SQL + ") d WHERE action = 'insert'"

# Reference SQL: fresh GMV days stored as incomplete.
REPAIR_DAYS_SQL = "SELECT transaction_date FROM (" + DAYS_TO_WRITE_SQL + ") d WHERE action = 'repair'"

# Reference SQL: the history after refreshing gmv_history with fresh GMV.
REFRESHED_HISTORY_SQL = (
    "WITH w AS (" + DAYS_TO_WRITE_SQL + ") "
    "SELECT transaction_date, subsidiary, daily_gmv, pk FROM gmv_history "
    "WHERE transaction_date NOT IN (SELECT transaction_date FROM w) "
    "UNION ALL SELECT transaction_date, subsidiary, daily_gmv, "
    "concat_ws('_', strftime(transaction_date, '%Y-%m-%d'), subsidiary) AS pk FROM ("
    + GMV_ROWS_SQL
    + ") g WHERE transaction_date IN (SELECT transaction_date FROM w)"
)

# Reference SQL: a history backfilled from fresh GMV into an empty store.
INITIAL_LOAD_SQL = (
    "SELECT transaction_date, subsidiary, daily_gmv, "
    "concat_ws('_', strftime(transaction_date, '%Y-%m-%d'), subsidiary) AS pk FROM ("
    + GMV_ROWS_SQL
    + ") g WHERE transaction_date IS NOT NULL"
)

# Reference SQL: gmv_history with day 2023-01-15 replaced by fresh GMV rows of that day.
REPLACE_DAY_SQL = (
    "WITH d AS (SELECT transaction_date, subsidiary, daily_gmv, "
    "concat_ws('_', strftime(transaction_date, '%Y-%m-%d'), subsidiary) AS pk FROM ("
    + GMV_ROWS_SQL
    + ") g WHERE transaction_date = DATE '2023-01-15') "
    "SELECT * FROM gmv_history WHERE transaction_date <> DATE '2023-01-15' "
    "OR NOT EXISTS (SELECT 1 FROM d) UNION ALL SELECT * FROM d"
)

# Reference SQL: frozen stored days that disagree with fresh GMV.
HISTORY_DRIFT_SQL = (
    "WITH r AS (" + GMV_ROWS_SQL + "), "
    "f AS (SELECT transaction_date FROM gmv_history GROUP BY transaction_date "
    "HAVING NOT bool_or(subsidiary IS NULL OR daily_gmv IS NULL) "
    "AND transaction_date IN (SELECT transaction_date FROM r)), "
    "s AS (SELECT * FROM gmv_history WHERE transaction_date IN (SELECT transaction_date FROM f)), "
    "rr AS (SELECT * FROM r WHERE transaction_date IN (SELECT transaction_date FROM f)) "
    "SELECT coalesce(s.transaction_date, rr.transaction_date) AS transaction_date, "
    "CASE WHEN s.transaction_date IS NOT NULL THEN s.subsidiary ELSE rr.subsidiary END AS subsidiary, "
    "s.daily_gmv AS stored_gmv, rr.daily_gmv AS recomputed_gmv, "
    "s.transaction_date IS NOT NULL AS in_stored, rr.transaction_date IS NOT NULL AS in_recomputed "
    "FROM s FULL OUTER JOIN rr ON s.transaction_date = rr.transaction_date "
    "AND s.subsidiary IS NOT DISTINCT FROM rr.subsidiary "
    "WHERE s.daily_gmv IS DISTINCT FROM rr.daily_gmv OR s.transaction_date IS NULL "
    "OR rr.transaction_date IS NULL"
)

# Reference SQL: the stored history in ascending day and subsidiary order.
HISTORY_SORTED_SQL = (
    "SELECT * FROM gmv_history ORDER BY transaction_date ASC NULLS FIRST, subsidiary ASC NULLS FIRST"
)

# Reference SQL: the stored history as a whole.
HISTORY_ROWS_SQL = "SELECT * FROM gmv_history"

# Reference SQL: the two subsidiary rows with the largest GMV per stored day.
TOP_SUBSIDIARIES_PER_DAY_SQL = (
    "SELECT transaction_date, subsidiary, daily_gmv FROM (SELECT *, ROW_NUMBER() OVER ("
    "PARTITION BY transaction_date ORDER BY daily_gmv DESC NULLS LAST, subsidiary ASC NULLS LAST"
    ") AS rn FROM gmv_history) t WHERE rn <= 2"
)

# Reference SQL: backfill from the logs cut at 2022-07-01 00:00, then refresh
# with the full logs.
BACKFILL_THEN_REFRESH_SQL = (
    "WITH pc AS (SELECT * FROM purchase WHERE transaction_datetime < TIMESTAMP '2022-07-01 00:00:00'), "
    "ic AS (SELECT * FROM product_item WHERE transaction_datetime < TIMESTAMP '2022-07-01 00:00:00'), "
    "ec AS (SELECT * FROM purchase_extra_info "
    "WHERE transaction_datetime < TIMESTAMP '2022-07-01 00:00:00'), "
    "st AS (SELECT transaction_date, subsidiary, daily_gmv, "
    "concat_ws('_', strftime(transaction_date, '%Y-%m-%d'), subsidiary) AS pk FROM ("
    + gmv_rows_sql("pc", "ic", "ec")
    + ") b WHERE transaction_date IS NOT NULL), "
    "inc AS (SELECT * FROM (" + GMV_ROWS_SQL + ") f WHERE transaction_date IS NOT NULL), "
    "sd AS (SELECT transaction_date, bool_or(subsidiary IS NULL OR daily_gmv IS NULL) AS open "
    "FROM st GROUP BY transaction_date), "
    "w AS (SELECT DISTINCT inc.transaction_date FROM inc LEFT JOIN sd USING (transaction_date) "
    "WHERE sd.transaction_date IS NULL OR sd.open) "
    "SELECT * FROM st WHERE transaction_date NOT IN (SELECT transaction_date FROM w) "
    "UNION ALL SELECT transaction_date, subsidiary, daily_gmv, "
    "concat_ws('_', strftime(transaction_date, '%Y-%m-%d'), subsidiary) FROM inc "
    "WHERE transaction_date IN (SELECT transaction_date FROM w)"
)


def day_summary(stored: DataFrame) -> DataFrame:
    """Per stored day: number of incomplete rows and of all rows."""
    return stored.groupBy(DAY).agg(
        F.count(F.when(is_incomplete(), F.lit(1))).alias("incomplete_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def incomplete_days(stored: DataFrame) -> DataFrame:
    """Stored days with at least one incomplete row."""
    return day_summary(stored).where(F.col("incomplete_rows") > 0)


def incoming_days(incoming: DataFrame) -> DataFrame:
    """Distinct non-NULL days of the incoming GMV rows."""
    return incoming.where(F.col(DAY).isNotNull()).select(DAY).distinct()


def days_to_write(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """(transaction_date, action): incoming days to insert or to repair."""
    summary = day_summary(stored).select(DAY, (F.col("incomplete_rows") > 0).alias("_open"))
    action = F.when(F.col("_open").isNull(), F.lit(INSERT)).when(F.col("_open"), F.lit(REPAIR))
    return (
        incoming_days(incoming)
        .join(summary, DAY, "left")
        .select(DAY, action.alias("action"))
        .where(F.col("action").isNotNull())
    )


def new_days(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming days the history does not hold yet."""
    return incoming_days(incoming).join(stored.select(DAY), DAY, "left_anti")


def repair_days(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming days the history holds as incomplete."""
    return incoming_days(incoming).join(incomplete_days(stored).select(DAY), DAY, "left_semi")


def rows_to_write(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows of the days to insert or repair, with their ``pk``."""
    days = days_to_write(incoming, stored).select(DAY)
    return with_pk(incoming.join(days, DAY, "left_semi"))


def backfill(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Write every incoming day (initial load) and return the history read back.

    Days already stored at ``root`` are replaced only where the input holds
    them; other stored days stay as they were.
    """
    write_days(with_pk(incoming), root)
    return read_history(spark, root)


def refresh(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Incremental load of ``incoming`` GMV into the history at ``root``.

    A missing ``root`` reads as an empty history, so the first refresh
    inserts every day. Days that stay incomplete are rewritten on every run.
    Returns the whole history read back
    after the write.
    """
    stored = read_history(spark, root)
    write_days(rows_to_write(incoming, stored), root)
    return read_history(spark, root)


def replace_day(spark: SparkSession, incoming: DataFrame, root: str, day) -> DataFrame:
    """Overwrite the stored rows of ``day`` with its incoming rows.

    Only that day's partition is written; with no incoming row for ``day``
    the write carries nothing and the stored day stays as it was.
    """
    write_days(with_pk(rows_of_day(incoming, day)), root)
    return read_history(spark, root)


def cut_logs(tables: SalesTables, instant) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three logs as known just before ``instant`` (pushed-down time filter)."""
    keep = before("transaction_datetime", instant)
    return (
        tables.purchase.where(keep),
        tables.product_item.where(keep),
        tables.purchase_extra_info.where(keep),
    )


def replay(spark: SparkSession, tables: SalesTables, root: str, first, last) -> DataFrame:
    """Re-run the scheduled daily refresh for each day from ``first`` to ``last``.

    Step ``d`` sees the logs cut at 00:00 of the day after ``d`` and refreshes
    the history written by step ``d - 1``, with one write per step. The logs
    are read once: :func:`replay_deltas` gives how every step changes the
    GMV groups (a table of days x subsidiaries x steps), which is written
    under the shared folder, and each step's GMV is the running sum of those
    changes. The loop runs over calendar days (a parameter range), not over
    data.
    """
    deltas = materialize(
        replay_deltas(tables.purchase, tables.product_item, tables.purchase_extra_info, first, last),
        "replay-deltas",
    )
    for step in range(1, (to_date(last) - to_date(first)).days + 2):
        refresh(spark, gmv_at_step(deltas, step), root)
    return read_history(spark, root)


def gmv_at_step(deltas: DataFrame, step: int) -> DataFrame:
    """Daily GMV as replay step ``step`` sees it, from :func:`replay_deltas`."""
    totals = (
        deltas.where(F.col("step") <= F.lit(step))
        .groupBy(DAY, "subsidiary")
        .agg(F.sum("d_sum").alias("total"), F.sum("d_rows").alias("rows"), F.sum("d_nn").alias("nn"))
    )
    return totals.where(F.col("rows") > 0).select(
        DAY, "subsidiary", F.when(F.col("nn") > 0, F.col("total")).cast(MONEY_SUM).alias("daily_gmv")
    )


def _replay_step(first: dt.date) -> "F.Column":
    """The replay step (1 = ``first``) whose cutoff first includes a row: a
    row recorded on day ``first + m`` is seen from step ``m + 1`` on, rows
    recorded before ``first`` from step 1."""
    return F.greatest(F.lit(1), F.datediff(F.to_date("transaction_datetime"), F.lit(first)) + F.lit(1))


def replay_deltas(purchase: DataFrame, product_item: DataFrame, extra: DataFrame, first, last) -> DataFrame:
    """(transaction_date, subsidiary, step, d_sum, d_rows, d_nn): how each
    replay step changes the GMV groups, computed in one pass over the logs.

    GMV is a sum over purchases of ``n_p * n_e * item_sum``. A purchase's
    three factors change only at the steps where one of its rows first
    becomes visible, so each log is aggregated per (purchase, step) and a
    purchase's contributions are evaluated at its own change steps only (at
    most one per replay day). Each change step adds the new contributions
    and retracts those of the purchase's previous change step; summing these
    per (day, subsidiary, step) over all purchases gives the change of every
    GMV group. ``d_rows`` counts contributions and ``d_nn`` those with a
    value, so a group exists while its rows are positive and is NULL while
    its ``nn`` is zero, exactly as in the row-level join.
    """
    first, last = to_date(first), to_date(last)
    steps = (last - first).days + 1
    seen = before("transaction_datetime", dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))
    step = _replay_step(first)
    pk = (
        purchase.where(seen & F.col("release_date").isNotNull() & F.col(DAY).isNotNull())
        .groupBy("purchase_id", DAY, step.alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ik = (
        product_item.where(seen)
        .groupBy("purchase_id", step.alias("k"))
        .agg(F.sum("purchase_value").alias("v"), F.count("purchase_value").alias("nn"))
    )
    ek = extra.where(seen).groupBy("purchase_id", "subsidiary", step.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    # Change steps of every purchase that has a released row; at most
    # ``steps`` per purchase, so the per-purchase window below is bounded.
    released = pk.select("purchase_id").distinct()
    changes = (
        pk.select("purchase_id", "k")
        .unionByName(ik.select("purchase_id", "k"))
        .unionByName(ek.select("purchase_id", "k"))
        .join(released, "purchase_id", "left_semi")
        .distinct()
        .select("purchase_id", F.col("k").alias("s"))
        .where(F.col("s") <= F.lit(steps))
    )

    def upto(agg: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
        """Cumulative ``sums`` per ``keys`` at each change step of the purchase."""
        return (
            agg.join(changes, "purchase_id")
            .where(F.col("k") <= F.col("s"))
            .groupBy("purchase_id", *keys, "s")
            .agg(*[F.sum(src).alias(out) for out, src in sums.items()])
        )

    pc = upto(pk, [DAY], {"n_p": "n"})
    ic = upto(ik, [], {"isum": "v", "inn": "nn"})
    ec = upto(ek, ["subsidiary"], {"n_e": "n"})
    weight = (F.col("n_p") * F.coalesce(F.col("n_e"), F.lit(1))).cast("decimal(20,0)")
    contrib = (
        pc.join(ec, ["purchase_id", "s"], "left")
        .join(ic, ["purchase_id", "s"], "left")
        .select(
            "purchase_id",
            DAY,
            "subsidiary",
            "s",
            F.when(F.col("inn") > 0, F.col("isum") * weight).alias("v"),
        )
    )
    nxt = changes.select(
        "purchase_id",
        "s",
        F.lead("s").over(Window.partitionBy("purchase_id").orderBy("s")).alias("next_s"),
    ).where(F.col("next_s").isNotNull())
    added = contrib.select(
        DAY, "subsidiary", F.col("s").alias("step"),
        F.coalesce(F.col("v"), F.lit(0)).alias("d_sum"), F.lit(1).alias("d_rows"),
        F.col("v").isNotNull().cast("int").alias("d_nn"),
    )
    retracted = contrib.join(nxt, ["purchase_id", "s"]).select(
        DAY, "subsidiary", F.col("next_s").alias("step"),
        (-F.coalesce(F.col("v"), F.lit(0))).alias("d_sum"), F.lit(-1).alias("d_rows"),
        (-F.col("v").isNotNull().cast("int")).alias("d_nn"),
    )
    return (
        added.unionByName(retracted)
        .groupBy(DAY, "subsidiary", "step")
        .agg(F.sum("d_sum").alias("d_sum"), F.sum("d_rows").alias("d_rows"), F.sum("d_nn").alias("d_nn"))
    )


def replayed_rows(deltas: DataFrame, stored: DataFrame) -> DataFrame:
    """History rows of the days the replay writes, from :func:`replay_deltas`.

    A day is written when some step sees it and its stored rows are missing
    or incomplete. Once seen, a day stays in every later step's GMV; each
    step rewrites it until its rows are complete, after which it is frozen.
    So it ends as its GMV at the first step where that GMV is complete, or
    at the last step if it never is. Day states are evaluated only at the
    day's own change steps (days x subsidiaries x steps, independent of the
    logs' size).
    """
    day_steps = deltas.select(DAY, "step").distinct()
    groups = deltas.select(DAY, F.col("subsidiary").alias("g_sub")).distinct()
    d = deltas.select(F.col(DAY).alias("d_day"), "subsidiary", F.col("step").alias("k"), "d_sum", "d_rows", "d_nn")
    state = (
        day_steps.join(groups, DAY)
        .join(d, (F.col(DAY) == F.col("d_day")) & F.col("g_sub").eqNullSafe(F.col("subsidiary")) & (F.col("k") <= F.col("step")))
        .groupBy(DAY, F.col("g_sub").alias("subsidiary"), "step")
        .agg(F.sum("d_sum").alias("total"), F.sum("d_rows").alias("rows"), F.sum("d_nn").alias("nn"))
        .where(F.col("rows") > 0)
    )
    open_row = F.col("subsidiary").isNull() | (F.col("nn") == 0)
    per_step = state.groupBy(DAY, "step").agg(F.max(open_row.cast("int")).alias("open"))
    chosen = per_step.groupBy(DAY).agg(
        F.coalesce(F.min(F.when(F.col("open") == 0, F.col("step"))), F.max("step")).alias("step")
    )
    complete_stored = day_summary(stored).where(F.col("incomplete_rows") == 0).select(DAY)
    chosen = chosen.join(complete_stored, DAY, "left_anti")
    rows = state.join(chosen, [DAY, "step"]).select(
        DAY,
        "subsidiary",
        F.when(F.col("nn") > 0, F.col("total")).cast(MONEY_SUM).alias("daily_gmv"),
    )
    return with_pk(rows)


def replayed_history(tables: SalesTables, stored: DataFrame, first, last) -> DataFrame:
    """What :func:`replay` leaves in a history that held ``stored``, without writing any
    history: the rows of replayed days, and the stored rows of all others."""
    deltas = materialize(replay_deltas(tables.purchase, tables.product_item, tables.purchase_extra_info, first, last), "replay-deltas")
    rows = materialize(replayed_rows(deltas, stored), "replayed-rows")
    return stored.join(rows.select(DAY).distinct(), DAY, "left_anti").unionByName(rows)


def replay_in_one_pass(spark: SparkSession, tables: SalesTables, root: str, first, last) -> DataFrame:
    """The same history as :func:`replay`, written with a single write: the
    step-by-step refreshes are resolved per day in closed form
    (:func:`replayed_rows`). For rebuilding a past period when the
    intermediate histories are not needed."""
    stored = read_history(spark, root)
    deltas = replay_deltas(tables.purchase, tables.product_item, tables.purchase_extra_info, first, last)
    write_days(replayed_rows(deltas, stored), root)
    return read_history(spark, root)


def backfill_then_refresh(spark: SparkSession, tables: SalesTables, root: str, cutoff) -> DataFrame:
    """First deployment: backfill from the logs cut at ``cutoff``, then refresh
    with the full logs."""
    backfill(spark, gmv_by_day_subsidiary(*cut_logs(tables, to_instant(cutoff))), root)
    full = gmv_by_day_subsidiary(tables.purchase, tables.product_item, tables.purchase_extra_info)
    return refresh(spark, full, root)


def history_drift(stored: DataFrame, gmv: DataFrame) -> DataFrame:
    """Rows of frozen stored days that disagree with GMV recomputed now.

    Frozen days are complete stored days that also occur in ``gmv``. Stored
    and recomputed rows of those days are matched on subsidiary (NULL matching
    NULL); a row is reported where the values differ (NULL differing from a
    value) or where only one side has it.
    """
    frozen = (
        day_summary(stored)
        .where(F.col("incomplete_rows") == 0)
        .select(DAY)
        .join(incoming_days(gmv), DAY, "left_semi")
    )
    s = stored.join(frozen, DAY, "left_semi").select(
        F.col(DAY).alias("s_day"), F.col("subsidiary").alias("s_sub"), F.col("daily_gmv").alias("stored_gmv")
    )
    r = gmv.join(frozen, DAY, "left_semi").select(
        F.col(DAY).alias("r_day"), F.col("subsidiary").alias("r_sub"), F.col("daily_gmv").alias("recomputed_gmv")
    )
    cond = (F.col("s_day") == F.col("r_day")) & F.col("s_sub").eqNullSafe(F.col("r_sub"))
    j = s.join(r, cond, "full_outer")
    in_s = F.col("s_day").isNotNull()
    in_r = F.col("r_day").isNotNull()
    return j.where(~F.col("stored_gmv").eqNullSafe(F.col("recomputed_gmv")) | ~in_s | ~in_r).select(
        F.coalesce("s_day", "r_day").alias(DAY),
        F.when(in_s, F.col("s_sub")).otherwise(F.col("r_sub")).alias("subsidiary"),
        "stored_gmv",
        "recomputed_gmv",
        in_s.alias("in_stored"),
        in_r.alias("in_recomputed"),
    )


# ---- jobs -----------------------------------------------------------------------


def _gmv(tables: SalesTables) -> DataFrame:
    return gmv_by_day_subsidiary(tables.purchase, tables.product_item, tables.purchase_extra_info)


def gmv_incomplete_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history days holding an incomplete row, with row counts."""
    return incomplete_days(SalesTables(spark, tables_dir).gmv_history)


def gmv_days_to_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh decision for the fresh GMV against the stored history."""
    t = SalesTables(spark, tables_dir)
    return days_to_write(_gmv(t), t.gmv_history)


def gmv_new_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh GMV days the stored history does not hold."""
    t = SalesTables(spark, tables_dir)
    return new_days(_gmv(t), t.gmv_history)


def gmv_repair_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh GMV days the stored history holds as incomplete."""
    t = SalesTables(spark, tables_dir)
    return repair_days(_gmv(t), t.gmv_history)


def gmv_history_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen stored days that now disagree with recomputed GMV."""
    t = SalesTables(spark, tables_dir)
    return history_drift(t.gmv_history, _gmv(t))


def gmv_history_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history in ascending day and subsidiary order."""
    stored = SalesTables(spark, tables_dir).gmv_history
    return stored.orderBy(F.col(DAY).asc_nulls_first(), F.col("subsidiary").asc_nulls_first())


def top_subsidiaries_per_day_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Per stored day, the ``n`` subsidiary rows with the largest GMV."""
    from marketledger.operators.ranking import top_n_per_group

    stored = SalesTables(spark, tables_dir).gmv_history
    order = [F.col("daily_gmv").desc_nulls_last(), F.col("subsidiary").asc_nulls_last()]
    return top_n_per_group(stored, [DAY], order, n).select(DAY, "subsidiary", "daily_gmv")


def gmv_daily_replay_sql_job(spark: SparkSession, tables_dir: str, first="2023-07-01", last="2023-07-31") -> DataFrame:
    """The history after a month of daily refreshes, stated directly per day."""
    tables = SalesTables(spark, tables_dir)
    return replayed_history(tables, tables.gmv_history, first, last)


def gmv_history_initial_load_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Backfill a new history (under the shared checkpoint folder unless
    ``root`` is given) with GMV from the logs; returns it read back."""
    from marketledger.session import fresh_location

    root = root or fresh_location(spark, "gmv-history")
    return backfill(spark, _gmv(SalesTables(spark, tables_dir)), root)


def gmv_backfill_then_refresh_job(
    spark: SparkSession, tables_dir: str, cutoff="2022-07-01 00:00:00", root: str | None = None
) -> DataFrame:
    """Backfill from logs cut at ``cutoff``, then refresh with the full logs."""
    from marketledger.session import fresh_location

    root = root or fresh_location(spark, "gmv-history")
    return backfill_then_refresh(spark, SalesTables(spark, tables_dir), root, cutoff)
