"""The refresh decision and the stored history, on hand-built days covering
every case: insert, repair, frozen, untouched, rewritten while incomplete,
NULL days; plus reruns, missing locations and untouched files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketledger.plans import history as H
from marketledger.sources.history import read_history, with_pk, write_days

D = dt.date
GMV = "transaction_date date, subsidiary string, daily_gmv decimal(28,2)"


def gmv_rows(spark, rows):
    return spark.createDataFrame(
        [(d, s, None if v is None else Decimal(v)) for d, s, v in rows], GMV
    )


STORED = [
    (D(2024, 1, 1), "nacional", "10"),
    (D(2024, 1, 2), None, "20"),
    (D(2024, 1, 3), "nacional", None),
    (D(2024, 1, 3), "internacional", "5"),
    (D(2024, 1, 5), None, "50"),
    (D(2024, 1, 6), None, "60"),
    (D(2024, 1, 7), "nacional", "70"),
]
INCOMING = [
    (D(2024, 1, 1), "nacional", "99"),
    (D(2024, 1, 2), "nacional", "20"),
    (D(2024, 1, 3), "nacional", "30"),
    (D(2024, 1, 3), "internacional", "6"),
    (D(2024, 1, 4), "nacional", "40"),
    (D(2024, 1, 6), None, "61"),
    (D(2024, 1, 7), None, "70"),
    (None, "nacional", "80"),
]
EXPECTED = {
    (D(2024, 1, 1), "nacional"): Decimal("10.00"),
    (D(2024, 1, 2), "nacional"): Decimal("20.00"),
    (D(2024, 1, 3), "nacional"): Decimal("30.00"),
    (D(2024, 1, 3), "internacional"): Decimal("6.00"),
    (D(2024, 1, 4), "nacional"): Decimal("40.00"),
    (D(2024, 1, 5), None): Decimal("50.00"),
    (D(2024, 1, 6), None): Decimal("61.00"),
    (D(2024, 1, 7), "nacional"): Decimal("70.00"),
}


@pytest.fixture
def store(spark, scratch):
    root = os.path.join(scratch, "history")
    write_days(with_pk(gmv_rows(spark, STORED)), root)
    return root


def as_map(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_decision(spark, store):
    stored = read_history(spark, store)
    got = {r[0]: r[1] for r in H.days_to_write(gmv_rows(spark, INCOMING), stored).collect()}
    assert got == {
        D(2024, 1, 2): "repair",
        D(2024, 1, 3): "repair",
        D(2024, 1, 4): "insert",
        D(2024, 1, 6): "repair",
    }


def test_refresh_applies_every_rule(spark, store):
    out = H.refresh(spark, gmv_rows(spark, INCOMING), store)
    assert as_map(out) == EXPECTED
    pks = {(r[0], r[1]): r[3] for r in out.collect()}
    assert pks[(D(2024, 1, 2), "nacional")] == "2024-01-02_nacional"
    assert pks[(D(2024, 1, 6), None)] == "2024-01-06"
    assert out.columns == ["transaction_date", "subsidiary", "daily_gmv", "pk"]


def test_rerun_changes_nothing_and_frozen_files_stay(spark, store):
    frozen = os.path.join(store, "transaction_date=2024-01-01")
    before = {f: os.stat(os.path.join(frozen, f)).st_mtime_ns for f in os.listdir(frozen)}
    incoming = gmv_rows(spark, INCOMING)
    first = as_map(H.refresh(spark, incoming, store))
    second = as_map(H.refresh(spark, incoming, store))
    assert first == second == EXPECTED
    after = {f: os.stat(os.path.join(frozen, f)).st_mtime_ns for f in os.listdir(frozen)}
    assert before == after


def _files(folder):
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_day_that_stays_incomplete_is_rewritten_on_every_run(spark, store):
    incoming = gmv_rows(spark, INCOMING)
    H.refresh(spark, incoming, store)
    open_day = os.path.join(store, "transaction_date=2024-01-06")
    before = _files(open_day)
    assert as_map(H.refresh(spark, incoming, store)) == EXPECTED
    assert _files(open_day) != before
    out = as_map(H.refresh(spark, gmv_rows(spark, [(D(2024, 1, 6), None, "62")]), store))
    assert out[(D(2024, 1, 6), None)] == Decimal("62.00")
    assert _files(open_day) != before


def test_repeated_or_stale_stored_rows_are_repaired(spark, scratch):
    root = os.path.join(scratch, "repeats")
    open_day = [(D(2024, 1, 6), None, "60")]
    repeated = with_pk(gmv_rows(spark, open_day + open_day))
    stale = gmv_rows(spark, [(D(2024, 1, 8), None, "80")]).withColumn("pk", F.lit("old-key"))
    write_days(repeated.unionByName(stale), root)
    incoming = gmv_rows(spark, open_day + [(D(2024, 1, 8), None, "80")])
    out = sorted(H.refresh(spark, incoming, root).collect())
    assert [tuple(r) for r in out] == [
        (D(2024, 1, 6), None, Decimal("60.00"), "2024-01-06"),
        (D(2024, 1, 8), None, Decimal("80.00"), "2024-01-08"),
    ]


def test_interrupted_refresh_completes_on_rerun(spark, store):
    incoming = gmv_rows(spark, INCOMING)
    partial = H.rows_to_write(incoming, read_history(spark, store))
    # Simulate a write stopped after its first day reached the store.
    write_days(partial.where("transaction_date = DATE '2024-01-02'"), store)
    assert as_map(H.refresh(spark, incoming, store)) == EXPECTED


def test_missing_history_reads_empty_and_refresh_inserts_all(spark, scratch):
    root = os.path.join(scratch, "absent")
    assert read_history(spark, root).count() == 0
    out = as_map(H.refresh(spark, gmv_rows(spark, STORED), root))
    assert len(out) == len(STORED)


def test_empty_write_changes_nothing(spark, store):
    before = as_map(read_history(spark, store))
    write_days(with_pk(gmv_rows(spark, [])), store)
    assert as_map(read_history(spark, store)) == before


def test_replace_day_touches_only_that_day(spark, store):
    incoming = gmv_rows(spark, [(D(2024, 1, 1), "internacional", "1"), (D(2024, 1, 9), "nacional", "2")])
    out = as_map(H.replace_day(spark, incoming, store, "2024-01-01"))
    assert out[(D(2024, 1, 1), "internacional")] == Decimal("1.00")
    assert (D(2024, 1, 1), "nacional") not in out
    assert (D(2024, 1, 9), "nacional") not in out
    assert out[(D(2024, 1, 7), "nacional")] == Decimal("70.00")


def test_backfill_keeps_days_absent_from_input(spark, store):
    out = as_map(H.backfill(spark, gmv_rows(spark, [(D(2024, 1, 1), "nacional", "1")]), store))
    assert out[(D(2024, 1, 1), "nacional")] == Decimal("1.00")
    assert out[(D(2024, 1, 5), None)] == Decimal("50.00")


def test_unreadable_history_is_an_error(spark, scratch):
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([(1, "x")], "transaction_date int, subsidiary string").write.parquet(bad)
    with pytest.raises(Exception):
        read_history(spark, bad).collect()
