"""The current-state upsert: merging log batches in any split equals the
newest version per purchase over all rows, re-applying a batch changes
nothing, a stopped merge loses nothing, and untouched buckets keep their files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from marketledger.plans import versions
from marketledger.sources.schemas import PURCHASE_SCHEMA

from conftest import rows_of


def log_rows():
    """Made-up purchase versions: 300 purchases with one to four versions,
    the later ones changing status; purchase 0 also gets a version that is
    older than the one already merged (it must not win)."""
    start = dt.datetime(2023, 1, 1)
    rows = []
    statuses = ["PENDENTE", "APROVADA", "REEMBOLSADA", "CHARGEBACK"]
    for pid in range(300):
        for v in range(pid % 4 + 1):
            t = start + dt.timedelta(days=pid % 40, hours=v)
            rows.append((t, t.date(), pid, 1000 + pid, pid, t.date(), None, pid % 7, statuses[v]))
    return rows


def files_of(root, bucket):
    return {f for folder, _, names in os.walk(os.path.join(root, "rows")) if folder.endswith(f"bucket={bucket}") for f in names if f.endswith(".parquet")}


def test_upsert_in_batches_equals_newest_versions(spark, scratch):
    df = spark.createDataFrame(log_rows(), PURCHASE_SCHEMA)
    late, early = df.where(F.col("purchase_id") % 2 == 1), df.where(F.col("purchase_id") % 2 == 0)
    old_version = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1), dt.date(2022, 1, 1), 0, 1, 0, None, None, 0, "CANCELADA")], PURCHASE_SCHEMA
    )
    root = os.path.join(scratch, "current")
    for batch in (late, early, old_version, late):
        versions.merge_latest(spark, batch, root, keys_per_bucket=100)
    expected = sorted(rows_of(versions.latest_purchase(df)), key=lambda r: r[2])
    assert sorted(rows_of(versions.current_state(spark, root)), key=lambda r: r[2]) == expected

    # A batch of recent ids leaves the files of older buckets alone.
    before = files_of(root, 0), files_of(root, 2)
    versions.merge_latest(spark, df.where("purchase_id >= 250"), root, keys_per_bucket=100)
    assert files_of(root, 0) == before[0] and files_of(root, 2) > before[1]
    assert sorted(rows_of(versions.current_state(spark, root)), key=lambda r: r[2]) == expected


def test_merge_that_stops_part_way_changes_nothing(spark, scratch, monkeypatch):
    df = spark.createDataFrame(log_rows(), PURCHASE_SCHEMA)
    root = os.path.join(scratch, "current")
    first = df.where("purchase_id < 200")
    versions.merge_latest(spark, first, root)
    expected = sorted(rows_of(versions.latest_purchase(first)))
    with monkeypatch.context() as stopped:
        stopped.setattr(DataFrame, "coalesce", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            versions.merge_latest(spark, df, root)
    assert sorted(rows_of(versions.current_state(spark, root))) == expected
    versions.merge_latest(spark, df, root)
    assert versions.current_state(spark, root).count() == 300
