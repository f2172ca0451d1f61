"""Operators that must not gather a hot key into one task give the same
answer when that key spans many tasks: checked against a brute-force
computation with the shuffle split into many partitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketledger.operators.ranking import global_rank
from marketledger.operators.versions import previous_within_key
from marketledger.plans.versions import status_changes
from marketledger.sources.schemas import PURCHASE_SCHEMA
from pyspark.sql import functions as F

STATUSES = ["APROVADA", "APROVADA", None, "REEMBOLSADA", "PENDENTE", None, None]


@pytest.fixture
def many_tasks(spark):
    """Sixteen shuffle partitions kept apart, so a hot key spans several."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def versions(n_hot=3000):
    """Purchase 7 holds most rows (a hot key), with statuses cycling through
    repeats and NULLs; a few other purchases have one to three versions."""
    start = dt.datetime(2023, 1, 1)
    rows = []
    for k in range(n_hot):
        t = start + dt.timedelta(minutes=k)
        rows.append((t, t.date(), 7, 1, 1, t.date(), t.date(), 1, STATUSES[k % len(STATUSES)]))
    for pid in (3, 5, 9, 11):
        for k in range(pid % 4 + 1):
            t = start + dt.timedelta(hours=k)
            rows.append((t, t.date(), pid, 1, 1, t.date(), t.date(), 1, STATUSES[(pid + k) % len(STATUSES)]))
    return rows


def brute_force_changes(rows):
    by_key = {}
    for r in sorted(set(rows), key=lambda r: (r[2], r[0])):
        by_key.setdefault(r[2], []).append(r)
    out = set()
    for pid, rs in by_key.items():
        prev = None
        for n, r in enumerate(rs):
            if n == 0 or prev != r[8]:
                out.add((pid, r[0], prev if n else None, r[8]))
            prev = r[8]
    return out


def test_status_changes_of_a_hot_purchase(many_tasks):
    rows = versions()
    df = many_tasks.createDataFrame(rows, PURCHASE_SCHEMA).repartition(16)
    got = {tuple(r) for r in status_changes(df).collect()}
    assert got == brute_force_changes(rows)


def test_previous_within_key_spans_partitions(many_tasks):
    df = many_tasks.range(0, 5000).select(
        (F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").alias("t"), (F.col("id") * 10).alias("v")
    )
    out = previous_within_key(df.repartition(16), "k", ["t"], "v", "prev", "first").collect()
    assert len(out) == 5000
    for r in out:
        step = 3 if r.k == 1 else (1 if (r.t - 1) % 3 else 2)
        expected_prev = None if r.first else (r.t - step) * 10
        assert r.first == (r.t == (0 if r.k == 1 else 1))
        assert r.prev == expected_prev, r


def test_global_rank_spans_partitions(many_tasks):
    df = many_tasks.range(0, 4000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    out = global_rank(df.repartition(16), [F.col("x").desc(), F.col("id")], running_sums={"run": "x"}).collect()
    expected = sorted(((r, r % 7) for r in range(4000)), key=lambda p: (-p[1], p[0]))
    total = 0
    by_id = {r.id: r for r in out}
    for rank, (i, x) in enumerate(expected, start=1):
        total += x
        assert by_id[i]["rank"] == rank and by_id[i].run == total


def hot_line(n=2000):
    """Item line 1 carries n purchase rows and n item rows (n * n row pairs
    at row level), split over two producers and two products with some NULL
    values; a few ordinary lines, a refunded row on the hot line and a line
    whose only value is NULL."""
    t = dt.datetime(2023, 1, 1)
    d = t.date()
    purchases = [(t, d, k, k, 1, d, d, 10 + 10 * (k % 2), "APROVADA") for k in range(n)]
    purchases += [
        (t, d, n + 1, 1, 2, d, d, 10, "APROVADA"),
        (t, d, n + 2, 1, 3, d, d, 30, "APROVADA"),
        (t, d, n + 3, 1, 1, d, d, 30, "REEMBOLSADA"),
        (t, d, n + 4, 1, None, d, d, 30, "APROVADA"),
    ]
    items = [
        (t, d, k, 1, 100 + k % 2, 1, None if k % 3 == 0 else Decimal("1.25")) for k in range(n)
    ]
    items += [
        (t, d, n + 1, 2, 200, 1, Decimal("7.00")),
        (t, d, n + 2, 3, 300, 1, None),
        (t, d, n + 4, None, 400, 1, Decimal("9.00")),
    ]
    return purchases, items


def brute_force_revenue(purchases, items):
    """Every matching (purchase row, item row) pair, summed per (producer, product)."""
    items_by_line = {}
    for i in items:
        if i[3] is not None:
            items_by_line.setdefault(i[3], []).append(i)
    totals = {}
    for p in purchases:
        if p[8] != "APROVADA" or p[4] is None:
            continue
        for i in items_by_line.get(p[4], []):
            key = (p[7], i[4])
            if i[6] is None:
                totals.setdefault(key, None)
            else:
                totals[key] = (totals.get(key) or Decimal(0)) + i[6]
    return totals
