"""Results worked out by hand on small logs: repeated and versioned rows in GMV, and
the edge cases of the rankings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketledger.plans import gmv, versions
from marketledger.sources.schemas import PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA

D = dt.date
TS = dt.datetime.fromisoformat


def purchase_rows(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


# What GMV has to count right, one made-up purchase for each case. Days are of February
# 2022: those on which a purchase row was recorded, and whether money was released; the
# values of its item rows; and the subsidiaries in the order of their rows.
CASES = {
    "a re-delivered purchase row": ([5, 5], True, ["2.00", "3.00"], ["nacional"]),
    "a subsidiary recorded twice": ([6], True, ["10.00"], ["nacional", "nacional"]),
    "a switch of subsidiary": ([7, 9], True, ["4.00"], ["internacional", "nacional"]),
    "a value taken back": ([8], True, ["50.00", "-50.00"], ["internacional"]),
    "money not released": ([8], False, ["1000.00"], ["nacional"]),
}


def sample(spark):
    purchases, items, subsidiaries = [], [], []
    for purchase, (days, released, values, names) in enumerate(CASES.values()):
        for day in days:
            release = D(2022, 2, 28) if released else None
            purchases.append((dt.datetime(2022, 2, day), D(2022, 2, day), purchase, None, None, None, release, None, None))
        for value in values:
            items.append((dt.datetime(2022, 2, 6), None, purchase, len(items), None, None, Decimal(value)))
        for day, name in enumerate(names, 7):
            subsidiaries.append((dt.datetime(2022, 2, day), None, purchase, name))
    schemas = (PURCHASE_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA)
    return [spark.createDataFrame(rows, schema) for rows, schema in zip((purchases, items, subsidiaries), schemas)]


def test_gmv_multiplies_versions(spark):
    assert [(r[0].day, r[1], r[2]) for r in gmv.daily_gmv(*sample(spark)).collect()] == [
        (5, "nacional", Decimal("10.00")),
        (6, "nacional", Decimal("20.00")),
        (7, "internacional", Decimal("4.00")),
        (7, "nacional", Decimal("4.00")),
        (8, "internacional", Decimal("0.00")),
        (9, "internacional", Decimal("4.00")),
        (9, "nacional", Decimal("4.00")),
    ]


def test_gmv_pk_skips_null_parts(spark):
    rows = spark.createDataFrame(
        [(D(2024, 1, 2), None, Decimal("1.00")), (None, "nacional", None), (None, None, None)],
        "transaction_date date, subsidiary string, daily_gmv decimal(28,2)",
    )
    got = {(r[0], r[1]): r[3] for r in gmv.daily_gmv_with_pk(rows).collect()}
    assert got == {(D(2024, 1, 2), None): "2024-01-02", (None, "nacional"): "nacional", (None, None): ""}


def test_gmv_missing_items_and_subsidiaries(spark):
    # Purchase 1 has no item (NULL value), purchase 2 no subsidiary row, and
    # purchase 3 two item rows whose values are both NULL.
    p = spark.createDataFrame(
        [
            (TS("2024-01-01 10:00:00"), D(2024, 1, 1), 1, 1, 11, D(2024, 1, 1), D(2024, 1, 2), 7, "APROVADA"),
            (TS("2024-01-01 11:00:00"), D(2024, 1, 1), 2, 1, 12, D(2024, 1, 1), D(2024, 1, 2), 7, "APROVADA"),
            (TS("2024-01-02 11:00:00"), D(2024, 1, 2), 3, 1, 13, D(2024, 1, 2), D(2024, 1, 3), 7, "APROVADA"),
        ],
        PURCHASE_SCHEMA,
    )
    i = spark.createDataFrame(
        [
            (TS("2024-01-01 11:00:00"), D(2024, 1, 1), 2, 12, 5, 1, Decimal("30.00")),
            (TS("2024-01-02 11:00:00"), D(2024, 1, 2), 3, 13, 5, 1, None),
            (TS("2024-01-02 12:00:00"), D(2024, 1, 2), 3, 14, 5, 1, None),
        ],
        PRODUCT_ITEM_SCHEMA,
    )
    e = spark.createDataFrame(
        [
            (TS("2024-01-01 10:00:00"), D(2024, 1, 1), 1, "nacional"),
            (TS("2024-01-02 11:00:00"), D(2024, 1, 2), 3, "nacional"),
        ],
        PURCHASE_EXTRA_INFO_SCHEMA,
    )
    got = {(r[0], r[1]): r[2] for r in gmv.daily_gmv(p, i, e).collect()}
    assert got == {
        (D(2024, 1, 1), "nacional"): None,
        (D(2024, 1, 1), None): Decimal("30.00"),
        (D(2024, 1, 2), "nacional"): None,
    }


def ranking_inputs(spark):
    """Purchases and items for the ranking edge cases; PENDENTE stands for
    any status other than approved."""
    rows = [
        (1, 10, D(2021, 1, 1), "APROVADA", 101, Decimal("100")),
        (2, 10, D(2021, 12, 31), "APROVADA", 102, Decimal("40")),
        (3, 10, D(2022, 1, 1), "APROVADA", 103, Decimal("40")),
        (4, 20, D(2021, 6, 1), "APROVADA", 201, Decimal("140")),
        (5, 20, D(2021, 6, 1), "PENDENTE", 202, Decimal("999")),
        (6, 30, None, "APROVADA", 301, Decimal("70")),
        (7, 40, D(2021, 6, 1), "APROVADA", None, None),
        (8, 50, D(2021, 6, 1), "APROVADA", 501, None),
    ]
    ts = TS("2021-01-01 00:00:00")
    p = spark.createDataFrame(
        [(ts, D(2021, 1, 1), k, 1, k, D(2021, 1, 1), rel, prod, st) for k, prod, rel, st, _, _ in rows],
        PURCHASE_SCHEMA,
    )
    i = spark.createDataFrame(
        [(ts, D(2021, 1, 1), k, k, pid, 1, v) for k, _, _, _, pid, v in rows if pid is not None],
        PRODUCT_ITEM_SCHEMA,
    )
    return p, i


def test_version_aware_gmv_counts_the_newest_rows_once(spark):
    got = {(r[0].day, r[1], r[2]) for r in versions.version_aware_gmv(*sample(spark)).collect()}
    assert got == {
        (5, "nacional", Decimal("5.00")),
        (6, "nacional", Decimal("10.00")),
        (8, "internacional", Decimal("0.00")),
        (9, "nacional", Decimal("4.00")),
    }
