"""Validity periods of purchases, and the reports that read many past states from them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketledger.operators.running import CARRIED, SLICE, Slices, next_within_key, running_within_key
from marketledger.session import materialize

EVEN = {"purchase_id": Slices(), "prod_item_id": Slices()}


@pytest.fixture
def many_slices(spark):
    """Small tables are sorted into as many slices as a large one would be."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_running_values_of_a_key_that_spans_slices(spark, many_slices):
    draw = random.Random(3)
    rows = [(key, t, draw.choice([None, None, "a", "b"]), draw.randint(-5, 5)) for key, n in ((1, 7), (2, 3000), (3, 1), (4, 900), (5, 2)) for t in range(n)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "key long, time long, text string, n long")
    out = materialize(running_within_key(table, "key", "time", ["text"], ["n"]), "running")
    assert out.where("key = 2").select(SLICE).distinct().count() > 2

    expected, text, total, before = {}, None, 0, None
    for key, t, new, n in sorted(rows, key=lambda r: r[:2]):
        if key != before:
            text, total, before = None, 0, key
        text, total = new or text, total + n
        expected[key, t] = (text, total)
    assert {(r.key, r.time): (r.text, r.n) for r in out.collect()} == expected

    following = next_within_key(out.drop(CARRIED), "key", "time", "following").collect()
    assert {(r.key, r.time): r.following for r in following} == {(k, t): t + 1 if (k, t + 1) in expected else None for k, t in expected}


def versions_schemas():
    from marketledger.sources.schemas import PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA

    return PURCHASE_SCHEMA, PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA
