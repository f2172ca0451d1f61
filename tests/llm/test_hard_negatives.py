"""Hard negatives, compared with scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketledger.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int"


def brute_force(rows, positives=5, negatives=10):
    width = max((len(r[1]) for r in rows), default=0)
    vectors = np.array([[np.floor(256 * float(np.float32(x))) for x in r[1]] + [0] * (width - len(r[1])) for r in rows])
    out = []
    for i, (anchor, _, label) in enumerate(rows):
        if anchor % 10:
            continue
        scores = (vectors @ vectors[i]).astype(int).tolist()
        best = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in best if j != i and rows[j][2] == label][:positives]:
            near = [j for j in best if rows[j][2] != label and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(anchor, rows[p][0], n + 1, rows[j][0], scores[p], scores[j]) for n, j in enumerate(near[:negatives])]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hn.hard_negatives(table, anchors=F.col("vec_id") % 10 == 0).collect())


@pytest.fixture
def small_blocks(monkeypatch):
    for name, value in {"MOST_ROWS": 60, "MOST_ANCHORS": 9, "_QUERY_TILE": 4, "_ROW_TILE": 16, "_PAIRS": 7}.items():
        monkeypatch.setattr(hn, name, value)


@pytest.mark.parametrize("gathered", [0, 10**9])
def test_equals_scores_of_all_pairs(spark, small_blocks, monkeypatch, gathered):
    """Made-up vectors around a few centres, with many ties and one label that most share."""
    monkeypatch.setattr(hn, "_GATHERED", gathered)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(3, 20)) / 5
    rows = [(i, (centres[i % 3] + draw.integers(-1, 2, 20) / 16).tolist(), int(draw.choice([1, 1, 1, 2, 3]))) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)]
    assert mined(spark, rows) == brute_force(rows) != []


def test_unusable_and_repeated_rows(spark):
    good = [(i, [0.5, i / 50, 0.25][: 2 + i % 2], i % 3) for i in range(30)]
    bad = [(None, [1.0], 1), (40, None, 1), (50, [1.0], None), (60, [float("nan")], 1), (70, [float("inf")], 1), (80, [1.0, None], 1)]
    assert mined(spark, good + bad + good) == brute_force(good) != []


def test_empty_and_single(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1)]) == []
    assert mined(spark, [(0, [], 1), (1, [], 1), (2, [], 2)]) == brute_force([(0, [], 1), (1, [], 1), (2, [], 2)])
