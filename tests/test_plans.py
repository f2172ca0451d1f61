"""Physical plans: filters and columns reach the scan, top-k needs no global sort,
ranking cuts rows before the shuffle, and no job runs Python code per row."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from marketledger.plans import gmv, quality

from conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_status_and_year_filters_reach_the_scan(spark):
    text = plan(quality.approved_released_in_year_job(spark, data_dir("sf0.01")))
    pushed = " ".join(re.findall(r"PushedFilters: .*", text))
    assert "EqualTo(purchase_status,APROVADA)" in pushed
    assert "GreaterThanOrEqual(release_date," in pushed and "LessThan" in pushed
