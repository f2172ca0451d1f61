"""The replays against the brute-force replay they stand for: the refresh
run once per day, each step recomputing GMV from the logs cut at the next
midnight."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketledger.plans import history as H
from marketledger.plans.gmv import gmv_by_day_subsidiary
from marketledger.sources.history import write_days
from marketledger.sources.logs import SalesTables

from conftest import data_dir, rows_of
from test_gmv_samples import sample


def _sorted(df):
    return sorted(rows_of(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def brute_force_replay(spark, logs, root, first, last):
    day, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    while day <= last:
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        H.refresh(spark, gmv_by_day_subsidiary(*H.cut_logs(logs, cutoff)), root)
        day += dt.timedelta(days=1)
    return H.read_history(spark, root)


class Logs:
    def __init__(self, purchase, product_item, purchase_extra_info):
        self.purchase = purchase
        self.product_item = product_item
        self.purchase_extra_info = purchase_extra_info


def window_of(t, first, last):
    """The logs of purchases with a purchase row recorded between ``first``
    and ``last`` (all their versions, items and subsidiaries), and the stored
    history of those days: the odd rows of the window at a size where every
    step rewrites tens of days rather than hundreds."""
    ids = (
        t.purchase.where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
        .select("purchase_id")
        .distinct()
    )
    logs = Logs(*(df.join(ids, "purchase_id", "left_semi") for df in (t.purchase, t.product_item, t.purchase_extra_info)))
    history = t.gmv_history.where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
    return logs, history


def test_replays_equal_brute_force_steps(spark, scratch, first="2023-07-01", last="2023-07-04"):
    """On the table set with NULLs, repeated rows and repeated keys, cut to
    the purchases of three weeks around the replayed days."""
    logs, history = window_of(SalesTables(spark, data_dir("odd")), "2023-06-14", "2023-07-04")
    roots = [os.path.join(scratch, name) for name in ("brute", "steps", "one")]
    for root in roots:
        write_days(history, root)
    expected = _sorted(brute_force_replay(spark, logs, roots[0], first, last))
    assert len(expected) > 20
    assert _sorted(H.replay(spark, logs, roots[1], first, last)) == expected
    assert _sorted(H.replay_in_one_pass(spark, logs, roots[2], first, last)) == expected
    assert _sorted(H.replayed_history(logs, history, first, last)) == expected


def test_replays_from_empty_history_on_versioned_sample(spark, scratch):
    """Among them are items and subsidiaries that arrive after their purchase."""
    logs = Logs(*sample(spark))
    brute_root, step_root, one_root = (os.path.join(scratch, n) for n in ("brute", "steps", "one"))
    expected = _sorted(brute_force_replay(spark, logs, brute_root, "2022-02-04", "2022-02-10"))
    assert expected
    assert _sorted(H.replay(spark, logs, step_root, "2022-02-04", "2022-02-10")) == expected
    assert _sorted(H.replay_in_one_pass(spark, logs, one_root, "2022-02-04", "2022-02-10")) == expected
