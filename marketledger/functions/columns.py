"""Column expressions shared by the sales plans.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and the range predicates push down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status of a purchase whose payment went through, as the source system spells it.
APPROVED = "APROVADA"
# Every status the purchase log may carry, spelled exactly.
PURCHASE_STATUSES = ("APROVADA", "PENDENTE", "CANCELADA", "REEMBOLSADA", "CHARGEBACK")
# Final statuses of a paid purchase that was reversed: refunded and charged back.
REVERSED_STATUSES = ("REEMBOLSADA", "CHARGEBACK")
# The two booking subsidiaries: domestic and international.
SUBSIDIARIES = ("nacional", "internacional")


def status_is(status: str = APPROVED, col: str = "purchase_status") -> Column:
    """Exact status match: case and spaces count, NULL fails."""
    return F.col(col) == F.lit(status)


def in_year(year: int, col: str = "release_date") -> Column:
    """``col`` falls in calendar ``year``; NULL fails.

    Written as a half-open date range instead of ``year(col) = year`` so the
    whole predicate reaches the Parquet reader as a pushed filter.
    """
    c = F.col(col)
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def history_pk(day: str = "transaction_date", subsidiary: str = "subsidiary") -> Column:
    """``yyyy-MM-dd_<subsidiary>``; NULL parts are skipped, so never NULL."""
    return F.concat_ws("_", F.date_format(F.col(day), "yyyy-MM-dd"), F.col(subsidiary))


def is_incomplete(subsidiary: str = "subsidiary", value: str = "daily_gmv") -> Column:
    """A GMV row that lacks its subsidiary or its value keeps its day open."""
    return F.col(subsidiary).isNull() | F.col(value).isNull()


def ntz_literal(instant) -> Column:
    """A zone-less timestamp literal; built from text so no time zone shifts it."""
    return F.lit(to_instant(instant).isoformat(sep=" ")).cast("timestamp_ntz")


def before(ts_col: str, instant) -> Column:
    """Strictly earlier than ``instant`` (a ``datetime`` without time zone)."""
    return F.col(ts_col) < ntz_literal(instant)


def at_or_before(ts_col: str, instant) -> Column:
    """Not later than ``instant`` (a ``datetime`` without time zone)."""
    return F.col(ts_col) <= ntz_literal(instant)


def to_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def to_instant(value) -> dt.datetime:
    """Accept a ``datetime`` or an ISO timestamp string (no time zone)."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
