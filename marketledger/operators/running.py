"""Running values within a key, for keys of any size.

A window per key moves all rows of a key into one task. That is fine for all but the few
keys that hold a large share of the rows. Those are cut into slices of time, and the
values reached in the earlier slices are carried into the next ones. What is carried is
one row per large key and slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketledger.session import materialize

SLICE = "_slice"
CARRIED = "_carried"
# The frequency sketch errs by a few rows in as many as it has places, so it needs several per key sought.
SKETCH_PLACES = 20
# Rank error of the slices' bounds: one in so many rows.
BOUND_ACCURACY = 10_000


@dataclass(frozen=True)
class Slices:
    """The keys that are cut into slices of time, and the instants at which they are cut."""

    large: tuple = ()
    cuts: tuple = ()

    def deal_out(self, df: DataFrame, key: str, time: str) -> DataFrame:
        """``df`` with all rows of a key in one partition, or for large keys those of a slice.

        Only if there are large keys comes the column ``_slice``, NULL for all others."""
        if not self.large:
            return df.repartition(key)
        cuts = F.array(*[F.lit(str(cut)) for cut in self.cuts]).cast(f"array<{dict(df.dtypes)[time]}>")
        passed = F.size(F.filter(cuts, lambda cut: cut <= F.col(time)))
        return df.withColumn(SLICE, F.when(F.col(key).isin(*self.large), passed)).repartition(key, SLICE)


def slice_of(df: DataFrame, key: str) -> list[str]:
    """The columns whose rows :meth:`Slices.deal_out` keeps together in ``df``."""
    return [c for c in (key, SLICE) if c in df.columns]


def time_slices(rows: DataFrame, keys: Sequence[str], time: str) -> dict[str, Slices]:
    """For each of ``keys``, slices that keep any value of it from being much larger than
    an even shuffle partition. All come from one pass over ``rows``."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.lit(parts), F.lit(max(10_000, SKETCH_PLACES * parts))
    frequent = [F.struct(F.count(key).alias("rows"), F.call_function("approx_top_k", F.col(key), *size).alias("top")).alias(key) for key in keys]
    bounds = F.percentile_approx(time, [n / parts for n in range(1, parts)] or [0.5], BOUND_ACCURACY)
    found = rows.where(F.col(time).isNotNull()).agg(*frequent, bounds.alias("_bounds")).first()
    large = {key: tuple(k["item"] for k in found[key].top or () if k["item"] is not None and k["count"] * parts > found[key].rows) for key in keys}
    return {key: Slices(large[key], tuple(sorted(set(found["_bounds"])))) if large[key] else Slices() for key in keys}


def running_within_key(df: DataFrame, key: str, time: str, latest: Sequence[str], sums: Sequence[str], slices: Slices | None = None) -> DataFrame:
    """Turn the columns ``latest`` into their newest non-NULL value so far and ``sums``
    into running sums, both per ``key`` in the order of ``time``.

    ``df`` has one row per key and time; with ``slices`` it is dealt out by them already.
    The column ``_carried`` comes with the result: the same values at the end of the slice
    before where the key began there, else NULL.
    """
    if slices is None:
        df = time_slices(df, [key], time)[key].deal_out(df, key, time)
    sliced = SLICE in df.columns
    rows = materialize(df, "large-keys") if sliced else df  # without slices it is used once

    def so_far(window) -> list:
        return [F.last(c, ignorenulls=True).over(window).alias(c) for c in latest] + [F.sum(c).over(window).alias(c) for c in sums]

    inside = Window.partitionBy(*slice_of(rows, key)).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [c for c in rows.columns if c not in (*latest, *sums)]
    out = rows.select(*others, *so_far(inside))
    if not sliced:
        return out.withColumn(CARRIED, F.lit(None).cast(out.select(F.struct(*latest, *sums)).schema[0].dataType))

    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(time, c)))[c].alias(c) for c in latest]
    ends = rows.where(F.col(SLICE).isNotNull()).groupBy(key, SLICE).agg(*newest, *[F.sum(c).alias(c) for c in sums])
    # One row per slice, so no key is large here.
    earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, SLICE, F.when(F.count(F.lit(1)).over(earlier) > 0, F.struct(*so_far(earlier))).alias(CARRIED))
    added = [F.coalesce(F.col(c), F.col(f"{CARRIED}.{c}")).alias(c) for c in latest]
    added += [(F.col(c) + F.coalesce(F.col(f"{CARRIED}.{c}"), F.lit(0))).alias(c) for c in sums]
    return out.join(carried, [key, SLICE], "left").select(*others, *added, CARRIED)


def next_within_key(df: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """Add ``name``: the next ``time`` of the same ``key``, NULL for its last row.

    ``df`` has the slices of :func:`running_within_key`; their column is dropped.
    """
    inside = F.lead(time).over(Window.partitionBy(*slice_of(df, key)).orderBy(time))
    if SLICE not in df.columns:
        return df.withColumn(name, inside)
    rows = materialize(df, "large-keys")
    starts = rows.where(F.col(SLICE).isNotNull()).groupBy(key, SLICE).agg(F.min(time).alias("_next"))
    later = starts.withColumn("_next", F.lead("_next").over(Window.partitionBy(key).orderBy(SLICE)))
    return rows.withColumn(name, inside).join(later, [key, SLICE], "left").select(*[c for c in df.columns if c != SLICE], F.coalesce(name, "_next").alias(name))
