"""Version handling for change logs without an operation flag: the newest row
of a key is its current state.

``latest_per_key`` is an aggregation, not a window: ``max`` over a struct
whose first field is the version time is combined map-side, so each task
forwards at most one row per key to the shuffle. A key that holds a large
share of the log never reaches one task whole. The remaining struct fields
break ties between different rows with the same time deterministically, so
re-running on the same input picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import at_or_before

VERSION_TIME = "transaction_datetime"


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], time_col: str = VERSION_TIME
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``time_col``."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c != time_col and c not in keys]
    newest = F.max(F.struct(F.col(time_col), *[F.col(c) for c in rest])).alias("_v")
    out = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    out = out.groupBy(*keys).agg(newest)
    return out.select(*[F.col(k) for k in keys], F.col(f"_v.{time_col}"), *[F.col(f"_v.{c}") for c in rest]).select(*cols)


def state_as_of(
    df: DataFrame, key: str, cutoff, time_col: str = VERSION_TIME
) -> DataFrame:
    """Newest row per key among rows recorded at or before ``cutoff``."""
    return latest_per_key(df.where(at_or_before(time_col, cutoff)), key, time_col)


def first_and_latest(
    df: DataFrame, key: str, value: str, time_col: str = VERSION_TIME
) -> DataFrame:
    """Per key: ``value`` of its oldest and of its newest row, both map-side combined."""
    pair = F.struct(F.col(time_col), F.col(value))
    return df.groupBy(key).agg(
        F.min(pair).getField(value).alias(f"first_{value}"),
        F.max(pair).getField(value).alias(f"latest_{value}"),
    )


def previous_within_key(
    df: DataFrame, key: str, order: Sequence[str], value: str, previous_col: str, first_col: str, large_keys: bool = True
) -> DataFrame:
    """Add the ``value`` of the previous row of the same ``key`` in ``order``
    (``previous_col``) and whether the row is its key's first (``first_col``).

    A window partitioned by ``key`` moves all rows of a key into one task, so
    it is taken only without ``large_keys``. Else the rows are sorted globally
    by (key, order), which range partitions them so a key with many rows spans
    several tasks, and the sorted table is written with its partition id.
    Inside a partition the previous row is a window over (partition, key). The
    first row of a key in a partition takes the last row of the previous
    non-empty partition when that row has the same key; those last rows form a
    table of one row per partition, so it is bounded by the partition count
    whatever the data.

    ``order`` must be the columns that order rows within a key, ascending,
    NULLs first; rows equal in all of them may come in either order.
    """
    from marketledger.session import materialize

    by_order = [F.col(c).asc_nulls_first() for c in order]
    if not large_keys:
        w = Window.partitionBy(key).orderBy(*by_order)
        return df.withColumns({previous_col: F.lag(value).over(w), first_col: F.row_number().over(w) == 1})
    ordered = [F.col(key), *by_order]
    sorted_df = materialize(df.orderBy(*ordered).withColumn("_part", F.spark_partition_id()), "sorted-by-key")
    w = Window.partitionBy("_part", key).orderBy(*by_order)
    # Struct comparison is field by field with NULLs first, matching the sort.
    last_row = F.struct(F.col(key).alias("k"), *[F.col(c) for c in order], F.col(value).alias("_value"))
    boundaries = sorted_df.groupBy("_part").agg(F.max(last_row).alias("_last"))
    # One row per non-empty partition; the unpartitioned window is bounded by
    # the partition count.
    prev_part = boundaries.select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before")
    )
    continues = F.col("_before.k").eqNullSafe(F.col(key))
    first_here = F.row_number().over(w) == F.lit(1)
    return (
        sorted_df.join(F.broadcast(prev_part), "_part")
        .withColumn("_first_here", first_here)
        .withColumn("_lag", F.lag(value).over(w))
        .withColumn(
            previous_col,
            F.when(F.col("_first_here"), F.when(continues, F.col("_before._value"))).otherwise(F.col("_lag")),
        )
        .withColumn(first_col, F.col("_first_here") & ~continues)
        .drop("_part", "_before", "_first_here", "_lag")
    )
