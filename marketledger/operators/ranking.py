"""Ranking operators: global top-k, numbering within groups, top-n per group and
a global rank that does not funnel every row through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy`` directly followed by ``limit`` plans as
    ``TakeOrderedAndProject``: each task keeps its own top ``k`` and only
    those reach the final merge, so nothing near the full table is sorted.
    """
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... inside each group of ``keys`` following ``order``.

    ``order`` must end in a unique tie-breaker for the numbering to be
    deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, keep_rank: bool = False
) -> DataFrame:
    """Rows numbered 1..``n`` in each group.

    The rank is compared with a literal, which lets Spark insert a
    ``WindowGroupLimit`` on both sides of the shuffle: each task forwards at
    most ``n`` rows per group, so a group holding a large share of the rows
    never reaches one task whole.
    """
    ranked = rank_within(df, keys, order, "_rank").where(F.col("_rank") <= F.lit(n))
    if keep_rank:
        return ranked.withColumnRenamed("_rank", "rank")
    return ranked.drop("_rank")


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    running_sums: dict[str, str] | None = None,
    grand_totals: dict[str, str] | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order`` and add running sums, without a
    single-partition window.

    ``Window.orderBy`` with no partition moves every row into one task. Here
    the rows are range-partitioned and sorted (``orderBy``), the sorted table
    is written with its partition id to pin its partitioning (see
    :func:`marketledger.session.materialize`), then per-partition row counts and
    sums (one row per partition, so bounded by the partition count) give each
    partition its offset. Within a partition the rank is a window over the
    partition id, which is one task's worth of rows by construction.

    ``running_sums`` maps output column -> input column; each output is the
    sum of the input over all rows up to and including this one. ``order``
    must end in a unique tie-breaker. ``grand_totals`` maps output column ->
    input column summed over the whole table, carried on every row.
    """
    running_sums = running_sums or {}
    grand_totals = grand_totals or {}
    from marketledger.session import materialize

    sorted_df = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "ranked")

    in_part = Window.partitionBy("_part").orderBy(*order)
    in_part_all = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {**running_sums, **grand_totals}
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(src).alias(f"_s_{out}") for out, src in sums.items()
    ]
    per_part = sorted_df.groupBy("_part").agg(*aggs)
    # Offsets: totals of all earlier partitions. The table has one row per
    # partition, so this unpartitioned window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        *[
            F.coalesce(F.sum(f"_s_{out}").over(before), F.lit(0)).alias(f"_o_{out}")
            for out in running_sums
        ],
        *[F.sum(f"_s_{out}").over(everything).alias(out) for out in grand_totals],
    )
    out = sorted_df.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_n_off") + F.row_number().over(in_part)).cast("int")
    )
    for name, src in running_sums.items():
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(src).over(in_part_all))
    drop = ["_part", "_n_off"] + [f"_o_{n}" for n in running_sums]
    return out.drop(*drop)
