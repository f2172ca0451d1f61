"""Version-aware daily GMV kept current over log batches, with a feed of its changes.

Downstream copies of the GMV table need not be reloaded: the feed lists every cell, a day
and subsidiary, that a batch added, changed or removed. All batches are worked out in one
pass over the logs. A row counts from the batch in which it became the newest version of
its key, so purchases have validity periods in batches, and each period adds its value to a
cell in one batch and takes it away in another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketledger.operators.versions import VERSION_TIME
from marketledger.plans.timeline import DAY, purchase_timeline, timeline_slices
from marketledger.session import materialize, read_stored
from marketledger.sources.schemas import MONEY_SUM

BATCH = "batch_month"
STORED_SCHEMA = "subsidiary string, daily_gmv decimal(28,2), gone boolean, transaction_date date"


def newest_by_batch(log: DataFrame, key: str) -> DataFrame:
    """The rows that were the newest version of their ``key`` when their batch came, with
    the batch as their version time. Late older versions and repeated rows fall away."""
    rest = [c for c in log.columns if c not in (key, VERSION_TIME, BATCH)]
    newest = log.where(F.col(key).isNotNull()).groupBy(key, BATCH).agg(F.max(F.struct(VERSION_TIME, *rest)).alias("version"))
    # At most one row per key and batch, so no key is large here.
    earlier = F.max("version").over(Window.partitionBy(key).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1))
    rows = newest.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("version") > F.col("earlier")))
    return rows.select(key, F.col(BATCH).cast("timestamp_ntz").alias(VERSION_TIME), *[F.col(f"version.{c}") for c in rest])


def gmv_changes(purchase: DataFrame, product_item: DataFrame, extra: DataFrame) -> DataFrame:
    """One row per batch and cell of daily GMV that the batch changes.

    The logs carry the date ``batch_month`` of the batch that each row came with. ``change``
    is ``insert``, ``delete`` or ``update``; a NULL value differs from any other.
    """
    newest = newest_by_batch(purchase, "purchase_id"), newest_by_batch(product_item, "prod_item_id"), newest_by_batch(extra, "purchase_id")
    periods = purchase_timeline(*newest, slices=timeline_slices(purchase, product_item, extra))
    ends = F.explode(F.array(*[F.struct(F.col(at).cast("date").alias(BATCH), F.lit(sign).alias("sign")) for at, sign in (("valid_from", 1), ("valid_to", -1))]))
    signed = periods.where(F.col("release_date").isNotNull()).select(DAY, "subsidiary", "purchase_value", ends.alias("end"))
    sign, value = F.col("end.sign"), F.col("purchase_value")
    moved = {"purchases": sign, "values": F.when(value.isNotNull(), sign).otherwise(0), "value": F.coalesce(value * sign, F.lit(0)).cast(MONEY_SUM)}
    steps = signed.where(F.col(f"end.{BATCH}").isNotNull()).groupBy(f"end.{BATCH}", DAY, "subsidiary").agg(*[F.sum(v).alias(name) for name, v in moved.items()])

    # One row per cell and batch: a cell's running sums are short.
    so_far = Window.partitionBy(DAY, "subsidiary").orderBy(BATCH)
    after = F.struct(*[F.sum(name).over(so_far).alias(name) for name in moved])
    before = F.struct(*[(F.col(f"after.{name}") - F.col(name)).alias(name) for name in moved])
    known = steps.withColumn("after", after).withColumn("before", before)
    old, new = (F.when(F.col(f"{at}.values") > 0, F.col(f"{at}.value")).cast(MONEY_SUM) for at in ("before", "after"))
    was, is_there = F.col("before.purchases") > 0, F.col("after.purchases") > 0
    change = F.when(~was & is_there, "insert").when(was & ~is_there, "delete").when(was & is_there & ~old.eqNullSafe(new), "update")
    return known.select(BATCH, DAY, "subsidiary", change.alias("change"), old.alias("previous_gmv"), new.alias("daily_gmv")).where("change IS NOT NULL")


def apply_changes(changes: DataFrame, root: str) -> None:
    """Bring the GMV table at ``root`` up to date with one batch of changes.

    Only days that the batch changes are read and written. A removed cell stays as a row
    marked as gone, so that a day can lose all its cells. Applying a batch again changes
    nothing, so a stopped run is repeated from its last batch.
    """
    cells = changes.select("subsidiary", "daily_gmv", (F.col("change") == "delete").alias("gone"), DAY)
    days, changed = changes.select(F.col(DAY).alias("_day")).distinct(), changes.select(F.col(DAY).alias("_day"), F.col("subsidiary").alias("_place"))
    stored = read_stored(changes.sparkSession, root, STORED_SCHEMA)
    same_day = F.col(DAY).eqNullSafe(F.col("_day"))
    kept = stored.join(days, same_day, "left_semi").join(changed, same_day & F.col("subsidiary").eqNullSafe(F.col("_place")), "left_anti")
    rows = kept.select(cells.columns).union(cells)
    writers = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(writers, DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(root)


def stored_gmv(spark, root: str) -> DataFrame:
    """The GMV table that :func:`apply_changes` keeps at ``root``."""
    return read_stored(spark, root, STORED_SCHEMA).where("NOT gone").select(DAY, "subsidiary", "daily_gmv")


def follow_batches(purchase: DataFrame, product_item: DataFrame, extra: DataFrame, root: str) -> DataFrame:
    """Keep the GMV table at ``root`` through all batches of the logs, oldest first, and
    return the feed of changes."""
    feed = materialize(gmv_changes(purchase, product_item, extra), "gmv-changes")
    for row in feed.select(BATCH).distinct().orderBy(BATCH).collect():  # one row per batch
        apply_changes(feed.where(F.col(BATCH) == F.lit(row[BATCH])), root)
    return feed
