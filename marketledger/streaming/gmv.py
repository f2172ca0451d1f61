"""Streaming daily GMV and streaming approved revenue.

Both totals pair the rows of two or three logs by one key. Per key only small sums
matter: how many rows each group has and what the items add up to. Every micro-batch
is reduced to such partial sums and stored as ``partials/epoch=<batch id>``. The
partial sums of the batch's keys are paired once, as they are with and without the new
ones, and the difference is added to the newest snapshot of the totals, which is stored
as ``totals/epoch=<batch id>``. Late rows are simply more rows of their key.

A batch that is run again after a stop reads only earlier epochs and overwrites its
own, so it neither loses nor repeats rows. A key with very many new rows is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketledger.functions.columns import status_is
from marketledger.session import read_stored
from marketledger.sources.schemas import MONEY_SUM, PRODUCT_ITEM_SCHEMA, PURCHASE_EXTRA_INFO_SCHEMA, PURCHASE_SCHEMA
from marketledger.streaming.sources import read_log_stream, start, tagged

LEFT, ITEM, RIGHT = "purchase", "item", "subsidiary"
KEYS_PER_BUCKET = 1_000_000
SUMS = "total decimal(38,2), n_rows bigint, n_values bigint"
PARTIALS = f"key bigint, side string, part string, {SUMS}, epoch bigint, bucket bigint"


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in (("total", "decimal(38,2)"), ("n_rows", "long"), ("n_values", "long"))]
    return rows.groupBy(*keys).agg(*sums)


def changed_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    """What the rows marked ``is_new`` add to the sums over all pairings of a key's rows,
    by the groups named in ``keys``.

    With one group a purchase without items counts for nothing; with two, a purchase
    without items or without subsidiary counts once with NULL for what is missing.

    A key has one row per batch, side and part, so its rows are few and are paired in
    one place. Each pairing counts as it is now less as it was before.
    """
    of_key, older = Window.partitionBy("key"), ~F.col("is_new")

    def items(when: Column) -> Column:
        def added(name: str) -> Column:
            return F.coalesce(F.sum(F.when((F.col("side") == ITEM) & when, F.col(name))).over(of_key), F.lit(0))

        return F.struct(added("total").cast("decimal(38,2)").alias("value"), added("n_rows").alias("lines"), added("n_values").alias("values"))

    was = F.when(older, F.col("n_rows")).otherwise(0).alias("before")
    booked = F.collect_list(F.when(F.col("side") == RIGHT, F.struct("part", F.col("n_rows").alias("now"), was))).over(of_key)
    # A row without a key is never paired, but a purchase still counts.
    rows = partials.where(F.col("key").isNotNull() | (F.col("side") == LEFT)).select(
        "side", "part", F.col("n_rows").alias("now"), was, F.max("is_new").over(of_key).alias("changed"),
        items(F.lit(True)).alias("items_now"), items(older).alias("items_before"), *([booked.alias("booked")] if len(keys) > 1 else []),
    ).where((F.col("side") == LEFT) & F.col("changed"))
    rows = rows.withColumnRenamed("part", keys[0])
    if len(keys) > 1:
        missing = F.struct(F.lit(None).cast("string").alias("part"), (F.size("booked") == 0).cast("long").alias("now"), F.lit(1).cast("long").alias("before"))
        unbooked = ~F.exists("booked", lambda b: b.before > 0)
        rows = rows.withColumn("booking", F.explode(F.when(unbooked, F.concat("booked", F.array(missing))).otherwise(F.col("booked"))))
        rows = rows.withColumn(keys[1], F.col("booking.part"))

    def paired(at: str) -> dict[str, Column]:
        copies, lines = F.col(at), F.col(f"items_{at}.lines")
        if len(keys) > 1:
            copies, lines = copies * F.col(f"booking.{at}"), F.greatest(lines, F.lit(1))
        value = (copies.cast("decimal(18,0)") * F.col(f"items_{at}.value")).cast("decimal(38,2)")
        return {"total": value, "n_rows": copies * lines, "n_values": copies * F.col(f"items_{at}.values")}

    now, before = paired("now"), paired("before")
    return _summed(rows.select(*keys, *[(now[c] - before[c]).alias(c) for c in now]), *keys)


class TotalsSink:
    """``foreachBatch`` target that keeps totals per group, one snapshot per epoch."""

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, str]):
        self.spark, self.folder, self.keys = spark, folder, keys
        self.schema = ", ".join([*(f"{k} string" for k in keys), SUMS, "epoch bigint"])

    def _stored(self, name: str, schema: str, before: int) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/{name}", schema).where(F.col("epoch") < before)

    def _write(self, rows: DataFrame, name: str, epoch: int, *parts: str) -> None:
        out = rows.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
        out.option("partitionOverwriteMode", "dynamic").partitionBy("epoch", *parts).parquet(f"{self.folder}/{name}")

    def snapshot(self, before: int = 2**62) -> DataFrame:
        """The newest totals of an epoch below ``before``; no rows if there are none."""
        stored = self._stored("totals", self.schema, before)
        previous = stored.where(F.col("epoch") == before - 1)
        if not previous.isEmpty():
            return previous
        return stored.where(F.col("epoch") == stored.agg(F.max("epoch")).first()[0])

    def __call__(self, rows: DataFrame, epoch: int) -> None:
        counted = rows.select("*", F.col("value").alias("total"), F.lit(1).alias("n_rows"), F.col("value").isNotNull().cast("int").alias("n_values"))
        newest = counted.groupBy("key", "side", "part").agg(
            F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
        )
        # Rows of a bucket are brought together, so a large batch does not leave a file of each task in each bucket.
        bucketed = newest.withColumn("bucket", F.coalesce(F.floor(F.col("key") / KEYS_PER_BUCKET), F.lit(-1))).hint("rebalance", "bucket")
        self._write(bucketed, "partials", epoch, "bucket")

        stored = self._stored("partials", PARTIALS, epoch + 1).withColumn("is_new", F.col("epoch") == epoch)
        touched = stored.where("is_new").select("bucket").distinct()
        changes = changed_totals(stored.join(F.broadcast(touched), "bucket", "left_semi"), list(self.keys))
        totals = _summed(self.snapshot(epoch).drop("epoch").unionByName(changes), *self.keys)
        self._write(totals.where("n_rows > 0"), "totals", epoch)

    def latest(self, value_name: str) -> DataFrame:
        """The current totals. A group that holds only NULL values has a NULL total."""
        value = F.when(F.col("n_values") > 0, F.col("total")).cast(MONEY_SUM).alias(value_name)
        return self.snapshot().select(*[F.col(k).cast(kind).alias(k) for k, kind in self.keys.items()], value)


def gmv_rows(spark: SparkSession, purchase_dir: str, item_dir: str, extra_dir: str, max_files: int | None) -> DataFrame:
    """The three log streams as one, keyed by purchase."""
    p = read_log_stream(spark, purchase_dir, PURCHASE_SCHEMA, max_files)
    i = read_log_stream(spark, item_dir, PRODUCT_ITEM_SCHEMA, max_files)
    e = read_log_stream(spark, extra_dir, PURCHASE_EXTRA_INFO_SCHEMA, max_files)
    return (
        tagged(p.where(F.col("release_date").isNotNull()), LEFT, "purchase_id", part="transaction_date")
        .unionByName(tagged(i, ITEM, "purchase_id", value="purchase_value"))
        .unionByName(tagged(e, RIGHT, "purchase_id", part="subsidiary"))
    )


def gmv_sink(spark: SparkSession, work_dir: str) -> TotalsSink:
    return TotalsSink(spark, work_dir, {"transaction_date": "date", "subsidiary": "string"})


def start_streaming_gmv(
    spark: SparkSession,
    purchase_dir: str,
    item_dir: str,
    extra_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming GMV query; its tables and checkpoint are in ``work_dir``."""
    rows = gmv_rows(spark, purchase_dir, item_dir, extra_dir, max_files_per_trigger)
    return start(rows, gmv_sink(spark, work_dir), work_dir, available_now)


def streaming_gmv_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Daily GMV of a streaming GMV query."""
    return gmv_sink(spark, work_dir).latest("daily_gmv")


def start_streaming_revenue(
    spark: SparkSession,
    purchase_dir: str,
    item_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    status: str = "APROVADA",
    available_now: bool = True,
):
    """Start the streaming approved-revenue query, keyed by item line."""
    p = read_log_stream(spark, purchase_dir, PURCHASE_SCHEMA, max_files_per_trigger)
    i = read_log_stream(spark, item_dir, PRODUCT_ITEM_SCHEMA, max_files_per_trigger)
    rows = tagged(p.where(F.col("prod_item_id").isNotNull() & status_is(status)), LEFT, "prod_item_id", part="producer_id").unionByName(
        tagged(i.where(F.col("prod_item_id").isNotNull()), ITEM, "prod_item_id", value="purchase_value")
    )
    return start(rows, TotalsSink(spark, work_dir, {"producer_id": "long"}), work_dir, available_now)


def streaming_revenue_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current approved revenue per producer of a streaming revenue query."""
    return TotalsSink(spark, work_dir, {"producer_id": "long"}).latest("faturamento_total")
