"""Streaming jobs that maintain tables: the current-state purchase table, the
validated purchase log and the GMV history refreshed per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketledger.operators.quality import CLEAN, QUARANTINE, first_failure, purchase_rules, read_outcome
from marketledger.plans.history import refresh
from marketledger.plans.versions import current_state, merge_latest
from marketledger.sources.history import read_history
from marketledger.sources.schemas import PURCHASE_SCHEMA
from marketledger.streaming.gmv import gmv_rows, gmv_sink
from marketledger.streaming.sources import read_log_stream, start


def start_streaming_latest_purchase(
    spark: SparkSession, purchase_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Upsert every micro-batch of the purchase stream into the current-state
    table ``work_dir/current`` (newest ``transaction_datetime`` per purchase
    wins). The merge is idempotent, so a batch replayed after a restart
    changes nothing."""
    stream = read_log_stream(spark, purchase_dir, PURCHASE_SCHEMA, max_files_per_trigger)

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_latest(spark, batch, f"{work_dir}/current")

    return start(stream, upsert, work_dir, available_now)


def streaming_latest_purchase_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current-state purchase table maintained by the stream."""
    return current_state(spark, f"{work_dir}/current")


def start_streaming_validation(
    spark: SparkSession, purchase_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Validate the purchase stream: every row is appended to
    ``work_dir/split/outcome=clean`` or ``outcome=quarantine`` (with its
    reason) by one exactly-once file sink."""
    stream = read_log_stream(spark, purchase_dir, PURCHASE_SCHEMA, max_files_per_trigger)
    reason = first_failure(purchase_rules())
    tagged = stream.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    writer = (
        tagged.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{work_dir}/split")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def streaming_quarantine_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Quarantined purchase rows written by the validation stream so far."""
    schema = T.StructType(PURCHASE_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return read_outcome(spark, f"{work_dir}/split", QUARANTINE, schema)


def start_streaming_history_refresh(
    spark: SparkSession,
    purchase_dir: str,
    item_dir: str,
    extra_dir: str,
    history_root: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Streaming GMV that refreshes the stored history after every micro-batch, so a
    day is written as soon as it arrives and frozen as soon as its rows look complete."""
    sink = gmv_sink(spark, work_dir)

    def add_and_refresh(rows: DataFrame, epoch: int) -> None:
        sink(rows, epoch)
        refresh(spark, sink.latest("daily_gmv"), history_root)

    return start(gmv_rows(spark, purchase_dir, item_dir, extra_dir, max_files_per_trigger), add_and_refresh, work_dir, available_now)


def streaming_history_result(spark: SparkSession, history_root: str) -> DataFrame:
    """The history as the streaming refresh left it."""
    return read_history(spark, history_root)
