"""Log streams: each log folder read as a file stream with its declared schema,
the common shape in which logs are combined, and how a stream is started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.sources.schemas import MONEY


def read_log_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream of new files, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def tagged(df: DataFrame, side: str, key: str, part: str | None = None, value: str | None = None) -> DataFrame:
    """A log's rows as ``(side, key, part, value)``; ``part`` is the group as text."""
    return df.select(
        F.lit(side).alias("side"),
        F.col(key).alias("key"),
        (F.col(part) if part else F.lit(None)).cast("string").alias("part"),
        (F.col(value) if value else F.lit(None)).cast(MONEY).alias("value"),
    )


def start(rows: DataFrame, sink, work_dir: str, available_now: bool):
    """Run ``sink`` on every micro-batch: on what is there now, or every ten seconds."""
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
