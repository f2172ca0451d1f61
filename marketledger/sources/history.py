"""The daily GMV history store: Parquet partitioned by ``transaction_date``.

Layout: ``<root>/transaction_date=YYYY-MM-DD/part-*.parquet``. Each day is its
own partition, so a read filtered on days prunes partitions and a write
replaces only the days it carries (dynamic partition overwrite). Every write
goes through one Spark job whose output is committed at the end; days the
input does not hold keep their files.

A location that does not exist reads as an empty history with the declared
schema. Any other read failure is raised, never mistaken for "empty": an
empty history makes the refresh insert every day, which would overwrite
frozen days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.columns import history_pk
from marketledger.sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA

DAY = "transaction_date"


def read_history_table(spark: SparkSession, path: str) -> DataFrame:
    """A history delivered as one flat Parquet table (not day-partitioned)."""
    from marketledger.sources.logs import read_declared

    return read_declared(spark, path, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return cond is not None and cond() == "PATH_NOT_FOUND"


def _check_stored_schema(spark: SparkSession, root: str) -> None:
    """Fail unless the stored files carry every history column with its type.

    An existing folder without data files is an empty history."""
    from marketledger.sources.logs import SchemaMismatchError

    try:
        found = {f.name: f.dataType for f in spark.read.parquet(root).schema.fields}
    except AnalysisException as err:
        cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
        if cond is not None and cond() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    wrong = [
        f.name
        for f in HISTORY_SCHEMA.fields
        if f.name != DAY and found.get(f.name) != f.dataType
    ]
    if DAY not in found or wrong:
        raise SchemaMismatchError(f"{root} is not a GMV history (columns {sorted(found)})")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All day partitions under ``root`` as one table, declared column order.

    Partition discovery puts the day column last; the select restores
    ``transaction_date, subsidiary, daily_gmv, pk``.
    """
    try:
        df = spark.read.schema(HISTORY_SCHEMA).parquet(root)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], HISTORY_SCHEMA)
        raise
    _check_stored_schema(spark, root)
    return df.select(*HISTORY_COLUMNS)


def with_pk(gmv: DataFrame) -> DataFrame:
    """Append the history row key ``pk`` to daily GMV rows."""
    return gmv.select(
        F.col(DAY), F.col("subsidiary"), F.col("daily_gmv"), history_pk().alias("pk")
    )


def write_days(rows: DataFrame, root: str) -> None:
    """Write ``rows`` (history columns) into ``root``, replacing only their days.

    Rows with a NULL day are dropped: they have no partition to live in. The
    shuffle on the day column gives one file per written day; a day holds one
    row per subsidiary, so no day partition grows with the logs.

    The shuffle takes an explicit partition count (the session's shuffle
    partitions). Adaptive execution would otherwise coalesce these few small
    rows into one task, which then opens and commits every day's file
    serially; with a fixed count the day files are written in parallel.
    """
    spark = rows.sparkSession
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.where(F.col(DAY).isNotNull())
        .select(*HISTORY_COLUMNS)
        .repartition(writers, DAY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(root)
    )
