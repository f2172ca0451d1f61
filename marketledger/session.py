"""Session settings and shared storage locations.

Jobs that write intermediate or output tables place them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage every executor can
reach), never in a machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from
# measured sizes (broadcasting a side only once its shuffle output is known
# to be small), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also split a hot key in a chain of joins on the same key, where the split
    # costs one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # The GMV history keeps one folder per day. Listing them takes one task
    # per folder up to this bound; size it to the cluster's cores rather than
    # the default 10000 so a history read is not thousands of tiny tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str | None = None, app_name: str = "marketledger", conf=None):
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    In local mode driver and executors are one process, so a session without the
    setting gets a temporary folder; a cluster must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared checkpoint folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back, for plans used several times.

    The rows are written under the shared folder as a Parquet table and read
    back: the lineage is cut, and a lost executor costs a re-read rather than a
    recomputation. A session without a shared folder gets the error of
    :func:`shared_root`.
    """
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_stored(spark: SparkSession, location: str, schema) -> DataFrame:
    """The Parquet table at ``location``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
