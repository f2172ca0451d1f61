"""The daily GMV job end to end: load the logs, compute GMV, refresh the
stored history and serve it through the SQL view ``gmv_daily``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketledger.plans.gmv import gmv_by_day_subsidiary
from marketledger.plans.history import refresh
from marketledger.sources.history import read_history
from marketledger.sources.logs import SalesTables

VIEW = "gmv_daily"

# The serving query: the whole history, newest day first.
SERVE_SQL = "SELECT * FROM gmv_daily ORDER BY transaction_date DESC"


def serve(spark: SparkSession, root: str, view: str = VIEW) -> DataFrame:
    """Publish the history at ``root`` as ``view`` and answer the serving query.

    The view is registered from a fresh read, so it never points at files a
    previous write has replaced.
    """
    read_history(spark, root).createOrReplaceTempView(view)
    return spark.sql(SERVE_SQL.replace("gmv_daily", view))


def refresh_and_serve(spark: SparkSession, tables: SalesTables, root: str, view: str = VIEW) -> DataFrame:
    """Compute GMV from ``tables``, refresh the history at ``root`` (a missing
    location starts empty) and return it newest day first."""
    incoming = gmv_by_day_subsidiary(tables.purchase, tables.product_item, tables.purchase_extra_info)
    refresh(spark, incoming, root)
    return serve(spark, root, view)
