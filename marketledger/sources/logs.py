"""Readers for the three sales change logs.

Each log is a Parquet dataset (one file or a folder of files). Reads apply the
declared schema from :mod:`marketledger.sources.schemas`; nothing is inferred,
trimmed, recased, filled or deduplicated. Extra columns in the files are not
read (column pruning keeps them out of the scan). A declared column that the
files do not carry is an error instead of a column of NULLs, and a value whose
Parquet type cannot be read as the declared type fails the scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketledger.sources.schemas import (
    PRODUCT_ITEM_SCHEMA,
    PURCHASE_EXTRA_INFO_SCHEMA,
    PURCHASE_SCHEMA,
)

FOOTER_TASKS = 64


class SchemaMismatchError(ValueError):
    """A source lacks a column its declared schema requires."""


def _lacking(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The files that lack some of the columns ``names``, and which."""
    for batch in batches:
        for file in batch.column("file").to_pylist():
            store, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
            present = pq.read_schema(path, filesystem=store).names
            if missing := [name for name in names if name not in present]:
                yield pa.RecordBatch.from_pydict({"file": [file], "missing": [", ".join(missing)]})


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on missing columns.

    The file footers are consulted only to check that every declared column
    exists in every file; with several files, tasks read them. The scan itself
    uses the declared schema, so filters and column pruning still reach the
    Parquet reader.
    """
    found = spark.read.parquet(path)
    missing = [name for name in schema.names if name not in found.columns]
    if missing:
        raise SchemaMismatchError(f"{path} lacks declared columns {missing}")
    files = found.inputFiles()
    if len(files) > 1:
        footers = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), FOOTER_TASKS))
        lacking = footers.mapInArrow(partial(_lacking, names=schema.names), "file string, missing string").first()
        if lacking:
            raise SchemaMismatchError(f"{lacking.file} lacks declared columns {lacking.missing}")
    return spark.read.schema(schema).parquet(path)


def read_purchase(spark: SparkSession, path: str) -> DataFrame:
    """The purchase log: one row per recorded version of a purchase."""
    return read_declared(spark, path, PURCHASE_SCHEMA)


def read_product_item(spark: SparkSession, path: str) -> DataFrame:
    """The item log: one row per recorded version of an item line."""
    return read_declared(spark, path, PRODUCT_ITEM_SCHEMA)


def read_purchase_extra_info(spark: SparkSession, path: str) -> DataFrame:
    """The subsidiary log: one row per recorded subsidiary of a purchase."""
    return read_declared(spark, path, PURCHASE_EXTRA_INFO_SCHEMA)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


@dataclass
class SalesTables:
    """Lazily loaded sales tables of one folder (``<name>.parquet`` each)."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name, reader):
        if name not in self._cache:
            self._cache[name] = reader(self.spark, table_path(self.tables_dir, name))
        return self._cache[name]

    @property
    def purchase(self) -> DataFrame:
        return self._get("purchase", read_purchase)

    @property
    def product_item(self) -> DataFrame:
        return self._get("product_item", read_product_item)

    @property
    def purchase_extra_info(self) -> DataFrame:
        return self._get("purchase_extra_info", read_purchase_extra_info)

    @property
    def gmv_history(self) -> DataFrame:
        """The stored daily GMV history, delivered as a flat table."""
        from marketledger.sources.history import read_history_table

        return self._get("gmv_history", read_history_table)


def load_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the purchase log read with its declared schema."""
    return SalesTables(spark, tables_dir).purchase


def load_product_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the item log read with its declared schema, money as decimals."""
    return SalesTables(spark, tables_dir).product_item


def load_purchase_extra_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the subsidiary log read with its declared schema."""
    return SalesTables(spark, tables_dir).purchase_extra_info
