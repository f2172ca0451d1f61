"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; its result is written
as Parquet in the cluster's shared folder and read again, so a lost executor never
costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.llm.decontamination import drop_contaminated
from marketledger.llm.near_duplicates import drop_near_duplicates
from marketledger.llm.packing import pack, tokenizer_file
from marketledger.llm.passages import drop_repeated_passages
from marketledger.llm.quality import keep_good
from marketledger.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of full training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("benchmark items", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
