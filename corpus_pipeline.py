"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables), works on all documents that its
predecessor kept, and is written as Parquet before the next one reads it. NULL texts count
as empty ones, so one of them stays; of equal texts the row with the largest id does. Rows
with equal ids are judged by their own texts. Documents may have any further columns, which stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm import contamination, exact_copies, importance, queries, simhash
from tabkit.sources.tables import read_table, write_result


def keep_probable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality classifier draws."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return importance.select_probable(packed, queries.wanted_labels(spark, root)).where("selected").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_copies.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that repeat the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into training sequences; one row per piece."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_probable),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_result(stage(spark, docs, root), name)
    return docs
