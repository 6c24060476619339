"""The corpus operators applied to a folder of tables, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm import (
    contamination,
    exact_copies,
    importance,
    licences,
    packing,
    phrases,
    pieces,
    repeats,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from tabkit.llm.encoding import default_tokenizer
from tabkit.session import new_output_path
from tabkit.sources.tables import read_table

SHARD_BYTES = 64 << 20
CONTEXT_TOKENS = 1024


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without the passages of 200 bytes that occur elsewhere?"""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_count_per_document(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens does each document have, and does it fit the context?"""
    docs = read_table(spark, root, "documents")
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), default_tokenizer())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays?"""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return exact_copies.copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def contamination_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them?"""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark"))

    def part(name: str) -> Column:
        return F.col(f"contamination.{name}")

    return found.select(
        "doc_id",
        part("n_words"),
        part("n_hit"),
        F.size(part("items")).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", part("items")), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        part("longest_words"),
        part("longest_item"),
        part("longest_start"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """In which shard of at most 64 MB of text does each document go?"""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, SHARD_BYTES).select("doc_id", "n_bytes", "shard")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are nearly the same by their SimHash fingerprints?"""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def wanted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents; good and not toxic ones are wanted."""
    labels = read_table(spark, root, "labels")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"))


def probable_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are drawn for training, by how much they resemble the wanted ones?"""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return importance.select_probable(docs, wanted_labels(spark, root)).drop("text")


def token_files_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token file set and describe what the files hold."""
    path = new_output_path(spark, "token_files")
    token_files.write_texts(read_table(spark, root, "documents"), default_tokenizer(), 2, path)
    return token_files.document_offsets(token_files.read_token_files(spark, path))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack whole documents, all of whose tokens bear loss, into sequences of 2048 tokens."""
    return packing.pack_texts(docs, default_tokenizer(), end_id=1)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """In which training sequence, and where, does each piece of a document lie?"""
    return pack_documents(read_table(spark, root, "documents"))


def licences_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are a licence text, and which carry licence notices?"""
    docs = read_table(spark, root, "documents")
    return licences.scan_licences(docs, licences.known_licences(spark))


def phrases_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which 2000 phrases of each language belong together most strongly?"""
    found = phrases.top_phrases(phrases.score_phrases(read_table(spark, root, "documents"), min_count=10), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def piece_ids_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What are each document's SentencePiece ids, and what text do they decode to?"""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    both = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
