"""Reports that run each operator on a data directory's full tables, replacing text with digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tallyhouse.llm.corpus import read_corpus_table, read_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_array_dedup import remove_repeated_bytes
from tallyhouse.llm.toxicity import fit_toxicity

TOXICITY_THRESHOLD = 0.7


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are removed as repeats of earlier documents, and hash the rest."""
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out a third of the labels for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate byte count and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), default_tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(read_documents(spark, data_dir))
    return grouped.select("doc_id", "fingerprint", "component_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality scores. Documents have no URL, so source and language act as host and path."""
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return score_quality(documents, labels, col("source"), col("lang")).select(
        "doc_id", "text_score", "host_prior", "path_prior", "quality_score", "keep"
    )
