"""Corpus jobs over a folder of tables: documents, pages, benchmark and labels.

Each job takes (spark, data_dir) and returns a DataFrame. The tokenizer file is looked
up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.llm import (decontaminate, exact_dedup, fill_middle, html_text, near_dedup, packing, sharding,
                            substring_dedup, token_store, toxicity, url_filter, warc, whitening)
from cartledger.session import table_path

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"),
             ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "net", "/fr/")]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page in web archives and report what reading them back gives."""
    return warc.archive_pages(read(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.match_urls(read(spark, data_dir, "pages"), rules)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every document's token ids in shard files and report what they hold."""
    return token_store.token_index(read(spark, data_dir, "documents"), tokenizer_file())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all but one of the documents with equal texts."""
    return exact_dedup.group_copies(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that agree in 85 percent of their three-word shingles."""
    return near_dedup.group_near_copies(read(spark, data_dir, "documents"), 3, 0.85)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has."""
    return substring_dedup.remove_passages(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 16 shards of nearly equal bytes; equal texts stay together."""
    return sharding.assign_shards(read(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange half of the documents for filling in the middle, and check the way back."""
    return fill_middle.fill_in_middle(read(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_middle.original_text("text", "form"), 256).alias("restored_sha256"))
