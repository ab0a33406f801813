"""The corpus operators over whole tables: each function takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (exact_dedup, html_text, language_model, mixing, near_dedup, packing, quality, repeats, sharding,
                          token_counts, top_search, whitening)
from tillroll.llm.common import read_table


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of others once white space is deleted, and which copy stays."""
    return exact_dedup.exact_copies(read_table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 1, 2 and 3 takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def metadata_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of equal bytes, each a compact region of size, source, language and id."""
    docs = read_table(spark, base_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.metadata_shards(docs, carry=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality.judge_quality(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words and unigram tokens every document has."""
    pieces = token_counts.ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), pieces)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and which one stays."""
    return near_dedup.near_copies(read_table(spark, base_dir, "documents"), words=3, percent=85)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds each document."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth one."""
    return top_search.top_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their first sixteen principal components, at variance 1."""
    # Beyond 64 bits, which takes hundreds of millions of distinct vectors, the deviation is null.
    return whitening.whiten(read_table(spark, base_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
