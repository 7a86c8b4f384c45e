"""Runnable jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``.

Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from authwatch.llm import (
    byte_pairs,
    chat_snapshots,
    language_id,
    line_spread,
    packing,
    passage_repeats,
    quality_rules,
    shingle_join,
    token_counts,
    vector_links,
    web_archive,
)
from authwatch.llm.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the learned quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of every vector."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every conversation that no longer one contains."""
    return chat_snapshots.render_conversations(read_table(spark, data_dir, "conversations"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under a unigram model."""
    model = token_counts.Unigrams.from_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents by word 5-grams: links and class of every document."""
    return shingle_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return web_archive.archive_round_trip(read_table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again, as digests."""
    vocabulary = byte_pairs.Vocabulary.from_file(_tokenizer("byte_bpe_50k.json"))
    return byte_pairs.round_trip_digests(read_table(spark, data_dir, "documents"), vocabulary)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return packing.packed_digests(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that spread over many sites."""
    return line_spread.line_report(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one holds, as digests."""
    return passage_repeats.repeat_report(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language_id.language_report(read_table(spark, data_dir, "documents"))
