"""The corpus operators applied to whole tables.

Each function takes a session and the folder of the tables (``documents``,
``benchmark``, ``labels``) and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobscope.llm.common import read_table
from jobscope.llm.decontaminate import find_leaks
from jobscope.llm.exact_dedup import exact_duplicates
from jobscope.llm.filter_audit import audit_filters
from jobscope.llm.jaccard_join import near_duplicates
from jobscope.llm.licences import find_licences
from jobscope.llm.quality import score_documents
from jobscope.llm.repeats import remove_repeats
from jobscope.llm.secrets import find_secrets
from jobscope.llm.sharding import document_shards
from jobscope.llm.token_counts import count_tokens
from jobscope.llm.tokenizer import token_digests
from jobscope.llm.vector_codes import compress_vectors

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
"""Rank file of the multilingual vocabulary, in the folder that TOKENIZER_DIR names."""

PIECE_MODEL = "piece_bpe_32k.model"
"""Sentencepiece model for token counts, in the same folder."""


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from ``labels``."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    marked = exact_duplicates(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def tokenise(documents: DataFrame) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def tokenise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``tokenise`` over the whole table."""
    return tokenise(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts in a reproducible random order."""
    return document_shards(read_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    return find_secrets(read_table(spark, folder, "documents"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return find_licences(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere too."""
    return remove_repeats(read_table(spark, folder, "documents"))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, with what it loses."""
    return compress_vectors(read_table(spark, folder, "embeddings"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the limit."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
