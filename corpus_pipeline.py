"""From raw documents to token counts: the stages of a training corpus in order.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and works on what the stage before kept.  All
stages but the last return the columns of ``documents`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.llm.common import read_table, stored
from jobscope.llm.decontaminate import drop_leaks
from jobscope.llm.exact_dedup import keep_first_copies
from jobscope.llm.jaccard_join import keep_representatives
from jobscope.llm.quality import keep_good
from jobscope.llm.queries import tokenise


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of each group of equal texts."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: a similarity of 0.8 or more on runs of five words."""
    return keep_representatives(docs, words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def tokenise_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, and decode the ids as a check."""
    return tokenise(docs)


STAGES = [
    ("quality", drop_junk),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", tokenise_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
