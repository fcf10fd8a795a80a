"""A learned quality score for every document.

The classifier is fitted on the driver from a bounded sample of labelled
documents and applied to whole texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import packed
from jobscope.llm.convnet import ByteConvNet

TRAINING_ROWS = 3000
"""Labelled documents that the classifier learns from, at most."""

TRAINING_BYTES = 100_000
"""Longer documents are not used for training (they are scored like all others)."""

ACCEPT = 0.3
"""Least score of an accepted document."""


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteConvNet:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth, drawn by hash.

    Rows without id, label or text are skipped.  Without any labels every
    document gets the same score.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.where(F.octet_length("text") <= TRAINING_BYTES).select("doc_id", "text")
    sample = drawn.join(texts, "doc_id").orderBy("doc_id", "quality", "text").limit(rows).toPandas()
    return ByteConvNet().fit([t.encode() for t in sample["text"]], sample["quality"].to_numpy(np.float64))


def score(documents: DataFrame, model: ByteConvNet, text: str = "text") -> DataFrame:
    """All columns of ``documents``, and ``score`` (0 to 1); NULL counts as the empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(shared.value.score([t.encode() for t in part]))

    return documents.withColumn("score", probability(F.coalesce(text, F.lit(""))))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: accepted) of every document."""
    scored = score(documents.select("doc_id", "text"), train(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted documents, with the columns they came with.

    NULL and empty texts are scored like all others, and stay or go together.
    """
    return score(packed(documents), train(documents, labels), "doc.text").where(F.col("score") >= ACCEPT).select("doc.*")
