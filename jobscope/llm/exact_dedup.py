"""Exact deduplication of whole texts by an exchange of coded fingerprints.

Blocks of documents send the hashes of their texts, sorted and Golomb coded, to
the owners of hash ranges.  An owner answers each block with a bitmap: which of
its hashes occur again.  Only documents so marked are shuffled with their texts
and compared; all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import SPACES, mark_members, packed, stored
from jobscope.llm.golomb import decode, encode

HASHES_PER_OWNER = 500_000
"""Hashes that one owner compares at once, on average (8 bytes each)."""


def normalised(text: Column) -> Column:
    """Each run of ASCII white space becomes one blank; NULL becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _send(owner_bits: int):
    def messages(block: pd.DataFrame) -> pd.DataFrame:
        hashes, times = np.unique(block["hash"].to_numpy().view(np.uint64), return_counts=True)
        owners = (hashes >> np.uint64(63 - owner_bits) >> np.uint64(1)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        parts = list(zip(cuts, [*cuts[1:], len(hashes)], strict=True))
        return pd.DataFrame({
            "owner": owners[cuts],
            "block": block["block"].iloc[0],
            "hashes": [encode(hashes[a:b]) for a, b in parts],
            "again": [np.packbits(times[a:b] > 1).tobytes() for a, b in parts],
        })

    return messages


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    sent = [decode(x) for x in messages["hashes"]]
    numbers, times = np.unique(np.concatenate(sent), return_counts=True)
    repeated = numbers[times > 1]
    again = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)).astype(bool) for x, h in zip(messages["again"], sent, strict=True)]
    bits = [np.packbits(np.isin(h, repeated, assume_unique=True) | a).tobytes() for h, a in zip(sent, again, strict=True)]
    return pd.DataFrame({"owner": messages["owner"], "block": messages["block"], "repeated": bits})


def _marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for code, bits in zip(frame["hashes"], frame["repeated"], strict=True):
            hashes = decode(code)
            yield pd.DataFrame({"hash": hashes[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(hashes)).astype(bool)].view(np.int64)})


def repeated_hashes(hashes: DataFrame) -> DataFrame:
    """The values of long column ``hash`` that occur more than once, from rows (block, hash).

    A value may be returned once for each block that holds it.
    """
    owner_bits = max(0, (hashes.count() // HASHES_PER_OWNER).bit_length())
    sent = stored(
        hashes.groupBy("block").applyInPandas(_send(owner_bits), "owner long, block long, hashes binary, again binary"), "messages"
    )
    answers = sent.groupBy("owner").applyInPandas(_answer, "owner long, block long, repeated binary")
    return sent.join(answers, ["owner", "block"]).mapInPandas(_marked, "hash long")


def _compared(documents: DataFrame) -> DataFrame:
    """Rows packed as ``doc``, with text_sha256, keep_id, group_size and kept."""
    clean, doc_id = normalised(F.col("doc.text")), F.col("doc.doc_id")
    hashes = stored(documents.select(F.spark_partition_id().cast("long").alias("block"), F.xxhash64(clean).alias("hash")), "hashes")
    marked = mark_members(documents, F.xxhash64(clean), repeated_hashes(hashes), "suspect")

    alone = marked.where("NOT suspect").select(
        "doc", F.sha2(clean, 256).alias("text_sha256"), doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    suspects = marked.where("suspect").select("doc", F.sha2(clean, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
    suspects = stored(suspects, "suspects")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"),
        (F.min(clean) == F.max(clean)).alias("same"),
    )
    groups = groups.where(F.when(F.col("same"), True).otherwise(F.raise_error(F.lit("two different texts have one SHA-256"))))
    compared = suspects.join(groups.select("text_sha256", "first", "group_size"), "text_sha256")
    return alone.unionByName(
        compared.select("doc", "text_sha256", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"))
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """All rows of ``documents`` with text_sha256, keep_id, group_size and kept added.

    Texts are equal if their normalised forms are.  Of equal texts the row with
    the smallest id stays; NULL ids come last, and of rows that repeat the
    id too, exactly one stays.  NULL and empty texts are equal.  Columns of
    the input that have one of these names are replaced.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    return _compared(packed(documents.drop(*added))).select("doc.*", *added)


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without exact duplicates; its columns are unchanged."""
    return _compared(packed(documents)).where("kept").select("doc.*")
