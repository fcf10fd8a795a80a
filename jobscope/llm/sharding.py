"""A reproducible shuffle of a table into shards of equal row counts.

Rows get global numbers 0 to N-1, and a Feistel network permutes the numbers.
Shard and slot follow from the permuted number alone, so the place of a row can
be computed without moving any data, and another seed gives another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
"""Buckets for numbering the rows; fixed, so their counts are a small table at every size."""


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_no`` (0 to N-1, without gaps) and ``n_rows``.

    The number depends on the values of ``order`` only, not on files or
    partitions: rows are hashed into buckets, numbered within each, and moved
    up by the rows of the buckets before.  Rows equal in all of ``order`` are
    interchangeable.  NULLs are values like others.
    """
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("n_rows"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = keyed.withColumn("_within", within).join(F.broadcast(starts), "_bucket")
    return numbered.withColumn("row_no", F.col("_start") + F.col("_within") - 1).drop("_bucket", "_start", "_within")


def _feistel(x: Column, rows: Column, columns: Column, seed: int, rounds: int = 4) -> Column:
    """Permute x in 0 .. rows*columns-1, written as a pair (left, right)."""
    right = x % columns
    left = ((x - right) / columns).cast("long")
    for i in range(rounds):
        if i % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed + i)), columns), columns)
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed + i)), rows), rows)
    return left * columns + right


def permute(x: Column, n: Column, seed: int) -> Column:
    """The place of ``x`` in a permutation of 0 .. n-1.

    The network permutes the smallest rectangle that holds n numbers.  A result
    beyond n-1 is permuted again until it falls inside (cycle walking); as the
    rectangle has fewer than sqrt(n)+1 surplus numbers, that many steps suffice
    and few rows need any.
    """
    rows = F.ceil(F.sqrt(n)).cast("long")
    columns = F.ceil(n / rows).cast("long")
    first = _feistel(x, rows, columns, seed)
    surplus = F.sequence(F.lit(0).cast("long"), rows * columns - n)
    walked = F.aggregate(surplus, first, lambda y, _: F.when(y < n, y).otherwise(_feistel(y, rows, columns, seed)))
    return F.when(first < n, first).otherwise(walked)


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (place in the shard, from 0 without gaps).

    Shard sizes differ by one row at most.  An empty table stays empty.
    """
    placed = number_rows(rows, order).withColumn("_place", permute(F.col("row_no"), F.col("n_rows"), seed))
    return placed.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", ((F.col("_place") - F.col("shard")) / shards).cast("long")
    ).drop("_place", "row_no", "n_rows")


def document_shards(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard, slot and size of every document; a NULL text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    light = documents.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(light, ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
