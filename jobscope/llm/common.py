"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.session import scratch_path

SPACES = r"[\x20\x09-\x0D]+"
"""ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return."""


BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks in batches of ``BATCH_SIZE`` from now on, unless the session sets its own size.

    Batches of Spark's default size take several hundred MB an executor, in the
    JVM and in Python, when texts are long.
    """
    if spark.conf.get(BATCH_OPTION) == "67108864b":  # Spark's default
        spark.conf.set(BATCH_OPTION, BATCH_SIZE)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` below ``folder``."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: what a lost executor held is read again, not recomputed,
    and ids that depend on partitioning stay what they were.
    """
    bound_batches(df.sparkSession)
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(documents: DataFrame) -> DataFrame:
    """Every row as one column ``doc``, so that no column's name can clash with an operator's own."""
    return documents.select(F.struct(*[F.col("`" + name.replace("`", "``") + "`") for name in documents.columns]).alias("doc"))


def mark_members(df: DataFrame, key: Column, members: DataFrame, flag: str, slots: int = 1 << 22) -> DataFrame:
    """Add boolean ``flag``: false means that ``key`` is surely not in ``members``.

    ``members`` has one long column.  It is folded into a bitmap of ``slots``
    bits, whose words (``slots / 64`` rows at most, whatever the input) are
    broadcast.  A key outside ``members`` may be marked too, the likelier the
    fuller the bitmap, so callers must treat marked rows by an exact way.
    """
    slot = F.pmod(F.col(members.columns[0]), F.lit(slots))
    words = members.select(F.floor(slot / 64).alias("_word"), F.expr(f"shiftleft(1L, cast(pmod({members.columns[0]}, 64) as int))").alias("_bit"))
    words = words.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    keyed = df.withColumn("_key", key).withColumn("_word", F.floor(F.pmod("_key", F.lit(slots)) / 64))
    hit = F.expr("shiftright(_bits, cast(pmod(_key, 64) as int)) & 1L") == 1
    return keyed.join(F.broadcast(words), "_word", "left").withColumn(flag, F.coalesce(hit, F.lit(False))).drop("_word", "_bits", "_key")
