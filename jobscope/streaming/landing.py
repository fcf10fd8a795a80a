"""Shared pieces of the landing-folder jobs.

Every streaming job here follows one pattern: a file source over the
landing folder, and a ``foreachBatch`` sink that first appends the batch to a
staging table and then does whole-unit work (a run, a snapshot) on the staged
rows.  Two small tables say what is left to do: ``arrivals`` holds the last
batch that brought rows of a unit, the ledger the last batch whose rows were
processed.  A unit is open while rows arrived after its last processing, so
rows that land late open it again.  A batch replayed after a crash adds
nothing, since staged copies are removed before use and results replace
earlier ones, and the query checkpoint lets a restarted job resume where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.sources.pages import JSON_TIMESTAMP_FORMAT
from jobscope.sources.snapshots import read_or_none


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    """A stream of the rows of files landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if fmt == "json":
        return reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported landing format {fmt!r}")


def append_partitioned(df: DataFrame, path: str) -> None:
    """Append rows by snapshot; the number of files follows the data."""
    df.hint("rebalance", "snapshot_id").write.mode("append").partitionBy("snapshot_id").parquet(path)


def stage_batch(
    batch: DataFrame, batch_id: int, staging: str, schema: StructType, arrivals: str, *latest: Column
) -> None:
    """Stage a batch and record the units it holds, with the aggregates ``latest`` over its rows.

    ``schema`` is that of the staged rows, ``batch_id`` included.  The units of a
    batch share files, whose number follows the data and not the units.
    """
    staged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    staged.write.mode("append").partitionBy("batch_id").parquet(staging)
    staged = batch.sparkSession.read.schema(schema).parquet(staging).where(F.col("batch_id") == batch_id)
    units = staged.groupBy("snapshot_id").agg(F.max("batch_id").alias("batch_id"), *latest)
    units.coalesce(1).write.mode("append").parquet(arrivals)


LEDGER_SCHEMA = "snapshot_id bigint, batch_id bigint"


def open_units(units: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Units whose last batch (``batch_id``) came after the last one processed."""
    if ledger is None:
        return units
    done = ledger.groupBy("snapshot_id").agg(F.max("batch_id").alias("done_batch"))
    newer = F.col("done_batch").isNull() | (F.col("batch_id") > F.col("done_batch"))
    return units.join(done, "snapshot_id", "left").where(newer).drop("done_batch")


def staged_rows(staged: DataFrame, units: list[Row]) -> DataFrame:
    """The staged rows of ``units``, read only from the batches (``batches``) that brought them."""
    batches = sorted({batch for unit in units for batch in unit["batches"]})
    of_units = F.col("snapshot_id").isin([unit["snapshot_id"] for unit in units])
    return staged.where(F.col("batch_id").isin(batches) & of_units).drop("batch_id")


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    return read_or_none(spark, path, LEDGER_SCHEMA)


def record_units(spark: SparkSession, units: list[Row], path: str) -> None:
    """Mark ``units`` as processed up to their last batch."""
    rows = [(u["snapshot_id"], u["batch_id"]) for u in units]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run_available(query_builder, checkpoint: str):
    """Start the query with an available-now trigger and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
