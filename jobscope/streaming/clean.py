"""Streaming clean: raw snapshots landing over time, cleaned whole.

First-row-wins deduplication needs a complete snapshot, so rows are staged
until their snapshot is complete: once a later snapshot id has landed
(collection runs land in id order), or when the caller declares the landing
folder complete with ``flush``.  A complete snapshot is cleaned from all its
staged rows and recorded in the ledger.  Rows that land after that open the
snapshot again, and its new result replaces the old one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from jobscope.operators.clean import clean_postings
from jobscope.schemas import CLEAN_POSTING_SCHEMA, RAW_POSTING_SCHEMA
from jobscope.sources.snapshots import current_snapshots, read_or_none, replace_snapshots
from jobscope.streaming.landing import (
    LEDGER_SCHEMA,
    file_stream,
    open_units,
    read_ledger,
    record_units,
    run_available,
    stage_batch,
    staged_rows,
)

STAGED_SCHEMA = StructType([*RAW_POSTING_SCHEMA.fields]).add("batch_id", LongType())


@dataclass
class CleanStream:
    """Landing folder of raw posting files → clean snapshot rows."""

    spark: SparkSession
    landing: str
    workdir: str
    vocabulary: Sequence[str]
    fmt: str = "parquet"

    @property
    def staging(self) -> str:
        return f"{self.workdir}/staged_raw"

    @property
    def arrivals(self) -> str:
        return f"{self.workdir}/arrivals"

    @property
    def output(self) -> str:
        return f"{self.workdir}/clean"

    @property
    def ledger(self) -> str:
        return f"{self.workdir}/ledger"

    def _process(self, seal_all: bool) -> None:
        arrivals = read_or_none(self.spark, self.arrivals, LEDGER_SCHEMA)
        if arrivals is None:
            return
        units = arrivals.groupBy("snapshot_id").agg(F.max("batch_id").alias("batch_id"), F.collect_set("batch_id").alias("batches"))
        todo = open_units(units, read_ledger(self.spark, self.ledger))
        if not seal_all:
            newest = arrivals.agg(F.max("snapshot_id")).first()[0]
            todo = todo.where(F.col("snapshot_id") < F.lit(newest))
        complete = todo.collect()
        if not complete:
            return
        staged = self.spark.read.schema(STAGED_SCHEMA).parquet(self.staging)
        # Copies of rows, from a batch that was staged twice, fall away with the other duplicates.
        replace_snapshots(clean_postings(staged_rows(staged, complete), self.vocabulary), self.output, apart=False)
        record_units(self.spark, complete, self.ledger)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, batch_id, self.staging, STAGED_SCHEMA, self.arrivals)
        self._process(seal_all=False)

    def run(self) -> None:
        """Process every file landed so far, resuming from the checkpoint."""
        stream = file_stream(self.spark, self.landing, RAW_POSTING_SCHEMA, self.fmt)
        run_available(stream.writeStream.foreachBatch(self._batch), f"{self.workdir}/checkpoint")

    def flush(self) -> None:
        """The landing folder is complete: clean every snapshot still open."""
        self._process(seal_all=True)

    def result(self) -> DataFrame:
        """The clean rows of every snapshot processed so far."""
        return current_snapshots(self.spark, self.output, CLEAN_POSTING_SCHEMA)
