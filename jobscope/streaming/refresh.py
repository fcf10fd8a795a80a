"""Streaming refresh: page files landing over time, merged run by run.

A run is merged when it is complete.  Completeness follows event time: page
files usually reach the landing folder within ``lateness_seconds`` of their
fetch, so a run counts as complete once the newest landed file is that much
later than the run's last fetch.  ``flush`` declares the landing folder
complete and merges the rest.  Runs are merged in ``snapshot_id`` order: one
that is still incomplete holds back those after it.

Every run's clean rows are kept, in their last version.  A page file that lands
after its run was merged opens the run again: the store is taken back to the
state before that run, and this run and those after it are merged anew.  So the
store is always what one refresh of all landed pages would leave, whatever order
they landed in.  ``late_pages`` lists such files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from jobscope.operators.paging import MAX_PAGES
from jobscope.plans.load_store import holds_runs_from, load_into_store, replay_runs
from jobscope.plans.refresh import clean_pages
from jobscope.schemas import CLEAN_POSTING_SCHEMA, RESULT_PAGE_SCHEMA
from jobscope.sources.snapshots import current_snapshots, read_or_none, replace_snapshots
from jobscope.sources.tables import Store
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

STAGED_SCHEMA = StructType([*RESULT_PAGE_SCHEMA.fields]).add("batch_id", LongType())

KEPT_SCHEMA = StructType([f for f in CLEAN_POSTING_SCHEMA.fields if f.name != "description"])
"""The clean rows of a merged run as they are kept: what a load needs."""

ARRIVALS_SCHEMA = f"{LEDGER_SCHEMA}, last_fetch timestamp, last_landing timestamp"

DEFAULT_LATENESS_SECONDS = 7 * 24 * 3600
"""How long after its fetch a page file is waited for."""


@dataclass
class RefreshStream:
    """Landing folder of page files → the stored tables, run by run."""

    spark: SparkSession
    landing: str
    workdir: str
    store: Store
    vocabulary: Sequence[str]
    fmt: str = "json"
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS
    max_pages: int = MAX_PAGES

    @property
    def staging(self) -> str:
        return f"{self.workdir}/staged_pages"

    @property
    def arrivals(self) -> str:
        return f"{self.workdir}/arrivals"

    @property
    def clean(self) -> str:
        return f"{self.workdir}/clean"

    @property
    def ledger(self) -> str:
        return f"{self.workdir}/ledger"

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(STAGED_SCHEMA).parquet(self.staging)

    def _process(self, seal_all: bool) -> None:
        arrivals = read_or_none(self.spark, self.arrivals, ARRIVALS_SCHEMA)
        if arrivals is None:
            return
        newest = arrivals.agg(F.max("last_landing")).first()[0]
        waited = F.col("last_fetch") + F.make_dt_interval(secs=F.lit(self.lateness_seconds)) <= F.lit(newest)
        runs = arrivals.groupBy("snapshot_id").agg(
            F.max("batch_id").alias("batch_id"),
            F.collect_set("batch_id").alias("batches"),
            F.max("last_fetch").alias("last_fetch"),
        )
        todo = open_units(runs, read_ledger(self.spark, self.ledger)).select(
            "snapshot_id", "batch_id", "batches", F.coalesce(waited, F.lit(True)).alias("complete")
        )
        in_order = todo.orderBy("snapshot_id").collect()
        complete = list(takewhile(lambda run: seal_all or run["complete"], in_order))
        if not complete:
            return
        runs = [run["snapshot_id"] for run in complete]
        pages = staged_rows(self._staged(), complete)
        clean = clean_pages(pages, self.vocabulary, f"{self.workdir}/runs/{uuid.uuid4().hex}", self.max_pages)
        replace_snapshots(clean.drop("description"), self.clean, apart=False)
        if holds_runs_from(self.store, self.workdir, runs[0]):
            rows = current_snapshots(self.spark, self.clean, KEPT_SCHEMA).where(F.col("snapshot_id") >= runs[0])
            replay_runs(rows, self.store, self.workdir, runs[0])
        else:
            load_into_store(clean, self.store, source=self.workdir)
        record_units(self.spark, complete, self.ledger)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        latest = (F.max("fetched_at").alias("last_fetch"), F.max("landed_at").alias("last_landing"))
        stage_batch(batch, batch_id, self.staging, STAGED_SCHEMA, self.arrivals, *latest)
        self._process(seal_all=False)

    def run(self) -> None:
        """Process every file landed so far, resuming from the checkpoint."""
        stream = file_stream(self.spark, self.landing, RESULT_PAGE_SCHEMA, self.fmt)
        run_available(stream.writeStream.foreachBatch(self._batch), f"{self.workdir}/checkpoint")

    def flush(self) -> None:
        """The landing folder is complete: merge every run still open."""
        self._process(seal_all=True)

    def late_pages(self) -> DataFrame:
        """Staged page files that landed after their run was first merged."""
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger)
        first = ledger.groupBy("snapshot_id").agg(F.min("batch_id").alias("merged_batch"))
        late = self._staged().join(first, "snapshot_id").where(F.col("batch_id") > F.col("merged_batch"))
        return late.drop("batch_id", "merged_batch")
