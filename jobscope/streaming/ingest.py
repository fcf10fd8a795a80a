"""Streaming ingest: landed page files become raw posting rows.

Each micro-batch appends its page files to the staging table, then
re-derives the page cutoff for the runs the batch touched (late pages can
extend a search) and appends only postings not emitted before, keyed by
``(snapshot_id, search_index, page, position)``.  Adding page files can
only add kept pages, since copies are identical, so emitted rows never
need retraction.  ``ingest_rank`` depends on every kept page of a run, so
it is assigned when the output is read, from per-page offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.operators.paging import MAX_PAGES, ingest_result_pages
from jobscope.schemas import RAW_COLUMNS, RESULT_PAGE_SCHEMA
from jobscope.sources.snapshots import read_or_none
from jobscope.streaming.landing import append_partitioned, file_stream, run_available

POSTING_KEY = ["snapshot_id", "search_index", "page", "position"]

EMITTED_SCHEMA = (
    "snapshot_id bigint, search string, search_index int, page int, position int, "
    "title string, company string, location string, salary_min double, salary_max double, "
    "salary_is_predicted string, created string, category string, description string"
)


@dataclass
class PageIngestStream:
    """Landing folder of page files → emitted raw posting rows.

    ``workdir`` holds the staging table, the output and the checkpoint;
    it must be on storage every executor and the driver share.
    """

    spark: SparkSession
    landing: str
    workdir: str
    fmt: str = "json"
    max_pages: int = MAX_PAGES

    @property
    def staging(self) -> str:
        return f"{self.workdir}/staged_pages"

    @property
    def output(self) -> str:
        return f"{self.workdir}/postings"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        touched = [r["snapshot_id"] for r in batch.select("snapshot_id").distinct().collect()]
        if not touched:
            return
        append_partitioned(batch, self.staging)
        pages = self.spark.read.schema(RESULT_PAGE_SCHEMA).parquet(self.staging)
        pages = pages.where(F.col("snapshot_id").isin(touched))
        rows = ingest_result_pages(pages, self.max_pages).drop("ingest_rank")
        emitted = read_or_none(self.spark, self.output, EMITTED_SCHEMA)
        if emitted is not None:
            seen = emitted.where(F.col("snapshot_id").isin(touched)).select(*POSTING_KEY)
            rows = rows.join(seen, POSTING_KEY, "left_anti")
        append_partitioned(rows, self.output)

    def run(self) -> None:
        """Process every file landed so far, resuming from the checkpoint."""
        stream = file_stream(self.spark, self.landing, RESULT_PAGE_SCHEMA, self.fmt)
        run_available(stream.writeStream.foreachBatch(self._batch), f"{self.workdir}/checkpoint")

    def result(self) -> DataFrame:
        """Emitted rows with ``ingest_rank`` numbered per run."""
        return ranked_postings(self.spark.read.schema(EMITTED_SCHEMA).parquet(self.output))


def ranked_postings(rows: DataFrame) -> DataFrame:
    """Number postings per run by term position, page and position.

    The offsets come from a window over one row per page, not per posting.
    """
    pages = rows.groupBy("snapshot_id", "search_index", "page").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("snapshot_id").orderBy("search_index", "page")
    offsets = pages.withColumn(
        "offset",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("n")
    ranked = rows.join(offsets, ["snapshot_id", "search_index", "page"])
    return ranked.select(
        "snapshot_id",
        "search",
        "search_index",
        "page",
        "position",
        (F.col("offset") + F.col("position")).cast("bigint").alias("ingest_rank"),
        *RAW_COLUMNS,
    )
