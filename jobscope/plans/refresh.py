"""The full refresh: landed result pages to the stored tables.

Stages run in order and the first failure stops the refresh:

1. page cutoff and flattening into raw rows, written as one raw snapshot
   per run with its search yield report (``ingest_rank`` then plays the
   snapshot's ``ingest_seq``);
2. cleaning and skill tagging, written as one clean snapshot per run with
   its quality reports (column profile, duplicates, filled companies,
   salary coverage);
3. the idempotent store load, run by run in ``snapshot_id`` order (the
   set-wise load is equivalent), with its per-run summary written too.

Each refresh writes below a new folder of its own, and each stage reads what
the one before wrote there.  Running it again, after a stop or with more
pages, starts from the pages, and the store adds only what it lacks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.plans.clean_stage import read_snapshots, run_clean_stage
from jobscope.operators.paging import MAX_PAGES, ingest_result_pages, search_yield
from jobscope.plans.load_store import LoadResult, load_into_store, stored_job_view
from jobscope.schemas import RAW_COLUMNS, RAW_POSTING_SCHEMA
from jobscope.sources.snapshots import write_snapshots
from jobscope.sources.tables import Store


@dataclass
class RefreshResult:
    load: LoadResult
    yields: DataFrame
    jobs: DataFrame
    folder: str
    """Where this refresh wrote its snapshots and reports."""


INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("search", T.StringType()),
        T.StructField("search_index", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ingest_rank", T.LongType()),
        *[f for f in RAW_POSTING_SCHEMA.fields if f.name in RAW_COLUMNS],
    ]
)
"""A written raw snapshot: delivery coordinates and the nine raw columns."""


def run_ingest_stage(pages: DataFrame, workdir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Write each run's raw snapshot and the search yield report of all runs; the rows as written."""
    spark = pages.sparkSession
    search_yield(pages, max_pages).write.parquet(f"{workdir}/search_yield")
    write_snapshots(ingest_result_pages(pages, max_pages), f"{workdir}/raw")
    return read_snapshots(INGESTED_SCHEMA, spark, f"{workdir}/raw")


def as_raw_postings(ingested: DataFrame) -> DataFrame:
    """Raw posting rows of a written snapshot, ``ingest_rank`` as ``ingest_seq``."""
    return ingested.select(F.col("ingest_rank").alias("ingest_seq"), "snapshot_id", *RAW_COLUMNS)


def clean_pages(pages: DataFrame, vocabulary: Sequence[str], folder: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Ingest and clean landed pages, writing the snapshots and reports of both stages; the clean rows."""
    raw = as_raw_postings(run_ingest_stage(pages, folder, max_pages))
    return run_clean_stage(raw, vocabulary, folder).clean


def refresh_dataset(
    pages: DataFrame,
    vocabulary: Sequence[str],
    store: Store,
    workdir: str,
    max_pages: int = MAX_PAGES,
) -> RefreshResult:
    """Run the whole refresh of ``pages`` into ``store``; outputs in a new folder under ``workdir``."""
    spark = pages.sparkSession
    folder = f"{workdir}/refresh-{uuid.uuid4().hex[:12]}"
    clean = clean_pages(pages, vocabulary, folder, max_pages)
    result = load_into_store(clean, store, rejects_path=f"{folder}/rejects")
    result.summary.write.parquet(f"{folder}/load_summary")
    return RefreshResult(
        load=result,
        yields=spark.read.schema(search_yield(pages, max_pages).schema).parquet(f"{folder}/search_yield"),
        jobs=stored_job_view(store),
        folder=folder,
    )
