"""The full refresh: replays add nothing and a stopped run completes."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from jobscope.functions.skills import vocabulary_from_terms
from jobscope.operators.load_sql import REFRESH_DATASET_SQL
from jobscope.plans.refresh import refresh_dataset, run_ingest_stage
from jobscope.sources.tables import Store, read_table
from oracle import assert_same, data_root, duck


def _setup(spark, workdir, sf="sf0.001"):
    folder = f"{data_root()}/{sf}"
    store = Store(spark, f"{workdir}/store")
    store.seed(*(read_table(spark, folder, t) for t in ("companies", "jobs", "job_skills")))
    pages = read_table(spark, folder, "result_pages")
    vocab = vocabulary_from_terms(read_table(spark, folder, "skill_terms"))
    return folder, store, pages, vocab


def test_refresh_matches_sql_and_replay_adds_nothing(spark, workdir):
    folder, store, pages, vocab = _setup(spark, workdir)
    first = refresh_dataset(pages, vocab, store, f"{workdir}/run1")
    assert_same(first.jobs, duck(folder), REFRESH_DATASET_SQL)
    assert {r["table_name"]: r["rows_appended"] > 0 for r in first.load.tables.collect()} == {
        "companies": True,
        "jobs": True,
        "job_skills": True,
    }
    again = refresh_dataset(pages, vocab, store, f"{workdir}/run2")
    assert [r["rows_appended"] for r in again.load.tables.collect()] == [0, 0, 0]
    assert {r["jobs_inserted"] for r in again.load.summary.collect()} == {0}
    reports = spark.read.parquet(f"{first.folder}/reports/counts")
    assert reports.count() == pages.select("snapshot_id").distinct().count()


def test_refresh_after_a_stop_completes(spark, workdir):
    folder, store, pages, vocab = _setup(spark, workdir)
    # a first attempt that wrote the raw snapshots and stopped
    run_ingest_stage(pages, f"{workdir}/run")
    result = refresh_dataset(pages, vocab, store, f"{workdir}/run")
    assert_same(result.jobs, duck(folder), REFRESH_DATASET_SQL)


def test_a_second_refresh_with_more_pages_adds_them(spark, workdir):
    _, store, pages, vocab = _setup(spark, workdir)
    refresh_dataset(pages.where("page = 1"), vocab, store, f"{workdir}/run")
    again = refresh_dataset(pages, vocab, store, f"{workdir}/run")
    _, other, _, _ = _setup(spark, f"{workdir}/once")
    once = refresh_dataset(pages, vocab, other, f"{workdir}/once/run")
    got = {(r["company_name"], r["title"]): set(r["skills"]) for r in again.jobs.collect()}
    want = {(r["company_name"], r["title"]): set(r["skills"]) for r in once.jobs.collect()}
    assert got.keys() == want.keys()
    # the store never drops a skill that the first refresh found in a row that is now a later copy
    assert all(got[key] >= skills for key, skills in want.items())


def test_a_run_whose_searches_all_failed_adds_nothing(spark, workdir):
    _, store, pages, vocab = _setup(spark, workdir)
    failed = pages.withColumns({"status": F.lit(503), "results": F.lit(None).cast(pages.schema["results"].dataType)})
    result = refresh_dataset(failed, vocab, store, f"{workdir}/run")
    assert [r["rows_appended"] for r in result.load.tables.collect()] == [0, 0, 0]
    assert result.yields.count() > 0


def test_reports_of_many_runs_share_files(spark, workdir):
    _, store, pages, vocab = _setup(spark, workdir)
    many = pages.crossJoin(spark.range(30)).withColumn("snapshot_id", F.col("snapshot_id") + 1000 * F.col("id")).drop("id")
    runs = many.select("snapshot_id").distinct().count()
    result = refresh_dataset(many, vocab, store, f"{workdir}/run")
    assert result.load.summary.count() >= 30 and result.yields.select("snapshot_id").distinct().count() == runs
    for report in ("search_yield", "reports/profile", "reports/counts", "load_summary", "rejects/rows"):
        assert len(glob.glob(f"{result.folder}/{report}/**/*.parquet", recursive=True)) < 30
    assert len(glob.glob(f"{result.folder}/raw/snapshot_id=*")) >= 30
