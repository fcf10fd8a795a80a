"""Landing-folder jobs on hand-made files: late pages, replays, restarts."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from jobscope.operators.clean import clean_postings
from jobscope.operators.paging import ingest_result_pages
from jobscope.plans.load_store import stored_job_view
from jobscope.plans.refresh import refresh_dataset
from jobscope.schemas import RAW_POSTING_SCHEMA, RESULT_PAGE_SCHEMA
from jobscope.sources.pages import write_result_pages
from jobscope.sources.tables import Store
from jobscope.streaming.clean import CleanStream
from jobscope.streaming.ingest import PageIngestStream
from jobscope.streaming.refresh import RefreshStream

T0 = dt.datetime(2026, 7, 9, 8, 0, 0)
VOCAB = ["Python", "SQL", "AWS"]


def posting(title, text):
    return (title, ("Acme",), ("Berlin",), None, None, "0", "2026-07-09T10:00:00Z", ("IT",), text)


def page(snapshot, search, index, no, results, fetched_min, landed_min, status=200):
    return (
        snapshot, search, index, no, status,
        T0 + dt.timedelta(minutes=fetched_min), T0 + dt.timedelta(minutes=landed_min), results,
    )


# Made-up pages of two runs.  Page 2 of run 1 lands late, after run 2 started;
# it extends the term "a" of run 1, so page 3 becomes reachable too.
EARLY = [
    page(1, "a", 0, 1, [posting("A1", "Python")], 0, 1),
    page(1, "a", 0, 3, [posting("A3", "SQL")], 2, 3),
    page(1, "b", 1, 1, [posting("B1", "AWS and SQL")], 4, 5),
]
LATE = [
    page(1, "a", 0, 2, [posting("A2", "no skills")], 1, 60 * 24 * 2),
    page(2, "a", 0, 1, [posting("A1", "Python, AWS")], 60 * 24 * 30, 60 * 24 * 30 + 1),
]


def land(spark, rows, path):
    write_result_pages(spark.createDataFrame(rows, RESULT_PAGE_SCHEMA), path, fmt="json")


def test_ingest_stream_picks_up_late_pages(spark, workdir):
    job = PageIngestStream(spark, f"{workdir}/landing", f"{workdir}/work")
    land(spark, EARLY, job.landing)
    job.run()
    assert sorted(r["title"] for r in job.result().collect()) == ["A1", "B1"]
    land(spark, LATE, job.landing)
    job.run()
    job.run()
    land(spark, LATE[:1], job.landing)
    job.run()
    want = ingest_result_pages(spark.createDataFrame(EARLY + LATE, RESULT_PAGE_SCHEMA))
    got = job.result()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_refresh_stream_waits_for_complete_runs(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    job = RefreshStream(spark, f"{workdir}/landing", f"{workdir}/work", store, VOCAB,
                        lateness_seconds=7 * 24 * 3600)
    land(spark, EARLY, job.landing)
    job.run()
    assert store.exists("jobs") is False or store.read("jobs").count() == 0
    land(spark, LATE, job.landing)
    job.run()
    sealed = {r["snapshot_id"] for r in spark.read.parquet(job.ledger).collect()}
    assert sealed == {1}
    job.flush()
    job.flush()
    batch_store = Store(spark, f"{workdir}/batch_store")
    pages = spark.createDataFrame(EARLY + LATE, RESULT_PAGE_SCHEMA)
    refresh_dataset(pages, VOCAB, batch_store, f"{workdir}/batch")
    got = sorted(map(tuple, stored_job_view(store).collect()), key=str)
    want = sorted(map(tuple, stored_job_view(batch_store).collect()), key=str)
    assert got == want
    assert job.late_pages().count() == 0


def test_refresh_stream_merges_pages_after_their_run(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    job = RefreshStream(spark, f"{workdir}/landing", f"{workdir}/work", store, VOCAB,
                        lateness_seconds=60)
    land(spark, EARLY + LATE[1:], job.landing)
    job.run()
    land(spark, LATE[:1], job.landing)
    job.run()
    late = job.late_pages().select("snapshot_id", "page").collect()
    assert [(r["snapshot_id"], r["page"]) for r in late] == [(1, 2)]
    job.flush()
    # page 2 makes page 3 reachable too
    assert sorted(r["title"] for r in store.read("jobs").collect()) == ["A1", "A2", "A3", "B1"]


def test_refresh_stream_equals_the_batch_for_any_landing_order(spark, workdir):
    def job_page(run, no, title, city, text, landed):
        results = [(title, ("Acme",), (city,), None, None, "0", "2026-07-09T10:00:00Z", ("IT",), text)]
        return page(run, "a", 0, no, results, run * 60 * 24 * 30, landed)

    # Made up: page 2 of run 1 and all of run 2 land after run 3 was merged.
    pages = [
        job_page(1, 1, "Clerk", "Köln", "SQL", 1), job_page(3, 1, "Dev", "Berlin", "Python", 2), job_page(3, 2, "Ops", "Berlin", "AWS", 3),
        job_page(1, 2, "Dev", "Bonn", "SQL", 60 * 24 * 200), job_page(2, 1, "Ops", "Ulm", "no skills", 60 * 24 * 201),
    ]
    store = Store(spark, f"{workdir}/store")
    job = RefreshStream(spark, f"{workdir}/landing", f"{workdir}/work", store, VOCAB)
    land(spark, pages[:3], job.landing)
    job.run()
    job.flush()
    before = {r["title"]: (r["job_id"], r["location"]) for r in store.read("jobs").collect()}
    assert before["Dev"][1] == before["Ops"][1] == "Berlin"
    for late in pages[3:]:
        land(spark, [late], job.landing)
        job.run()
        job.flush()
    job.flush()
    batch = Store(spark, f"{workdir}/batch_store")
    refresh_dataset(spark.createDataFrame(pages, RESULT_PAGE_SCHEMA), VOCAB, batch, f"{workdir}/batch")
    got = sorted(map(tuple, stored_job_view(store).collect()), key=str)
    assert got == sorted(map(tuple, stored_job_view(batch).collect()), key=str)
    after = {r["title"]: (r["job_id"], r["location"]) for r in store.read("jobs").collect()}
    assert after == {"Clerk": before["Clerk"], "Dev": (before["Dev"][0], "Bonn"), "Ops": (before["Ops"][0], "Ulm")}


def test_refresh_stream_reports_of_many_runs_share_files(spark, workdir):
    job = RefreshStream(spark, f"{workdir}/landing", f"{workdir}/work", Store(spark, f"{workdir}/store"), VOCAB)
    land(spark, [page(run, "a", 0, 1, [posting(f"Job {run}", "SQL")], run, run) for run in range(1, 31)], job.landing)
    job.run()
    job.flush()
    assert job.store.read("jobs").count() == 30
    for report in ("search_yield", "reports/profile", "reports/counts"):
        assert len(glob.glob(f"{workdir}/work/runs/*/{report}/**/*.parquet", recursive=True)) < 30


def test_clean_stream_cleans_whole_snapshots(spark, workdir):
    rows = [
        (1, 10, "Dev", "Acme", "Berlin", None, None, "0", None, None, "Python"),
        (2, 10, "Dev", "Acme", "Berlin", None, None, "0", None, None, "SQL"),
        (3, 11, "Dev", "Acme", "Berlin", None, None, "0", None, None, "AWS"),
        (4, 11, "Ops", None, "Köln", None, None, "0", None, None, "sql"),
    ]
    raw = spark.createDataFrame(rows, RAW_POSTING_SCHEMA)
    job = CleanStream(spark, f"{workdir}/landing", f"{workdir}/work", VOCAB)
    raw.where("snapshot_id = 10 AND ingest_seq = 2").write.mode("append").parquet(job.landing)
    job.run()
    raw.where("snapshot_id = 10 AND ingest_seq = 1").write.mode("append").parquet(job.landing)
    job.run()
    raw.where("snapshot_id = 11").write.mode("append").parquet(job.landing)
    job.run()
    job.run()
    job.flush()
    got = sorted(map(tuple, job.result().collect()), key=str)
    want = sorted(map(tuple, clean_postings(raw, VOCAB).collect()), key=str)
    assert got == want
    assert job.result().where(F.col("snapshot_id") == 10).count() == 1


def test_clean_stream_of_many_snapshots_shares_files(spark, workdir):
    rows = [(i, i // 2, f"Job {i}", "Acme", "Berlin", None, None, "0", None, None, "SQL") for i in range(80)]
    raw = spark.createDataFrame(rows, RAW_POSTING_SCHEMA)
    job = CleanStream(spark, f"{workdir}/landing", f"{workdir}/work", VOCAB)
    for part in ("snapshot_id < 20", "snapshot_id >= 20"):
        raw.where(part).coalesce(1).write.mode("append").parquet(job.landing)
        job.run()
    job.flush()
    assert sorted(map(tuple, job.result().collect()), key=str) == sorted(map(tuple, clean_postings(raw, VOCAB).collect()), key=str)
    for folder in (job.staging, job.output):
        assert len(glob.glob(f"{folder}/**/*.parquet", recursive=True)) < 40


def test_clean_stream_takes_rows_that_land_after_their_snapshot_was_cleaned(spark, workdir):
    rows = [
        (1, 10, "Dev", "Acme", "Berlin", None, None, "0", None, None, "Python"),
        (2, 10, "Dev", "Acme", "Berlin", None, None, "0", None, None, "SQL"),
        (3, 11, "Ops", "Acme", "Berlin", None, None, "0", None, None, "AWS"),
        (4, 10, "Ops", "Acme", "Berlin", None, None, "0", None, None, "SQL"),
    ]
    raw = spark.createDataFrame(rows, RAW_POSTING_SCHEMA)
    job = CleanStream(spark, f"{workdir}/landing", f"{workdir}/work", VOCAB)
    for part in ("ingest_seq = 2", "ingest_seq = 3", "ingest_seq IN (1, 4)"):
        raw.where(part).write.mode("append").parquet(job.landing)
        job.run()
    assert sorted(r["ingest_seq"] for r in job.result().collect()) == [1, 4]
    job.flush()
    got = sorted(map(tuple, job.result().collect()), key=str)
    assert got == sorted(map(tuple, clean_postings(raw, VOCAB).collect()), key=str)
