"""What changes from one collection run to the next.

A run is a ``snapshot_id`` that delivered at least one posting, so a run whose
searches all failed neither closes a job nor counts as a zero.  Runs are few
(one row each), postings many: postings are reduced to one row per job or to
counts per run before they meet the runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import UNKNOWN_COMPANY
from jobscope.functions.missing import normalise_missing
from jobscope.functions.skills import explode_skills_column
from jobscope.operators.clean import first_per_key
from jobscope.operators.paging import MAX_PAGES, ingest_result_pages, page_cutoff
from jobscope.sources.snapshots import current_snapshots, replace_snapshots

DAYS = 30
"""Slopes are per this many days."""


def run_times(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """``(snapshot_id, seen_at)`` of every run: the earliest fetch of all its page files."""
    fetched = pages.groupBy("snapshot_id").agg(F.min("fetched_at").alias("seen_at"))
    return fetched.join(page_cutoff(pages, max_pages), "snapshot_id", "left_semi")


def posting_lifetimes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """First and last appearance of every advertised job, and whether the latest run still has it.

    A job is a company (missing: ``Unknown``) and title.  ``runs_missed`` counts
    the runs between its first and last that lack it.
    """
    delivered = normalise_missing(ingest_result_pages(pages, max_pages).select("snapshot_id", "company", "title"))
    company = F.coalesce("company", F.lit(UNKNOWN_COMPANY)).alias("company_name")
    presence = delivered.where(F.col("title").isNotNull()).select("snapshot_id", company, "title").distinct()
    jobs = presence.groupBy("company_name", "title").agg(
        F.min("snapshot_id").alias("first_run"),
        F.max("snapshot_id").alias("last_run"),
        F.count(F.lit(1)).alias("runs_seen"),
    )
    number = F.row_number().over(Window.orderBy("snapshot_id"))
    following = F.lead("snapshot_id").over(Window.orderBy("snapshot_id"))
    runs = run_times(pages, max_pages).select("*", number.alias("number"), following.isNull().alias("is_latest"))
    first = runs.select(F.col("snapshot_id").alias("first_run"), F.col("seen_at").alias("first_seen"), F.col("number").alias("from"))
    last = runs.select(
        F.col("snapshot_id").alias("last_run"), F.col("seen_at").alias("last_seen"), F.col("number").alias("to"), "is_latest"
    )
    return jobs.join(first, "first_run").join(last, "last_run").select(
        "company_name",
        "title",
        "first_run",
        "last_run",
        "first_seen",
        "last_seen",
        "runs_seen",
        (F.col("to") - F.col("from") + 1 - F.col("runs_seen")).alias("runs_missed"),
        F.col("is_latest").alias("is_open"),
    )


DETAILS = ("location", "salary_min", "salary_max", "category")
"""What a job can change from one run to the next."""


def market_changes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Jobs that opened, changed their details or closed, one row per run and job.

    A run's details of a job are those of its first posting there.  Closed jobs show
    the details of the run before; every job of the first run opened.
    """
    delivered = ingest_result_pages(pages, max_pages).select("snapshot_id", "ingest_rank", "company", "title", *DETAILS)
    named = normalise_missing(delivered).where(F.col("title").isNotNull()).select(
        "snapshot_id", "ingest_rank", F.coalesce("company", F.lit(UNKNOWN_COMPANY)).alias("company_name"), "title", *DETAILS
    )
    by_run = Window.orderBy("snapshot_id")
    runs = run_times(pages, max_pages).select(
        "snapshot_id", F.row_number().over(by_run).alias("number"), F.lead("snapshot_id").over(by_run).alias("next_run")
    )
    listed = first_per_key(named, ["snapshot_id", "company_name", "title"], ["ingest_rank"]).join(runs, "snapshot_id")

    of_job = Window.partitionBy("company_name", "title").orderBy("number")
    details = F.struct(*DETAILS)
    before, after = F.lag("number").over(of_job), F.lead("number").over(of_job)
    follows = F.coalesce(before == F.col("number") - 1, F.lit(False))
    same = F.lag(details).over(of_job).eqNullSafe(details)
    change = F.when(~follows, F.lit("opened")).when(~same, F.lit("changed"))
    goes_on = F.coalesce(after == F.col("number") + 1, F.lit(False))
    closes = F.when(~goes_on & F.col("next_run").isNotNull(), F.lit("closed"))
    events = listed.withColumns({"change": change, "closes": closes}).select(
        "company_name",
        "title",
        *DETAILS,
        F.inline(
            F.array(
                F.struct(F.col("snapshot_id"), F.col("change")),
                F.struct(F.col("next_run").alias("snapshot_id"), F.col("closes").alias("change")),
            )
        ),
    )
    return events.where(F.col("change").isNotNull()).select("snapshot_id", "company_name", "title", "change", *DETAILS)


def publish_changes(pages: DataFrame, feed: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Write every run's changes to the stored feed at ``feed``; the whole feed as it is then.

    A run is published whole or not at all, and publishing it again replaces it.
    """
    changes = market_changes(pages, max_pages)
    replace_snapshots(changes, feed)
    return current_snapshots(pages.sparkSession, feed, changes.schema)


def skill_shares(clean: DataFrame, pages: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """``(skill_name, snapshot_id, seen_at, rows, share)``: percent of each run's clean rows that list each skill.

    Holds every run for every vocabulary skill, zeros included.
    """
    rows = clean.select("snapshot_id", explode_skills_column(F.array_append("extracted_skills", F.lit(""))))
    counts = rows.groupBy("snapshot_id", "skill_name").agg(F.count(F.lit(1)).alias("n"))
    runs = counts.groupBy("snapshot_id").agg(
        F.max(F.when(F.col("skill_name") == "", F.col("n"))).alias("rows"),
        F.map_from_entries(F.collect_list(F.struct("skill_name", "n"))).alias("found"),
    )
    grid = runs.join(run_times(pages), "snapshot_id").select(
        "snapshot_id", "seen_at", "rows", "found", F.explode(F.array(*map(F.lit, vocabulary))).alias("skill_name")
    )
    share = 100.0 * F.coalesce(F.expr("found[skill_name]"), F.lit(0)) / F.col("rows")
    return grid.select("skill_name", "snapshot_id", "seen_at", "rows", share.alias("share"))


def skill_trends(clean: DataFrame, pages: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """How each skill's share of the postings changes over the runs, and how sure that is.

    ``slope`` is the least-squares change in percentage points per ``DAYS`` days
    and ``slope_error`` its standard error.  Without two different run times
    there is no slope, below three runs no error.
    """
    spark = clean.sparkSession
    skills = spark.createDataFrame([(name,) for name in dict.fromkeys(vocabulary)], "skill_name string")
    x = F.unix_micros("seen_at") / (DAYS * 86_400e6)
    points = skill_shares(clean, pages, list(dict.fromkeys(vocabulary))).withColumn("x", x)
    of_skill = Window.partitionBy("skill_name")
    off_x, off_y = F.col("x") - F.avg("x").over(of_skill), F.col("share") - F.avg("share").over(of_skill)
    fitted = points.select("*", F.regr_slope("share", "x").over(of_skill).alias("slope"), off_x.alias("dx"), off_y.alias("dy"))
    when = F.struct("seen_at", "snapshot_id")
    missed = F.sum(F.pow(F.col("dy") - F.col("slope") * F.col("dx"), 2))
    runs = F.count(F.lit(1))
    found = fitted.groupBy("skill_name").agg(
        runs.alias("runs"),
        F.min_by("share", when).alias("first_pct"),
        F.max_by("share", when).alias("last_pct"),
        F.avg("share").alias("mean_pct"),
        F.first("slope").alias("slope"),
        F.when(runs > 2, F.sqrt(F.try_divide(missed / (runs - 2), F.sum(F.pow("dx", F.lit(2)))))).alias("slope_error"),
    )
    return skills.join(found, "skill_name", "left").fillna(0, ["runs"])


def skill_demand_by_run(jobs: DataFrame, job_skills: DataFrame, job_loads: DataFrame) -> DataFrame:
    """Stored jobs that mention each skill, by the run that first loaded them.

    Jobs whose run is not recorded form a group of their own (NULL).  Every run
    has a row for every stored skill, zeros included.
    """
    stored = jobs.select("job_id").join(job_loads.select("job_id", "first_snapshot"), "job_id", "left")
    tagged = job_skills.select("job_id", "skill_name").where(F.col("skill_name").isNotNull()).distinct()
    marked = stored.join(tagged, "job_id", "left")
    counts = marked.groupBy("first_snapshot", "skill_name").agg(F.count(F.lit(1)).alias("jobs"))
    runs = stored.groupBy("first_snapshot").agg(F.count(F.lit(1)).alias("run_jobs"))
    market = marked.agg(F.array_sort(F.collect_set("skill_name"))).scalar()
    grid = runs.select(F.col("first_snapshot").alias("run"), "run_jobs", F.explode(market).alias("skill"))
    same = F.col("run").eqNullSafe(F.col("first_snapshot")) & (F.col("skill") == F.col("skill_name"))
    return grid.join(counts, same, "left").select(
        F.col("run").alias("first_snapshot"), F.col("skill").alias("skill_name"), F.coalesce("jobs", F.lit(0)).alias("jobs"), "run_jobs"
    )
