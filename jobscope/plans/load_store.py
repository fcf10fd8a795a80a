"""The batch load: clean postings into the insert-only store.

Steps, each append committed before the next starts:

1. materialise the clean rows once (dedup and skill tagging run once);
2. append new companies, then re-read ``companies``;
3. append new jobs (ids resolved by exact company name), then re-read ``jobs``;
4. append new ``(job_id, skill_name)`` pairs;
5. count the load summary from the three deltas;
6. write the rejects (clean rows without a title) beside the store.

Every delta is an anti-join against the stored table, written out before
it is appended, because re-evaluating it after the append would see its
own rows and come out empty.  A replay therefore appends nothing, and a
run stopped between appends heals on the next run: the missing deltas are
still missing.  New ids start above the largest stored id and are unique
per partition, so no id is ever reused; no global ordering is needed.

A load that names its ``source`` also records which rows each of its runs
added.  When a run changes afterwards, ``replay_runs`` takes back what this run
and later ones of the source added and loads them again, so the store becomes
what it would be had the run been complete from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators import load as L
from jobscope.schemas import STORE_SCHEMAS
from jobscope.session import materialise
from jobscope.sources.snapshots import replace_snapshots
from jobscope.sources.tables import ADDED_KEYS, Store


@dataclass
class LoadResult:
    """Outcome of one load: per-table counts and the per-snapshot summary."""

    tables: DataFrame
    summary: DataFrame
    rejects: DataFrame


def _next_ids(df: DataFrame, stored: DataFrame, id_col: str, known: DataFrame | None = None) -> DataFrame:
    """Give every row an id: that of ``known`` (key columns and id), else one above all stored ids."""
    top = stored.agg(F.max(id_col)).first()[0]
    new = F.lit(int(top) + 1 if top is not None else 1) + F.monotonically_increasing_id()
    if known is None:
        return df.withColumn(id_col, new)
    keys = [c for c in known.columns if c != id_col]
    return df.join(known, keys, "left").withColumn(id_col, F.coalesce(id_col, new))


def _count(df: DataFrame) -> int:
    return df.count()


def load_into_store(
    clean: DataFrame,
    store: Store,
    rejects_path: str | None = None,
    materialised: bool = False,
    source: str | None = None,
    former: Store | None = None,
) -> LoadResult:
    """Merge clean postings into ``store``; see the module notes for the steps.

    With a ``source`` the added rows are recorded under it.  Companies and jobs
    that the store ``former`` has keep their ids.

    The store keeps no descriptions, so they are dropped before the clean
    rows are written out.  Pass ``materialised=True`` when ``clean`` is
    already a scan of written rows in few files, which then needs no other
    copy.  Rows with a file for each snapshot are better copied, as they are
    read several times.
    """
    spark = clean.sparkSession
    store.create_if_absent()
    clean = clean.drop("description")
    if not materialised:
        clean = materialise(clean)
    companies, jobs, job_skills = store.tables()
    before = {name: _count(df) for name, df in zip(Store.TABLES, (companies, jobs, job_skills))}

    def add(name: str, rows: DataFrame) -> None:
        if source is not None:
            store.record_added(name, rows, source)
        store.append(name, rows)

    old_companies, old_jobs, _ = former.tables() if former else (companies, jobs, None)
    new_names = L.new_company_names(clean, companies).withColumnRenamed("company", "company_name")
    known = L.company_ids_by_name(old_companies).withColumnRenamed("company", "company_name") if former else None
    new_companies = materialise(_next_ids(new_names, old_companies, "company_id", known))
    appended = {"companies": _count(new_companies)}
    add("companies", new_companies)

    companies = store.read("companies")
    new_jobs = L.insert_new_jobs_full(clean, companies, jobs).join(
        L.company_ids_by_name(companies), "company", "left"
    )
    known = L.stored_job_keys(old_companies, old_jobs, clean) if former else None
    new_jobs = materialise(_next_ids(new_jobs, old_jobs, "job_id", known))
    appended["jobs"] = _count(new_jobs)
    add("jobs", new_jobs)

    jobs = store.read("jobs")
    pairs = L.new_skill_pairs(clean, companies, jobs, job_skills).where(F.col("job_id").isNotNull())
    new_pairs = materialise(pairs.select("job_id", "skill_name", "first_snapshot"))
    appended["job_skills"] = _count(new_pairs)
    add("job_skills", new_pairs)

    summary = materialise(L.summarise_load(clean, new_companies, new_jobs, new_pairs))
    rejects = L.rejected_postings(clean)
    if rejects_path:
        replace_snapshots(rejects, rejects_path, apart=False)

    rows = [
        (name, before[name], appended[name], before[name] + appended[name]) for name in Store.TABLES
    ]
    tables = spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint"
    )
    return LoadResult(tables=tables, summary=summary, rejects=rejects)


def holds_runs_from(store: Store, source: str, run: int) -> bool:
    """Whether run ``run`` of a source, or a later one, added anything to the store."""
    tables = [store.added(name) for name in Store.TABLES]
    later = (F.col("source") == source) & (F.col("first_snapshot") >= run)
    return any(added is not None and not added.where(later).isEmpty() for added in tables)


def replay_runs(clean: DataFrame, store: Store, source: str, run: int) -> LoadResult:
    """Publish the store with the runs of ``source`` from ``run`` on loaded anew.

    ``clean`` holds the written clean rows of all those runs.  Rows that the
    source did not add stay, and companies and jobs keep their ids.
    """
    draft = store.draft()
    undone = (F.col("source") == source) & (F.col("first_snapshot") >= run)
    for name in Store.TABLES:
        rows, added = store.read(name), store.added(name)
        if added is not None:
            rows = rows.join(added.where(undone).select(*ADDED_KEYS[name]), ADDED_KEYS[name], "left_anti")
            added.where(~undone).write.parquet(draft.path(f"added_{name}"))
        rows.select(*STORE_SCHEMAS[name].names).write.parquet(draft.path(name))
    result = load_into_store(clean, draft, source=source, former=store)
    store.publish(draft)
    return result


def stored_job_view(store: Store) -> DataFrame:
    """One row per stored job with employer name, attributes and sorted skills."""
    return L.final_job_view(*store.tables())
