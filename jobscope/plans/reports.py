"""Ready-made jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``{folder}/{name}.parquet``) and returns the answer as a lazy DataFrame;
the caller's action runs it.  Jobs that write (the ingest and cleaning
stages with their reports, CSV round trips, the store load, the full
refresh) write below the session's checkpoint folder in a fresh subfolder
per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from jobscope.functions.skills import skill_list_literal, vocabulary_from_terms
from jobscope.operators import analytics as A
from jobscope.operators import briefing as B
from jobscope.operators import categories as CA
from jobscope.operators import clean as C
from jobscope.operators import employers as E
from jobscope.operators import forecast as FC
from jobscope.operators import gap as G
from jobscope.operators import load as L
from jobscope.operators import paging as P
from jobscope.operators import peers as PE
from jobscope.operators import quality as Q
from jobscope.operators import runs as RU
from jobscope.operators import vocabulary as V
from jobscope.plans.clean_stage import run_clean_stage
from jobscope.plans.combine import combine_sources as run_combination
from jobscope.plans.consolidate import consolidate_store as run_consolidation
from jobscope.plans.load_store import load_into_store, stored_job_view
from jobscope.plans.outputs import write_outputs
from jobscope.plans.refresh import refresh_dataset as run_refresh
from jobscope.plans.refresh import as_raw_postings, run_ingest_stage
from jobscope.session import materialise, scratch_path
from jobscope.sources import csv as CSV
from jobscope.sources.tables import Store, read_table, register_views


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _vocab(spark: SparkSession, folder: str, default_only: bool = True) -> list[str]:
    return vocabulary_from_terms(_t(spark, folder, "skill_terms"), default_only)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_postings(_t(spark, folder, "raw_postings"), _vocab(spark, folder))


def _store(spark: SparkSession, folder: str):
    return _t(spark, folder, "companies"), _t(spark, folder, "jobs"), _t(spark, folder, "job_skills")


# Cleaning -----------------------------------------------------------------


def dedup_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw postings without repeats: first row per snapshot, title, company, location."""
    return C.dedup_postings(_t(spark, folder, "raw_postings"))


def fill_unknown_company(spark: SparkSession, folder: str) -> DataFrame:
    """Company of every clean row, ``Unknown`` where missing, with the fill flag."""
    deduped = C.dedup_postings(_t(spark, folder, "raw_postings"))
    return C.fill_unknown_company(deduped, "filled").select("ingest_seq", "company", "filled")


def flag_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Salary flag of every clean row."""
    deduped = C.dedup_postings(_t(spark, folder, "raw_postings"))
    return C.flag_salary(deduped).select("ingest_seq", "has_salary_data")


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Default-vocabulary skills of every raw posting."""
    return C.tag_skills(_t(spark, folder, "raw_postings"), _vocab(spark, folder))


def extract_skills_token(spark: SparkSession, folder: str) -> DataFrame:
    """Default-vocabulary skills with the token boundary rule."""
    return C.tag_skills(_t(spark, folder, "raw_postings"), _vocab(spark, folder), boundary="token")


def extract_skills_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Skills against the full vocabulary, extra terms included."""
    return C.tag_skills(_t(spark, folder, "raw_postings"), _vocab(spark, folder, default_only=False))


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning stage on every raw snapshot; the clean rows as written.

    The stage writes the column profile, duplicate, filled-company and
    salary reports and the clean snapshots under a fresh work folder.
    """
    raw = _t(spark, folder, "raw_postings")
    return run_clean_stage(raw, _vocab(spark, folder), scratch_path(spark, "clean")).clean


def explode_skills(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean posting and skill."""
    return C.explode_skills(_clean(spark, folder))


# Quality ------------------------------------------------------------------


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot and raw column: type, non-null and null counts."""
    return Q.profile_columns(_t(spark, folder, "raw_postings"))


def duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after deduplication per snapshot."""
    return Q.duplicate_stats(_t(spark, folder, "raw_postings"))


def missing_company_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per snapshot whose company was missing."""
    return Q.missing_company_count(_t(spark, folder, "raw_postings"))


def salary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with a salary, per snapshot."""
    return Q.salary_coverage(_t(spark, folder, "raw_postings"))


def snapshot_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One quality row per snapshot with every coverage figure."""
    return Q.snapshot_quality(_t(spark, folder, "raw_postings"), _vocab(spark, folder))


def preview_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Title and skills of the first ten clean rows per snapshot."""
    return Q.preview_skills(_t(spark, folder, "raw_postings"), _vocab(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct companies, titles, locations and pairs."""
    return Q.approx_distinct_counts(_t(spark, folder, "raw_postings"))


def posting_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten skills straight from the raw postings."""
    return A.posting_top_skills(_t(spark, folder, "raw_postings"), _vocab(spark, folder))


def stored_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs whose missing values leaked in as NaN."""
    return Q.stored_value_audit(_t(spark, folder, "jobs"))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the store's key, unique, not-null and foreign-key rules."""
    return Q.check_constraints(*_store(spark, folder))


# Store analytics ----------------------------------------------------------


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs and companies."""
    return A.kpi_totals(_t(spark, folder, "companies"), _t(spark, folder, "jobs"))


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten skills by stored jobs."""
    return A.top_skills(_t(spark, folder, "job_skills"))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cities by stored jobs."""
    return A.top_cities(_t(spark, folder, "jobs"))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten employers by stored jobs."""
    return A.top_companies(_t(spark, folder, "companies"), _t(spark, folder, "jobs"))


def jobs_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs per category."""
    return A.jobs_by_category(_t(spark, folder, "jobs"))


def list_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities of the stored jobs."""
    return A.list_cities(_t(spark, folder, "jobs"))


def filter_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs with a real city."""
    return A.filter_cities(_t(spark, folder, "jobs"))


def jobs_by_city(spark: SparkSession, folder: str, city: str = "Berlin") -> DataFrame:
    """Stored jobs at one exact location."""
    return A.jobs_by_city(_t(spark, folder, "companies"), _t(spark, folder, "jobs"), city)


def city_job_count(spark: SparkSession, folder: str, city: str = "Berlin") -> DataFrame:
    """Number of stored jobs at one exact location."""
    return A.city_job_count(_t(spark, folder, "companies"), _t(spark, folder, "jobs"), city)


def market_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill detected in a stored job."""
    return A.market_skills(_t(spark, folder, "job_skills"))


def date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest posting date and distinct dates."""
    return A.date_span(_t(spark, folder, "jobs"))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs per posting date."""
    return A.daily_counts(_t(spark, folder, "jobs"))


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored jobs in the Unknown category."""
    return A.category_coverage(_t(spark, folder, "jobs"))


def skill_detection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored jobs with a detected skill."""
    return A.skill_detection_rate(_t(spark, folder, "jobs"), _t(spark, folder, "job_skills"))


def gap_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored companies eligible for gap analysis."""
    return A.gap_coverage(*_store(spark, folder))


def dashboard_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One-row market overview with its coverage figures."""
    return A.dashboard_figures(*_store(spark, folder))


def top_skills_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten skills per stored category."""
    return A.top_skills_by_category(_t(spark, folder, "jobs"), _t(spark, folder, "job_skills"))


def top_skills_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten skills per city."""
    return A.top_skills_by_city(_t(spark, folder, "jobs"), _t(spark, folder, "job_skills"))


def salary_bands_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Salary range per city beside its salary coverage."""
    return A.salary_bands_by_city(_t(spark, folder, "jobs"))


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Employers stored under several spellings, with their jobs."""
    return E.company_name_variants(_t(spark, folder, "companies"), _t(spark, folder, "jobs"))


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored tables for SQL; one row per table."""
    return register_views(spark, *_store(spark, folder))


# Skill gap ----------------------------------------------------------------


def companies_with_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Companies eligible for gap analysis."""
    return G.companies_with_skills(*_store(spark, folder))


def company_skills(spark: SparkSession, folder: str, company: str | None = None) -> DataFrame:
    """Each company's distinct skills, or one company's."""
    return G.company_skills(*_store(spark, folder), company=company)


def skill_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Market skills each eligible company lacks."""
    return G.skill_gap(*_store(spark, folder))


def skill_gap_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Gap sizes and market coverage per eligible company."""
    return G.skill_gap_sizes(*_store(spark, folder))


def upskilling_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's missing skills with their weight among similar employers."""
    employers = materialise(PE.employer_skill_sets(*_store(spark, folder)))
    return PE.upskilling_priorities(employers, _t(spark, folder, "job_skills"))


def briefing_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One briefing prompt per eligible company."""
    return B.briefing_prompts(*_store(spark, folder))


def generate_briefings(spark: SparkSession, folder: str) -> DataFrame:
    """A briefing for every eligible company, written by the offline stand-in for a text model."""
    return B.generate_briefings(briefing_prompts(spark, folder), scratch_path(spark, "briefings"))


# Result pages -------------------------------------------------------------


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Kept pages per run and search term."""
    return P.page_cutoff(_t(spark, folder, "result_pages"))


def flatten_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per posting of every landed page."""
    return P.flatten_postings(_t(spark, folder, "result_pages"))


def union_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery sequence of each run's kept postings."""
    return P.union_searches(_t(spark, folder, "result_pages"))


def ingest_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stage on the landed pages; the raw snapshots as written.

    The stage also writes each run's search yield report, under a fresh
    work folder.
    """
    pages = _t(spark, folder, "result_pages")
    return run_ingest_stage(pages, scratch_path(spark, "ingest"))


def search_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and postings kept per term and why it stopped."""
    return P.search_yield(_t(spark, folder, "result_pages"))


def search_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much each run's cross-term union repeats itself."""
    return P.search_overlap(_t(spark, folder, "result_pages"))


def discarded_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page files the cutoff does not keep, with the reason."""
    return P.discarded_pages(_t(spark, folder, "result_pages"))


# CSV snapshots ------------------------------------------------------------


def write_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw snapshots as CSV and report rows written per snapshot."""
    out = scratch_path(spark, "raw-csv")
    return CSV.write_raw_csv(_t(spark, folder, "raw_postings"), out)


def scan_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip: write the raw snapshots as CSV and read them back."""
    out = scratch_path(spark, "raw-csv")
    CSV.write_raw_csv(_t(spark, folder, "raw_postings"), out)
    return CSV.read_raw_csv(spark, out)


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean snapshots as CSV; returns each row's skill list literal."""
    out = scratch_path(spark, "clean-csv")
    CSV.write_clean_csv(_clean(spark, folder), out)
    return CSV.read_clean_csv(spark, out).select(
        "ingest_seq", skill_list_literal(F.col("extracted_skills")).alias("skills_text")
    )


def scan_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip: write the clean snapshots as CSV and read them back."""
    out = scratch_path(spark, "clean-csv")
    CSV.write_clean_csv(_clean(spark, folder), out)
    return CSV.read_clean_csv(spark, out)


# Collection runs ----------------------------------------------------------


def posting_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """When every advertised job first and last appeared, and whether it is still open."""
    return RU.posting_lifetimes(_t(spark, folder, "result_pages"))


def market_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The feed of jobs that opened, changed or closed with each run."""
    return RU.publish_changes(_t(spark, folder, "result_pages"), scratch_path(spark, "changes"))


def _clean_pages(pages: DataFrame, vocabulary: list[str]) -> DataFrame:
    return C.clean_postings(as_raw_postings(P.ingest_result_pages(pages)), vocabulary)


def skill_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How each default skill's share of the postings changes over the runs."""
    pages, vocabulary = _t(spark, folder, "result_pages"), _vocab(spark, folder)
    return RU.skill_trends(_clean_pages(pages, vocabulary), pages, vocabulary)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each skill's share in the next run and how earlier forecasts held up, written with a report of their errors."""
    pages, vocabulary = _t(spark, folder, "result_pages"), _vocab(spark, folder)
    shares = materialise(RU.skill_shares(_clean_pages(pages, vocabulary), pages, vocabulary))
    forecasts = FC.demand_forecast(shares, vocabulary)
    return write_outputs({"forecasts": forecasts, "errors": FC.forecast_errors(forecasts)}, scratch_path(spark, "forecast"))["forecasts"]


def skill_demand_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs per skill and the run that first loaded them."""
    return RU.skill_demand_by_run(*_store(spark, folder)[1:], _t(spark, folder, "job_loads"))


def vocabulary_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs and companies that each term outside the default vocabulary would add."""
    default = _vocab(spark, folder)
    extra = vocabulary_from_terms(_t(spark, folder, "skill_terms").where(~F.col("is_default")), default_only=False)
    return V.vocabulary_gain(materialise(V.term_mentions(_t(spark, folder, "raw_postings"), default, extra)), extra)


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every stored job with its probability, written with a report of how often it is right."""
    traits = materialise(CA.job_traits(*_store(spark, folder)[1:]))
    suggestions = materialise(CA.suggest_categories(traits))
    write_outputs({"quality": CA.suggestion_quality(suggestions)}, scratch_path(spark, "categories"))
    return suggestions


def combine_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the raw snapshots and the landed pages into one list of jobs, written with its coverage report."""
    sources = {
        "raw_postings": _t(spark, folder, "raw_postings"),
        "result_pages": as_raw_postings(P.ingest_result_pages(_t(spark, folder, "result_pages"))),
    }
    return run_combination(sources, _vocab(spark, folder), scratch_path(spark, "combined")).jobs


# Loading ------------------------------------------------------------------


def conform_job_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows cast to the stored job columns."""
    return L.conform_job_columns(_clean(spark, folder))


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Final companies after adding every new clean name."""
    return L.upsert_companies(_clean(spark, folder), _t(spark, folder, "companies"))


def resolve_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored company id of each clean row."""
    return L.resolve_company_ids(_clean(spark, folder), _t(spark, folder, "companies"))


def _clean_for_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows without descriptions, checkpointed: the load reads them several times."""
    return materialise(_clean(spark, folder).drop("description"))


def insert_new_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """New jobs a load would add."""
    clean = _clean_for_load(spark, folder)
    return L.insert_new_jobs(clean, _t(spark, folder, "companies"), _t(spark, folder, "jobs"))


def resolve_job_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The job each titled clean row maps to; clean rows are checkpointed once."""
    clean = _clean_for_load(spark, folder)
    return L.resolve_job_ids(clean, _t(spark, folder, "companies"), _t(spark, folder, "jobs"))


def insert_job_skills(spark: SparkSession, folder: str) -> DataFrame:
    """New job skill pairs a load would add."""
    return L.insert_job_skills(_clean_for_load(spark, folder), *_store(spark, folder))


def rejected_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows that cannot become jobs."""
    return L.rejected_postings(_clean(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-snapshot load figures; the clean rows, used four times, are checkpointed once."""
    clean = _clean_for_load(spark, folder)
    return L.load_summary(clean, *_store(spark, folder))


def _seeded_store(spark: SparkSession, folder: str) -> Store:
    store = Store(spark, scratch_path(spark, "store"))
    store.seed(*_store(spark, folder))
    return store


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw snapshot into a copy of the store; rows per table."""
    store = _seeded_store(spark, folder)
    return load_into_store(_clean(spark, folder), store, rejects_path=store.path("rejects")).tables


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw snapshot into a copy of the store; the final jobs."""
    store = _seeded_store(spark, folder)
    load_into_store(_clean(spark, folder), store, rejects_path=store.path("rejects"))
    return stored_job_view(store)


def consolidate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw snapshot into a copy of the store and put it in order; the jobs that remain."""
    store = _seeded_store(spark, folder)
    load_into_store(_clean(spark, folder), store)
    run_consolidation(store)
    return stored_job_view(store)


def refresh_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the store from the landed pages; the final jobs."""
    store = _seeded_store(spark, folder)
    workdir = scratch_path(spark, "refresh")
    result = run_refresh(_t(spark, folder, "result_pages"), _vocab(spark, folder), store, workdir)
    return result.jobs
