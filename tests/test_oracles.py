"""Every query with a plain-SQL statement of its answer, checked on the
sf0.01 tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from jobscope.operators import analytics_sql as AS
from jobscope.operators import clean_sql as CS
from jobscope.operators import combine_sql as CO
from jobscope.operators import gap_sql as GS
from jobscope.operators import load_sql as LS
from jobscope.operators import paging_sql as PS
from jobscope.operators import quality_sql as QS
from jobscope.operators import runs_sql as RS
from jobscope.plans import reports as R
from oracle import assert_same, data_root, duck

CASES = {
    "dedup_postings": (R.dedup_postings, CS.DEDUP_POSTINGS_SQL),
    "fill_unknown_company": (R.fill_unknown_company, CS.FILL_UNKNOWN_COMPANY_SQL),
    "flag_salary": (R.flag_salary, CS.FLAG_SALARY_SQL),
    "extract_skills": (R.extract_skills, CS.EXTRACT_SKILLS_SQL),
    "extract_skills_token": (R.extract_skills_token, CS.EXTRACT_SKILLS_TOKEN_SQL),
    "extract_skills_custom": (R.extract_skills_custom, CS.EXTRACT_SKILLS_CUSTOM_SQL),
    "clean_postings": (R.clean_postings, CS.CLEAN_POSTINGS_SQL),
    "explode_skills": (R.explode_skills, CS.EXPLODE_SKILLS_SQL),
    "preview_skills": (R.preview_skills, CS.PREVIEW_SKILLS_SQL),
    "profile_columns": (R.profile_columns, QS.PROFILE_COLUMNS_SQL),
    "duplicate_stats": (R.duplicate_stats, QS.DUPLICATE_STATS_SQL),
    "missing_company_count": (R.missing_company_count, QS.MISSING_COMPANY_COUNT_SQL),
    "salary_coverage": (R.salary_coverage, QS.SALARY_COVERAGE_SQL),
    "snapshot_quality": (R.snapshot_quality, QS.SNAPSHOT_QUALITY_SQL),
    "stored_value_audit": (R.stored_value_audit, QS.STORED_VALUE_AUDIT_SQL),
    "check_constraints": (R.check_constraints, QS.CHECK_CONSTRAINTS_SQL),
    "kpi_totals": (R.kpi_totals, AS.KPI_TOTALS_SQL),
    "top_skills": (R.top_skills, AS.TOP_SKILLS_SQL),
    "top_cities": (R.top_cities, AS.TOP_CITIES_SQL),
    "top_companies": (R.top_companies, AS.TOP_COMPANIES_SQL),
    "jobs_by_category": (R.jobs_by_category, AS.JOBS_BY_CATEGORY_SQL),
    "list_cities": (R.list_cities, AS.LIST_CITIES_SQL),
    "filter_cities": (R.filter_cities, AS.FILTER_CITIES_SQL),
    "jobs_by_city": (R.jobs_by_city, AS.JOBS_BY_CITY_SQL),
    "city_job_count": (R.city_job_count, AS.CITY_JOB_COUNT_SQL),
    "market_skills": (R.market_skills, AS.MARKET_SKILLS_SQL),
    "date_span": (R.date_span, AS.DATE_SPAN_SQL),
    "daily_counts": (R.daily_counts, AS.DAILY_COUNTS_SQL),
    "category_coverage": (R.category_coverage, AS.CATEGORY_COVERAGE_SQL),
    "skill_detection_rate": (R.skill_detection_rate, AS.SKILL_DETECTION_RATE_SQL),
    "gap_coverage": (R.gap_coverage, AS.GAP_COVERAGE_SQL),
    "dashboard_figures": (R.dashboard_figures, AS.DASHBOARD_FIGURES_SQL),
    "top_skills_by_category": (R.top_skills_by_category, AS.TOP_SKILLS_BY_CATEGORY_SQL),
    "top_skills_by_city": (R.top_skills_by_city, AS.TOP_SKILLS_BY_CITY_SQL),
    "posting_top_skills": (R.posting_top_skills, AS.POSTING_TOP_SKILLS_SQL),
    "scan_tables": (R.scan_tables, AS.SCAN_TABLES_SQL),
    "salary_bands_by_city": (R.salary_bands_by_city, AS.SALARY_BANDS_BY_CITY_SQL),
    "search_overlap": (R.search_overlap, PS.SEARCH_OVERLAP_SQL),
    "companies_with_skills": (R.companies_with_skills, GS.COMPANIES_WITH_SKILLS_SQL),
    "company_skills": (R.company_skills, GS.COMPANY_SKILLS_SQL),
    "skill_gap": (R.skill_gap, GS.SKILL_GAP_SQL),
    "skill_gap_sizes": (R.skill_gap_sizes, GS.SKILL_GAP_SIZES_SQL),
    "briefing_prompts": (R.briefing_prompts, GS.BRIEFING_PROMPTS_SQL),
    "page_cutoff": (R.page_cutoff, PS.PAGE_CUTOFF_SQL),
    "flatten_postings": (R.flatten_postings, PS.FLATTEN_POSTINGS_SQL),
    "union_searches": (R.union_searches, PS.UNION_SEARCHES_SQL),
    "ingest_result_pages": (R.ingest_result_pages, PS.INGEST_RESULT_PAGES_SQL),
    "search_yield": (R.search_yield, PS.SEARCH_YIELD_SQL),
    "discarded_pages": (R.discarded_pages, PS.DISCARDED_PAGES_SQL),
    "conform_job_columns": (R.conform_job_columns, LS.CONFORM_JOB_COLUMNS_SQL),
    "upsert_companies": (R.upsert_companies, LS.UPSERT_COMPANIES_SQL),
    "resolve_company_ids": (R.resolve_company_ids, LS.RESOLVE_COMPANY_IDS_SQL),
    "insert_new_jobs": (R.insert_new_jobs, LS.INSERT_NEW_JOBS_SQL),
    "resolve_job_ids": (R.resolve_job_ids, LS.RESOLVE_JOB_IDS_SQL),
    "insert_job_skills": (R.insert_job_skills, LS.INSERT_JOB_SKILLS_SQL),
    "rejected_postings": (R.rejected_postings, LS.REJECTED_POSTINGS_SQL),
    "load_summary": (R.load_summary, LS.LOAD_SUMMARY_SQL),
    "write_tables": (R.write_tables, LS.WRITE_TABLES_SQL),
    "load_tables": (R.load_tables, LS.LOAD_TABLES_SQL),
    "refresh_dataset": (R.refresh_dataset, LS.REFRESH_DATASET_SQL),
    "company_name_variants": (R.company_name_variants, RS.COMPANY_NAME_VARIANTS_SQL),
    "consolidate_store": (R.consolidate_store, RS.CONSOLIDATE_STORE_SQL),
    "posting_lifetimes": (R.posting_lifetimes, RS.POSTING_LIFETIMES_SQL),
    "market_changes": (R.market_changes, RS.MARKET_CHANGES_SQL),
    "skill_trends": (R.skill_trends, RS.SKILL_TRENDS_SQL),
    "skill_demand_by_run": (R.skill_demand_by_run, RS.SKILL_DEMAND_BY_RUN_SQL),
    "vocabulary_gain": (R.vocabulary_gain, RS.VOCABULARY_GAIN_SQL),
    "combine_sources": (R.combine_sources, CO.COMBINE_SOURCES_SQL),
    "upskilling_priorities": (R.upskilling_priorities, CO.UPSKILLING_PRIORITIES_SQL),
    "write_raw_csv": (R.write_raw_csv, LS.WRITE_RAW_CSV_SQL),
    "scan_raw_csv": (R.scan_raw_csv, LS.SCAN_RAW_CSV_SQL),
    "write_clean_csv": (R.write_clean_csv, LS.WRITE_CLEAN_CSV_SQL),
    "scan_clean_csv": (R.scan_clean_csv, LS.SCAN_CLEAN_CSV_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = f"{data_root()}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)
