"""Expected output schema (column names and types) of each built-in query."""

RESULT_COLUMNS = {
    "approx_distinct_jobs": (
        "industry string, period string, postings bigint, jobs bigint, companies bigint"
    ),
    "approx_pay_quantiles": (
        "industry string, location string, percent int, postings bigint, salary double"
    ),
    "approx_top_companies": "company string, postings bigint, total_rows bigint",
    "archive_raw_pages": (
        "kind string, fetch_date date, pages bigint, urls bigint, failed bigint, "
        "html_bytes bigint"
    ),
    "audit_posting_files": (
        "file_id bigint, file_name string, status string, missing_columns array<string>, "
        "extra_columns array<string>, good_records bigint, bad_records bigint"
    ),
    "clean_cards": (
        "card_id bigint, job_title string, job_id string, company string, industry string, "
        "location string, experience string, education string, salary string, tags string, "
        "update_date string"
    ),
    "collect_enrich_report": "panel string, item string, measure string, value double",
    "collect_postings": (
        "run_id bigint, jobcat_short string, run_date date, page_no int, pos int, "
        "job_title string, job_id string, company string, industry string, location string, "
        "experience string, education string, salary string, salary_min bigint, "
        "salary_max bigint, salary_avg double, salary_note string, tags string, "
        "update_date string, source_url string"
    ),
    "company_hiring_profile": (
        "company string, postings bigint, jobs bigint, locations bigint, first_seen date, "
        "last_seen date, median_salary double, top_title string"
    ),
    "crawl_coverage": (
        "run_id bigint, page_no int, url string, fetches bigint, page_id bigint, status string"
    ),
    "crawl_from_written_stores": (
        "sitting int, jobcat_short string, jobs_before bigint, jobs_seen bigint, known bigint, "
        "added bigint, failed bigint, jobs_after bigint"
    ),
    "cumulative_snapshots": (
        "run_id bigint, to_page int, output_name string, cards bigint, jobs bigint"
    ),
    "current_job_catalog": (
        "job_id string, status string, last_seen date, job_title string, company string, "
        "industry string, location string, salary string, job_description string, "
        "remote_work string"
    ),
    "dedup_in_page": (
        "run_id bigint, page_no int, job_id string, card_id bigint, pos int, copies bigint"
    ),
    "dedup_postings_keep_first": (
        "row_id bigint, run_date date, job_title string, job_id string, company string, "
        "industry string, location string, experience string, education string, salary string, "
        "salary_min double, salary_max double, salary_avg double, salary_note string, "
        "tags string, update_date string, source_url string, copies bigint"
    ),
    "description_skill_pay": (
        "skill string, jobs bigint, stated_jobs bigint, mean_salary double, median_salary double"
    ),
    "detail_fetch_queue": (
        "jobcat_short string, job_id string, card_id bigint, first_seen timestamp, "
        "detail_url string"
    ),
    "enrich_postings": (
        "file_id bigint, record_no int, fetch_id bigint, job_id string, job_title string, "
        "company string, industry string, location string, experience string, education string, "
        "salary string, salary_min double, salary_max double, salary_avg double, "
        "salary_note string, tags string, update_date string, source_url string, "
        "job_description string, skills array<string>, job_categories array<string>, "
        "management_responsibility string, work_shift string, remote_work string, bt_exp string, "
        "languages string, tools array<string>, work_skills array<string>, "
        "other_conditions string"
    ),
    "experience_counts": "experience string, level_rank int, postings bigint",
    "export_jobs_csv": (
        "record_id bigint, job_id string, job_title string, company string, industry string, "
        "location string, experience string, education string, salary string, salary_min double, "
        "salary_max double, salary_avg double, salary_note string, tags string, "
        "update_date string, source_url string, job_description string, job_categories string, "
        "management_responsibility string, work_shift string, remote_work string, bt_exp string, "
        "languages string, tools string, work_skills string, other_conditions string"
    ),
    "export_jobs_json": (
        "record_id bigint, field_count int, job_id string, job_title string, company string, "
        "industry string, location string, experience string, education string, salary string, "
        "salary_min double, salary_max double, salary_avg double, salary_note string, "
        "tags string, update_date string, source_url string, job_description string, "
        "job_categories array<string>, management_responsibility string, work_shift string, "
        "remote_work string, bt_exp string, languages string, tools array<string>, "
        "work_skills array<string>, other_conditions string"
    ),
    "export_postings_by_category": (
        "jobcat_short string, run_date date, output_name string, rows_written bigint, "
        "rows_dropped bigint"
    ),
    "extract_descriptions": (
        "fetch_id bigint, job_id string, rule int, job_description string, "
        "other_conditions string"
    ),
    "extract_detail_fields": (
        "fetch_id bigint, job_id string, job_categories array<string>, "
        "management_responsibility string, work_shift string, remote_work string, bt_exp string, "
        "languages string, tools array<string>, work_skills array<string>"
    ),
    "extract_list_cards": (
        "page_id bigint, pos int, job_title string, job_id string, company string, "
        "industry string, location string, experience string, education string, salary string, "
        "tags string, update_date string, source_url string"
    ),
    "extraction_drift": (
        "field string, fetch_date date, kind string, items bigint, missing bigint, share double, "
        "baseline double, alarm boolean"
    ),
    "first_titles": "row_idx int, row_id bigint, job_title string",
    "frequent_tool_sets": "tools array<string>, set_size int, jobs bigint, support double",
    "imputation_effect": (
        "industry string, postings bigint, imputed_rows bigint, imputed_share double, "
        "stated_mean double, filled_mean double"
    ),
    "incremental_crawl": (
        "jobcat_short string, origin string, run_id bigint, job_id string, job_title string, "
        "company string, industry string, location string, experience string, education string, "
        "salary string, salary_min double, salary_max double, salary_avg double, "
        "salary_note string, tags string, update_date string, source_url string, "
        "job_description string, skills string, job_categories string, "
        "management_responsibility string, work_shift string, remote_work string, bt_exp string, "
        "languages string, tools string, work_skills string, other_conditions string"
    ),
    "incremental_flushes": (
        "run_id bigint, flush_page int, cards bigint, jobs_added bigint, jobs_total bigint"
    ),
    "industry_salary": (
        "industry string, rank int, postings bigint, mean_salary double, median_salary double"
    ),
    "job_category_classifier": (
        "job_id string, split string, category string, predicted_category string"
    ),
    "job_segments_by_tools": "job_id string, tool_count int, segment int, distance double",
    "learned_pay_imputation": (
        "job_id string, split string, stated_salary double, predicted_salary double"
    ),
    "list_page_quality": (
        "page_id bigint, run_id bigint, cards int, dates int, status string, dates_short boolean"
    ),
    "location_salary": "location string, place int, postings bigint, mean_salary double",
    "market_report": "panel string, item string, measure string, value double",
    "monthly_skill_demand": "month date, skill string, jobs bigint, share double",
    "null_profile": "column_name string, null_count bigint, total_rows bigint",
    "pages_to_industry_pay": (
        "industry string, jobs bigint, imputed_jobs bigint, remote_jobs bigint, "
        "mean_salary double, median_salary double"
    ),
    "parse_salary": (
        "card_id bigint, salary_min bigint, salary_max bigint, salary_avg double, "
        "salary_note string"
    ),
    "pay_by_company_class": (
        "company_size string, is_listed boolean, postings bigint, mean_salary double, "
        "median_salary double, remote_share double"
    ),
    "pay_premium_model": "term string, jobs bigint, factor double",
    "pivot_experience_remote": "experience string, level_rank int, on_site bigint, remote bigint",
    "pivot_industry_experience": (
        "industry string, exp_any bigint, exp_1 bigint, exp_2 bigint, exp_3 bigint, exp_4 bigint, "
        "exp_5 bigint, exp_6 bigint, exp_7 bigint, exp_8 bigint, exp_10 bigint"
    ),
    "posting_change_history": (
        "job_id string, version int, job_title string, salary string, valid_from date, "
        "valid_to date, days_seen int"
    ),
    "posting_lifetimes": (
        "job_id string, first_seen date, last_seen date, days_seen int, days_listed int, "
        "longest_gap int"
    ),
    "posting_work_slices": (
        "row_id bigint, job_id string, row_idx bigint, start_idx bigint, end_idx bigint"
    ),
    "prepare_postings": (
        "row_id bigint, job_id string, job_title string, industry string, location string, "
        "experience string, level_rank int, education string, salary_avg double, imputed boolean, "
        "is_remote boolean, is_listed boolean, tags string, company_size string"
    ),
    "quarantine_failed_details": (
        "job_id string, fetches bigint, fetch_id bigint, url string, html string, reason string"
    ),
    "read_postings_csv": (
        "file_id bigint, record_no int, job_title string, job_id string, company string, "
        "industry string, location string, experience string, education string, salary string, "
        "salary_min double, salary_max double, salary_avg double, salary_note string, "
        "tags string, update_date string, source_url string"
    ),
    "remote_by_education": "education string, rank int, postings bigint",
    "remote_by_industry": "industry string, rank int, postings bigint",
    "remote_counts": "is_remote boolean, postings bigint",
    "remote_tag_vs_detail": "is_remote boolean, remote_work string, postings bigint, jobs bigint",
    "remote_title_skills": "skill string, rank int, postings bigint",
    "repost_groups": "job_id string, group_id string, group_size bigint",
    "resume_frontier": "run_id bigint, page_no int, url string, resumed boolean",
    "salary_box_by_experience": (
        "experience string, level_rank int, postings bigint, q1 double, median double, q3 double, "
        "whisker_low double, whisker_high double, outliers bigint"
    ),
    "salary_box_by_remote": (
        "is_remote boolean, postings bigint, q1 double, median double, q3 double, "
        "whisker_low double, whisker_high double, outliers bigint"
    ),
    "salary_density": "point int, salary double, density double, scaled double",
    "salary_histogram": "bin int, bin_low double, bin_high double, postings bigint",
    "salary_outliers": (
        "row_id bigint, job_id string, experience string, pay double, side string, fence double"
    ),
    "search_churn": (
        "search_url string, run_date date, previous_date date, jobs bigint, added bigint, "
        "kept bigint, removed bigint"
    ),
    "seen_job_ids": "jobcat_short string, job_id string",
    "similar_jobs_by_tools": "job_id string, similar_job_id string, rank int, similarity double",
    "skill_salary": "skill string, rank int, postings bigint, mean_salary double",
    "skills_bounded": "record_id bigint, skills array<string>",
    "skills_by_education": "education string, skill string, rank int, postings bigint",
    "skills_by_experience": "experience string, skill string, rank int, postings bigint",
    "skills_unbounded": "record_id bigint, skills array<string>",
    "stream_crawl_health": (
        "kind string, hour_start timestamp, fetches bigint, failed bigint, challenged bigint, "
        "retries bigint"
    ),
    "stream_enrich_cards": (
        "job_id string, card_id bigint, seen_at timestamp, fetch_id bigint, "
        "job_description string, wait_seconds double"
    ),
    "stream_industry_pay": (
        "run_date date, industry string, postings bigint, remote_postings bigint, "
        "mean_salary double"
    ),
    "stream_page_ingest": (
        "jobcat_short string, page_id bigint, pos int, job_title string, job_id string, "
        "company string, industry string, location string, experience string, education string, "
        "salary string, salary_min bigint, salary_max bigint, salary_avg double, "
        "salary_note string, tags string, update_date string, source_url string"
    ),
    "stream_store_upsert": (
        "jobcat_short string, job_id string, origin string, source_id bigint, job_title string, "
        "company string, salary_avg double, tools string"
    ),
    "title_skill_matches": "row_id bigint, skill string, clean_title string",
    "tool_cooccurrence": (
        "tool_a string, tool_b string, jobs bigint, jobs_a bigint, jobs_b bigint, lift double"
    ),
    "top_industries": "industry string, rank int, postings bigint",
    "top_title_skills": "skill string, rank int, postings bigint",
    "top_tools_per_category": "category string, tool string, rank int, jobs bigint, share double",
    "unparsed_salary_formats": (
        "shape string, cards bigint, texts bigint, example string, first_seen timestamp"
    ),
    "upsert_keep_first": (
        "jobcat_short string, origin string, source_id bigint, job_id string, job_title string, "
        "company string, industry string, location string, experience string, education string, "
        "salary string, salary_min double, salary_max double, salary_avg double, "
        "salary_note string, tags string, update_date string, source_url string, "
        "job_description string, job_categories string, management_responsibility string, "
        "work_shift string, remote_work string, bt_exp string, languages string, tools string, "
        "work_skills string, other_conditions string"
    ),
    "working_conditions_summary": (
        "field string, value string, jobs bigint, share double, mean_salary double"
    ),
}
