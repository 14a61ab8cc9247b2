"""Tests for the query plan properties that the jobs rely on at scale."""

import random
import re
from contextlib import suppress
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from jobmart.operators import joins
from jobmart.plans.crawl import crawl
from jobmart.plans.enrich import enrich, quarantine_details
from tests import awkward
from tests.helpers import assert_same_rows, collect_rows, settings, table
from tests.pages import card, detail, page
from tests.statements import QUERIES


def get_executed_plan(spark, data_dir, query_name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return (
            QUERIES[query_name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_industries", {"industry"}),
        ("imputation_effect", {"industry", "experience", "salary_avg"}),
        ("parse_salary", {"card_id", "salary"}),
        ("top_tools_per_category", {"record_id", "job_id", "job_categories", "tools"}),
    ],
)
def test_uses_single_scan_with_column_pruning(spark, sample_dir, name, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(spark, sample_dir, name)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_remote_filter_is_pushed_down(spark, sample_dir):
    assert "StringContains(tags," in get_executed_plan(
        spark, sample_dir, "remote_by_industry"
    )


@pytest.mark.parametrize(
    "name", ["extract_list_cards", "extract_descriptions", "crawl_coverage"]
)
def test_pages_are_parsed_once_in_arrow_batches(spark, sample_dir, name):
    plan = get_executed_plan(spark, sample_dir, name)
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["parse_salary", "skills_bounded", "audit_posting_files"]
)
def test_text_parsing_avoids_python_udfs(spark, sample_dir, name):
    assert "Python " not in get_executed_plan(spark, sample_dir, name)


@pytest.mark.parametrize(
    "name", ["clean_cards", "detail_fetch_queue", "remote_tag_vs_detail"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* 1, Partial", get_executed_plan(spark, sample_dir, name)
    )


@pytest.mark.parametrize("name", ["top_title_skills", "title_skill_matches"])
def test_titles_are_cleaned_once_and_matched_without_a_join(spark, sample_dir, name):
    plan = (
        QUERIES[name](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("regexp_replace") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "incremental_flushes",
        "enrich_postings",
        "incremental_crawl",
        "quarantine_failed_details",
        "tool_cooccurrence",
        "repost_groups",
        "similar_jobs_by_tools",
        "employer_name_resolution",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, awkward_dir))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        joins, "salted_join", partial(joins.salted_join, rows_per_task=3)
    )
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each of the session's shuffle files, keyed by path."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@pytest.mark.parametrize("job", ["crawl", "enrich", "quarantine"])
def test_unused_pages_are_not_shuffled_with_broadcast_disabled(
    spark, tmp_path, monkeypatch, job
):
    def create_parquet_df(name, rows):
        num_partitions = 2 * spark.sparkContext.defaultParallelism
        table(spark, name, rows).repartition(num_partitions).write.parquet(
            f"{tmp_path}/{name}"
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    padding = [f"<!--{random.Random(n).randbytes(25_000).hex()}-->" for n in range(200)]
    base_fetch = {"run_id": 1, "attempt": 1, "fetched_at": awkward.START, "url": "u"}
    fetches = [
        dict(base_fetch, fetch_id=n, job_id=str(n), page_id=n, page_no=n)
        for n in range(200)
    ]
    detail_pages_df = create_parquet_df(
        "detail_pages",
        [f | {"html": detail("x") + pad} for f, pad in zip(fetches, padding)],
    )
    list_pages_df = create_parquet_df(
        "list_pages",
        [f | {"html": page(card("1")) + pad} for f, pad in zip(fetches, padding)],
    )
    run = {"run_id": 1, "started_at": awkward.START, "start_page": 1, "end_page": 1}
    posting_files_df = table(
        spark, "posting_files", [{"file_id": 1, "content": "job_id\n1"}]
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    sizes_before = get_shuffle_file_sizes(spark)
    output_dir = f"{tmp_path}/out"
    if job == "crawl":
        assert (
            crawl(
                table(spark, "crawl_runs", [run]),
                list_pages_df,
                detail_pages_df,
                output_dir,
            ).count()
            == 1
        )
    elif job == "enrich":
        assert (
            enrich(
                posting_files_df, detail_pages_df, output_dir, date(2026, 1, 1)
            ).count()
            == 1
        )
    else:
        assert quarantine_details(detail_pages_df, output_dir).isEmpty()
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in sizes_before
    )
    assert 0 < shuffle_bytes < sum(map(len, padding)) / 20
