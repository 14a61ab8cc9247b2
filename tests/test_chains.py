"""Tests for chained batch jobs, the job catalog and extraction drift detection."""

import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest

from jobmart import cli
from jobmart.extract.drift import detect_field_drift
from jobmart.plans.chains import collect_enrich_report, crawl_in_sessions
from jobmart.plans.collect import collect, read_collected
from jobmart.plans.upsert import csv_job_store
from jobmart.queries.history import current_job_catalog
from jobmart.queries.pages import extraction_drift
from jobmart.schemas import ENRICHED_COLUMNS, NUMERIC_COLUMNS
from jobmart.sources import posting_csv
from jobmart.sources.posting_csv import good_records, split_records
from jobmart.sources.tables import read_table
from jobmart.sources.versions import latest_version
from tests import awkward, by_hand
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    load,
    settings,
    table,
    write_tables,
)
from tests.pages import card, detail, page

INPUTS = ("crawl_runs", "list_pages", "detail_pages")
MISSING = (None, "", "N/A")


def expected_job_ids_by_run(data_dir):
    cards = by_hand.run_cards(
        load(data_dir, "crawl_runs"), load(data_dir, "list_pages")
    )
    jobs = defaultdict(dict)
    for row in sorted(cards, key=lambda row: (row["page_no"], row["pos"])):
        jobs[row["run_id"]].setdefault(
            None if row["job_id"] == "N/A" else row["job_id"]
        )
    return {run_id: list(job_ids) for run_id, job_ids in jobs.items()}


def test_cli_chains_jobs_without_duplicating_rows(spark, tmp_path):
    run = {
        "started_at": awkward.START,
        "start_page": 1,
        "end_page": 6,
        "output_csv": "same.csv",
    }
    fetch = {"attempt": 1, "fetched_at": awkward.START, "url": "u"}
    jobs = {"a": (1, 1), "b": (1, 6), "c": (2, 1)}
    data_dir = write_tables(
        tmp_path,
        crawl_runs=[run | {"run_id": 1}, run | {"run_id": 2}],
        list_pages=[
            dict(
                fetch,
                page_id=ord(job),
                run_id=run_id,
                page_no=page_no,
                html=page(card(job)),
            )
            for job, (run_id, page_no) in jobs.items()
        ],
        detail_pages=[
            dict(fetch, fetch_id=ord(j), job_id=j, html=detail("None")) for j in jobs
        ],
    )
    for command in [
        f"collect --output {data_dir}/lists",
        f"collect --output {data_dir}/lists --run-ids 1 --last-page 5",
        f"enrich --csv {data_dir}/lists --output {data_dir}/details",
        f"report --csv {data_dir}/lists --output {data_dir}/report",
        f"crawl --output {data_dir}/first --run-ids 2",
        f"crawl --output {data_dir}/second --stored-csv {data_dir}/first",
    ]:
        cli.main([*command.split(), "--data", data_dir])
    assert sorted(row["job_id"] for row in read_csv_rows(tmp_path / "details")) == [
        "a",
        "c",
    ]
    counts_df = spark.read.parquet(
        f"{latest_version(spark, f'{data_dir}/report')}/row_counts"
    )
    assert counts_df.first().postings == 2
    stored_df = csv_job_store(spark, f"{data_dir}/second/stores").read()
    assert sorted(
        stored_df.select("job_id", "origin", "job_description").collect()
    ) == [
        ("a", "new", "None"),
        ("b", "new", "None"),
        ("c", "stored", "None"),
    ]


@pytest.mark.parametrize("whole_file_bytes", [posting_csv.WHOLE_FILE_BYTES, 20_000])
def test_read_collected_preserves_page_order_across_part_files(
    spark, sample_dir, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(posting_csv, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(posting_csv, "RECORDS_PER_PIECE", 25)
    runs_df, pages_df = (read_table(spark, sample_dir, name) for name in INPUTS[:2])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        collect(runs_df, pages_df, str(tmp_path), byte_order_mark=True)
    uncommitted_dir = tmp_path / "version=2/postings/run=1_x.csv"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.csv").write_text("job_id\nunfinished\n")
    actual = defaultdict(list)
    files_df = read_collected(spark, str(tmp_path))
    for row in sorted(good_records(split_records(files_df)).collect()):
        assert row.record_no == len(actual[row.file_id])
        actual[row.file_id].append(row.job_id)
    assert actual == expected_job_ids_by_run(sample_dir)
    assert (
        files_df.count()
        >= len(list(tmp_path.glob("version=1/postings/*/*.csv")))
        > len(actual)
    )


def test_collect_enrich_report_reconciles_record_counts(spark, awkward_dir, tmp_path):
    fetches = map(by_hand.details, load(awkward_dir, "detail_pages"))
    valid_ids = {fetch["job_id"] for fetch in fetches if fetch["good"]}
    expected = {}
    for run_id, jobs in expected_job_ids_by_run(awkward_dir).items():
        enriched = sum(job in valid_ids for job in jobs)
        counts = {
            "loaded": len(jobs),
            "enriched": enriched,
            "quarantined": len(jobs) - enriched,
        }
        expected |= {(str(run_id), measure): count for measure, count in counts.items()}
    inputs = (read_table(spark, awkward_dir, name) for name in INPUTS)
    rows = collect_enrich_report(*inputs, str(tmp_path), date(2026, 1, 2)).collect()
    assert {
        (row.item, row.measure): row.value for row in rows if row.panel == "runs"
    } == expected
    assert all(
        path.read_text("utf-8")[0] == "\ufeff" for path in tmp_path.rglob("part-*.csv")
    )


def test_two_sessions_produce_same_stores_as_single_crawl(spark, data_dir, tmp_path):
    runs, list_pages, details, stored = (
        load(data_dir, name) for name in (*INPUTS, "stored_jobs")
    )
    start_times = sorted(run["started_at"] for run in runs if run["capture"] == "html")
    cutoff = start_times[len(start_times) // 2]
    *inputs, stored_df = (
        read_table(spark, data_dir, name) for name in (*INPUTS, "stored_jobs")
    )
    summary_df = crawl_in_sessions(*inputs, str(tmp_path), stored_df, cutoff)

    def get_job_keys(rows):
        return {(row["jobcat_short"], row["job_id"] or "N/A") for row in rows}

    valid_ids = {
        fetch["job_id"] for fetch in details if not by_hand.problem(fetch["html"])
    }
    before, expected = get_job_keys(stored), []
    categories = {by_hand.category(run["query_params"]) for run in runs} | {
        c for c, _ in before
    }
    for session in (1, 2):
        session_runs = [
            run for run in runs if (run["started_at"] < cutoff) == (session == 1)
        ]
        seen = get_job_keys(by_hand.run_cards(session_runs, list_pages, resume=True))
        added = {key for key in seen - before if key[1] in valid_ids}
        sets = {
            "jobs_before": before,
            "jobs_seen": seen,
            "known": seen & before,
            "added": added,
        }
        sets |= {"failed": seen - before - added, "jobs_after": before | added}
        for category in categories:
            counts = {
                name: sum(c == category for c, _ in jobs) for name, jobs in sets.items()
            }
            expected.append({"sitting": session, "jobcat_short": category} | counts)
        before = before | added
    assert_same_rows(summary_df, expected)

    final_df = csv_job_store(spark, f"{tmp_path}/sitting_2/stores").read()
    text_df = final_df.drop("origin", "source_id", *NUMERIC_COLUMNS)
    assert_same_rows(text_df, by_hand.crawl(runs, list_pages, details, stored))
    headers = {
        path.read_text("utf-8").split("\n")[0] for path in tmp_path.rglob("part-*.csv")
    }
    assert headers == {"\ufeff" + ",".join(ENRICHED_COLUMNS)}


def test_catalog_returns_latest_state_per_job(spark, data_dir):
    def load_latest(name, *order_by):
        rows = sorted(
            load(data_dir, name), key=lambda row: [row[column] for column in order_by]
        )
        return {row["job_id"]: row for row in rows if row["job_id"] not in MISSING}

    postings = load_latest("postings", "run_date", "row_id")
    details = load_latest("stored_jobs", "stored_id") | load_latest(
        "job_records", "saved_at", "record_id"
    )
    searches = defaultdict(lambda: defaultdict(set))
    for row in load(data_dir, "postings"):
        if row["job_id"] not in MISSING and row["source_url"] not in MISSING:
            search_url = re.sub(r"&page=[0-9]+\Z", "", row["source_url"])
            searches[search_url][row["run_date"]].add(row["job_id"])
    listed_ids = {job for by_date in searches.values() for job in by_date[max(by_date)]}
    expected = []
    for job, source in (details | postings).items():
        detail_fields = {
            n: details.get(job, {}).get(n) for n in ("job_description", "remote_work")
        }
        status = (
            "listed"
            if job in listed_ids
            else "gone" if job in postings else "detail_only"
        )
        row = (
            source
            | detail_fields
            | {"status": status, "last_seen": source.get("run_date")}
        )
        expected.append(
            {name: None if value in MISSING else value for name, value in row.items()}
        )
    assert_same_rows(current_job_catalog(spark, data_dir), expected)


def test_missing_rates_match_reference_implementation(spark, data_dir):
    card_fields = (
        "job_title job_id company industry location experience education salary tags"
    )
    detail_fields = (
        "job_description management_responsibility work_shift remote_work bt_exp"
    )
    defaults = dict.fromkeys(detail_fields.split(), "未知") | {
        "other_conditions": "無",
        "languages": "不拘",
    }
    defaults |= {"job_categories": ["未知"], "tools": ["不拘"], "work_skills": ["不拘"]}
    item_counts, missing_counts = Counter(), Counter()

    def update_counts(kind, fetch, row, field_defaults):
        for field, default in field_defaults.items():
            key = field, kind, fetch["fetched_at"].astimezone(UTC).date()
            item_counts[key] += 1
            missing_counts[key] += row[field] in ("", default)

    for fetch in by_hand.first_per_key(
        load(data_dir, "list_pages"), "page_id"
    ).values():
        for row in by_hand.cards(fetch):
            update_counts(
                "list",
                fetch,
                row,
                dict.fromkeys([*card_fields.split(), "update_date"], "N/A"),
            )
    for fetch in by_hand.first_per_key(
        load(data_dir, "detail_pages"), "fetch_id"
    ).values():
        if not by_hand.problem(fetch["html"]):
            update_counts("detail", fetch, by_hand.details(fetch), defaults)
    expected = []
    for (field, kind, day), total in item_counts.items():
        window = [(field, kind, day - timedelta(lag)) for lag in range(1, 8)]
        window_total = sum(item_counts[key] for key in window)
        missing = missing_counts[field, kind, day]
        baseline = Fraction(
            sum(missing_counts[key] for key in window), window_total or 1
        )
        alarm = (
            window_total > 0
            and total >= 50
            and Fraction(missing, total) - baseline > Fraction(15, 100)
        )
        metrics = dict(
            share=missing / total,
            baseline=float(baseline) if window_total else None,
            alarm=alarm,
        )
        counts = dict(
            field=field, kind=kind, fetch_date=day, items=total, missing=missing
        )
        expected.append(counts | metrics)
    assert_same_rows(extraction_drift(spark, data_dir), expected)


@pytest.mark.parametrize(("lacking", "alarm"), [(20, False), (21, True)])
def test_drift_alarm_requires_increase_above_15_percentage_points(
    spark, lacking, alarm
):
    def make_fetch(day, missing):
        cards = "".join(
            card(str(n), company=None if n < missing else "A") for n in range(100)
        )
        return dict(
            page_id=day, fetched_at=datetime(2026, 1, day, tzinfo=UTC), html=page(cards)
        )

    pages_df = table(spark, "list_pages", [make_fetch(1, 5), make_fetch(8, lacking)])
    alarms = (
        detect_field_drift(pages_df, table(spark, "detail_pages", []))
        .filter("alarm")
        .collect()
    )
    assert [row.field for row in alarms] == ["company"] * alarm
