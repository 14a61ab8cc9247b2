"""End-to-end tests for batch jobs: results, output files, reruns and failure recovery."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import lit

from jobmart.analysis.pay import industry_salary
from jobmart.analysis.prepare import prepare
from jobmart.plans import crawl as crawl_job
from jobmart.plans.archive import archive
from jobmart.plans.collect import collect
from jobmart.plans.enrich import enrich, quarantine_details
from jobmart.plans.report import PANELS, report
from jobmart.plans.snapshots import snapshot_cards
from jobmart.queries import pages
from jobmart.schemas import ENRICHED_COLUMNS, LIST_COLUMNS, TABLES
from jobmart.sources import stores
from jobmart.sources.tables import read_table
from jobmart.sources.versions import latest_version
from tests import awkward, by_hand
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    read_part_files,
    read_json_rows,
    load,
    collect_rows,
    table,
    write_tables,
)
from tests.pages import CHALLENGE_PAGE, card, detail, page
from tests.statements import STATEMENTS, run_sql


def tables(spark, folder, *names):
    return [read_table(spark, folder, name) for name in names]


def fetches(spark, name, htmls):
    """Build a fetch table with one row per key in `htmls`: page number (list) or job ID (detail)."""
    id_col, key_col = (
        ("page_id", "page_no") if name == "list_pages" else ("fetch_id", "job_id")
    )
    base = {"run_id": 1, "attempt": 1, "fetched_at": awkward.START, "url": "u"}
    rows = [
        base | {id_col: n, key_col: k, "html": h}
        for n, (k, h) in enumerate(htmls.items())
    ]
    return table(spark, name, rows)


@pytest.fixture
def one_run(spark):
    run = {"run_id": 1, "started_at": awkward.START, "start_page": 1, "end_page": 12}
    return table(
        spark,
        "crawl_runs",
        [run | {"query_params": "jobcat=077", "output_csv": "a.csv"}],
    )


def test_list_job_matches_reference(spark, data_dir, tmp_path):
    cards = by_hand.run_cards(
        load(data_dir, "crawl_runs"), load(data_dir, "list_pages")
    )
    deduplicated = by_hand.first_per_key(
        cards, lambda c: (c["run_id"], c["job_id"]), lambda c: (c["page_no"], c["pos"])
    )
    result = collect(
        *tables(spark, data_dir, "crawl_runs", "list_pages"), str(tmp_path)
    )
    assert_same_rows(result, deduplicated.values())
    written = Counter()
    for folder in (tmp_path / "version=1/postings").glob("run=*"):
        run_id = int(folder.name.removeprefix("run=").split("_")[0])
        written.update((run_id, row["job_id"]) for row in read_csv_rows(folder))
    assert written == dict.fromkeys(deduplicated, 1)
    assert result.transform(prepare).transform(industry_salary).count() > 0


def test_list_job_outputs(spark, one_run, tmp_path):
    htmls = {1: page(card("a")), 2: CHALLENGE_PAGE, 3: None, 4: page("")}
    htmls |= {11: page(card("a") + card("b")), 13: page(card("c"))}
    collect(one_run, fetches(spark, "list_pages", htmls), str(tmp_path))
    path = tmp_path / "version=1"
    rows = read_csv_rows(path / "postings/run=1_a_jobcat_077_20251230.csv")
    assert [tuple(row) for row in rows] == [LIST_COLUMNS] * 2
    snapshots = (path / "snapshots/jobcat_short=077/run_date=2025-12-30").iterdir()
    assert {
        s.name: sorted(row["job_id"] for row in read_csv_rows(s)) for s in snapshots
    } == {
        "run=1_a_jobcat_077_20251230_pages_1_to_5.csv": ["a"],
        "run=1_a_jobcat_077_20251230_pages_1_to_10.csv": ["a"],
        "run=1_a_jobcat_077_20251230_pages_1_to_12.csv": ["a", "b"],
    }
    quarantine = spark.read.parquet(f"{path}/quarantine").select(
        "page_no", "reason", "html"
    )
    assert sorted(quarantine.collect()) == [
        (2, "challenge", CHALLENGE_PAGE),
        (3, "failed", None),
    ]
    thin_pages = spark.read.parquet(f"{path}/thin_pages").select(
        "cards", "status", "dates_short"
    )
    assert sorted(thin_pages.collect()) == [
        (0, "empty", False),
        (1, "low", True),
        (2, "low", True),
    ]


def test_output_name_is_sanitized_for_length_and_path_traversal(
    spark, one_run, tmp_path
):
    run = one_run.withColumn("output_csv", lit("職缺" * 200 + "/../../x"))
    collect(run, fetches(spark, "list_pages", {1: page(card("a"))}), str(tmp_path))
    (folder,) = (tmp_path / "version=1/postings").glob("run=1_*")
    assert len(read_csv_rows(folder)) == 1
    manifest = spark.read.parquet(f"{tmp_path}/version=1/manifest").collect()
    assert manifest == [
        (1, folder.name[4:], "職缺" * 200 + "/../../x_jobcat_077_20251230.csv")
    ]


def test_snapshot_files_match_manifest(spark, awkward_dir, tmp_path):
    manifest = snapshot_cards(
        *tables(spark, awkward_dir, "job_cards", "crawl_runs"), str(tmp_path)
    )
    folders = list(tmp_path.rglob("run=*"))
    assert all(folder.name.isascii() for folder in folders)
    written = {
        unquote_plus(f.name.replace("~", "%")): len(read_csv_rows(f)) for f in folders
    }
    assert written == {
        f"run={s.run_id}_{s.output_name}": s.jobs for s in manifest.collect()
    }


def test_detail_job_matches_reference(spark, data_dir, tmp_path):
    rows = [
        row
        for file in load(data_dir, "posting_files")
        for row in by_hand.read_csv(file)[1]
    ]
    parsed = map(by_hand.details, load(data_dir, "detail_pages"))
    valid = by_hand.first_per_key(
        (f for f in parsed if f["good"]), "job_id", lambda f: f["fetch_id"]
    )
    for fetch in valid.values():
        texts = [fetch["job_description"], fetch["other_conditions"]]
        fetch["skills"] = by_hand.skills(texts, whole_words=False)
    expected = [row | valid[row["job_id"]] for row in rows if row["job_id"] in valid]

    inputs = tables(spark, data_dir, "posting_files", "detail_pages")
    assert_same_rows(enrich(*inputs, str(tmp_path), date(2026, 1, 2)), expected)

    path = tmp_path / "version=1"
    csv_rows = read_csv_rows(path / "detailed_jobs_20260102.csv")
    assert tuple(csv_rows[0]) == ENRICHED_COLUMNS and len(ENRICHED_COLUMNS) == 26
    assert Counter(r["tools"] for r in csv_rows) == Counter(
        ",".join(r["tools"]) for r in expected
    )
    expected_json = [
        {k: r[k] for k in ENRICHED_COLUMNS if r[k] is not None} for r in expected
    ]
    json_rows = read_json_rows(path / "detailed_jobs_20260102.json")
    assert sorted(json_rows, key=repr) == sorted(expected_json, key=repr)
    assert spark.read.parquet(f"{path}/quarantine").count() == len(rows) - len(expected)


def test_detail_job_applies_index_range_and_records_quarantine_reasons(spark, tmp_path):
    files = table(
        spark, "posting_files", [{"file_id": 1, "content": "job_id\na\na\nb\nc\nNA\na"}]
    )
    details = fetches(spark, "detail_pages", {"a": detail("SQL"), "b": CHALLENGE_PAGE})
    result = enrich(
        files, details, str(tmp_path), date(2026, 1, 2), start_idx=1, end_idx=5
    )
    assert result.select("record_no", "skills").collect() == [(1, ["SQL"])]
    quarantine = spark.read.parquet(f"{tmp_path}/version=1/quarantine")
    assert sorted(
        quarantine.select("record_no", "job_id", "reason", "html").collect()
    ) == [
        (2, "b", "challenge", CHALLENGE_PAGE),
        (3, "c", "never_fetched", None),
        (4, None, "no_job_id", None),
    ]


def test_rerun_replaces_quarantine(spark, tmp_path):
    for htmls in ({"a": None, "b": None}, {"a": detail("back"), "b": None}):
        quarantine_details(fetches(spark, "detail_pages", htmls), str(tmp_path))
    current = spark.read.parquet(latest_version(spark, str(tmp_path)))
    assert current.select("job_id", "reason").collect() == [("b", "failed")]


def test_incremental_crawl_matches_reference(spark, data_dir):
    names = ("crawl_runs", "list_pages", "detail_pages", "stored_jobs")
    expected = by_hand.crawl(*(load(data_dir, name) for name in names))
    assert {row["origin"] for row in expected} == {"stored", "new"}
    assert_same_rows(pages.incremental_crawl(spark, data_dir), expected)


def test_incremental_crawl_recovers_from_partial_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    *inputs, stored = tables(
        spark, awkward_dir, "crawl_runs", "list_pages", "detail_pages", "stored_jobs"
    )
    expected = collect_rows(crawl_job.crawl(*inputs, f"{tmp_path}/calm", stored))

    def inject_failure(write, folder):
        def write_then_fail(df, path, *options):
            write(df, path, *options)
            if f"/{folder}/" in path and "_index" not in path:
                raise InterruptedError

        return write_then_fail

    for module, name, folder in [
        (stores, "write_files", "new_records"),
        (stores, "write_files", "stores"),
        (crawl_job, "write_tables", "state"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, name, inject_failure(getattr(module, name), folder))
            crawl_job.crawl(*inputs, f"{tmp_path}/rough", stored)
        assert latest_version(spark, f"{tmp_path}/rough/state") is None
    for _ in range(2):
        assert_same_rows(
            crawl_job.crawl(*inputs, f"{tmp_path}/rough", stored), expected
        )
    records = read_json_rows(latest_version(spark, f"{tmp_path}/rough/new_records"))
    assert len(records) == sum(row["origin"] == "new" for row in expected)
    assert all(isinstance(record["tools"], list) for record in records)


def test_incremental_crawl_processes_late_arriving_pages(spark, one_run, tmp_path):
    def run(list_pages, details):
        inputs = fetches(spark, "list_pages", list_pages), fetches(
            spark, "detail_pages", details
        )
        jobs = crawl_job.crawl(one_run, *inputs, str(tmp_path)).collect()
        progress = spark.read.parquet(
            latest_version(spark, f"{tmp_path}/state") + "/progress"
        )
        return sorted(job.job_id for job in jobs), progress.first().last_page

    list_pages = {1: page(card("a")), 2: page(card("b")), 4: page(card("d"))}
    details = {job: detail(job) for job in "bcd"}
    assert run(list_pages, details) == (["b", "d"], 2)
    assert run(list_pages | {3: page(card("c"))}, details | {"a": detail("a")}) == (
        list("abcd"),
        4,
    )


def test_report_panels_match_reference_sql(spark, data_dir, tmp_path):
    files = sorted(load(data_dir, "posting_files"), key=lambda file: file["file_id"])
    rows = [row for file in files for row in by_hand.read_csv(file)[1]]
    postings = [row | {"row_id": n} for n, row in enumerate(rows)]
    folder = write_tables(
        tmp_path, **dict.fromkeys(TABLES, []) | {"postings": postings}
    )

    def format_key(key):
        return (
            ""
            if key is None
            else str(key).lower() if isinstance(key, bool) else str(key)
        )

    expected = [
        {
            "panel": name,
            "item": "|".join(format_key(row[key]) for key in panel.keys),
            "measure": measure,
            "value": value,
        }
        for name, panel in PANELS.items()
        for row in run_sql(folder, STATEMENTS[name]).to_pylist()
        for measure, value in row.items()
        if measure not in panel.keys
    ]
    output = f"{tmp_path}/report"
    assert_same_rows(
        report(read_table(spark, data_dir, "posting_files"), output), expected
    )
    path = latest_version(spark, output)
    assert {entry.name for entry in Path(path).iterdir()} > {*PANELS, "bad_records"}
    assert spark.read.parquet(f"{path}/row_counts").first().postings == len(rows)
    titles = sorted(spark.read.parquet(f"{path}/first_titles").collect())
    assert [row.job_title for row in titles] == [row["job_title"] for row in rows[:10]]


def test_archive_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    list_pages, details = tables(spark, awkward_dir, "list_pages", "detail_pages")
    archive(list_pages.filter("page_id < 100"), details, str(tmp_path))
    archive(list_pages, details, str(tmp_path))
    files = read_part_files(tmp_path)
    archived = archive(list_pages, details, str(tmp_path))
    assert read_part_files(tmp_path) == files
    assert (tmp_path / "version=1/kind=list/fetch_date=2025-12-31").is_dir()
    expected = [
        fetch | {"kind": kind, "id": key}
        for kind, id_col in (("list", "page_id"), ("detail", "fetch_id"))
        for key, fetch in by_hand.first_per_key(
            load(awkward_dir, f"{kind}_pages"), id_col
        ).items()
    ]
    assert_same_rows(archived.drop("fetch_date"), expected)
