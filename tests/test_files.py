"""Tests for job stores, exports, versioned output and the shared checkpoint directory."""

import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from jobmart.plans import exports
from jobmart.plans.upsert import csv_job_store, from_enriched_records, job_store, upsert
from jobmart.queries.files import seen_job_ids
from jobmart.sources import posting_csv, versions
from jobmart.sources import stores as stores_module
from jobmart.sources.files import write_table
from jobmart.sources.posting_csv import good_records, read_posting_files, split_records
from jobmart.sources.store_csv import read_store_files
from jobmart.sources.versions import complete_versions
from jobmart.streaming.runner import materialize_aggregate
from jobmart.workspace import scratch_folder, shared_folder
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    read_part_files,
    read_json_rows,
    collect_rows,
    settings,
    table,
    write_tables,
)


def records(spark, *jobs):
    columns = ("record_id", "jobcat_short", "job_id", "job_title")
    return table(spark, "job_records", [dict(zip(columns, job)) for job in jobs])


def collect_job_titles(df):
    return sorted(df.select("jobcat_short", "job_id", "job_title").collect())


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_arbitrary_text_round_trips(spark, tmp_path, file_format):
    # Synthetic fuzz input containing special characters.
    rng = random.Random(6)
    tokens = [*'"",\\ \t\n\r#a中😀\u2028\0', "\r\n", "\N{BYTE ORDER MARK}", "N/A"]
    rows = [
        {name: "".join(rng.choices(tokens, k=rng.randint(1, 5))) for name in "abc"}
        for _ in range(4000)
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert_same_rows(write_table(df, f"{tmp_path}/out", file_format), rows)
    python_rows = (
        read_csv_rows(tmp_path) if file_format == "csv" else read_json_rows(tmp_path)
    )
    assert sorted(python_rows, key=repr) == sorted(rows, key=repr)


def test_json_export_preserves_arrays_and_chinese_and_omits_nulls(spark, tmp_path):
    expected = {
        "record_id": 1,
        "job_id": "007",
        "job_title": "工程師",
        "tags": "",
        "tools": ["a", None],
    }
    jobs_df = table(spark, "job_records", [expected | {"salary_avg": float("nan")}] * 2)
    assert exports.export_json(jobs_df, str(tmp_path)).first().field_count == len(
        expected
    )
    assert read_json_rows(tmp_path) == [expected]
    assert any(
        "工程師".encode() in content for content in read_part_files(tmp_path).values()
    )


def test_csv_export_writes_byte_order_mark_when_requested(spark, tmp_path):
    jobs_df = exports.export_csv(
        records(spark, (1, "1", "a", "工程師")), f"{tmp_path}/jobs", True
    )
    assert jobs_df.select("record_id", "job_title").collect() == [(1, "工程師")]
    postings_df = table(
        spark, "postings", [{"row_id": 1, "run_date": date(2026, 1, 1)}]
    )
    manifest = exports.export_by_category(
        postings_df, f"{tmp_path}/postings", byte_order_mark=True
    )
    assert manifest.first().rows_written == 1
    first_fields = sorted(
        content.split(b",")[0] for content in read_part_files(tmp_path).values()
    )
    assert first_fields == [
        "job_title".encode("utf-8-sig"),
        "record_id".encode("utf-8-sig"),
    ]


def test_copying_to_new_store_compacts_files(spark, tmp_path):
    for n, job_id in enumerate("aba"):
        old_df = upsert(records(spark, (n, "1", job_id, str(n))), f"{tmp_path}/old")
    new_store = job_store(spark, f"{tmp_path}/new")
    new_store.add(old_df)
    assert collect_job_titles(new_store.read()) == [("1", "a", "0"), ("1", "b", "1")]
    assert len(read_part_files(tmp_path / "new")) == 1


def test_upsert_keeps_existing_row_on_key_conflict(spark, tmp_path):
    seed_df = table(
        spark, "stored_jobs", [{"stored_id": 9, "jobcat_short": "077", "job_id": "a"}]
    )
    upsert(
        records(spark, (5, "077", "a", "new"), (6, "077", "b", "first")),
        str(tmp_path),
        seed_df,
    )
    files_before = read_part_files(tmp_path)
    batch_df = records(spark, (1, "077", "b", "second"), (2, "77", "b", "other")).drop(
        "tools"
    )
    assert collect_job_titles(upsert(batch_df, str(tmp_path))) == [
        ("077", "a", None),
        ("077", "b", "first"),
        ("77", "b", "other"),
    ]
    assert files_before.items() < read_part_files(tmp_path).items()


def test_empty_and_replayed_batches_write_nothing(spark, tmp_path):
    assert upsert(records(spark), str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())
    batch_df = records(spark, (1, "1", "a", "t"))
    upsert(batch_df, str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    assert collect_job_titles(upsert(batch_df, str(tmp_path))) == [("1", "a", "t")]
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_failed_upsert_leaves_store_readable(spark, tmp_path):
    upsert(records(spark, (1, "1", "a", "t")), str(tmp_path))
    batch_df = records(spark, (2, "1", "b", "u")).repartition(2)
    with pytest.raises(PySparkException):
        upsert(
            batch_df.withColumn("company", expr("string(raise_error(job_id))")),
            str(tmp_path),
        )
    assert collect_job_titles(job_store(spark, str(tmp_path)).read()) == [
        ("1", "a", "t")
    ]
    assert collect_job_titles(upsert(batch_df, str(tmp_path))) == [
        ("1", "a", "t"),
        ("1", "b", "u"),
    ]
    assert len(complete_versions(spark, str(tmp_path))) == 2


def test_reexporting_one_partition_preserves_other_partitions(spark, tmp_path):
    def export(*jobs):
        rows = [
            {
                "row_id": n,
                "run_date": date(2026, 1, day),
                "source_url": url,
                "job_id": job_id,
            }
            for n, (url, day, job_id) in enumerate(jobs)
        ]
        exports.export_by_category(table(spark, "postings", rows), str(tmp_path))

    export(
        ("jobcat=01", 1, "a"),
        ("jobcat=01", 1, "b"),
        ("jobcat=01", 2, "c"),
        (None, 1, "d"),
    )
    files_before = read_part_files(tmp_path)
    export(("jobcat=01", 1, "e"))
    current = exports.read_category_exports(spark, str(tmp_path)).collect()
    assert sorted(
        (row.jobcat_short, row.run_date.day, row.job_id) for row in current
    ) == [
        ("01", 1, "e"),
        ("01", 2, "c"),
        ("nown", 1, "d"),
    ]
    assert files_before.items() < read_part_files(tmp_path).items()


def test_seen_job_ids_is_empty_for_missing_or_unreadable_store(spark, tmp_path):
    assert seen_job_ids(spark, str(tmp_path)).isEmpty()
    (tmp_path / "stored_jobs.parquet").write_text(
        "a corrupt file, made up for the test"
    )
    assert seen_job_ids(spark, str(tmp_path)).isEmpty()


def test_reads_posting_csv_files_from_disk(spark, tmp_path):
    (tmp_path / "b.csv").write_text("job_id,job_title\n2,second\n", "utf-8")
    (tmp_path / "a.csv").write_text(
        'job_title,job_id\r\n"工程師,\n一",01\r\n', "utf-8-sig"
    )
    (tmp_path / "notes.txt").write_text("job_id\nignored\n")
    valid_df = good_records(split_records(read_posting_files(spark, str(tmp_path))))
    assert sorted(valid_df.select("file_id", "job_id", "job_title").collect()) == [
        (0, "01", "工程師,\n一"),
        (1, "2", "second"),
    ]


def test_reads_store_csv_files_from_disk(spark, tmp_path):
    (tmp_path / "job_data_jobcat_077.csv").write_text(
        'Job_ID,skills,BT_EXP\na,"R,SQL",no\na,,\n'
    )
    (tmp_path / "other.csv").write_text("job_id\nignored\n")
    stored_df = upsert(
        records(spark), f"{tmp_path}/out", read_store_files(spark, str(tmp_path))
    )
    actual = stored_df.select("jobcat_short", "job_id", "skills", "bt_exp").collect()
    assert actual == [("077", "a", "R,SQL", "no")]
    assert read_store_files(spark, f"{tmp_path}/absent").isEmpty()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    path = Path(scratch_folder(spark, "x").removeprefix("file:"))
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stored_jobs_with_malformed_fields_are_retained_and_reported(spark, tmp_path):
    # Synthetic records, deliberately malformed.
    lines = [
        "job_id,job_title,salary_avg",
        "a,old,1",
        "b,old,面議",
        "c,old,1.2E7",
        "d,old",
        ',"cut',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/x_jobcat_1.csv").write_text("\n".join(lines), "utf-8")
    (tmp_path / "in/x_jobcat_2.csv").write_text("foreign\nfile\n")
    (tmp_path / "in/other.csv").write_text("job_id\ne\n")
    stored_df = read_store_files(
        spark, f"{tmp_path}/in", report_to=f"{tmp_path}/problems"
    )
    merged_df = upsert(
        records(spark, (1, "1", "b", "new")), f"{tmp_path}/out", stored_df
    )
    assert sorted(
        merged_df.select("job_id", "origin", "job_title", "salary_avg").collect()
    ) == [
        ("a", "stored", "old", 1.0),
        ("b", "stored", "old", None),
        ("c", "stored", "old", 12_000_000.0),
        ("d", "stored", "old", None),
    ]
    report_dir = f"{tmp_path}/problems/version=1"
    bad_records = spark.read.parquet(f"{report_dir}/bad_records").collect()
    assert {row.record for row in bad_records} == set(lines[2:])
    skipped_files = spark.read.parquet(f"{report_dir}/skipped_files").collect()
    assert {(Path(name).name, reason) for name, reason in skipped_files} == {
        ("x_jobcat_2.csv", "no_job_records"),
        ("other.csv", "no_category"),
    }


def test_extreme_salaries_round_trip_through_export(spark, tmp_path):
    salaries = [12_000_000.0, 1234567890.5, 1.5e300, -2e7, 1e-9, 42000.0]
    day = date(2026, 1, 1)
    rows = [
        {"row_id": 1, "run_date": day, "job_id": str(x), "salary_avg": x}
        for x in salaries
    ]
    exports.export_by_category(table(spark, "postings", rows), str(tmp_path))
    loaded_df = good_records(split_records(read_posting_files(spark, str(tmp_path))))
    assert sorted(row.salary_avg for row in loaded_df.collect()) == sorted(salaries)


def test_partially_corrupt_store_is_logged_and_returns_no_ids(spark, tmp_path, caplog):
    store_dir = tmp_path / "stored_jobs.parquet"
    store_dir.mkdir()
    write_tables(
        store_dir, stored_jobs=[{"stored_id": 1, "jobcat_short": "1", "job_id": "a"}]
    )
    (store_dir / "damaged.parquet").write_text("a corrupt file, made up for the test")
    assert seen_job_ids(spark, str(tmp_path)).isEmpty()
    assert caplog.messages[-1].endswith(
        f"unreadable: file://{store_dir}/damaged.parquet"
    )


def test_existing_key_lookup_prunes_partitions_to_batch_categories(spark, tmp_path):
    upsert(records(spark, (1, "1", "a", "t"), (2, "2", "a", "t")), str(tmp_path))
    existing_df = job_store(spark, str(tmp_path)).rivals_of(
        records(spark, (3, "2", "a", "u"))
    )
    plan = existing_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*jobcat_short[^\]]* = 2", plan)
    assert existing_df.collect() == [("2", "a")]


def test_compaction_limits_version_count_and_keeps_each_batch_once(spark, tmp_path):
    def write(path, lines):
        Path(path).mkdir()
        Path(path, "rows").write_text(" ".join(lines))

    def read(paths):
        return [
            line for path in paths for line in Path(path, "rows").read_text().split()
        ]

    for batch_id in range(70):
        with versions.new_version(spark, str(tmp_path)) as path:
            write(path, [str(batch_id)])
        versions.compact_versions(
            spark, str(tmp_path), lambda old, new: write(new, read(old))
        )
        active_versions = complete_versions(spark, str(tmp_path))
        assert len(active_versions) == sum(map(int, f"{batch_id + 1:o}"))
        assert sorted(map(int, read(active_versions))) == list(range(batch_id + 1))


def test_interrupted_compaction_preserves_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    original_write = stores_module.write_files

    def interrupt_compaction(df, path, *options):
        original_write(df, path, *options)
        if path.endswith("version=3"):
            raise InterruptedError

    monkeypatch.setattr(stores_module, "write_files", interrupt_compaction)
    upsert(records(spark, (1, "1", "a", "t")), str(tmp_path))
    batch_df = records(spark, (2, "", "b", "u"))
    expected = [("", "b", "u"), ("1", "a", "t")]
    with pytest.raises(InterruptedError):
        upsert(batch_df, str(tmp_path))
    assert collect_job_titles(job_store(spark, str(tmp_path)).read()) == expected
    assert collect_job_titles(upsert(batch_df, str(tmp_path))) == expected
    assert complete_versions(spark, str(tmp_path)) == [f"{tmp_path}/version=4"]


def test_split_read_of_large_file_matches_whole_file_read(spark, tmp_path, monkeypatch):
    # Synthetic fuzz input: deliberately malformed CSV.
    rng = random.Random(7)
    tokens = [*'"",,\n\nab中', "\r\n", '""', ',"']
    for name in ("a b.csv", "c.csv"):
        body = "".join(rng.choices(tokens, k=20_000))
        (tmp_path / name).write_bytes(
            f"job_id,job_title\r\n{body}end".encode("utf-8-sig")
        )
    (tmp_path / "b.csv").write_text("job_id\nsmall\n")
    expected = collect_rows(split_records(read_posting_files(spark, str(tmp_path))))
    monkeypatch.setattr(posting_csv, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(posting_csv, "RECORDS_PER_PIECE", 50)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        files_df = read_posting_files(spark, str(tmp_path))
    assert files_df.count() > 20
    assert_same_rows(split_records(files_df), expected)


@pytest.mark.parametrize("kind", ["csv", "earliest"])
def test_compaction_preserves_stored_jobs(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    store = csv_job_store(spark, str(tmp_path), byte_order_mark=True)
    if kind == "earliest":
        store = job_store(spark, str(tmp_path), stores_module.OrderedUpsertStore)
    store.add(from_enriched_records(records(spark, (5, "07", "a", "first"))))
    store.add(
        from_enriched_records(
            records(spark, (1, "07", "a", "earlier"), (6, "07", "b", "other"))
        )
    )
    assert complete_versions(spark, str(tmp_path)) == [f"{tmp_path}/version=3"]
    expected_row = ("a", 5, "first") if kind == "csv" else ("a", 1, "earlier")
    actual = store.read().select("job_id", "source_id", "job_title").collect()
    assert sorted(actual) == [expected_row, ("b", 6, "other")]


def test_stream_compaction_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    batches = [spark.range(n, 4).selectExpr("id", f"{n} AS batch") for n in range(3)]
    job = materialize_aggregate(batches[0], ["id"], str(tmp_path))
    for batch_df in batches:
        job.store_batch(batch_df)
    assert len(complete_versions(spark, f"{tmp_path}/table")) == 2
    assert sorted(job.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
