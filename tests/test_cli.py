"""Tests for the command-line interface."""

import inspect

import pytest

from jobmart import cli
from tests.helpers import read_csv_rows, read_json_rows, write_tables
from tests.pages import detail


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.discover_queries())


@pytest.mark.parametrize("command", cli.BATCH_JOBS)
def test_batch_job_receives_required_arguments(
    spark, awkward_dir, monkeypatch, command
):
    signature = inspect.signature(cli.BATCH_JOBS[command])

    def stub_job(**kwargs):
        """Validate the arguments against the real job's signature."""
        assert signature.bind(**kwargs).arguments["output"] == "somewhere"
        return spark.range(1)

    stub_job.__signature__ = signature
    monkeypatch.setitem(cli.BATCH_JOBS, command, stub_job)
    cli.main([command, "--data", awkward_dir, "--output", "somewhere"])


def test_enrich_processes_requested_csv_row_range(spark, tmp_path):
    (tmp_path / "in.csv").write_text("job_id\na\nb\nc\n")
    pages = [
        {"fetch_id": n, "job_id": job, "html": detail("Kafka")}
        for n, job in enumerate("abc")
    ]
    data_dir = write_tables(tmp_path, detail_pages=pages)
    options = f"--csv {data_dir}/in.csv --run-date 2026-01-02 --start-idx 1 --end-idx 2"
    cli.main(f"enrich --data {data_dir} --output {data_dir}/out {options}".split())
    (record,) = read_json_rows(tmp_path / "out/version=1/detailed_jobs_20260102.json")
    assert (record["job_id"], record["skills"]) == ("b", ["Kafka"])


def test_stream_processes_available_data_and_stops(spark, awkward_dir, tmp_path):
    cli.main(["stream-pay", "--data", awkward_dir, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(f"{tmp_path}/table").count() > 0 and not spark.streams.active
    )


def test_query_writes_csv_output(spark, awkward_dir, tmp_path):
    options = f"--data {awkward_dir} --output {tmp_path}/out --format csv"
    cli.main(f"query remote_counts {options}".split())
    assert sum(int(row["postings"]) for row in read_csv_rows(tmp_path)) == 500
