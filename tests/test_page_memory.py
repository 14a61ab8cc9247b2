"""Test that Python workers buffer and parse only a few MB at a time, regardless of task size."""

import pytest

from jobmart.functions import elements
from tests import awkward
from tests.helpers import settings, write_tables
from tests.pages import card, detail, page
from tests.statements import QUERIES

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_COUNT = 160
ROWS = {
    "incremental_crawl": PAGE_COUNT,
    "crawl_from_written_stores": 2,
    "stream_page_ingest": PAGE_COUNT,
    "collect_postings": PAGE_COUNT,
    "quarantine_failed_details": 0,
    "crawl_coverage": PAGE_COUNT,
}


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory):
    # Synthetic pages, each padded with a large HTML comment.
    padding = f"<!--{'x' * 400_000}-->"
    base = {"run_id": 1, "attempt": 1, "fetched_at": awkward.START, "url": "u"}
    fetches = [
        dict(base, fetch_id=n, job_id=str(n), page_id=n, page_no=n + 1)
        for n in range(PAGE_COUNT)
    ]
    run = {
        "run_id": 1,
        "started_at": awkward.START,
        "start_page": 1,
        "end_page": PAGE_COUNT,
    }
    return write_tables(
        tmp_path_factory.mktemp("long_pages"),
        crawl_runs=[
            run | {"capture": "html", "query_params": "jobcat=1", "output_csv": "a.csv"}
        ],
        list_pages=[f | {"html": page(card(f["job_id"])) + padding} for f in fetches],
        detail_pages=[f | {"html": detail(f["job_id"]) + padding} for f in fetches],
    )


def at_most(max_bytes, func):
    def wrapper(pages):
        if pages.nbytes > max_bytes:
            raise MemoryError(f"{pages.nbytes} bytes of pages at once")
        return func(pages)

    return wrapper


@pytest.mark.parametrize("name", ROWS)
def test_large_pages_are_parsed_in_bounded_batches(
    spark, long_pages_dir, monkeypatch, name
):
    monkeypatch.setattr(elements, "_Pages", at_most(2_500_000, elements._Pages))
    monkeypatch.setattr(elements, "_portions", at_most(5_000_000, elements._portions))
    with settings(spark, {BATCH_SETTING: "1"}):
        spark.conf.unset(BATCH_SETTING)
        result = QUERIES[name](spark, long_pages_dir)
        assert spark.conf.get(BATCH_SETTING, None) is None
    assert len(result.collect()) == ROWS[name]
