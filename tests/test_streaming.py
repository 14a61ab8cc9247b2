"""Test that streams match batch results across micro-batch splits, restarts and replays."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobmart.queries import files, streams
from jobmart.sources.tables import read_table, stream_table
from jobmart.streaming import ingest, monitors
from tests import by_hand
from tests.helpers import arrow_table, assert_same_rows, read_part_files, load, settings
from tests.statements import run_sql


def first_cards(folder):
    cards = [
        card | {"jobcat_short": by_hand.category(fetch["url"])}
        for fetch in load(folder, "list_pages")
        for card in by_hand.cards(fetch)
    ]
    return by_hand.first_per_key(
        cards,
        lambda c: (c["jobcat_short"], c["job_id"]),
        lambda c: (c["page_id"], c["pos"]),
    ).values()


def paired_jobs(folder):
    cards = by_hand.first_per_key(
        load(folder, "job_cards"),
        lambda card: by_hand.word_after("/job/", card["href"], None),
        lambda card: card["card_id"],
    )
    fetches_with_description = (
        f for f in map(by_hand.details, load(folder, "detail_pages")) if f["described"]
    )
    fetches = by_hand.first_per_key(
        fetches_with_description, "job_id", lambda fetch: fetch["fetch_id"]
    )
    joined_rows = [
        cards[job_id] | fetch for job_id, fetch in fetches.items() if job_id in cards
    ]
    return [
        row | {"wait_seconds": (row["fetched_at"] - row["seen_at"]).total_seconds()}
        for row in joined_rows
    ]


def hourly_health(folder):
    hourly_counts = {}
    for kind, key in (("list", "page_id"), ("detail", "fetch_id")):
        for fetch in by_hand.first_per_key(load(folder, f"{kind}_pages"), key).values():
            hour = fetch["fetched_at"].replace(minute=0, second=0, microsecond=0)
            failure_reason = by_hand.problem(fetch["html"])
            hourly_counts.setdefault((kind, hour), Counter()).update(
                fetches=1,
                failed=int(failure_reason == "failed"),
                challenged=int(failure_reason == "challenge"),
                retries=int(fetch["attempt"] > 1),
            )
    return [
        {"kind": kind, "hour_start": hour, **counts}
        for (kind, hour), counts in hourly_counts.items()
    ]


def make_sql_reference(statement):
    return lambda folder: run_sql(folder, statement).to_pylist()


expected_merged_stores = make_sql_reference(
    f"SELECT *, NULL AS skills FROM ({files.UPSERT_KEEP_FIRST_SQL})"
)

JOBS = {
    "pages": (ingest.ingest_pages, ["list_pages"], first_cards),
    "records": (ingest.upsert_records, ["job_records"], expected_merged_stores),
    "pairs": (
        monitors.pair_cards_with_details,
        ["job_cards", "detail_pages"],
        paired_jobs,
    ),
    "health": (
        monitors.watch_crawl_health,
        ["list_pages", "detail_pages"],
        hourly_health,
    ),
    "pay": (
        monitors.track_industry_pay,
        ["postings"],
        make_sql_reference(streams.STREAM_INDUSTRY_PAY_SQL),
    ),
}


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.stream_page_ingest, first_cards),
        (streams.stream_enrich_cards, paired_jobs),
        (streams.stream_crawl_health, hourly_health),
    ],
)
def test_single_run_matches_batch_result(spark, sample_dir, query, expected):
    assert_same_rows(query(spark, sample_dir), expected(sample_dir))


def test_running_stream_ingests_new_files(spark, awkward_dir, tmp_path):
    rows = load(awkward_dir, "postings")
    source_dir = tmp_path / "postings.parquet"
    source_dir.mkdir()
    stream_df = stream_table(spark, str(tmp_path), "postings")
    job = monitors.track_industry_pay(stream_df, f"{tmp_path}/output")
    query = job.start("100 milliseconds")
    try:
        for batch_index in (0, 1):
            pq.write_table(
                arrow_table("postings", rows[batch_index::2]), tmp_path / "incoming"
            )
            (tmp_path / "incoming").rename(source_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(), make_sql_reference(streams.STREAM_INDUSTRY_PAY_SQL)(awkward_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_crash_with_out_of_order_input(
    spark, awkward_dir, tmp_path, name
):
    job_factory, input_tables, get_expected_rows = JOBS[name]
    output_dir = tmp_path / "output"

    def write_input_batch(batch_index):
        for table in input_tables:
            rows = load(awkward_dir, table)
            random.Random(8).shuffle(rows)
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            batch_table = arrow_table(
                table, rows[batch_index::3] if batch_index < 3 else []
            )
            pq.write_table(
                batch_table, tmp_path / f"{table}.parquet/{batch_index}.parquet"
            )

    def create_job():
        stream_dfs = [
            stream_table(spark, str(tmp_path), table, files_per_batch=1)
            for table in input_tables
        ]
        static_dfs = [read_table(spark, awkward_dir, "stored_jobs")] * (
            name == "records"
        )
        return job_factory(*stream_dfs, str(output_dir), *static_dfs)

    def store_then_crash(batch_df):
        initial_job.store_batch(batch_df)
        raise InterruptedError

    write_input_batch(0)
    initial_job = create_job()
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(initial_job, store_batch=store_then_crash).catch_up()
    write_input_batch(1)
    write_input_batch(2)
    assert_same_rows(create_job().catch_up(), get_expected_rows(awkward_dir))

    files_before = read_part_files(output_dir)
    write_input_batch(3)
    assert_same_rows(create_job().catch_up(), get_expected_rows(awkward_dir))
    assert read_part_files(output_dir) == files_before

    if name == "pages":
        pages = load(awkward_dir, "list_pages")
        invalid_page_ids = {p["page_id"] for p in pages if by_hand.problem(p["html"])}
        quarantined_rows = spark.read.parquet(f"{output_dir}/quarantine").collect()
        assert sorted(row.page_id for row in quarantined_rows) == sorted(
            invalid_page_ids
        )
