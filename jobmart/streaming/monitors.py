"""Streaming aggregations for crawl health and job market metrics."""

from pyspark.sql import DataFrame

from jobmart.analysis.pay import summarize_daily_industry_pay
from jobmart.analysis.prepare import prepare
from jobmart.extract.cards import with_job_id
from jobmart.extract.detail_pages import with_description
from jobmart.functions.dates import seconds_between, utc_hour
from jobmart.functions.expressions import aliased_exprs
from jobmart.functions.markup import classify_fetch_problem
from jobmart.functions.text import is_present
from jobmart.operators.shaping import union_all
from jobmart.plans.archive import union_fetches
from jobmart.streaming.runner import StreamJob, materialize_aggregate


def watch_crawl_health(
    list_pages: DataFrame, detail_pages: DataFrame, output: str
) -> StreamJob:
    """Count fetches, failures, challenge pages and retries per kind and UTC hour.

    Pages are reduced to flags before deduplication, so the state store holds IDs but no HTML.
    """
    hourly_counts_df = (
        union_fetches(list_pages, detail_pages)
        .withColumns(
            {
                "hour_start": utc_hour("fetched_at"),
                "problem": classify_fetch_problem("html"),
            }
        )
        .selectExpr("kind", "id", "hour_start", "problem", "attempt")
        .dropDuplicates(["kind", "id"])
        .groupBy("kind", "hour_start")
        .agg(
            *aliased_exprs(
                fetches="count(*)",
                failed="count_if(problem = 'failed')",
                challenged="count_if(problem = 'challenge')",
                retries="count_if(attempt > 1)",
            )
        )
    )
    return materialize_aggregate(hourly_counts_df, ["kind", "hour_start"], output)


def pair_cards_with_details(
    cards: DataFrame, detail_pages: DataFrame, output: str
) -> StreamJob:
    """Match each job's first card to its first fetch with a description and compute the latency.

    A stream-stream join would keep every card and page in state indefinitely and fan out rows
    for sponsored jobs. Aggregating the union of both streams keeps one state row per job instead.
    """
    valid_cards_df = with_job_id(cards).filter(is_present("job_id"))
    descriptions_df = with_description(detail_pages).filter("described")
    events_df = union_all(
        [
            valid_cards_df.selectExpr("job_id", "struct(card_id, seen_at) AS card"),
            descriptions_df.selectExpr(
                "job_id", "struct(fetch_id, fetched_at, job_description) AS page"
            ),
        ]
    )
    matched_df = (
        events_df.groupBy("job_id")
        .agg(*aliased_exprs(card="min(card)", page="min(page)"))
        .filter("card IS NOT NULL AND page IS NOT NULL")
        .withColumn("wait_seconds", seconds_between("card.seen_at", "page.fetched_at"))
        .selectExpr(
            "job_id", "card.*", "page.fetch_id", "page.job_description", "wait_seconds"
        )
    )
    return materialize_aggregate(matched_df, ["job_id"], output)


def track_industry_pay(postings: DataFrame, output: str) -> StreamJob:
    """Track daily posting counts and mean pay per industry; late rows update their own run date."""
    return materialize_aggregate(
        summarize_daily_industry_pay(prepare(postings)),
        ["run_date", "industry"],
        output,
    )
