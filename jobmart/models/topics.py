"""Topic modelling of job descriptions with latent Dirichlet allocation (LDA)."""

from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, desc

from jobmart.analysis.prepare import deduplicate_jobs
from jobmart.functions.expressions import literals, aliased_exprs
from jobmart.functions.text import MISSING_VALUES, UNKNOWN
from jobmart.models.dirichlet import topic_mixes
from jobmart.models.features import (
    term_counts,
    build_hashing_tf,
    extract_phrases,
    text_terms,
)
from jobmart.operators.dedup import drop_duplicate_records
from jobmart.operators.joins import lookup_join
from jobmart.operators.ranking import top_n_per_group
from jobmart.operators.shaping import ensure_parallelism
from jobmart.workspace import checkpoint

TOPICS = 10
SLOTS = 1 << 20
TERMS_PER_TOPIC = 10
PASSES = 12
SEED = 1

# A term is uninformative if it occurs in only one description or in more than this share of them.
MAX_TERM_SHARE = 0.25


class Topics(NamedTuple):
    """Topic model output: `mixes` has one row per job, `terms` one per topic and top term."""

    mixes: DataFrame
    terms: DataFrame


def fit_topics(
    records: DataFrame, num_topics: int = TOPICS, max_features: int = SLOTS
) -> Topics:
    """Fit a topic model on full descriptions and compute each job's topic distribution.

    A job's `topic_mix` sums to 1, `main_topic` is its dominant topic and `main_topic_terms` lists
    that topic's top terms. All three are null for a job without a description. A description that
    shares no informative term with another gets a uniform distribution and no main topic.
    Descriptions are deduplicated so that frequent reposts do not form their own topic. Every
    informative term is hashed into the model, and every training pass uses all descriptions.
    """
    missing_values_sql = literals([*MISSING_VALUES, UNKNOWN])
    jobs = checkpoint(
        deduplicate_jobs(records, "record_id", "job_description").selectExpr(
            "job_id",
            f"if(job_description IN ({missing_values_sql}), NULL, job_description) AS text",
            "xxhash64(text) AS advert",
        )
    )
    docs = checkpoint(drop_duplicate_records(jobs.filter("text IS NOT NULL"), "advert"))
    num_docs = docs.count()
    docs = ensure_parallelism(docs)
    mixes = checkpoint(
        _fit_topic_mixes(
            _filter_by_document_frequency(docs, text_terms("text"), num_docs, 2),
            num_topics,
            max_features,
        )
    )
    terms = checkpoint(
        _top_topic_terms(
            _filter_by_document_frequency(docs, extract_phrases("text"), num_docs, 1),
            mixes,
        )
    )

    terms_by_topic = [[] for _ in range(num_topics)]
    for row in sorted(terms.collect()):
        terms_by_topic[row.topic].append(row.term)
    term_arrays_sql = ", ".join(
        f"array({literals(phrases)})" for phrases in terms_by_topic
    )
    flagged_jobs = jobs.selectExpr("job_id", "advert", "text IS NOT NULL AS described")
    job_topics = lookup_join(
        flagged_jobs, mixes, "advert", ["job_id"], "left"
    ).selectExpr(
        "job_id",
        f"coalesce(mix, if(described, array_repeat(1 / {num_topics}, {num_topics}), NULL)) AS topic_mix",
        "int(array_position(mix, array_max(mix)) - 1) AS main_topic",
        f"get(CAST(array({term_arrays_sql}) AS array<array<string>>), main_topic) AS main_topic_terms",
    )
    return Topics(job_topics, terms)


def _filter_by_document_frequency(
    docs: DataFrame, terms: Column, size: int, min_doc_freq: int
) -> DataFrame:
    """Return (`advert`, `term`) pairs, dropping stop words and terms too rare or common in `size` docs."""
    doc_terms = checkpoint(docs.select("advert", array_distinct(terms).alias("terms")))
    stop_words = literals(StopWordsRemover.loadDefaultStopWords("english"))
    is_eligible = f"count BETWEEN {min_doc_freq} AND {MAX_TERM_SHARE * size} AND term NOT IN ({stop_words})"
    vocabulary = checkpoint(term_counts(doc_terms).filter(is_eligible).select("term"))
    pairs = doc_terms.selectExpr("advert", "explode(terms) AS term")
    return lookup_join(pairs, vocabulary, "term", ["advert"], "left_semi")


def _fit_topic_mixes(terms: DataFrame, num_topics: int, max_features: int) -> DataFrame:
    """Fit LDA and return the topic distribution (`mix`) of each `advert` with at least one term."""
    vocab_size = terms.select("term").distinct().count()
    if not vocab_size:
        return terms.selectExpr("advert", "array(0D) AS mix")
    doc_terms = terms.groupBy("advert").agg(*aliased_exprs(terms="collect_list(term)"))
    vectors = checkpoint(
        build_hashing_tf(vocab_size, max_features).transform(doc_terms).drop("terms")
    )
    return topic_mixes(ensure_parallelism(vectors), num_topics, PASSES, SEED)


def _top_topic_terms(phrases: DataFrame, mixes: DataFrame) -> DataFrame:
    """Return each topic's top phrases from the descriptions, ranked by frequency and exclusivity.

    `weight` is the sum of the topic's shares in the adverts containing the phrase, times their mean.
    """
    weights = (
        lookup_join(phrases, mixes, "advert", ["term"])
        .selectExpr("term", "posexplode(mix) AS (topic, share)")
        .groupBy("topic", "term")
        .agg(*aliased_exprs(weight="sum(share) * avg(share)"))
    )
    ranked = top_n_per_group(
        weights, ["topic"], [desc("weight"), "term"], TERMS_PER_TOPIC
    )
    return ranked.select("topic", "rank", "term", "weight")
