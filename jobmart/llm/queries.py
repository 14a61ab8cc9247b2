"""Predefined queries that run each operator on the full `documents` table in a data directory.

Texts and token ID lists are returned as hashes. A SQL constant next to a query defines the
equivalent result in DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    sha2,
    size,
    transform,
)

from jobmart.llm import quality, settings
from jobmart.llm.corpus import read_corpus_table
from jobmart.llm.exact_dedup import find_exact_duplicates
from jobmart.llm.minhash import MinHash, find_near_duplicates
from jobmart.llm.mixing import plan_mix
from jobmart.llm.pieces import decode_pieces, encode_pieces
from jobmart.llm.secret_scan import scan_secrets
from jobmart.llm.substring_dedup import drop_duplicate_substrings
from jobmart.llm.token_files import read_token_files, write_token_files
from jobmart.llm.toxicity import score_toxicity
from jobmart.workspace import scratch_folder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return plan_mix(read_corpus_table(spark, data_dir), **settings.MIX_CONFIG)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and upstream spam score."""
    chain = settings.build_moderation_chain(spark, data_dir)
    scores = score_toxicity(read_corpus_table(spark, data_dir), chain)
    return scores.selectExpr(
        "doc_id", "toxic_score", "toxic", "NOT toxic AS kept", "spam_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    return drop_duplicate_substrings(
        read_corpus_table(spark, data_dir), window=50
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID as kept."""
    docs = read_corpus_table(spark, data_dir)
    duplicates = find_exact_duplicates(
        docs, settings.create_empty_index(spark), settings.INDEX_LOADS
    )
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a 0.8 threshold."""
    minhash = MinHash(shingle_words=2, similarity=0.8)
    return find_near_duplicates(read_corpus_table(spark, data_dir), minhash)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, short-or-repetitive flag and filter result."""
    docs = read_corpus_table(spark, data_dir)
    metrics = quality.QualityMetrics(*map(col, quality.QualityMetrics._fields))
    rules = quality.build_standard_rules(col("text"), metrics)
    cascade = quality.plan_cascade(
        quality.with_quality_metrics(quality.sample_documents(docs)), rules
    )
    return quality.with_quality_metrics(docs).select(
        "doc_id",
        *metrics,
        (rules["too_short"] | rules["repeated_phrases"]).alias("base_failed"),
        quality.first_rejection(cascade).isNull().alias("kept"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning token counts and hashes."""
    model_path = settings.get_tokenizer_path(settings.PIECE_MODEL)
    return encode_pieces(read_corpus_table(spark, data_dir), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_pieces(col("ids"), model_path), 256).alias("decoded_sha256"),
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "token-shards")
    tokenizer_path = settings.get_tokenizer_path(settings.WORD_TOKENIZER)
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer_path, settings.END_ID
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets, treating each document as a repository and its source as the owner."""

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def count_findings(field: str, *values: str) -> list[Column]:
        return [
            size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    scanned = scan_secrets(
        read_corpus_table(spark, data_dir), repository="doc_id", owner="source"
    )
    return scanned.select(
        "doc_id",
        *count_findings("kind", "assign", "access", "hex"),
        sha2(format_spans(filter_findings("certain", True)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *count_findings("verdict", "live", "example", "placeholder"),
    )
