"""Check the schemas of the built-in reports and that native queries avoid Python UDFs."""

import pytest
from pyspark.sql.udf import UserDefinedFunction

from jobmart.llm import queries

LEADING_COLUMNS = {
    queries.source_mix: "size bigint, source_size bigint, target double, taken bigint",
    queries.toxicity_scores: "toxic_score double, toxic boolean, kept boolean",
    queries.repeated_passages: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.exact_copies: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.near_duplicates: "n_shingles bigint, component_id bigint, kept boolean",
    queries.quality_verdicts: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.piece_round_trip: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.token_offsets: "start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.secret_spans: (
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
}
NATIVE_QUERIES = (queries.exact_copies, queries.quality_verdicts, queries.secret_spans)


@pytest.mark.parametrize("report", LEADING_COLUMNS)
def test_report_schema(spark, empty_corpus_dir, monkeypatch, report):
    if report in NATIVE_QUERIES:
        monkeypatch.setattr(UserDefinedFunction, "__call__", None)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in report(spark, empty_corpus_dir).dtypes
    )
    assert schema.startswith(f"doc_id bigint, {LEADING_COLUMNS[report]}")
