"""Tests for secret scanning. All credentials in this file are fake."""

import random
import string

from jobmart.llm import queries
from jobmart.llm.secret_scan import scan_secrets
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, document, make_documents, write_corpus

DETERMINISTIC_COLUMNS = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]


def random_alphanumeric(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def get_findings(spark, rows):
    results = collect_rows(
        scan_secrets(make_corpus_df(spark, rows), repository="doc_id", owner="source")
    )
    return {row["doc_id"]: row["findings"] for row in results}


def test_high_confidence_spans_match_brute_force(spark, corpus_dir, documents):
    report = queries.secret_spans(spark, corpus_dir).select(*DETERMINISTIC_COLUMNS)
    assert_same_rows(report, brute_force.high_confidence_secrets(documents))


def test_overlapping_and_minimum_length_matches_with_duplicate_and_null_ids(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = [*" =:\"'😀\n", "token=", "Secret: ", "API_KEY", "paſſword="]
    fragments += [
        "AKIA",
        "AKIAQ7Q7Q7Q7Q7Q7Q",
        "Q",
        "a",
        "0f1e2d3c4b5",
        "0f1e2d3c4b5a697",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    rows = [
        document(n % 150 or None, text, [None, "a"][n % 2])
        for n, text in enumerate(texts)
    ]
    rows += [
        *rows[:20],
        {**rows[5], "source": "b"},
        document(999, "é 0f1e2d3c4b5a6978" * 5000),
    ]
    report = queries.secret_spans(spark, write_corpus(tmp_path, rows)).select(
        *DETERMINISTIC_COLUMNS
    )
    assert_same_rows(report, brute_force.high_confidence_secrets(rows))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token, private_token, forked_token = (
        f"token={random_alphanumeric(seed, 20)}" for seed in range(3)
    )
    rows = [document(n, example_token, f"owner{n % 5}") for n in range(30)]
    rows += [
        document(100 + n, f"{private_token} {private_token}", "one owner")
        for n in range(30)
    ] * 2
    rows += [document(200, forked_token, "a"), document(201, forked_token, None)]
    rows += [document(300, "password = 'your_password_here'")]
    verdicts = {
        doc_id: {
            (finding["verdict"], finding["repositories"], finding["owners"])
            for finding in findings
        }
        for doc_id, findings in get_findings(spark, rows).items()
    }
    assert verdicts[0] == {("example", 30, 5)}
    assert verdicts[100] == {("live", 30, 1)}
    assert verdicts[200] == {("live", 2, 2)}
    assert verdicts[300] == {("placeholder", 1, 1)}


def test_additional_formats_are_reported_only_when_owner_specific(spark):
    secrets = {
        "vendor": f"ghp_{random_alphanumeric(1, 30)}",
        "jwt": f"eyJ{random_alphanumeric(2, 12)}.eyJ{random_alphanumeric(3, 20)}.{random_alphanumeric(4, 20)}",
        "bearer": f"Bearer {random_alphanumeric(5, 24)}",
        "url_password": f"://admin:{random_alphanumeric(6, 14)}@",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{random_alphanumeric(7, 30)}=\n-----END PRIVATE KEY-----",
        "opaque": random_alphanumeric(8, 40),
    }
    rows = make_documents(f"😀 see {secret} there" for secret in secrets.values())
    rows += [
        document(50 + n, f"ghp_{random_alphanumeric(9, 30)}", f"owner{n}")
        for n in range(3)
    ]
    findings = get_findings(spark, rows)
    for doc_id, (kind, secret) in enumerate(secrets.items()):
        spans = [
            (finding["kind"], finding["start"], finding["end"])
            for finding in findings[doc_id]
        ]
        assert spans == [(kind, 6, 6 + len(secret))]
    assert findings[50] == []


def test_long_values_are_classified_without_truncation(spark):
    texts = ["ab" * 5_000_000 + "cde", "ab" * 5_000_000 + "cdef"]
    findings = get_findings(spark, make_documents(texts))
    assert [findings[doc_id][0]["verdict"] for doc_id in (0, 1)] == [
        "placeholder",
        "live",
    ]
