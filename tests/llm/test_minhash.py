import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import linking, queries
from jobmart.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    make_documents,
    edge_case_rows,
    generate_text,
)


def test_report_matches_all_pairs_comparison(spark, corpus_dir, documents):
    expected = brute_force.near_duplicates(documents, 2)
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_finds_all_near_duplicates_when_groups_exceed_cell_size(spark):
    template = generate_text("template", 100)
    passage = generate_text("passage", 80)
    texts = [replace_random_words(template, n, 1 + n % 9) for n in range(150)]
    for n in range(60):
        suffix = generate_text(f"own {n}", 14)
        texts += [
            f"{passage} {suffix}",
            f"{passage} {replace_random_words(suffix, n, 1)}",
        ][: 1 + n % 2]
    words = generate_text("drifting", 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    rows = make_documents(texts + [template] * 100)
    result_df = find_near_duplicates(
        make_corpus_df(spark, rows), MinHash(shingle_words=2, cell_size=8)
    )
    assert_same_rows(result_df, brute_force.near_duplicates(rows, 2))


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(200):
        words = [f"w{pair_id}x{n}" for n in range(100)]
        texts += [" ".join(words), " ".join(words[: 80 - pair_id % 2])]
    result_df = find_near_duplicates(
        make_corpus_df(spark, make_documents(texts)), MinHash(shingle_words=1)
    )
    assert {row["doc_id"] for row in collect_rows(result_df.filter("NOT kept"))} == set(
        range(1, 400, 4)
    )


def test_keeps_one_full_row_per_cluster(spark):
    docs = make_corpus_df(spark, edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    expected = {
        row["doc_id"]
        for row in brute_force.near_duplicates(edge_case_rows(), 5)
        if row["kept"]
    }
    ids = [row["doc_id"] for row in collect_rows(deduped_df)]
    assert deduped_df.columns == docs.columns
    assert set(ids) == expected and len(ids) - ids.count(None) == len(expected) - 1
    assert ids.count(None) == 3


def test_signature_collisions_follow_binomial_distribution():
    minhash, collisions = MinHash(), []
    signer = minhash.signer()
    rng = np.random.default_rng(1)
    for size in [10, 100, 5000] * 150:
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        collisions.append(
            np.sum(signer(union[size // 10 :]) == signer(union[: -size // 10]))
        )
    assert np.mean(collisions) == pytest.approx(128 * 0.8, abs=1)
    assert np.std(collisions) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert min(collisions) >= minhash.match_threshold == 79


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", 20)
    edges = spark.range(100).filter("id <> 49").selectExpr("id", "id + 1 AS next")
    expected = [{"doc_id": n, "component": 0 if n < 50 else 50} for n in range(101)]
    assert_same_rows(linking.components(edges), expected)


def test_rebatching_splits_on_tile_boundaries(monkeypatch):
    monkeypatch.setattr(linking, "BATCH_BYTES", 80)
    tiles = np.repeat(np.arange(40), np.arange(40) % 13 + 1)
    batches = pa.table({"tile": tiles}).to_batches(17)
    rebatched = [
        table["tile"].to_pylist() for table in linking._rebatch_by_tile(batches)
    ]
    assert len(rebatched) > 5 and sum(rebatched, []) == tiles.tolist()
    assert sum(len(set(batch)) for batch in rebatched) == 40
