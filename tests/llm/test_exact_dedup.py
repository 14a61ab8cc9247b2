import re

import duckdb
import pyarrow.parquet as pq
import pytest

from jobmart.llm import exact_dedup, queries
from jobmart.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)
from jobmart.sources import versions
from tests.helpers import assert_same_rows, read_part_files, collect_rows, settings
from tests.llm.corpora import make_corpus_df, document, make_documents, edge_case_rows


def get_dedup_results(spark, rows, index):
    results = collect_rows(find_exact_duplicates(make_corpus_df(spark, rows), index))
    return {
        row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"])
        for row in results
    }


def test_report_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_COPIES_SQL).to_arrow_table().to_pylist()
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


def test_reopened_index_deduplicates_new_batch_idempotently(spark, tmp_path):
    first = get_dedup_results(
        spark,
        make_documents(["a", "A", "É", "é"]),
        DigestIndex(spark, str(tmp_path), 4),
    )
    assert first == {
        0: (1, 2, False),
        1: (1, 2, True),
        2: (2, 1, True),
        3: (3, 1, True),
    }
    initial_files = read_part_files(tmp_path)
    assert not spark.catalog.listTables(pattern="digest_index_*")

    reopened_index = DigestIndex(spark, str(tmp_path))
    for _ in range(2):
        second = get_dedup_results(
            spark, make_documents(["a", "b"], 10), reopened_index
        )
        assert second == {10: (1, 1, False), 11: (11, 1, True)}
        assert reopened_index.read().count() == 4
    assert read_part_files(tmp_path).items() >= initial_files.items()
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, str(tmp_path), 8)


def test_index_buckets_are_sorted_and_joined_without_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 4)
    docs = make_corpus_df(spark, make_documents(map(str, range(99))))
    find_exact_duplicates(docs, index)
    files = [
        pq.read_table(path)["digest"].to_pylist() for path in read_part_files(tmp_path)
    ]
    assert len(files) == 4 and all(digests == sorted(digests) for digests in files)
    unseen_df = index.unseen(docs.select(text_digest().alias("digest")))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def make_index_entries(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "binary(string(id)) AS digest", "id AS keep_id"
    )


def test_only_incoming_batch_is_shuffled_and_sorted_after_multiple_appends(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), 4)
    for start in (0, 40, 80):
        index.append(make_index_entries(spark, start, start + 50))
    with settings(spark, exact_dedup._SORTED_BUCKET_SCAN_CONF):
        unseen_df = index.unseen(make_index_entries(spark, 0, 140))
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(row["keep_id"] for row in collect_rows(unseen_df)) == list(
            range(130, 140)
        )
    assert plan.count("SortMergeJoin") == 3
    assert plan.count("Exchange") == len(re.findall(r"\bSort \[", plan)) == 1


def test_appends_are_compacted_into_one_sorted_file_per_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    index = DigestIndex(spark, f"{tmp_path}/an index", 4)
    for start in range(0, 160, 40):
        index.append(make_index_entries(spark, start, start + 50))
    (compacted_dir,) = versions.complete_versions(
        spark, f"{tmp_path}/an index/buckets-4"
    )
    files = [
        pq.ParquetFile(path).read()["digest"].to_pylist()
        for path in read_part_files(compacted_dir)
    ]
    assert len(files) == 4 and all(digests == sorted(digests) for digests in files)
    assert_same_rows(index.read(), collect_rows(make_index_entries(spark, 0, 170)))


def test_append_interrupted_before_commit_leaves_index_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    index = DigestIndex(spark, str(tmp_path), 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "_mark", fail_commit)
        get_dedup_results(spark, make_documents(["a"]), index)
    assert read_part_files(tmp_path) and index.read().isEmpty()
    assert get_dedup_results(spark, make_documents(["a"], 5), index) == {
        5: (5, 1, True)
    }


def test_keeps_one_full_row_per_distinct_text(spark, tmp_path):
    rows = edge_case_rows() + [document(500 + n, "hot copy") for n in range(300)]
    docs = make_corpus_df(spark, rows)
    expected_by_text = {}
    for row in sorted(
        collect_rows(docs), key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    ):
        expected_by_text[(row["text"] or "").encode().lower()] = row
    deduped_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)), loads=3)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df, expected_by_text.values())
