from collections import Counter

import pytest

from jobmart.llm import queries
from jobmart.llm.mixing import mix, named_weights, plan_mix, water_fill
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    document,
    edge_case_rows,
    generate_text,
    tokenize,
)


def test_each_source_is_within_half_a_document_of_target_size(
    spark, corpus_dir, documents
):
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(tokenize(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    plan = collect_rows(queries.source_mix(spark, corpus_dir))

    doc_counts = Counter(
        (row["doc_id"], len(tokenize(row["text"]))) for row in documents
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == doc_counts
    assert all(
        row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
        for row in plan
    )
    for source, target in brute_force.sampling_targets(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        max_doc_size = max(
            row["size"] * doc_counts[row["doc_id"], row["size"]] for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max_doc_size / 2 + 1
        )


@pytest.mark.parametrize("budget", [0, 0.5, 1.5, 1.99, 5])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget):
    sizes = {"a": 10, "b": 100, "c": 400, "d": 5000, "empty": 0, "unwanted": 50}
    weights = {"a": 50, "b": 20, "c": 9, "d": 1, "empty": 30, "unwanted": 0}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight long"
    )
    targets = {
        row["source"]: row["target"]
        for row in collect_rows(water_fill(sources, budget, 2))
    }
    assert targets == pytest.approx(
        brute_force.sampling_targets(sizes, weights, budget, 2)
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [
        document(100 + n, generate_text(n, 30), "forum") for n in range(300)
    ]
    docs = make_corpus_df(spark, rows)
    mix_args = named_weights({"forum": 3, None: 1}, others=2), 1, 3
    plan = collect_rows(plan_mix(docs, *mix_args))
    mixed_df = mix(docs.repartition(5), *mix_args)
    assert mixed_df.columns == docs.columns
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == planned_counts
    assert len({row["copies"] for row in plan if row["source"] == "forum"}) == 2
    assert (
        Counter(row["doc_id"] for row in collect_rows(mix(docs, *mix_args, seed=1)))
        != planned_counts
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"web": -1})
