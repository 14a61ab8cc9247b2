"""Test generic operators against brute-force results, including code paths used only at scale."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from jobmart.operators.components import connected_components
from jobmart.operators.dedup import keep_first_per_key
from jobmart.operators.distribution import density_curve, histogram
from jobmart.operators.itemsets import frequent_sets
from jobmart.operators.joins import fits_broadcast, prefilter_by_keys, salted_join
from jobmart.operators.neighbours import find_nearest_neighbours
from jobmart.operators.quantiles import box_statistics, exact_quantiles, value_counts
from jobmart.operators.ranking import with_row_index
from jobmart.operators.shaping import union_all
from jobmart.operators.substrings import match_vocabulary
from jobmart.session import preferring
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.similarity import neighbour_recall

MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def values(spark, numbers):
    return spark.createDataFrame(
        [("a", float(n)) for n in numbers], "key string, x double"
    )


def test_deduplicates_batches_with_different_schemas(spark):
    old = spark.createDataFrame([("a", 3), (None, 5), ("b", 2)], "key string, seq int")
    new = spark.createDataFrame(
        [(1, "a", "x"), (4, None, "y")], "seq int, key string, note string"
    )
    deduplicated = keep_first_per_key(union_all([old, new]), ["key"], ["seq"])
    assert set(deduplicated.collect()) == {
        ("a", 1, "x"),
        ("b", 2, None),
        (None, 4, "y"),
    }
    assert_same_rows(
        keep_first_per_key(deduplicated, ["key"], ["seq"]), collect_rows(deduplicated)
    )


def test_row_index_is_contiguous_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), 5000)
    with settings(spark, MULTI_TASK_CONF):
        indexed = with_row_index(
            spark.createDataFrame([(n,) for n in ids], "id long"), ["id"]
        )
        assert indexed.rdd.getNumPartitions() > 1
        assert sorted(indexed.collect()) == [
            (n, idx, 5000) for idx, n in enumerate(sorted(ids))
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_splits_hot_keys_and_matches_plain_join(spark, how):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    df = spark.range(9000).selectExpr("id", key_expr)
    lookup = df.filter("id % 2 = 0").selectExpr("key", "upper(key) AS value").distinct()
    with settings(spark, MULTI_TASK_CONF):
        joined = salted_join(df, lookup, "key", ["id"], how, rows_per_task=50)
        assert_same_rows(joined, collect_rows(df.join(lookup, "key", how)))
        key_partition_counts = Counter(
            joined.select("key", spark_partition_id()).collect()
        )
    assert max(key_partition_counts.values()) < 1000


def test_prefilter_handles_keys_exceeding_broadcast_limit(spark):
    df = spark.range(300_000)
    keys = spark.range(0, 300_000, 3)
    assert prefilter_by_keys(df, keys).count() == 100_000
    filtered = prefilter_by_keys(df, keys, max_bytes=100)
    assert filtered.filter("id % 3 = 0").count() == 100_000
    assert filtered.filter("id % 3 > 0").count() < 2000


def test_fits_broadcast_short_circuits_on_large_tables(spark):
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(spark.range(10**15))


def test_fits_broadcast_reads_one_partition_per_task(spark):
    def check_partition(batches):
        for batch in batches:
            if batch["id"].to_pylist() != [TaskContext.get().partitionId()]:
                raise RuntimeError("one task reads several partitions")
            yield batch

    assert fits_broadcast(
        spark.range(4, numPartitions=4).mapInArrow(check_partition, "id long")
    )


def test_salted_join_splits_many_hot_keys(spark):
    df = spark.range(60_000).selectExpr("id", "id % 600 AS key")
    with settings(spark, MULTI_TASK_CONF):
        joined = salted_join(
            df, spark.range(600).toDF("key"), "key", ["id"], rows_per_task=5
        )
        key_partition_counts = Counter(
            joined.select("key", spark_partition_id()).collect()
        )
    assert (
        key_partition_counts.total() == 60_000
        and max(key_partition_counts.values()) < 100
    )


def test_preferred_conf_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    first, second = (preferring(spark, {key: "1m"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "1m"
    assert spark.conf.get(key, None) is None


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [7.0],
        "two": [-1e300, 1e300],
        "ties": [rng.choice([0.0, 50000.0, 50000.5]) for _ in range(500)],
        "close": [50000 + rng.random() for _ in range(501)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(502)],
    }
    rows = [(key, x) for key, numbers in groups.items() for x in [*numbers, None]]
    counts = value_counts(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    probs = {"low": 0.0, "q1": 0.25, "mid": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        {"key": key, "n": len(numbers)}
        | {q: np.quantile(numbers, p) for q, p in probs.items()}
        for key, numbers in groups.items()
    ]
    assert_same_rows(exact_quantiles(counts, ["key"], probs).drop("mean"), expected)


def test_box_statistics_with_one_outlier(spark):
    stats = box_statistics(values(spark, [1, 2, 3, 4, 100]), "key", ["a", "b"], "x")
    assert stats.collect() == [("a", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]


def test_histogram_bin_edges(spark):
    def get_bin_counts(numbers):
        return [
            row.n
            for row in sorted(histogram(values(spark, numbers), "x", 20).collect())
        ]

    assert get_bin_counts(range(21)) == [1] * 19 + [2]
    assert get_bin_counts([5, 5, 5]) == [0] * 10 + [3] + [0] * 9


def test_density_curve_is_empty_for_constant_input(spark):
    assert density_curve(values(spark, [5, 5]), "x", 200, 20).isEmpty()


@pytest.mark.parametrize("inline_terms", [1000, 2])
def test_vocabulary_matches_inline_and_by_join(spark, inline_terms):
    terms = ["", "r", "c#", "sql", "mysql", "sql server", "資料", "😀a"]
    texts = [None, "", "r", "mysql sql server", "c# 資料庫", "sq", "😀😀a"]
    matched = match_vocabulary(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame(
            [(t, t.upper()) for t in terms], "term string, skill string"
        ),
        inline_terms,
    )
    expected = [(a, b.upper()) for a in texts for b in terms if a and b and b in a]
    assert sorted(matched.collect()) == sorted(expected)


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    nodes = [f"n{n}" for n in rng.sample(range(10**6), 3000)]
    chain = nodes[:1500]
    star = nodes[1500:2500]
    cycle = nodes[2500:2600]
    pairs = nodes[2600:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(pairs[::2], pairs[1::2]),
        *[("alone", "alone"), ("alone", None), (chain[1], chain[0])],
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    expected = [chain, star, cycle, *zip(pairs[::2], pairs[1::2])]
    assert len(labels) == len(nodes)
    assert set(map(frozenset, actual.values())) == set(map(frozenset, expected))


@pytest.mark.parametrize("broadcast", [True, False])
def test_frequent_itemsets_respect_max_size(spark, monkeypatch, broadcast):
    monkeypatch.setattr("jobmart.operators.joins.fits_broadcast", lambda _: broadcast)
    rng = random.Random(4)
    items = [f"t{n:02}" for n in range(30)]
    baskets = [
        (items, 4),
        *((sorted(rng.sample(items, 4)), rng.randint(1, 3)) for _ in range(90)),
    ]
    support = Counter()
    for basket, weight in baskets:
        support.update(
            {c: weight for size in (1, 2, 3) for c in combinations(basket, size)}
        )
    actual = frequent_sets(
        spark.createDataFrame(baskets, "items array<string>, weight long"), 7, 3
    )
    expected = [{"itemset": list(c), "weight": w} for c, w in support.items() if w >= 7]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("sizes", "count", "tile_sets"),
    [
        ((0, 8), 900, 1024),
        ((1, 20), 900, 64),
        ((30, 60), 900, 1024),
        ((30, 60), 20_000, 1024),
    ],
)
def test_nearest_neighbours_are_exact_across_set_sizes(spark, sizes, count, tile_sets):
    rng = random.Random(5)
    items = [f"t{n}" for n in range(400)]
    weights = [1 / (n + 3) for n in range(400)]
    sets = {
        f"j{n}": set(rng.choices(items, weights, k=rng.randint(*sizes)))
        for n in range(count)
    }
    sets |= {f"copy{n}": set(items[: sizes[1]]) for n in range(20)}
    rows = [(set_id, sorted(members)) for set_id, members in sets.items()]
    df = spark.createDataFrame(rows, "id string, items array<string>")
    sampled_ids = set(rng.sample(sorted(sets), min(len(sets), 1_000_000 // count)))
    actual = find_nearest_neighbours(df, 5, tile_sets).collect()
    assert neighbour_recall(sets, actual, among=sampled_ids) == pytest.approx(1)
