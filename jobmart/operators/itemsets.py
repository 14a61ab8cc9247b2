"""Itemset mining over baskets. A basket is a sorted set, `items`, that occurs `weight` times."""

from pyspark.sql import DataFrame

from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.operators.joins import lookup_join
from jobmart.operators.shaping import union_all
from jobmart.workspace import checkpoint


def pair_weights(baskets: DataFrame) -> DataFrame:
    """Return the total `weight` of each item pair (`item`, `later`) that co-occurs in a basket.

    Pairs stream into a map-side sum, which avoids both a self-join and materializing a pair list.
    """
    return (
        baskets.selectExpr("*", "posexplode(items) AS (at, item)")
        .selectExpr(
            "item", "explode(slice(items, at + 2, size(items))) AS later", "weight"
        )
        .groupBy("item", "later")
        .agg(*aliased_exprs(weight="sum(weight)"))
    )


def frequent_sets(baskets: DataFrame, min_weight: float, max_size: int) -> DataFrame:
    """Return every `itemset` of up to `max_size` items with a `weight` of at least `min_weight`.

    Uses Apriori: only frequent itemsets are extended, one item at a time. MLlib's FP-growth has no
    size limit, so a single frequent basket of forty items would produce 2^40 results.
    """
    levels = []
    prefixes = baskets.selectExpr(
        "slice(items, 1, 0) AS itemset", "items AS rest", "weight"
    )
    for size in range(1, max_size + 1):
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (at, item)"
        ).selectExpr("concat(itemset, array(item)) AS itemset", "rest", "at", "weight")
        weights = candidates.groupBy("itemset").agg(
            *aliased_exprs(weight="sum(weight)")
        )
        levels.append(checkpoint(weights.filter(f"weight >= {literal(min_weight)}")))
        if size < max_size:
            frequent = lookup_join(
                candidates, levels[-1].select("itemset"), "itemset", ["rest"]
            )
            suffix_expr = "slice(rest, at + 2, size(rest)) AS rest"
            prefixes = frequent.selectExpr("itemset", suffix_expr, "weight")
    return union_all(levels)
