"""Exact quantiles and box plot statistics, without collecting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from jobmart.functions.expressions import Constant, literal, literals, aliased_exprs
from jobmart.workspace import checkpoint

UNIT_WEIGHT = "1L"
IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Log-scale buckets preserve value order and are about 0.1% wide, regardless of the value range.
_LOG_BUCKET_SQL = "coalesce(int(signum(value) * log1p(abs(value)) * 1024), 0)"


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    tallies: Mapping[str, str] | None = None,
    weight: str = UNIT_WEIGHT,
) -> DataFrame:
    """Return the row count `n` for each combination of `keys` and non-null `value`.

    `tallies` adds conditional counts, mapping column names to SQL conditions. For pre-aggregated
    input, `weight` is the number of rows that each input row represents.
    """
    conditions = {"n": "value IS NOT NULL", **(tallies or {})}
    count_exprs = {
        name: f"sum(if({condition}, {weight}, 0L))"
        for name, condition in conditions.items()
    }
    grouped = df.withColumn("value", expr(value_expr)).groupBy(*keys, "value")
    return grouped.agg(*aliased_exprs(**count_exprs)).filter("n > 0")


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's row count `n`, `mean` and a quantile column for each of `probabilities`.

    `counts` must come from `value_counts`, with finite values and non-null keys. Quantiles are
    linearly interpolated at position probability * (n - 1). Cumulative bucket counts identify the
    value buckets containing those positions, and only those buckets are sorted, each independently.
    Conditional counts in `counts` are summed per group.
    """
    count_columns = [
        name for name in counts.columns if name not in (*keys, "value", "n")
    ]
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    positions = {
        name: f"({literal(p)} * (total - 1))" for name, p in probabilities.items()
    }
    bucketed = counts.withColumn("band", expr(_LOG_BUCKET_SQL))
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(
            *aliased_exprs(
                size="sum(n)",
                amount="sum(n * value)",
                **{c: f"sum({c})" for c in count_columns},
            )
        )
        .selectExpr(
            *keys,
            "band",
            "size",
            *(
                f"sum({name}) OVER ({partition_clause}) AS {name}"
                for name in count_columns
            ),
            f"sum(size) OVER ({partition_clause} ORDER BY band) - size AS below",
            f"sum(size) OVER ({partition_clause}) AS total",
            f"sum(amount) OVER ({partition_clause}) AS total_amount",
        )
        .filter(
            " OR ".join(
                f"{p} > below - 1 AND {p} < below + size" for p in positions.values()
            )
        )
    )
    ranked = (
        bucketed.drop(*count_columns)
        .join(target_buckets, [*keys, "band"])
        .selectExpr(
            "*",
            f"below + sum(n) OVER ({partition_clause}, band ORDER BY value) AS reached",
        )
    )

    def build_interpolation_expr(position: str) -> str:
        lower = f"min(if(reached > floor({position}), value, NULL))"
        upper = f"min(if(reached > ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    quantiles = {
        name: build_interpolation_expr(position) for name, position in positions.items()
    }
    totals = {name: f"max({name})" for name in count_columns}
    return ranked.groupBy(*keys).agg(
        *aliased_exprs(
            n="max(total)", mean="max(total_amount) / max(total)", **quantiles, **totals
        )
    )


def mean_and_median(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    tallies: Mapping[str, str] | None = None,
    weight: str = UNIT_WEIGHT,
) -> DataFrame:
    """Compute `n`, `mean`, the exact `median` and `tallies` by `keys`, in one pass over `df`."""
    counts = checkpoint(value_counts(df, keys, value_expr, tallies, weight))
    return exact_quantiles(counts, keys, {"median": 0.5})


def _with_fences(df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add the quartiles and Tukey fences of each row's category, broadcast as one row per category."""
    fence_offset = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
    category_fences = exact_quantiles(counts, [key], QUARTILES).selectExpr(
        key,
        *QUARTILES,
        f"q1 - {fence_offset} AS fence_low",
        f"q3 + {fence_offset} AS fence_high",
    )
    return df.join(broadcast(category_fences), key)


def box_statistics(
    df: DataFrame,
    key: str,
    categories: Sequence[Constant],
    value_expr: str,
    weight: str = UNIT_WEIGHT,
) -> DataFrame:
    """Return the row count `n`, quartiles, whiskers and outlier count of each category with values.

    Whiskers are the outermost values within the fences, which lie 1.5 * IQR beyond Q1 and Q3.
    """
    filtered = df.filter(f"{key} IN ({literals(categories)})")
    counts = checkpoint(value_counts(filtered, [key], value_expr, weight=weight))
    within_fences = "value BETWEEN fence_low AND fence_high"
    return (
        _with_fences(counts, counts, key)
        .groupBy(key)
        .agg(
            *aliased_exprs(
                n="sum(n)",
                **{name: f"max({name})" for name in QUARTILES},
                whisker_low=f"min(if({within_fences}, value, NULL))",
                whisker_high=f"max(if({within_fences}, value, NULL))",
                outliers=f"sum(if({within_fences}, 0, n))",
            )
        )
    )


def box_outliers(
    df: DataFrame, key: str, categories: Sequence[Constant], value_expr: str
) -> DataFrame:
    """Return the rows outside their category's fences, with the `side` and the `fence` crossed."""
    filtered = df.filter(f"{key} IN ({literals(categories)})")
    return (
        _with_fences(
            filtered, checkpoint(value_counts(filtered, [key], value_expr)), key
        )
        .filter(f"{value_expr} NOT BETWEEN fence_low AND fence_high")
        .selectExpr(
            *df.columns,
            f"if({value_expr} < fence_low, 'low', 'high') AS side",
            f"if({value_expr} < fence_low, fence_low, fence_high) AS fence",
        )
    )
