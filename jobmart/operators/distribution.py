"""Histograms and density curves. Both scan the rows once and then work on distinct values."""

import math

from pyspark.sql import DataFrame

from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.operators.quantiles import UNIT_WEIGHT, value_counts
from jobmart.workspace import checkpoint

NEGLIGIBLE_DENSITY = 1e-30


def histogram(
    df: DataFrame, value_expr: str, num_bins: int, weight: str = UNIT_WEIGHT
) -> DataFrame:
    """Return `bin` (1-based), `bin_low`, `bin_high` and `n` for equal-width bins from min to max.

    Each bin includes its lower edge; the last also includes its upper edge. Empty bins are kept.
    A single distinct value is centred in a range of width 1; input with no values yields no bins.
    """
    counts = checkpoint(value_counts(df, [], value_expr, weight=weight))
    low, high = counts.selectExpr("min(value)", "max(value)").first()
    num_output_bins = 0 if low is None else num_bins
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    def build_edge_expr(index: int | str) -> str:
        return f"{literal(low)} + ({index}) * {literal(high - low)} / {num_bins}"

    # Compare with the edges, as dividing by the width could put a boundary value in the wrong bin.
    when_clauses = " ".join(
        f"WHEN value >= {build_edge_expr(k - 1)} THEN {k}"
        for k in range(num_bins, 0, -1)
    )
    all_bins = df.sparkSession.range(num_output_bins, numPartitions=1)
    return (
        counts.selectExpr(f"CASE {when_clauses} END AS bin", "n")
        .unionByName(all_bins.selectExpr("int(id + 1) AS bin", "0L AS n"))
        .groupBy("bin")
        .agg(
            *aliased_exprs(
                bin_low=build_edge_expr("bin - 1"),
                bin_high=build_edge_expr("bin"),
                n="sum(n)",
            )
        )
    )


def density_curve(
    df: DataFrame,
    value_expr: str,
    num_points: int,
    num_bins: int,
    weight: str = UNIT_WEIGHT,
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points from min to max.

    Returns `point` (0-based), its position `at`, the `density` there, and that density `scaled` to
    match a histogram with `num_bins` bins. The result is empty for fewer than two distinct values.
    """
    counts = checkpoint(value_counts(df, [], value_expr, weight=weight))
    total, mean, low, high = counts.selectExpr(
        "sum(n)", "sum(n * value) / sum(n)", "min(value)", "max(value)"
    ).first()
    if low == high:
        return counts.limit(0).select(
            *aliased_exprs(point="0", at="0D", density="0D", scaled="0D")
        )
    (sum_of_squares,) = counts.selectExpr(
        f"sum(n * pow(value - {literal(mean)}, 2))"
    ).first()
    bandwidth = math.sqrt(sum_of_squares / (total - 1)) * total**-0.2

    position = f"{literal(low)} + point * {literal(high - low)} / {num_points - 1}"
    kernel = f"exp(-pow(({position} - value) / {literal(bandwidth)}, 2) / 2)"
    estimate = f"sum(n * {kernel}) / {literal(total * bandwidth * math.sqrt(math.tau))}"
    density = f"if({estimate} < {literal(NEGLIGIBLE_DENSITY)}, 0D, {estimate})"
    return (
        counts.selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .groupBy("point")
        .agg(*aliased_exprs(at=position, density=density))
        .selectExpr(
            "*", f"density * {total} * {literal(high - low)} / {num_bins} AS scaled"
        )
    )
