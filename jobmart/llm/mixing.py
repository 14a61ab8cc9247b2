"""Mix sources to target weights by capped water-filling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_mod,
    when,
    xxhash64,
)

from jobmart.llm.corpus import doc_id, materialize, text_or_empty, word_count
from jobmart.operators.joins import lookup_join
from jobmart.operators.ranking import with_row_index

# Takes one row per `source`, with its `source_size` in words, and adds a non-negative `weight`.
Weighting = Callable[[DataFrame], DataFrame]

# The cutoff search refines on the top 8, the top 16 and then all 64 bits of the sample key.
_SAMPLE_KEY_SHIFTS = (56, 48, 0)


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, defaulting to `others`."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(others)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, [asc_nulls_last("source")])
        weight_idx = (col("row_idx") % len(weights)).cast("int")
        weight = get(lit([float(value) for value in weights]), weight_idx)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column that allocates `budget` times the total `source_size` by `weight`.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed among the
    others until none exceeds its cap. If every weighted source is capped, the remaining budget is
    left unallocated.
    """
    size = col("source_size")
    weight = col("weight").cast("double")
    cap = size * float(max_epochs)
    level, num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        totals = sources.agg(
            count_if(is_capped).alias("clamped"),
            F.sum(size).alias("words"),
            F.sum(when(is_capped, size).otherwise(0)).alias("clamped_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped == num_capped or not totals.open_weight:
            return sources.withColumn("target", least(weight * level, cap))
        num_capped = totals.clamped
        remaining_words = budget * totals.words - max_epochs * totals.clamped_words
        level = max(level, remaining_words / totals.open_weight)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix. Requires a `source` column.

    Returns one row per input row, with `doc_id`, `size` in words, `source_size`, the source's
    `target`, `taken` words, `copies` and `source`. Each source contributes full epochs, then whole
    documents in a seeded order until it is within half a document of its target. Null is treated as
    a regular source, and a source with no words contributes nothing. Duplicate rows are counted
    separately and get the same number of copies. Empty input returns no rows.
    """
    sizes = materialize(docs.select(*_build_size_columns()), "document-sizes")
    quotas = _compute_quotas(sizes, weighting, budget, max_epochs, seed)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return _with_copies(sizes, quotas, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`. Copies keep their `doc_id`."""
    sizes = materialize(docs.select(*_build_size_columns()), "document-sizes")
    quotas = _compute_quotas(sizes, weighting, budget, max_epochs, seed)
    sized_docs = docs.select(*_build_size_columns(), struct("*").alias("document"))
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _with_copies(sized_docs, quotas, seed)
        .select("document", repeats)
        .select("document.*")
    )


def _build_size_columns() -> list[Column]:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    return [doc_id(), source_key, word_count(text_or_empty()).alias("size")]


def _sample_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "size")


def _with_copies(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    sample_key = _sample_key(seed)
    cutoff = col("cut_off")
    in_partial_epoch = (sample_key < cutoff) | (
        (sample_key == cutoff) & col("takes_cut_off")
    )
    copies = col("epochs") + when(in_partial_epoch, 1).otherwise(0)
    return lookup_join(sizes, quotas, "origin", ["doc_id", "size"]).withColumn(
        "copies", copies
    )


def _compute_quotas(
    sizes: DataFrame, weighting: Weighting, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return each source's target, full `epochs` and sample key cutoff for the partial epoch."""
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted = materialize(
        weighting(totals.select("*", "origin.source")), "source-weights"
    )
    target_words = F.round("target").cast("long")
    sources = water_fill(weighted, budget, max_epochs).select(
        "origin",
        "source_size",
        "target",
        floor(target_words / greatest("source_size", lit(1))).alias("epochs"),
        try_mod(target_words, "source_size").alias("missing"),
    )
    remainders = sources.filter("missing > 0").select("origin", "missing")
    cutoffs = _find_cutoffs(sizes.withColumn("draw", _sample_key(seed)), remainders)
    return materialize(
        sources.drop("missing").join(cutoffs, "origin", "left"), "source-quotas"
    )


def _find_cutoffs(keyed_docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sample key at which each source's cumulative word count exceeds `missing`.

    Each pass sums word counts by key range and keeps the range containing the cutoff. This avoids
    sorting a whole source: the last pass sorts only about 1/65,536 of it.
    """
    in_cutoff_range = lit(True)
    for shift in _SAMPLE_KEY_SHIFTS:
        prefix = shiftright("draw", shift)
        ranges = (
            lookup_join(keyed_docs, remainders.drop("words"), "origin", ["draw"])
            .filter(in_cutoff_range)
            .groupBy("origin", "missing", prefix.alias("prefix"))
            .agg(F.sum("size").alias("words"))
        )
        running_total = F.sum("words").over(
            Window.partitionBy("origin").orderBy("prefix")
        )
        ranges = ranges.withColumn(
            "missing", col("missing") - running_total + col("words")
        )
        remainders = materialize(
            ranges.filter("missing >= 0 AND missing < words"), "draw-ranges"
        )
        in_cutoff_range = prefix == col("prefix")
    return remainders.selectExpr(
        "origin", "prefix AS cut_off", "2 * missing > words AS takes_cut_off"
    )
