"""Substring matching of text against a set of terms, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literals

INLINE_TERMS = 1000

_ANCHOR_LENGTH = 3


def match_listed_terms(
    df: DataFrame, text_expr: str, terms: Sequence[str]
) -> DataFrame:
    """Return each row once per term found in `text_expr`, adding `term_no` and `term`."""
    explode_expr = f"posexplode(CAST(array({literals(terms)}) AS array<string>)) AS (term_no, term)"
    # Without `coalesce`, Spark infers a null check that recomputes `text_expr` on every scanned row.
    return df.selectExpr("*", explode_expr).filter(
        f"contains(coalesce({text_expr}, ''), term)"
    )


def match_vocabulary(
    df: DataFrame,
    text_expr: str,
    vocabulary: DataFrame,
    max_inline_terms: int = INLINE_TERMS,
) -> DataFrame:
    """Return each row once per vocabulary `term` found in `text_expr`, adding that term's `skill`.

    A vocabulary of up to `max_inline_terms` entries is inlined into the query plan. A larger one is
    joined on each term's prefix and then filtered on the full term. Empty terms match nothing.
    """
    vocabulary = vocabulary.select("term", "skill").filter("term <> ''")
    entries = vocabulary.take(max_inline_terms + 1)
    if len(entries) <= max_inline_terms:
        skills = (
            f"CAST(array({literals(skill for _, skill in entries)}) AS array<string>)"
        )
        matched = match_listed_terms(df, text_expr, [term for term, _ in entries])
        return matched.selectExpr(*df.columns, f"get({skills}, term_no) AS skill")

    substrings = ", ".join(
        f"substr({text_expr}, at, {n})" for n in range(1, _ANCHOR_LENGTH + 1)
    )
    ngrams = f"flatten(transform(sequence(1, length({text_expr})), at -> array({substrings})))"
    terms_with_prefix = vocabulary.withColumn(
        "_anchor", expr(f"left(term, {_ANCHOR_LENGTH})")
    )
    return (
        df.withColumn("_anchor", expr(f"explode(array_distinct({ngrams}))"))
        .join(terms_with_prefix, "_anchor")
        .filter(f"contains({text_expr}, term)")
        .select(*df.columns, "skill")
    )
