"""Tokenization, feature hashing and hold-out split helpers shared by the models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unwrap_udt

from jobmart.functions.expressions import literal

HASH_BUCKETS_PER_TERM = 16

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)
_CJK_CHARS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー"
_LETTER = rf"[\p{{L}}&&[^{_CJK_CHARS}]]"
_WORD = rf"(?<![0-9])[0-9]*+{_LETTER}[{_LETTER}0-9+#]*+"


def _extract_normalized_matches(text: str, *patterns: str) -> Column:
    """Normalise case and full-width ASCII, then extract group 1 of every match of each pattern."""
    normalized = f"lower(translate(coalesce({text}, ''), {literal(_FULL_WIDTH)}, {literal(_ASCII)}))"
    match_exprs = (
        f"regexp_extract_all({normalized}, {literal(pattern)}, 1)"
        for pattern in patterns
    )
    return expr(f"concat({', '.join(match_exprs)})")


def text_terms(text: str) -> Column:
    """Tokenize into words, plus character bigrams for Chinese and Japanese, which have no spaces."""
    return _extract_normalized_matches(text, f"({_WORD})", f"(?=([{_CJK_CHARS}]{{2}}))")


def extract_phrases(text: str) -> Column:
    """Extract words and contiguous runs of two or more Chinese or Japanese characters."""
    return _extract_normalized_matches(text, f"({_WORD}|[{_CJK_CHARS}]{{2,}})")


def holdout_split(label_col: str) -> Column:
    """Assign `fill` if the label is null, else `test` if the job ID ends in 0-6, else `train`."""
    return expr(f"""CASE WHEN {label_col} IS NULL THEN 'fill'
                 WHEN right(job_id, 1) BETWEEN '0' AND '6' THEN 'test'
                 ELSE 'train' END""")


def term_counts(df: DataFrame) -> DataFrame:
    """Return each `term` in the `terms` column with its document frequency as `count`."""
    return (
        df.selectExpr("explode(array_distinct(terms)) AS term").groupBy("term").count()
    )


def build_hashing_tf(vocab_size: int, max_features: int) -> HashingTF:
    """Build a binary `HashingTF` from `terms` to `features`, sized to keep hash collisions rare.

    `max_features` caps the model size. Hitting the cap causes more collisions but drops no terms.
    """
    num_features = min(
        1 << (HASH_BUCKETS_PER_TERM * vocab_size).bit_length(), max_features
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )


def active_feature_indices(features_col: str) -> Column:
    """Return the active indices of a sparse vector column, in ascending order."""
    return unwrap_udt(features_col)["indices"]
