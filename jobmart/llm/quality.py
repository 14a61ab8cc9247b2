"""Quality filtering with a short-circuit rule cascade, using only native Spark expressions.

A document is dropped if any rule rejects it, so rule order affects the cost but never the result.
Rules are profiled on a sample, ordered by rejections per unit of cost, and then evaluated as a
single CASE expression that stops at the first rejection.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    java_method,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from jobmart.llm.corpus import WORD_PATTERN, text_or_empty, select_texts

SAMPLE_ROWS = 2000
_REPEAT_WINDOW = 3


class QualityMetrics(NamedTuple):
    """Per-document counts used by the standard rules."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its rejection rate on the sample and its mean cost per document."""

    name: str
    rejects: Column
    selectivity: float
    nanoseconds: float


def build_quality_metrics(text: Column, words: Column | None = None) -> QualityMetrics:
    """Build a separate expression for each metric, so it is evaluated only when a rule needs it.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in trigrams that occur more than once.
    """
    words = _words(text) if words is None else words
    counts = QualityMetrics(
        n_words=size(words),
        word_chars=length(array_join(words, "")),
        n_symbols=_count(text, "[#*$%&|<>]"),
        n_dup_lines=_let(
            _split_nonblank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        n_repeat_words=_let(words, _count_repeated_words),
    )
    return QualityMetrics(*(count.cast("long") for count in counts))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and all `QualityMetrics` per row. All metrics are 0 for null text."""

    def build_metrics_struct(words: Column) -> Column:
        metrics = build_quality_metrics(col("text"), words)._asdict()
        return struct(*(value.alias(name) for name, value in metrics.items()))

    return select_texts(docs).select(
        "*", inline(transform(array(_words(col("text"))), build_metrics_struct))
    )


def build_standard_rules(
    text: Column, metrics: QualityMetrics | None = None
) -> dict[str, Column]:
    """Build rules for prose in any space-delimited language. Each is true for rows it rejects.

    Pass `metrics` to reuse precomputed metric columns.
    """
    counts = metrics or build_quality_metrics(text)
    n_words = counts.n_words
    n_lines = size(_split_nonblank_lines(text))
    return {
        "too_short": n_words < 50,
        "repeated_phrases": 100 * counts.n_repeat_words > 50 * n_words,
        "odd_word_length": ~try_divide(counts.word_chars, n_words).between(2, 12),
        "many_symbols": 10 * counts.n_symbols > n_words,
        "repeated_lines": 2 * counts.n_dup_lines > n_lines,
        "few_letters": 2 * length(regexp_replace(text, r"[\p{L}\s]+", ""))
        > counts.word_chars,
        "shouting": 2 * _count(text, r"\p{Lu}{2,}") > n_words,
        "bullet_list": 10 * _count(text, r"(?md)^[ \t]*+[-•‣◦][ \t]") > 9 * n_lines,
        "trailing_off": 10 * _count(text, r"(?md)(?:\.\.\.|…)[ \t\r]*+$") > 3 * n_lines,
        "placeholder": text.rlike("(?i)lorem ipsum"),
    }


def plan_cascade(sample: DataFrame, rules: Mapping[str, Column]) -> list[CascadeStep]:
    """Order `rules` by how many rows of `sample` they reject per nanosecond.

    Rules are chosen greedily, scoring each on the documents that passed the earlier rules, so a
    rule that overlaps an earlier one ranks lower. Ties go to the cheaper rule, and an empty sample
    preserves the input order. A rule that evaluates to null does not reject.
    """
    trials = sample.select(
        explode(array(array(*map(_time_rule, rules.values())))).alias("trial")
    )
    costs = array(*(F.sum(col("trial")[idx].cost) for idx in range(len(rules))))
    outcomes = trials.groupBy(col("trial.rejected").alias("rejected"))
    outcomes = outcomes.agg(F.count("*").alias("docs"), costs.alias("costs")).collect()
    sample_size = max(1, sum(outcome.docs for outcome in outcomes))

    def count_rejections(idx: int) -> int:
        return sum(outcome.docs for outcome in outcomes if outcome.rejected[idx])

    remaining = {}
    for idx, (name, rule) in enumerate(rules.items()):
        cost = max(1.0, sum(outcome.costs[idx] for outcome in outcomes) / sample_size)
        remaining[idx] = CascadeStep(
            name, rule, count_rejections(idx) / sample_size, cost
        )

    def score_rule(idx: int) -> tuple[float, float]:
        return (
            count_rejections(idx) / remaining[idx].nanoseconds,
            -remaining[idx].nanoseconds,
        )

    cascade = []
    while remaining:
        best_idx = max(remaining, key=score_rule)
        cascade.append(remaining.pop(best_idx))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best_idx]]
    return cascade


def sample_documents(
    docs: DataFrame, num_rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of approximately `num_rows` documents."""
    return docs.sample(min(1.0, num_rows / max(1, docs.count())), seed)


def first_rejection(cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first step to reject a row, or null. Later steps are not evaluated."""
    reason = when(lit(False), lit(""))
    for step in cascade:
        # The lambda stops Spark from hoisting common subexpressions out of the cascade.
        reason = reason.when(exists(array(lit(0)), lambda _: step.rejects), step.name)
    return reason


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. The standard rules reject null texts."""
    cascade = plan_cascade(
        sample_documents(docs), rules or build_standard_rules(text_or_empty())
    )
    return docs.filter(first_rejection(cascade).isNull())


def _time_rule(rule: Column) -> Column:
    """Evaluate `rule` into a struct of `rejected` and `cost`, in nanoseconds on the executor."""

    def now() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    rejected = coalesce(rule, lit(False)).alias("rejected")
    return _let(
        now(), lambda start_ns: struct(rejected, (now() - start_ns).alias("cost"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram's hash and position are packed into a long and sorted. Only n-grams with a duplicate
    hash are then compared as text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(_: Column, pos: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32) + pos

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(pos)).alias("phrase"), pos.alias("place")
        )

    start_words = F.slice(
        words, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    )
    candidates = _filter_to_duplicate_keys(
        transform(start_words, encode_ngram), lambda code: shiftright(code, 32)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram.phrase
    )
    positions = transform(
        duplicates,
        lambda ngram: sequence(ngram.place, ngram.place + _REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(positions)))


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `items` with a duplicate `key`. Sorting `items` must also order them by `key`."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, idx: (key(item) == key(get(sorted_items, idx - 1)))
            | (key(item) == key(get(sorted_items, idx + 1))),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)
