from pyspark.sql.functions import assert_true, col, expr, length, repeat, sha2

from jobmart.llm import queries
from jobmart.llm.corpus import read_corpus_table, text_or_empty
from jobmart.llm.quality import (
    CascadeStep,
    drop_low_quality,
    first_rejection,
    plan_cascade,
    build_standard_rules,
    with_quality_metrics,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, make_documents, generate_text

CLEAN_TEXT = generate_text("clean", 80)
LINES = [generate_text(n, 9) for n in range(10)]

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text("short", 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefgh "),
    "many_symbols": CLEAN_TEXT.replace(" ", " | ", 20),
    "repeated_lines": CLEAN_TEXT + "\nhome" * 5,
    "few_letters": " ".join(str(1000 + 7 * n) for n in range(60)),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "trailing_off": "...\n".join(LINES),
    "placeholder": f"{CLEAN_TEXT} Lorem ipsum",
}


def test_metrics_match_brute_force(spark, corpus_dir, documents):
    report = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(
        report.drop_columns("kept"), brute_force.quality_measures(documents)
    )
    assert not any(row["base_failed"] and row["kept"] for row in report.to_pylist())


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    docs = make_corpus_df(spark, make_documents([" ".join(map(str, range(300_000)))]))
    assert with_quality_metrics(docs).select("n_words", "n_repeat_words").first() == (
        300_000,
        0,
    )


def test_each_rule_rejects_only_its_target_texts(spark):
    docs = make_corpus_df(
        spark, make_documents([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, None, ""])
    )
    rules = build_standard_rules(text_or_empty())
    rule_results = collect_rows(
        docs.select(*(rule.alias(name) for name, rule in rules.items()))
    )
    failed_rules = [[name for name in row if row[name]] for row in rule_results]
    assert failed_rules == [
        *([name] for name in LOW_QUALITY_TEXTS),
        [],
        ["too_short"],
        ["too_short"],
    ]
    assert collect_rows(drop_low_quality(docs)) == collect_rows(
        docs.filter(col("text") == CLEAN_TEXT)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    expensive_true = length(sha2(repeat(col("id").cast("string"), 50_000), 512)) > 0
    rules = {
        "never": col("id") < 0,
        "costly": expensive_true & (col("id") % 10 < 9),
        "covered": col("id") % 100 == 0,
        "cheap": col("id") % 2 == 0,
    }
    sample_df = spark.range(2000, numPartitions=1)
    cascade = plan_cascade(sample_df, rules)
    first_steps = [(step.name, step.selectivity) for step in cascade[:2]]
    assert first_steps == [("cheap", 0.5), ("costly", 0.9)]
    assert [step.name for step in plan_cascade(sample_df.limit(0), rules)] == list(
        rules
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    fails_on_zero = assert_true(col("id") > 0).isNull() & (col("id") == 2)
    cascade = [
        CascadeStep("zero", col("id") == 0, 0, 0),
        CascadeStep("two", fails_on_zero, 0, 0),
    ]
    verdicts = spark.range(3).select(first_rejection(cascade)).collect()
    assert [row[0] for row in verdicts] == ["zero", None, "two"]


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    verdicts = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    pass_rates_df = (
        verdicts.join(labels, "doc_id").groupBy("quality").agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
