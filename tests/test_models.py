"""Test approximations against exact results, and models against held-out or synthetic data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from jobmart.analysis import employers, estimates
from jobmart.analysis.prepare import prepare
from jobmart.functions.categories import IMPUTED_PAY_BY_LEVEL
from jobmart.models.categories import predict_categories
from jobmart.models.features import text_terms
from jobmart.models.pay import estimate_pay, pay_premiums
from jobmart.models.segments import segment_jobs
from jobmart.models.topics import fit_topics
from jobmart.operators.shaping import conform_to_schema
from jobmart.queries import market, pay, records
from jobmart.schemas import TABLES
from tests import by_hand
from tests.helpers import assert_same_rows, evaluate_column, load, collect_rows, table
from tests.similarity import neighbour_recall

MISSING = (None, "", "N/A")


def deduplicate_jobs(rows, order_col):
    rows_with_id = (row for row in rows if row["job_id"] not in MISSING)
    return by_hand.first_per_key(rows_with_id, "job_id", lambda row: row[order_col])


def load_tool_sets(folder):
    return {
        job_id: {tool.strip(" ").lower() for tool in job["tools"] or [] if tool}
        - {"", "--", "不拘"}
        for job_id, job in deduplicate_jobs(
            load(folder, "job_records"), "record_id"
        ).items()
    }


def is_held_out(row):
    return (row["job_id"] or " ")[-1] in "0123456"


def is_finite(value):
    return value is not None and math.isfinite(value)


def make_table_with_ids(spark, name, rows):
    id_col = TABLES[name].names[0]
    return table(
        spark,
        name,
        [{id_col: n, "job_id": f"{n}x"} | row for n, row in enumerate(rows)],
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in load(data_dir, "postings"):
        if row["industry"] not in MISSING and row["location"] not in MISSING:
            imputed = IMPUTED_PAY_BY_LEVEL.get(row["experience"], 50000)
            value = row["salary_avg"] if is_finite(row["salary_avg"]) else imputed
            groups[row["industry"], row["location"]].append(value)
    actual = pay.approx_pay_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(groups)
    for industry, location, percentile, posting_count, salary in actual:
        values = sorted(groups[industry, location])
        assert posting_count == len(values) and salary in values
        assert bisect_left(values, salary) <= (percentile + 1) / 100 * posting_count + 1
        assert (
            bisect_right(values, salary) >= (percentile - 1) / 100 * posting_count - 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in load(data_dir, "postings"):
        for period in (f"{row['run_date']:%Y-%m}", "all") * (
            row["industry"] not in MISSING
        ):
            groups[row["industry"], period].append(row)
    actual = market.approx_distinct_jobs(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for industry, period, posting_count, *approx_counts in actual:
        assert posting_count == len(groups[industry, period])
        for column, approx_count in zip(("job_id", "company"), approx_counts):
            exact_count = len(
                {row[column] for row in groups[industry, period]} - set(MISSING)
            )
            assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_large_distinct_counts_ignore_duplicates_and_order(spark):
    postings = spark.range(80000, numPartitions=1).selectExpr(
        "string(id) AS job_id",
        "'A' AS industry",
        f"DATE'{date(2026, 1, 1)}' AS run_date",
    )
    postings = conform_to_schema(postings, TABLES["postings"])
    baseline, with_duplicates = (
        estimates.estimate_distinct_jobs(prepare(df)).drop("postings")
        for df in (postings, postings.union(postings).repartition(7))
    )
    assert_same_rows(with_duplicates, collect_rows(baseline))
    assert baseline.first()[2:] == (pytest.approx(80000, rel=0.05), 0)


def test_similar_jobs_have_full_recall(spark, data_dir):
    actual = records.similar_jobs_by_tools(spark, data_dir).collect()
    assert neighbour_recall(load_tool_sets(data_dir), actual) == pytest.approx(1)


def test_segments_report_centroid_distances_and_reduce_variance(spark, data_dir):
    sets = {
        job_id: tools for job_id, tools in load_tool_sets(data_dir).items() if tools
    }
    actual = records.job_segments_by_tools(spark, data_dir).collect()
    assert {row.job_id: row.tool_count for row in actual} == {
        k: len(v) for k, v in sets.items()
    }
    tools = sorted(set().union(*sets.values()))
    vectors = np.array(
        [[tool in sets[row.job_id] for tool in tools] for row in actual], float
    )
    segments = np.array([row.segment for row in actual])
    centroids = {
        segment: vectors[segments == segment].mean(0) for segment in set(segments)
    }
    distances = [((v - centroids[s]) ** 2).sum() for v, s in zip(vectors, segments)]
    assert [row.distance for row in actual] == pytest.approx(distances, abs=1e-9)
    assert set(segments) == set(range(8))
    assert sum(distances) <= 0.85 * ((vectors - vectors.mean(0)) ** 2).sum()


def test_pay_model_beats_baseline_without_label_leakage(spark, sample_dir):
    postings = load(sample_dir, "postings")
    jobs = deduplicate_jobs(postings, "row_id")
    predictions = pay.learned_pay_imputation(spark, sample_dir).collect()
    assert sorted(row.job_id for row in predictions) == sorted(jobs)
    holdout = [row for row in predictions if row.split == "test"]
    baseline = [
        IMPUTED_PAY_BY_LEVEL.get(jobs[row.job_id]["experience"], 50000)
        for row in holdout
    ]
    error = sum(abs(row.predicted_salary - row.stated_salary) for row in holdout)
    assert error <= 0.7 * sum(
        abs(pred - row.stated_salary) for pred, row in zip(baseline, holdout)
    )

    altered = [
        row | {"salary_avg": 1.0} if is_held_out(row) else row for row in postings
    ]
    refit = estimate_pay(table(spark, "postings", altered)).select(
        "job_id", "predicted_salary"
    )
    assert_same_rows(refit, predictions)


def test_predicted_pay_is_positive_for_edge_cases(spark, awkward_dir):
    for row in pay.learned_pay_imputation(spark, awkward_dir).collect():
        assert 0 < row.predicted_salary < math.inf
        assert (row.split == "fill") == (row.stated_salary is None)


def fit_ridge_factors(postings):
    jobs = deduplicate_jobs(postings, "row_id").values()
    labelled = [
        job for job in jobs if is_finite(job["salary_avg"]) and job["salary_avg"] > 0
    ]
    tags = {"remote": "遠端工作", "listed": "上市上櫃"}
    feature_sets = [
        {"intercept"}
        | {term for term, tag in tags.items() if tag in (job["tags"] or "")}
        | {f"{k}={job[k]}" for k in ("experience", "industry") if job[k] not in MISSING}
        for job in labelled
    ]
    terms = sorted(set().union(*feature_sets))
    design = np.array(
        [[term in features for term in terms] for features in feature_sets], float
    )
    penalty = np.diag([float(term != "intercept") for term in terms])
    rhs = design.T @ np.log([job["salary_avg"] for job in labelled])
    factors = np.exp(np.linalg.solve(design.T @ design + penalty, rhs))
    return [
        {"term": term, "jobs": int(count), "factor": factor}
        for term, count, factor in zip(terms, design.sum(0), factors)
    ]


def test_premiums_match_closed_form_ridge(spark, data_dir):
    expected = fit_ridge_factors(load(data_dir, "postings"))
    assert_same_rows(pay.pay_premium_model(spark, data_dir), expected)


@pytest.mark.parametrize(("industries", "jobs"), [(1, 1), (1, 9), (4200, 4400)])
def test_premiums_handle_small_samples_and_high_cardinality(spark, industries, jobs):
    rng = random.Random(9)
    rows = [
        {
            "industry": f"i{n % industries}",
            "tags": rng.choice([None, "遠端工作"]),
            "salary_avg": rng.uniform(30000, 90000),
        }
        for n in range(jobs)
    ]
    postings = make_table_with_ids(spark, "postings", rows)
    assert_same_rows(pay_premiums(postings), fit_ridge_factors(collect_rows(postings)))


def test_premiums_when_normal_equations_exceed_memory(spark, monkeypatch):
    monkeypatch.setattr(
        "jobmart.models.ridge.fits_broadcast", lambda _, limit=0: limit > 0
    )
    rows = [
        {"industry": "AB"[n % 2], "salary_avg": 30000.0 + 7000 * n} for n in range(5)
    ]
    postings = make_table_with_ids(spark, "postings", rows)
    assert_same_rows(pay_premiums(postings), fit_ridge_factors(collect_rows(postings)))


def test_category_classifier_is_accurate_without_label_leakage(spark, sample_dir):
    rows = load(sample_dir, "job_records")
    predictions = records.job_category_classifier(spark, sample_dir).collect()
    assert sorted(row.job_id for row in predictions) == sorted(
        deduplicate_jobs(rows, "record_id")
    )
    correct = [
        row.category == row.predicted_category
        for row in predictions
        if row.split == "test"
    ]
    assert sum(correct) >= 0.75 * len(correct)
    train_labels = {row.category for row in predictions if row.split == "train"}
    assert {row.predicted_category for row in predictions} <= train_labels

    altered = [
        row | {"job_categories": ["other"]} if is_held_out(row) else row for row in rows
    ]
    refit = predict_categories(table(spark, "job_records", altered))
    assert_same_rows(refit.select("job_id", "predicted_category"), predictions)


def test_models_handle_single_job(spark):
    job = make_table_with_ids(
        spark, "job_records", [{"job_categories": ["後端"], "tools": ["SQL"]}]
    )
    assert predict_categories(job).collect() == [("0x", "train", "後端", "後端")]
    assert segment_jobs(job).collect() == [("0x", 1, 0, 0.0)]
    assert fit_topics(job).mixes.collect() == [("0x", None, None, None)]
    unlabelled = make_table_with_ids(
        spark, "job_records", [{"job_categories": ["未知", "後端"]}]
    )
    assert predict_categories(unlabelled).collect() == [("0x", "fill", None, None)]
    missing_salary = make_table_with_ids(spark, "postings", [{"experience": "4年以上"}])
    assert estimate_pay(missing_salary).collect() == [("0x", "fill", None, 60000.0)]


def test_pay_model_handles_constant_features(spark):
    rows = [
        {"job_title": "工程師", "salary_avg": salary}
        for salary in (40000.0, 90000.0, None)
    ]
    predictions = estimate_pay(make_table_with_ids(spark, "postings", rows)).collect()
    assert [row.predicted_salary for row in predictions] == [60000.0] * 3


def test_topic_model_recovers_synthetic_topics(spark):
    # Synthetic descriptions, each sampled from one of four topic vocabularies.
    vocabs = [
        "資料倉儲 排程 批次 spark kafka",
        "網頁 介面 版型 css html",
        "稽核 弱點 通報 siem gdpr",
        "模型 特徵 推論 pytorch numpy",
    ]
    rng = random.Random(10)
    texts = [
        "、".join(["歡迎", *rng.sample(vocabs[n % 4].split(), 4)]) for n in range(400)
    ]
    texts += [None, "未知", *[texts[0]] * 300]
    jobs = make_table_with_ids(
        spark, "job_records", [{"job_description": text} for text in texts]
    )
    topics = fit_topics(jobs)
    assert "資料倉儲" in {row.term for row in topics.terms.collect()}
    mixes = {row.job_id: row for row in topics.mixes.collect()}
    assert mixes["400x"].topic_mix is None and mixes["401x"].main_topic is None
    assert mixes["701x"].main_topic == mixes["0x"].main_topic
    contingency = defaultdict(Counter)
    for n in range(400):
        assert sum(mixes[f"{n}x"].topic_mix) == pytest.approx(1)
        assert "歡迎" not in mixes[f"{n}x"].main_topic_terms
        contingency[mixes[f"{n}x"].main_topic][n % 4] += 1
    assert (
        sum(max(label_counts.values()) for label_counts in contingency.values()) >= 360
    )


def test_topic_model_finds_minority_topics_in_large_vocabulary(spark):
    # Synthetic descriptions: eight large and two small topics, each with a 450-word vocabulary.
    rng = random.Random(11)
    sizes = [300] * 8 + [200] * 2
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    texts = [
        " ".join(f"t{label}w{n}" for n in rng.sample(range(450), 40))
        for label in labels
    ]
    jobs = make_table_with_ids(
        spark, "job_records", [{"job_description": t} for t in [*texts, "unheard"]]
    )
    mixes = {row.job_id: row for row in fit_topics(jobs).mixes.collect()}
    assert all(sum(row.topic_mix) == pytest.approx(1) for row in mixes.values())
    for minority in (8, 9):
        counts = Counter(
            mixes[f"{n}x"].main_topic for n, y in enumerate(labels) if y == minority
        )
        ((topic, job_count),) = counts.most_common(1)
        assert topic is not None and job_count >= 180


def test_topic_terms_are_substrings_of_descriptions(spark, sample_dir):
    rows = load(sample_dir, "job_records")
    corpus = "\n".join(row["job_description"] or "" for row in rows).lower()
    terms = [
        row.term for row in records.description_topic_terms(spark, sample_dir).collect()
    ]
    assert len(terms) == 100 and all(term in corpus for term in terms)


def test_tokenizes_full_width_and_japanese_text(spark):
    expected = ["python", "3d", "c++", "café", "デー", "ータ"]
    assert evaluate_column(
        spark, ["ＰＹＴＨＯＮ 3D データ C++ Café 2026"], text_terms
    ) == [expected]


def test_pay_model_learns_high_cardinality_employer_effects(spark):
    rng = random.Random(12)
    rates = [rng.uniform(30000, 120000) for _ in range(5000)]
    rows = [
        {
            "job_id": f"{n}-{suffix}",
            "company": f"c{n}",
            "salary_avg": rate * rng.uniform(0.97, 1.03),
        }
        for n, rate in enumerate(rates)
        for suffix in "0abcde"
    ]
    holdout = (
        estimate_pay(make_table_with_ids(spark, "postings", rows))
        .filter("split = 'test'")
        .collect()
    )
    error = sum(abs(row.predicted_salary - row.stated_salary) for row in holdout)
    assert error <= 0.5 * sum(abs(50000 - row.stated_salary) for row in holdout)


def test_empty_segments_are_reinitialized(spark):
    jobs = make_table_with_ids(
        spark, "job_records", [{"tools": [f"tool{n % 20}"]} for n in range(60)]
    )
    assert {row.segment for row in segment_jobs(jobs, slots=2).collect()} == set(
        range(8)
    )


@pytest.mark.parametrize(
    ("limit", "error"), [("MODEL_BYTES", ValueError), ("MAX_STEPS", ArithmeticError)]
)
def test_premiums_raise_on_oversized_or_unconverged_model(
    spark, monkeypatch, limit, error
):
    monkeypatch.setattr(f"jobmart.models.ridge.{limit}", 1)
    rows = [
        {"industry": "AB"[n % 2], "salary_avg": 30000.0 + 7000 * n} for n in range(5)
    ]
    with pytest.raises(error):
        pay_premiums(make_table_with_ids(spark, "postings", rows))


def test_resolves_employer_aliases_to_canonical_names(spark):
    # Fictional companies, mapping each canonical name to its aliases.
    groups = {
        "青禾科技股份有限公司": [
            *(
                "青禾科技股份有限公司 ",
                "青禾\u3000科技股份有限公司",
                "青禾科技（股）公司",
                "青禾",
            ),
            *(
                "青禾科技",
                "青禾科技股份有限公司_北市分公司",
                "青禾科技股份有限公司南區分公司",
            ),
        ],
        "Blue Fern Labs, Ltd.": [
            "ＢＬＵＥ FERN LABS LIMITED",
            "Blue Fern",
            "Blue Fern Labs, Ltd._北市分公司",
        ],
        "白石 & Co. 有限公司": [
            "白石",
            "白石\u3000 & Co. 有限公司",
            "白石 & Co. 有限公司(北市分公司)",
        ],
        "臺山工作室": ["台山工作室"],
        "A-One科技有限公司": ["A-One科技有限公司北市分公司"],
        "A-Two科技有限公司": ["A-Two科技有限公司-北市分公司"],
        "晨星(亞洲)有限公司": ["晨星(亞洲)有限公司北市辦事處"],
        "赤松電子有限公司": [],
        "赤松國際有限公司": [],
        "赤松": [],
        "Costco": [],
        "Cost": [],
        "***": [],
        "???": [],
    }
    names = [
        name
        for canonical, aliases in groups.items()
        for name in [canonical, canonical, *aliases]
    ]
    rows = [{"company": name} for name in [*names, *MISSING, "--"]]
    postings = prepare(make_table_with_ids(spark, "postings", rows))
    resolved = dict(
        employers.resolve_employers(postings).select("company", "employer").collect()
    )
    assert resolved == {
        name: canonical
        for canonical, aliases in groups.items()
        for name in [canonical, *aliases]
    }
    profile = {
        row.employer: row.jobs
        for row in employers.build_employer_profile(postings).collect()
    }
    assert profile == {
        canonical: 2 + len(aliases) for canonical, aliases in groups.items()
    }
