"""Ridge regression models of log stated pay. Jobs are deduplicated to their first posting."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get

from jobmart.analysis.prepare import deduplicate_jobs
from jobmart.functions.categories import (
    LISTED_TAG,
    REMOTE_TAG,
    assumed_pay,
    company_size,
    has_tag,
)
from jobmart.functions.expressions import literal
from jobmart.functions.text import missing_as_null
from jobmart.models.features import (
    holdout_split,
    term_counts,
    build_hashing_tf,
    text_terms,
    active_feature_indices,
)
from jobmart.models.grouped_ridge import fit_grouped_ridge
from jobmart.models.ridge import fit_ridge
from jobmart.workspace import checkpoint

IMPUTATION_SLOTS = 1 << 22
IMPUTATION_PENALTY = 3.0
PREMIUM_PENALTY = 1.0

# MLlib collects one value per feature at every iteration, so it only suits low-dimensional models.
NARROW_SLOTS = 1 << 16

_STATED = "if(salary_avg > 0 AND salary_avg < double('inf'), salary_avg, NULL) AS stated_salary"
_TRAITS = ("company", "industry", "location", "experience", "education")
_CITY_OR_COUNTY = "^[^市縣]+[市縣]"


def _jobs_with_terms(postings: DataFrame) -> DataFrame:
    """Return each job's `split`, `stated_salary`, rule-based pay (`rule`) and feature `terms`."""
    attribute_exprs = [
        f"concat('{name}=', trim({name}))" for name in (*_TRAITS, "company_size")
    ]
    city_expr = (
        f"concat('city=', regexp_extract(location, {literal(_CITY_OR_COUNTY)}, 0))"
    )
    tags_expr = "transform(split(coalesce(tags, ''), ', '), tag -> concat('tag=', tag))"
    terms_expr = f"array_compact(concat(words, {tags_expr}, array({', '.join(attribute_exprs)}, {city_expr})))"
    jobs = deduplicate_jobs(postings, "row_id", "job_title", *_TRAITS, "tags", _STATED)
    return jobs.withColumns(
        {
            "split": holdout_split("stated_salary"),
            "rule": assumed_pay("experience"),
            "words": text_terms("job_title"),
            "company_size": company_size("company"),
        }
    ).selectExpr("job_id", "split", "stated_salary", "rule", f"{terms_expr} AS terms")


def estimate_pay(
    postings: DataFrame, max_features: int = IMPUTATION_SLOTS
) -> DataFrame:
    """Predict every job's monthly pay from its title, company, attributes and tags.

    The model is fitted on `train` jobs only; `test` jobs are held out for evaluation and `fill`
    jobs get imputed pay. Predictions are clipped to the pay range seen in training. Falls back to
    the rule-based estimate if the training set is empty.
    """
    jobs = checkpoint(_jobs_with_terms(postings))
    train_df = jobs.filter("split = 'train'").selectExpr(
        "*", "ln(stated_salary) AS label"
    )
    num_rows, min_salary, max_salary, label_stddev = train_df.selectExpr(
        "count(*)", "min(stated_salary)", "max(stated_salary)", "stddev_pop(label)"
    ).first()
    if min_salary == max_salary:
        prediction_expr = "rule" if min_salary is None else literal(min_salary)
    else:
        hashing_tf = build_hashing_tf(term_counts(train_df).count(), max_features)
        train_df = hashing_tf.transform(train_df)
        jobs = hashing_tf.transform(jobs)
        if hashing_tf.getNumFeatures() > NARROW_SLOTS:
            jobs = jobs.withColumn(
                "prediction", _fit_with_company_effects(train_df, hashing_tf)
            )
        else:
            # MLlib averages the loss and scales the penalty by the label's standard deviation.
            reg_param = IMPUTATION_PENALTY * label_stddev / num_rows
            regression = LinearRegression(
                regParam=reg_param, standardization=False, solver="l-bfgs"
            )
            jobs = regression.fit(train_df).transform(jobs)
        prediction_expr = f"least(greatest(rint(exp(prediction)), {literal(min_salary)}), {literal(max_salary)})"
    return jobs.selectExpr(
        "job_id", "split", "stated_salary", f"{prediction_expr} AS predicted_salary"
    )


def _fit_with_company_effects(train_df: DataFrame, hashing_tf: HashingTF) -> Column:
    """Fit ridge with partition-local company effects and return the prediction from `features`."""
    company_terms_expr = "filter(terms, term -> startswith(term, 'company=')) AS terms"
    df = train_df.withColumn("slots", active_feature_indices("features"))
    df = hashing_tf.transform(
        df.selectExpr("job_id AS id", "label", "slots", company_terms_expr)
    )
    df = df.select(
        "id",
        "label",
        "slots",
        get(active_feature_indices("features"), 0).alias("group"),
    )
    predict = fit_grouped_ridge(df, hashing_tf.getNumFeatures(), IMPUTATION_PENALTY)
    return predict(active_feature_indices("features"))


def pay_premiums(postings: DataFrame) -> DataFrame:
    """Estimate each attribute's multiplicative `factor` on stated pay, controlling for the others.

    The attributes are remote work, listed company, experience level and industry. The `intercept`
    is the base pay.
    """
    attributes = {
        "is_remote": has_tag("tags", REMOTE_TAG),
        "is_listed": has_tag("tags", LISTED_TAG),
        "experience": missing_as_null("experience"),
        "industry": missing_as_null("industry"),
    }
    terms_expr = """array_compact(array(
        if(is_remote, 'remote', NULL), if(is_listed, 'listed', NULL),
        concat('experience=', experience), concat('industry=', industry)))"""
    jobs = (
        deduplicate_jobs(postings, "row_id", "tags", "experience", "industry", _STATED)
        .filter("stated_salary IS NOT NULL")
        .withColumns(attributes)
        .selectExpr(f"{terms_expr} AS terms", "ln(stated_salary) AS label")
    )
    coefficients = fit_ridge(jobs, PREMIUM_PENALTY)
    return coefficients.selectExpr("term", "rows AS jobs", "exp(coefficient) AS factor")
