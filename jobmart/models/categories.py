"""Predict a job's primary category from its text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from jobmart.analysis.prepare import get_job_tool_sets
from jobmart.functions.expressions import literals
from jobmart.functions.text import UNKNOWN
from jobmart.models.features import holdout_split, text_terms
from jobmart.workspace import checkpoint

NUM_FEATURES = 1 << 15
SMOOTHING = 0.3


def _jobs_with_features(records: DataFrame, num_features: int) -> DataFrame:
    """Return each job's `split`, primary `category` and hashed terms, namespaced by source field."""
    first_category = "get(job_categories, 0)"
    category_expr = f"if({first_category} IN ({literals(['', UNKNOWN])}), NULL, {first_category}) AS category"
    terms_expr = """concat(described, transform(titled, term -> concat('title=', term)),
                      transform(tools, tool -> concat('tool=', tool))) AS terms"""
    jobs = get_job_tool_sets(
        records, "job_title", "job_description", category_expr
    ).withColumns(
        {
            "split": holdout_split("category"),
            "titled": text_terms("job_title"),
            "described": text_terms("job_description"),
        }
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        jobs.selectExpr("job_id", "split", "category", terms_expr)
    ).drop("terms")


def predict_categories(
    records: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Predict each job's first category from its title, description and tools.

    The model is fitted on `train` jobs only; `test` jobs are held out for evaluation and `fill`
    jobs get an imputed category. Predictions are null if the training set is empty. Complement
    naive Bayes trains in a single pass and is robust to class imbalance. All terms are hashed into
    `num_features` buckets.
    """
    jobs = checkpoint(_jobs_with_features(records, num_features))
    train_df = jobs.filter("split = 'train'")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    if not indexer.labels:
        return jobs.selectExpr(
            "job_id", "split", "category", "string(NULL) AS predicted_category"
        )
    model = NaiveBayes(modelType="complement", smoothing=SMOOTHING).fit(
        indexer.transform(train_df)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category"
    )
    predictions = label_converter.setLabels(indexer.labels).transform(
        model.transform(jobs)
    )
    return predictions.selectExpr("job_id", "split", "category", "predicted_category")
