"""Shared input reader used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.analysis.prepare import prepare
from jobmart.sources.tables import read_table


def read_prepared_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all postings and clean them for analysis. Unused columns are pruned from the scan."""
    return prepare(read_table(spark, data_dir, "postings"))
