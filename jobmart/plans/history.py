"""Change history table, which tracks the updates that insert-only stores discard."""

from pyspark.sql import DataFrame

from jobmart.analysis.history import build_change_history
from jobmart.analysis.prepare import prepare
from jobmart.sources.files import write_table
from jobmart.sources.versions import new_version


def record_history(postings: DataFrame, output: str) -> DataFrame:
    """Write each job's title and salary change history to `history` in a new version of `output`."""
    with new_version(postings.sparkSession, output) as path:
        return write_table(build_change_history(prepare(postings)), f"{path}/history")
