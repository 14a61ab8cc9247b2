"""Load postings CSV files into a typed table."""

from pyspark.sql import DataFrame

from jobmart.sources.files import write_files, write_table
from jobmart.sources.posting_csv import bad_records, good_records, split_records
from jobmart.sources.versions import new_version


def load_records(files: DataFrame, path: str) -> DataFrame:
    """Parse `files` once into `PATH/records` and return the valid records from that table.

    Bad records have a `reason` there, and are also written to `PATH/bad_records` with their raw text.
    """
    records = write_table(split_records(files), f"{path}/records")
    write_files(bad_records(records), f"{path}/bad_records")
    return good_records(records)


def load_postings(files: DataFrame, output: str) -> DataFrame:
    """Load `files` into a new version of `output`, and return the valid records."""
    with new_version(files.sparkSession, output) as path:
        return load_records(files, path)
