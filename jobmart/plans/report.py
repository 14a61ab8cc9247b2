"""Reporting job: compute the data for each market report panel from postings files."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobmart.analysis import counts, pay, title_skills
from jobmart.analysis.prepare import prepare
from jobmart.functions.expressions import literal
from jobmart.operators.shaping import union_all
from jobmart.plans.load import load_records
from jobmart.sources.files import write_table
from jobmart.sources.versions import new_version
from jobmart.workspace import checkpoint, run_concurrently


class Panel(NamedTuple):
    """A report panel: the function that computes it from prepared postings, and its key columns."""

    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


# These panels share pre-aggregated pay counts to avoid scanning the postings once per panel.
_PAY_PANELS = {
    "salary_box_by_experience": Panel(pay.box_by_experience, ("experience",)),
    "salary_box_by_remote": Panel(pay.box_by_remote, ("is_remote",)),
    "salary_histogram": Panel(pay.salary_histogram, ("bin",)),
    "salary_density": Panel(pay.salary_density, ("point",)),
    "industry_salary": Panel(pay.industry_salary, ("industry",)),
}
PANELS = _PAY_PANELS | {
    "location_salary": Panel(pay.location_salary, ("location",)),
    "top_title_skills": Panel(title_skills.top_skills, ("skill",)),
    "remote_title_skills": Panel(title_skills.remote_skills, ("skill",)),
    "skills_by_experience": Panel(
        title_skills.skills_by_experience, ("experience", "skill")
    ),
    "skills_by_education": Panel(
        title_skills.skills_by_education, ("education", "skill")
    ),
    "skill_salary": Panel(title_skills.skill_salary, ("skill",)),
    "remote_by_education": Panel(counts.remote_by_education, ("education",)),
    "remote_by_industry": Panel(counts.remote_by_industry, ("industry",)),
    "pivot_industry_experience": Panel(counts.industry_by_experience, ("industry",)),
    "pivot_experience_remote": Panel(counts.experience_by_remote, ("experience",)),
    "top_industries": Panel(counts.top_industries, ("industry",)),
    "experience_counts": Panel(counts.experience_counts, ("experience",)),
    "remote_counts": Panel(counts.remote_counts, ("is_remote",)),
    "null_profile": Panel(counts.null_profile, ("column_name",)),
}
OVERVIEW = {"row_counts": counts.row_counts, "first_titles": counts.first_titles}

# A single numeric sort key that orders records by file, then by position within the file.
_FILE_ORDER = f"CAST(file_id AS decimal(19)) * {2**31} + record_no"


def report(files: DataFrame, output: str) -> DataFrame:
    """Write one table per panel to a new version of `output`, and return them all in long format.

    The version also contains the loaded records, bad records, row counts and first titles.
    The result has one row per `panel`, `item` (the key values joined by `|`) and `measure`.
    """
    spark = files.sparkSession
    builders = {name: panel.compute for name, panel in PANELS.items()} | OVERVIEW
    with new_version(spark, output) as path:
        prepared = prepare(
            load_records(files, path).withColumn("row_id", expr(_FILE_ORDER))
        )
        pay_counts = checkpoint(pay.count_postings_by_pay(prepared))

        def materialize(name: str) -> DataFrame:
            compute = builders[name]
            table = (
                compute(pay_counts, weight="postings")
                if name in _PAY_PANELS
                else compute(prepared)
            )
            return write_table(table, f"{path}/{name}")

        tables = dict(
            zip(
                builders,
                run_concurrently(
                    spark, [partial(materialize, name) for name in builders]
                ),
            )
        )
    return union_all(
        _unpivot_panel(name, tables[name], panel.keys) for name, panel in PANELS.items()
    )


def _unpivot_panel(name: str, table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    keys_sql = ", ".join(f"coalesce(string({key}), '')" for key in keys)
    measures = [f"{literal(c)}, double({c})" for c in table.columns if c not in keys]
    return table.selectExpr(
        f"{literal(name)} AS panel",
        f"concat_ws('|', {keys_sql}) AS item",
        f"stack({len(measures)}, {', '.join(measures)}) AS (measure, value)",
    )
