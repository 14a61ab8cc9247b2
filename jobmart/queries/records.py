"""Queries over enriched records: tools, working conditions, reposts, categories and topics."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.analysis import details, reposts, tools
from jobmart.models.categories import predict_categories
from jobmart.models.segments import segment_jobs
from jobmart.models.topics import fit_topics
from jobmart.queries.inputs import read_prepared_postings
from jobmart.queries.shared_sql import JOBS_SQL, PREPARED_SQL, format_columns
from jobmart.sources.tables import read_table

_ASKED_SQL = f"{JOBS_SQL}, asked AS (SELECT job_id, unnest(tool_set) AS tool FROM jobs)"


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_records")


def tool_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of required tools."""
    return tools.find_tool_pairs(_read_records(spark, data_dir))


TOOL_COOCCURRENCE_SQL = f"""WITH {_ASKED_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY tool) AS n FROM asked)
SELECT a.tool AS tool_a, b.tool AS tool_b, count(*) AS jobs, a.n AS jobs_a, b.n AS jobs_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM asked) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.tool < b.tool
GROUP BY a.tool, b.tool, a.n, b.n"""


def top_tools_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently required tools in each job category."""
    return tools.get_top_tools_by_category(_read_records(spark, data_dir))


TOP_TOOLS_PER_CATEGORY_SQL = f"""WITH {_ASKED_SQL},
filed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n
    FROM (SELECT DISTINCT job_id, unnest(job_categories) AS category FROM jobs)
    WHERE category NOT IN ('', '未知'))
SELECT category, tool,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tool)::INT AS rank,
       count(*) AS jobs, count(*) / n AS share
FROM filed JOIN asked USING (job_id) GROUP BY category, tool, n QUALIFY rank <= 5"""


def frequent_tool_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four tools, with minimum support of five jobs and 1%."""
    return tools.find_frequent_tool_stacks(_read_records(spark, data_dir))


FREQUENT_TOOL_SETS_SQL = f"""WITH RECURSIVE {_ASKED_SQL},
total AS (SELECT count(DISTINCT job_id) AS n FROM asked),
common AS (
    SELECT * FROM asked QUALIFY 100 * count(*) OVER (PARTITION BY tool) >= (SELECT n FROM total)),
stacks(job_id, stack) AS (
    SELECT job_id, [tool] FROM common
    UNION ALL
    SELECT job_id, list_append(stack, tool) FROM stacks JOIN common USING (job_id)
    WHERE len(stack) < 4 AND tool > stack[-1])
SELECT stack AS tools, len(stack)::INT AS set_size, count(*) AS jobs,
       count(*) / (SELECT n FROM total) AS support
FROM stacks GROUP BY stack HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT n FROM total)"""


def similar_jobs_by_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbors for each job by similarity of required tools."""
    return tools.find_similar_jobs(_read_records(spark, data_dir))


def job_segments_by_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into eight segments by their required tools."""
    return segment_jobs(_read_records(spark, data_dir))


def working_conditions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize jobs and stated pay by management duty, shift, remote work, travel and language."""
    return details.summarize_working_conditions(_read_records(spark, data_dir))


_CONDITION_COLUMNS = (
    "management_responsibility, work_shift, remote_work, bt_exp, languages"
)

WORKING_CONDITIONS_SUMMARY_SQL = f"""WITH {JOBS_SQL},
filled AS (
    SELECT stated, {format_columns("if({0} NOT IN ('', 'N/A', '--'), {0}, '未知') AS {0}", _CONDITION_COLUMNS)}
    FROM jobs)
SELECT field, value, count(*) AS jobs, count(*) / (SELECT count(*) FROM filled) AS share,
       avg(stated) AS mean_salary
FROM (UNPIVOT filled ON {_CONDITION_COLUMNS} INTO NAME field VALUE value) GROUP BY field, value"""


def remote_tag_vs_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the postings' remote tag against each job's detail page."""
    return details.cross_check_remote_tags(
        read_prepared_postings(spark, data_dir), _read_records(spark, data_dir)
    )


REMOTE_TAG_VS_DETAIL_SQL = f"""WITH {PREPARED_SQL}, {JOBS_SQL}
SELECT is_remote, if(record_id IS NULL, 'no_record', coalesce(remote_work, '未知')) AS remote_work,
       count(*) AS postings, count(DISTINCT job_id) AS jobs
FROM prepared LEFT JOIN jobs USING (job_id) GROUP BY 1, 2"""


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job IDs that are reposts of the same vacancy."""
    return reposts.repost_groups(_read_records(spark, data_dir))


_REPOST_MATCH_COLUMNS = "company, job_description, job_title, location"

REPOST_GROUPS_SQL = f"""WITH RECURSIVE {JOBS_SQL},
known AS (
    SELECT job_id, {format_columns("if({0} IN ('', 'N/A', '未知'), NULL, {0}) AS {0}", _REPOST_MATCH_COLUMNS)} FROM jobs),
links(job_id, other) AS (
    SELECT a.job_id, b.job_id FROM known a JOIN known b USING (company, job_description)
    UNION
    SELECT a.job_id, b.job_id FROM known a JOIN known b USING (company, job_title, location)),
reached(job_id, origin) AS (
    SELECT job_id, job_id FROM known
    UNION
    SELECT other, origin FROM reached JOIN links USING (job_id) WHERE origin < other)
SELECT job_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY job_id"""


def job_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's primary category from its text, including for unlabeled jobs."""
    return predict_categories(_read_records(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on descriptions and return each job's topic distribution."""
    return fit_topics(_read_records(spark, data_dir)).mixes


def description_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms of each description topic for manual labeling."""
    return fit_topics(_read_records(spark, data_dir)).terms
