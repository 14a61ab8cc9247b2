"""DuckDB SQL fragments shared by several queries.

Rules are duplicated here rather than imported, so the SQL also validates the Spark constants.
"""

WORD = r"[\p{L}\p{N}_]"
SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

LIST_TEXTS_SQL = """job_title, company, industry, location, experience, education, salary,
    salary_note, tags, update_date, source_url"""
DETAIL_TEXTS_SQL = """job_description, job_categories, management_responsibility, work_shift,
    remote_work, bt_exp, languages, tools, work_skills, other_conditions"""


def format_columns(template: str, columns: str) -> str:
    """Apply `template` to each comma-separated column name and join the results with commas."""
    return ", ".join(template.format(name.strip()) for name in columns.split(","))


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def null_if_missing(text: str) -> str:
    """Build SQL that converts empty strings and 'N/A' to null."""
    return f"nullif(nullif({text}, ''), 'N/A')"


def join_non_null(items: str, separator: str = ",") -> str:
    """Build SQL that joins non-null items into a string, yielding null only for a null list."""
    concat_expr = f"coalesce(list_aggregate({items}, 'string_agg', '{separator}'), '')"
    return f"CASE WHEN {items} IS NOT NULL THEN {concat_expr} END"


def category(url: str) -> str:
    """Build SQL that extracts the short category code from a URL."""
    return f"right(coalesce(nullif(regexp_extract({url}, 'jobcat=({WORD}+)', 1), ''), 'nown'), 4)"


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


LEVELS_SQL = """levels(experience, level_rank, assumed) AS (VALUES
    ('經歷不拘', 1, 50000), ('1年以上', 2, 57000), ('2年以上', 3, 57000), ('3年以上', 4, 57000),
    ('4年以上', 5, 60000), ('5年以上', 6, 60000), ('6年以上', 7, 65000), ('7年以上', 8, 65000),
    ('8年以上', 9, 65000), ('10年以上', 10, 65000))"""

PREPARED_SQL = f"""{LEVELS_SQL},
prepared AS (
    SELECT p.* REPLACE (
               {format_columns(null_if_missing("p.{0}") + " AS {0}", LIST_TEXTS_SQL.replace("experience", "job_id"))},
               l.experience AS experience),
           l.level_rank,
           CASE WHEN isfinite(salary_avg) THEN salary_avg END AS stated,
           coalesce(stated, l.assumed, 50000) AS pay,
           coalesce(contains(p.tags, '遠端工作'), false) AS is_remote,
           coalesce(contains(p.tags, '上市上櫃'), false) AS is_listed,
           if(regexp_matches(p.company, '國際|集團|股份|科技|電子'), '大型', '中小型') AS company_size
    FROM postings p LEFT JOIN levels l ON p.experience = l.experience)"""

CARDS_SQL = f"""cards AS (
    SELECT DISTINCT ON (card_id) *,
           coalesce(nullif(regexp_extract(href, '/job/({WORD}+)', 1), ''), 'N/A') AS job_id
    FROM job_cards)"""

JOBS_SQL = """jobs AS (
    SELECT *, list_sort(list_distinct(list_filter(
                  list_transform(coalesce(tools, []), lambda t: lower(trim(t, ' '))),
                  lambda t: t NOT IN ('', '--', '不拘')))) AS tool_set,
           CASE WHEN isfinite(salary_avg) THEN salary_avg END AS stated
    FROM job_records WHERE job_id NOT IN ('', 'N/A')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY record_id) = 1)"""
