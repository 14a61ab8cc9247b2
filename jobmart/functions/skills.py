"""Extract skills from job descriptions, titles and tool lists."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literal, literals
from jobmart.functions.text import ANY, BLANK, WHITE_SPACE, WORD_CHARACTER

# Skills to match in descriptions. If two match at the same position, the first listed is used.
DESCRIPTION_SKILLS = tuple(
    "MySQL, PostgreSQL, MS SQL, MongoDB, Redis, AWS, GCP, Cloud SQL, CI/CD, IaC, GDPR, ASP.NET, "
    "MVC, C#, SQL, SAP, S/4 HANA, JavaScript, Python, Java, Docker, Kubernetes, Hadoop, Spark, "
    "Kafka, Airflow, Talend, Luigi, Tableau, Power BI, Looker, Scala, R, Pandas, NumPy, "
    "Terraform, Helm, Jenkins, Elasticsearch, Snowflake, Databricks".split(", ")
)

# Skills to match in titles. The first five are the core skills.
TITLE_SKILLS = tuple(
    "python, sql, etl, big data, hadoop, spark, aws, gcp, azure, machine learning, llm, mongodb, "
    "mysql, pandas, tableau, docker, kubernetes, data analysis, cloud, power bi, tensorflow, "
    "pytorch".split(", ")
)
CORE_SKILLS = TITLE_SKILLS[:5]

# Role and seniority words to remove from titles. "ai" plus one trailing space is also removed.
TITLE_STOP_WORDS = tuple(
    "工程師 資料 數據 analyst engineer scientist developer 人工智慧 機器學習 資深 主任 專案 管理 "
    "系統 技術 資訊 研發 助理 中心 維運 應屆 新鮮人 應用 軟體 it php ml".split()
)

# Java lookbehinds use whole code points only if the pattern contains one above U+FFFF.
_NO_WORD_BEFORE = f"(?<![{WORD_CHARACTER}\U00020000])"
_NO_WORD_AFTER = f"(?!{WORD_CHARACTER})"
_R_INSIDE_A_WORD = f"{WORD_CHARACTER}[rR]{WORD_CHARACTER}"


def _build_first_char_lookahead(terms: Sequence[str]) -> str:
    """Build a regex prefix that ignores case and quickly skips positions where no term can start."""
    first_chars = sorted({re.escape(term[0].lower()) for term in terms})
    return f"(?iu)(?=[{''.join(first_chars)}])"


def _extract_matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def _union_arrays(arrays: Sequence[str]) -> Column:
    return expr(f"sort_array(array_distinct(concat({', '.join(arrays)})))")


def skills_anywhere(*texts: str, terms: Sequence[str] = DESCRIPTION_SKILLS) -> Column:
    """Return the sorted, distinct skills matched as substrings, in their original spelling.

    This suits Chinese, which puts no spaces around English terms, but causes false positives:
    any otherwise unmatched letter r counts as R. A dot in a term matches anything but a newline.
    """
    alternatives = "|".join(re.escape(term).replace(r"\.", r"[^\n]") for term in terms)
    return _union_arrays(
        [
            _extract_matches(
                text, f"{_build_first_char_lookahead(terms)}(?:{alternatives})"
            )
            for text in texts
        ]
    )


def skills_as_words(*texts: str, terms: Sequence[str] = DESCRIPTION_SKILLS) -> Column:
    """Return the sorted, distinct skills matched as whole words, in their original spelling.

    A standalone R is ignored if the same text has an r in the middle of any word.
    """
    alternatives = "|".join(map(re.escape, terms))
    pattern = f"{_build_first_char_lookahead(terms)}{_NO_WORD_BEFORE}(?:{alternatives}){_NO_WORD_AFTER}"

    def extract_unambiguous(text: str) -> str:
        ambiguous_terms = (
            f"if({text} RLIKE {literal(_R_INSIDE_A_WORD)}, array('r', 'R'), array())"
        )
        return f"array_except({_extract_matches(text, pattern)}, {ambiguous_terms})"

    return _union_arrays([extract_unambiguous(text) for text in texts])


def clean_title(title: str) -> Column:
    """Lowercase the title and remove stop words, including those inside other words."""
    stop_words = "|".join([*TITLE_STOP_WORDS, f"ai[{WHITE_SPACE}]"])
    return expr(f"regexp_replace(lower({title}), {literal(stop_words)}, '')")


def tool_set(tools: str) -> Column:
    """Return sorted, distinct, lowercase tool names without placeholders. Never returns null."""
    names = f"transform(coalesce({tools}, array()), tool -> lower(trim(coalesce(tool, ''))))"
    return expr(
        f"sort_array(array_except({names}, array({literals(['', BLANK, ANY])})))"
    )
