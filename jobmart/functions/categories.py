"""Column functions for experience levels, tag flags and company size categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literal, literals

# The job board's experience levels in ascending order, mapped to the monthly pay imputed for
# postings without a salary. The board has no nine-year level.
IMPUTED_PAY_BY_LEVEL = {
    "經歷不拘": 50000,
    "1年以上": 57000,
    "2年以上": 57000,
    "3年以上": 57000,
    "4年以上": 60000,
    "5年以上": 60000,
    "6年以上": 65000,
    "7年以上": 65000,
    "8年以上": 65000,
    "10年以上": 65000,
}
EXPERIENCE_LEVELS = tuple(IMPUTED_PAY_BY_LEVEL)

# Tags for remote work and publicly listed companies.
REMOTE_TAG = "遠端工作"
LISTED_TAG = "上市上櫃"

# Name keywords that suggest a large company, and the two size categories.
LARGE_COMPANY_WORDS = ("國際", "集團", "股份", "科技", "電子")
LARGE = "大型"
SMALL_OR_MEDIUM = "中小型"


def experience_level(experience: str) -> Column:
    """Return the value if it exactly matches a known experience level, otherwise null."""
    return expr(
        f"if({experience} IN ({literals(EXPERIENCE_LEVELS)}), {experience}, NULL)"
    )


def level_rank(experience: str) -> Column:
    """Return the 1-based rank of an experience level, or null if it is unrecognized."""
    return expr(
        f"int(nullif(array_position(array({literals(EXPERIENCE_LEVELS)}), {experience}), 0))"
    )


def assumed_pay(
    experience: str, by_level: Mapping[str, float] = IMPUTED_PAY_BY_LEVEL
) -> Column:
    """Impute monthly pay from the experience level. Unknown values use the lowest level."""
    pay = {**IMPUTED_PAY_BY_LEVEL, **by_level}
    when_clauses = " ".join(
        f"WHEN {literal(level)} THEN {literal(pay[level])}" for level in pay
    )
    return expr(
        f"double(CASE {experience} {when_clauses} ELSE {literal(pay[EXPERIENCE_LEVELS[0]])} END)"
    )


def has_tag(tags: str, tag: str) -> Column:
    """Check whether the concatenated tags contain `tag` as a substring. Never returns null."""
    return expr(f"{tags} IS NOT NULL AND contains({tags}, {literal(tag)})")


def company_size(company: str) -> Column:
    """Infer company size from keywords in its name. A missing name counts as small or medium."""
    is_large = " OR ".join(
        f"contains({company}, {literal(word)})" for word in LARGE_COMPANY_WORDS
    )
    return expr(f"if({is_large}, {literal(LARGE)}, {literal(SMALL_OR_MEDIUM)})")
