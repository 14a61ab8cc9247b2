"""Clean text, handle missing values and extract identifiers from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literal, literals

# The placeholder for a field absent from a search result, and the values treated as missing.
NOT_AVAILABLE = "N/A"
MISSING_VALUES = ("", NOT_AVAILABLE)

# The job board's own placeholders: unknown, none, any, and left blank.
UNKNOWN = "未知"
NONE = "無"
ANY = "不拘"
BLANK = "--"

# All Unicode whitespace characters. Spark's `trim` and Java's `\s` cover only a few of them.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WORD_CHARACTER = r"[\p{L}\p{N}_]"

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
CATEGORY_CODE_LENGTH = 4


def stripped(text: str, default: str | None = None) -> Column:
    """Trim leading and trailing Unicode whitespace, and replace null with `default`."""
    trimmed = f"btrim({text}, {literal(WHITE_SPACE)})"
    return expr(
        trimmed if default is None else f"coalesce({trimmed}, {literal(default)})"
    )


def is_present(text: str) -> Column:
    """Check that a value is not null, empty or `N/A`. Supports Parquet predicate pushdown."""
    return expr(f"{text} NOT IN ({literals(MISSING_VALUES)})")


def missing_as_null(text: str) -> Column:
    """Replace empty and `N/A` values with null. The job board's own placeholders are preserved."""
    return expr(f"if({text} IN ({literals(MISSING_VALUES)}), NULL, {text})")


def fill_missing_with_na(text: str) -> Column:
    """Replace missing values with `N/A` so that all missing IDs share one key."""
    return expr(f"if({text} <> '', {text}, {literal(NOT_AVAILABLE)})")


def _extract_word_after(prefix: str, text: str, default: str) -> str:
    word = f"regexp_extract({text}, {literal(f'{prefix}({WORD_CHARACTER}+)')})"
    return f"coalesce(nullif({word}, ''), {literal(default)})"


def job_id_from_link(href: str) -> Column:
    """Extract the ID from a `/job/ID` link, defaulting to `N/A`."""
    return expr(_extract_word_after("/job/", href, NOT_AVAILABLE))


def category_code(url: str) -> Column:
    """Return the last four characters of a URL's `jobcat=` code, or of "unknown" if it is absent."""
    return expr(
        f"right({_extract_word_after('jobcat=', url, 'unknown')}, {CATEGORY_CODE_LENGTH})"
    )


def output_name(base_name: str, suffix: str = "''") -> Column:
    """Build the file name `BASE_jobcat_CODE_YYYYMMDD.csv` from `jobcat_short` and `run_date`."""
    run_date = "date_format(run_date, 'yyyyMMdd')"
    stem = f"replace({base_name}, '.csv'), '_jobcat_', jobcat_short, '_', {run_date}"
    return expr(f"concat({stem}, {suffix}, '.csv')")


def joined_tags(tags: str) -> Column:
    """Join a job card's trimmed tags with commas, or return `N/A` if it has none."""
    joined = f"array_join(transform({tags}, tag -> btrim(tag, {literal(WHITE_SPACE)})), ', ')"
    return expr(
        f"if(exists({tags}, tag -> tag IS NOT NULL), {joined}, {literal(NOT_AVAILABLE)})"
    )


def joined_list(items: str) -> Column:
    """Join an array into one CSV field. Null elements are skipped and a null array stays null."""
    return expr(f"array_join({items}, ',')")
