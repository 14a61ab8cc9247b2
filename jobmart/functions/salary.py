"""Parse salary strings and normalize them to monthly amounts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literal, literals
from jobmart.functions.text import FULL_WIDTH_DIGITS

HOURS_PER_DAY = 8
DAYS_PER_MONTH = 22
MONTHS_PER_YEAR = 12


class PayPeriod(NamedTuple):
    """A pay period and its conversion factors. The monthly amount is `amount * times // per`."""

    word: str
    note: str
    times: int = 1
    per: int = 1
    ranges: bool = False


# The job board's labels for monthly, yearly, hourly and daily pay, with their `salary_note` values.
MONTHLY = PayPeriod("月薪", "", ranges=True)
PAY_PERIODS = (
    MONTHLY,
    PayPeriod("年薪", "年薪轉換為月薪", per=MONTHS_PER_YEAR, ranges=True),
    PayPeriod(
        "時薪", "推估（時薪 × 8小時 × 22天）", times=HOURS_PER_DAY * DAYS_PER_MONTH
    ),
    PayPeriod("日薪", "推估（日薪 × 22天）", times=DAYS_PER_MONTH),
)
NEGOTIABLE = "待遇面議"
NOTE_NOT_STATED = "無薪資資訊"
NOTE_MINIMUM_ONLY = "最低保證薪資"
NOTE_UNPARSEABLE = "無法解析薪資格式"

_AMOUNT_PATTERN = f"[0-9{FULL_WIDTH_DIGITS}]{{1,12}}"
_SALARY_PATTERN = "^(?:{})(?=元)".format(
    "|".join(
        f"{p.word}{_AMOUNT_PATTERN}" + (f"(?:~{_AMOUNT_PATTERN})?" if p.ranges else "")
        for p in PAY_PERIODS
    )
)


def _build_period_case(attribute: str) -> str:
    branches = (
        f"WHEN {literal(p.word)} THEN {literal(getattr(p, attribute))}"
        for p in PAY_PERIODS
    )
    return f"CASE _period {' '.join(branches)} END"


def with_parsed_salary(df: DataFrame, text: str = "salary") -> DataFrame:
    """Add `salary_min`, `salary_max`, `salary_avg` and `salary_note` from a trimmed salary string.

    The string must start with a salary such as 月薪40,000~60,000元; trailing text is ignored.
    Amounts are converted to monthly integers before averaging. A maximum of 0 counts as missing.
    """
    to_monthly_sql = f"* {_build_period_case('times')} div {_build_period_case('per')}"
    digits_sql = (
        f"translate(substr(_quote, 3), {literal(FULL_WIDTH_DIGITS)}, '0123456789')"
    )
    note_sql = f"""
        CASE WHEN coalesce({text}, '') IN ({literals(["", NEGOTIABLE])})
                  THEN {literal(NOTE_NOT_STATED)}
             WHEN _period = {literal(MONTHLY.word)} AND coalesce(salary_max, 0) = 0
                  THEN {literal(NOTE_MINIMUM_ONLY)}
             ELSE coalesce({_build_period_case("note")}, {literal(NOTE_UNPARSEABLE)})
        END"""
    steps = (
        {
            "_quote": f"regexp_extract(replace({text}, ','), {literal(_SALARY_PATTERN)}, 0)"
        },
        {
            "_period": "left(_quote, 2)",
            "_amounts": f"if(_quote <> '', split({digits_sql}, '~'), NULL)",
        },
        {
            "salary_min": f"bigint(get(_amounts, 0)) {to_monthly_sql}",
            "salary_max": f"bigint(get(_amounts, 1)) {to_monthly_sql}",
        },
        {
            "salary_avg": "if(salary_max > 0, (salary_min + salary_max) / 2, double(salary_min))",
            "salary_note": note_sql,
        },
    )
    for step in steps:
        df = df.withColumns({name: expr(sql) for name, sql in step.items()})
    return df.drop("_quote", "_period", "_amounts")


def is_unparseable_salary(text: str) -> Column:
    """Return a predicate for trimmed strings that state a salary in an unsupported format."""
    is_stated = f"{text} NOT IN ({literals(['', NEGOTIABLE])})"
    return expr(
        f"{is_stated} AND replace({text}, ',') NOT RLIKE {literal(_SALARY_PATTERN)}"
    )


def salary_shape(text: str) -> Column:
    """Replace each number with `#`, so 時薪190~250元 becomes 時薪#~#元."""
    return expr(
        f"regexp_replace(replace({text}, ','), '[0-9{FULL_WIDTH_DIGITS}]+', '#')"
    )


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs({value}) < double('inf'), {value}, NULL)")
