"""Example-based and property-based tests for column functions."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.analysis.prepare import prepare
from jobmart.extract.runs import marked_page
from jobmart.functions import categories, text
from jobmart.functions.dates import utc_date, utc_hour
from jobmart.functions.expressions import literals
from jobmart.functions.salary import salary_shape, with_parsed_salary
from jobmart.functions.skills import (
    DESCRIPTION_SKILLS,
    TITLE_SKILLS,
    TITLE_STOP_WORDS,
    clean_title,
    skills_anywhere,
    skills_as_words,
    tool_set,
)
from jobmart.sources.posting_csv import MISSING_TOKENS
from tests import by_hand
from tests.helpers import evaluate_column, collect_rows, table

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(fragments, most):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=most).map("".join)
    return st.lists(text_strategy, min_size=100, max_size=100)


def parse_salaries(spark, texts):
    df = spark.createDataFrame([(value,) for value in texts], "salary string")
    return collect_rows(with_parsed_salary(df).drop("salary"))


def test_parses_salary_examples(spark):
    unparseable = (None, None, None, "無法解析薪資格式")
    examples = {
        **dict.fromkeys([None, "", "待遇面議"], (None, None, None, "無薪資資訊")),
        "月薪40,000~60,000元": (40000, 60000, 50000.0, ""),
        "月薪40,001~60,000元": (40001, 60000, 50000.5, ""),
        "月薪40,000元以上": (40000, None, 40000.0, "最低保證薪資"),
        "月薪40,000~0元": (40000, 0, 40000.0, "最低保證薪資"),
        "月薪４００００元": (40000, None, 40000.0, "最低保證薪資"),
        "年薪600,000~1,200,000元": (50000, 100000, 75000.0, "年薪轉換為月薪"),
        "年薪700,001元以上": (58333, None, 58333.0, "年薪轉換為月薪"),
        "時薪180元": (31680, None, 31680.0, "推估（時薪 × 8小時 × 22天）"),
        "日薪1,500元": (33000, None, 33000.0, "推估（日薪 × 22天）"),
        **dict.fromkeys(
            ["時薪180~200元", "N/A", "月薪1~元", " 月薪1元", "月薪1～2元"], unparseable
        ),
        f"月薪{'9' * 13}元": unparseable,
    }
    assert [tuple(row.values()) for row in parse_salaries(spark, examples)] == list(
        examples.values()
    )


@hypothesis_settings
@given(text_batch_strategy(["0", "7", "５", "123456", ",", "~", "元"], most=5))
def test_salary_parsing_matches_reference(spark, amounts):
    texts = [f"{period}薪{amount}元" for period in "月年時日週" for amount in amounts]
    assert parse_salaries(spark, texts) == [by_hand.salary(value) for value in texts]


@hypothesis_settings
@given(
    text_batch_strategy(
        [*DESCRIPTION_SKILLS, *" ,\n_1r中²𠀀🚀" * 4, "sql", "asp-net"], most=8
    )
)
def test_skill_extraction_matches_reference(spark, texts):
    for function, whole_words in ((skills_anywhere, False), (skills_as_words, True)):
        expected = [by_hand.skills([value], whole_words) for value in texts]
        assert evaluate_column(spark, texts, function) == expected


@hypothesis_settings
@given(
    text_batch_strategy([*"\\'\"%_\n\r\0u0中", "${spark.master}", "--", "/*"], most=6)
)
def test_sql_literals_round_trip_special_characters(spark, texts):
    assert spark.range(1).selectExpr(f"array({literals(texts)})").first()[0] == texts


EXAMPLES = {
    skills_as_words: {
        "Python, sql SQL; R": ["Python", "R", "SQL", "sql"],
        "熟悉Python and SQL": ["SQL"],
        "R server": [],
        "JavaScript Java": ["Java", "JavaScript"],
        "aspxnet": [],
        "𠀀Java": [],
        None: [],
    },
    skills_anywhere: {
        "熟悉Python and SQL": ["Python", "SQL"],
        "R server": ["R", "r"],
        "MySQL": ["MySQL"],
        "aspxnet asp\nnet": ["aspxnet"],
        None: [],
    },
    clean_title: {
        "Senior Data Engineer (ETL/Python)": "senior data  (etl/python)",
        "Digital Git AI 工程師": "digal g ",
        "HTML / PHP": "ht / ",
        "AI\u3000Engineer": "",
        "iitt": "it",
    },
    text.stripped: {"\u3000\xa0\t a b\n\x85": "a b", " ": "", None: None},
    text.missing_as_null: {"": None, "N/A": None, "N/A ": "N/A ", "--": "--"},
    text.job_id_from_link: {
        "https://board.example/job/08a_b-x?from=list": "08a_b",
        "/job/?next=/job/職缺1": "職缺1",
        "/go?to=%2Fjob%2Fx": "N/A",
        None: "N/A",
    },
    text.category_code: {
        "a=1&jobcat=2007001022": "1022",
        "jobcat=077": "077",
        None: "nown",
    },
    salary_shape: {"時薪1,900~２５０元": "時薪#~#元", "月薪 1 元": "月薪 # 元"},
    categories.assumed_pay: {
        **dict.fromkeys(["經歷不拘", "9年以上", "3年以上 ", None], 50000),
        **dict.fromkeys(["1年以上", "2年以上", "3年以上"], 57000),
        **dict.fromkeys(["4年以上", "5年以上"], 60000),
        **dict.fromkeys(["6年以上", "7年以上", "8年以上", "10年以上"], 65000),
    },
    categories.level_rank: {"經歷不拘": 1, "10年以上": 10, "9年以上": None, None: None},
    categories.company_size: {
        "範例科技": "大型",
        "範例工作室": "中小型",
        None: "中小型",
    },
    marked_page: {
        ' {"x": [], "last_page": 7}\n': 7,
        '{"last_page": 5000000000}': 5000000000,
        **dict.fromkeys(
            [None, "", "7", "null", "{}", '{"last_page": 7', "{'last_page': 7}"], 1
        ),
        **dict.fromkeys(
            ['{"last_page": 7.0}', '{"last_page": "7"}', '{"last_page": true}'], 1
        ),
        **dict.fromkeys(
            ['{"last_page": 7},{}', '[{"last_page": 7}]', '{"last_page": 7}]'], 1
        ),
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_examples(spark, function):
    examples = EXAMPLES[function]
    assert dict(zip(examples, evaluate_column(spark, examples, function))) == examples


def test_imputed_pay_can_be_overridden_per_level(spark):
    rows = [{"experience": level} for level in ("1年以上", "2年以上", None)]
    prepared = prepare(
        table(spark, "postings", rows), {"經歷不拘": 41000, "1年以上": 45000.5}
    )
    assert [row.salary_avg for row in prepared.collect()] == [45000.5, 57000, 41000]


def test_array_functions(spark):
    arrays = [None, [], [None], ["SQL", None, " sql\u3000", "", "--", " Git "]]

    def evaluate(function):
        return evaluate_column(spark, arrays, function, "array<string>")

    assert evaluate(text.joined_tags) == ["N/A", "N/A", "N/A", "SQL, sql, , --, Git"]
    assert evaluate(text.joined_list) == [None, "", "", "SQL, sql\u3000,,--, Git "]
    assert evaluate(tool_set) == [[], [], [], ["git", "sql", "sql\u3000"]]


def test_dates_and_hours_use_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=UTC) for year in (1969, 2025)
    ]
    dates = evaluate_column(spark, timestamps, utc_date, "timestamp")
    hours = evaluate_column(spark, timestamps, utc_hour, "timestamp")
    assert dates == [date(1969, 12, 31), date(2025, 12, 31)]
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_word_lists_match_reference():
    assert list(DESCRIPTION_SKILLS) == by_hand.DESCRIPTION_SKILLS
    assert list(TITLE_SKILLS) == by_hand.TITLE_SKILLS
    assert list(TITLE_STOP_WORDS) == by_hand.TITLE_STOP_WORDS
    assert list(MISSING_TOKENS) == by_hand.MISSING_TOKENS


def test_marked_page_handles_nan_and_overflow(spark):
    markers = {
        '{"last_page": 7, "x": NaN}': 1,
        '{"last_page": 99999999999999999999}': 2**63 - 1,
        '{"last_page": -99999999999999999999}': 1 - 2**63,
        '{"last_page": "99999999999999999999"}': 1,
        '{"last_page": 1e30}': 1,
    }
    assert evaluate_column(spark, markers, marked_page) == list(markers.values())
