"""Small test tables of edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from jobmart.schemas import LIST_COLUMNS
from tests.pages import CHALLENGE_PAGE, card, dates, detail, page, render_list_row

START = datetime(2025, 12, 30, 22, 40, 0, 250, tzinfo=UTC)
MISSING = [None, "", "N/A"]
IDS = ["hot"] * 8 + ["007", "7", "Ab", "ab", "職缺_1", *(f"j{n}" for n in range(14))]
PAY = [None] * 4 + [
    float("nan"),
    float("inf"),
    -5.0,
    0.0,
    9e6,
    40000.0,
    40000.5,
    40010.0,
    57000.0,
]
SALARIES = [
    *MISSING,
    *(
        " ",
        "待遇面議",
        "待遇,面議",
        "月薪40,000~60,000元",
        "\u3000月薪４０,０００元以上\xa0",
    ),
    *(
        "月薪5~0元",
        "月薪9~3元",
        "年薪700,001~11元",
        "時薪180元",
        "時薪180~200元",
        "日薪1,500元",
    ),
    *(
        "月薪1234567890123元",
        "時薪999999999999元",
        "月薪1～2元",
        "月薪1~元",
        "約月薪1元",
    ),
]
TITLES = [
    *MISSING,
    *(
        "Senior Data Engineer (ETL/Python)",
        "MySQL DBA",
        "Big 資料Data 顧問",
        "pyAI\u3000thon",
    ),
    *(
        "Digital Git AI 工程師",
        'HADOOP, "Spark"\n🚀',
        "c++ ${x} it's",
        "sitql",
        "Cloud AWS GCP",
    ),
]
TEXTS = [
    *MISSING,
    *(
        "未知",
        "Python, sql SQL; R",
        "熟悉Python and MS SQL",
        "R server",
        "aspxnet ASP.NET C#",
    ),
    *(
        "𠀀Java Scala𠀀 Cloud SQLx",
        ' "quoted", \\ back\\"slash\r\nline\n',
        "#hash\ttab\rreturn",
    ),
]
TOOLS = [
    None,
    "",
    "--",
    "不拘",
    "SQL",
    " sql ",
    "Python",
    "Git",
    "a, b",
    "Go\t",
    "😀",
    "ｚ",
]
MARKERS = [
    *(None, "", "{}", '{"last_page": 3}', '{"last_page": ', '{"last_page": "4"}'),
    *(
        '{"last_page": 4.0}',
        '{"last_page": 4} x',
        '[{"last_page": 4}]',
        '{"last_page": 99}',
    ),
]

ODD_LIST_PAGES = [
    None,
    "",
    CHALLENGE_PAGE,
    page(card("j1"), title=" Just a moment&#46;.. please"),
    page(card("j2"), title="just a moment..."),
    "<!-- <title>Just a moment...</title> -->" + page(card("j3") + "Just a moment..."),
    page(
        f"<!-- {card('x')} --><script>s = '{card('y')}'</script><style>{dates('1')}</style>"
    ),
    page(
        '<div class="info-container-ad"></div><div title="class=info-container"></div>'
    ),
    page(
        "<DIV CLASS=info-container></DIV><div id='>' class='a\ninfo-container'>1 < 2</div>"
    ),
    page(
        '<i title="<div class=info-container>"></i><div class="x" class="info-container"></div>'
    ),
    page(
        card("j4", "&nbsp;R&amp;D<br>組<b>長</b><!-- x -->\u3000", "", tags=["", " a "])
        + dates("")
    ),
    page(card("") + card("?next=/job/j5") + dates("1/1", "1/2", "1/3")),
    page(card("j6", "<span>open") + "</p>" + card("j7")),
    page(card("j8") + card("j9", "cut here"))[:-125],
    page("".join(card(f"n{n}") for n in range(10)) + dates(*"123456789")),
]
ODD_DETAIL_PAGES = [
    None,
    CHALLENGE_PAGE,
    page("<h1>closed</h1>"),
    detail("&nbsp; "),
    detail("未知"),
    page(
        '<h2>工作<b>內容</b></h2><hr><p class="job-description__content--wide">second</p>'
    ),
    page('<p class="job-description__content--a">early</p><h2>工作內容</h2>'),
    page(
        '<h2>工作內容</h2><div><p class="job-description__content--a">nephew</p></div>'
    ),
    page(
        '<div class="job-description__content"><div><p>third</p></div><p>no</p></div>'
    ),
    detail(
        "a<br/>b &lt; R",
        render_list_row("管理責任", '<div class="t3">no</div>')
        + render_list_row("職務管理責任：", '<div class="mb-0 t3"> </div>')
        + render_list_row("上班時段", '<div class="t3 mb-0">日班<div>夜班</div></div>')
        + '<div class="category-item"><div class="v-popper"><u>甲</u><u>甲</u></div></div>',
        render_list_row("語文條件", "none")
        + render_list_row("語文條件", "<u></u><u>英文</u>")
        + render_list_row("遠端工作", '<div class="t3 mb-0">wrong table</div>')
        + '<a class="tools">x</a><a class="tools"><u>Git</u><u>y</u></a>'
        + '<a class="skills"><u></u></a>',
        other="",
    ),
    page('<p class="job-description__content">熟悉 SQL</p><a class="tools"><u>cut')[
        :-14
    ],
]

HEADER = ",".join(LIST_COLUMNS)
ODD_FILES = [
    None,
    "",
    "\ufeff",
    "\r\n\n",
    "step,seconds\n1,2\n",
    "\ufeff" + HEADER + "\r\n",
    '\n"job_id",memo,job_id,,tags\nj1,a,b,,"x, ""y""\r\nz"\n\n007,,,,NA\n N/A,,,,\\\n',
    'job_id\n""\n \nj2\n"j3"x\nj"4\n"j5""',
    "job_id,salary_avg\r\nj1,1\r\nj2,-2.5\r\nj3,1e3\r\nj4, 4\r\nj5,nan\r\nj6\r\nj7,1,\r\nj8,約五萬",
    'job_id,salary_min,salary\nhot,"4,0",\nhot,"5\n",\nhot,5.0,"月薪48,0\nj1,1,a\n',
]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return START + timedelta(minutes=25 * rng.randrange(70))


def _random_list_fields(rng):
    return {
        "job_title": rng.choice(TITLES),
        "job_id": rng.choice([*IDS, *MISSING, "ab "]),
        "company": rng.choice(
            [*MISSING, "甲科技", "甲科技", "甲科技 ", "乙工作室", "未知"]
        ),
        "industry": rng.choice([*MISSING, "--", "😀", "ｚ", *"ABCDEFGHIJK"]),
        "location": rng.choice([*MISSING, "北市", "北市東區", "😀", "ｚ"]),
        "experience": rng.choice(
            [*MISSING, "經歷不拘", "1年以上", "9年以上", "10年以上", "5年以上 "]
        ),
        "education": rng.choice([*MISSING, "大學", "碩士"]),
        "salary": rng.choice(SALARIES[:6]),
        "salary_min": rng.choice(PAY),
        "salary_max": rng.choice(PAY),
        "salary_avg": rng.choice(PAY),
        "salary_note": rng.choice(MISSING),
        "tags": rng.choice([*MISSING, "可遠端工作", "上市上櫃, 遠端工作", "近車站"]),
        "update_date": rng.choice([*MISSING, "1/02"]),
        "source_url": rng.choice(
            [
                *MISSING,
                "s?jobcat=077&page=1",
                "s?jobcat=077&page=22",
                "s?jobcat=90012&page=1\n",
            ]
        ),
    }


def _random_detail_fields(rng):
    def random_array(items):
        return rng.choice(
            [None, [], *(rng.choices(items, k=size) for size in range(1, 8))]
        )

    condition_columns = (
        "management_responsibility",
        "work_shift",
        "remote_work",
        "bt_exp",
        "languages",
    )
    return {
        "job_description": rng.choice(TEXTS),
        "job_categories": random_array([None, "", "未知", "後端", "後端 ", "分析"]),
        **{
            name: rng.choice([*MISSING, "--", "未知", "可", "否"])
            for name in condition_columns
        },
        "tools": random_array(TOOLS),
        "work_skills": random_array(TOOLS),
        "other_conditions": rng.choice(TEXTS),
    }


def _join_list_fields(fields):
    return {
        name: ",".join(filter(None, value)) if isinstance(value, list) else value
        for name, value in fields.items()
    }


def _random_list_page(rng):
    cards = [
        card(
            rng.choice(IDS),
            industry=rng.choice([None, "", "A", "B"]),
            tags=rng.choice([(), ("遠端工作", "近車站")]),
            experience=rng.choice(["1年以上", "9年以上"]),
            salary=rng.choice(SALARIES[1:]),
        )
        for _ in range(rng.randrange(1, 6))
    ]
    return page("".join(cards) + dates("12/30", "1/02"))


def tables():
    rng = random.Random(7)
    query_strings = [
        "jobcat=2007001022&a=1",
        "jobcat=91022",
        "jobcat=&jobcat=077%2C5",
        "zone=1",
    ]
    page_ranges = [(1, 12), (3, 7), (5, 5), (4, 2), (0, 10)]
    list_html = ODD_LIST_PAGES * 2 + [_random_list_page(rng) for _ in range(60)]
    detail_html = ODD_DETAIL_PAGES * 2 + [
        detail(text, other=text) for text in TEXTS[3:]
    ]
    csv_body = "".join(
        f"MySQL,{job_id},A,,大學,遠端工作,{n}000\n" for n, job_id in enumerate(IDS)
    )
    csv_header = "job_title,job_id,industry,experience,education,tags,salary_avg\n"
    file_contents = [*ODD_FILES, csv_header + csv_body]
    links = [None, "/job/", "%2Fjob%2Fx", *(f"/job/{job_id}-x" for job_id in IDS)]
    category_codes = ["1022", "077", "nown", ""]

    def random_page_key():
        return {"run_id": rng.randrange(len(MARKERS) + 1), "page_no": rng.randrange(13)}

    return {
        "crawl_runs": [
            {
                "run_id": n,
                "started_at": _random_timestamp(rng),
                "capture": "cards" if n % 4 == 3 else "html",
                "base_url": "https://board.example/s",
                "query_params": query_strings[n % 4],
                "pagination": rng.choice(["page={page}", "p={page}&q={page}{x}"]),
                "start_page": page_ranges[n % 5][0],
                "end_page": page_ranges[n % 5][1] + (n == 3) * 8,
                "output_csv": rng.choice(
                    ["a.csv", "old.csv.bak.csv", "北區 職缺", "../x/y=1", ""]
                ),
                "marker_json": marker,
            }
            for n, marker in enumerate([*MARKERS[:5], '{"last_page": 6}', *MARKERS[5:]])
        ],
        "list_pages": _with_duplicates(
            rng,
            [
                {
                    "page_id": 3 * n,
                    **random_page_key(),
                    "attempt": rng.randrange(1, 4),
                    "fetched_at": _random_timestamp(rng),
                    "url": f"https://board.example/s?{rng.choice(query_strings)}",
                    "html": html,
                }
                for n, html in enumerate(list_html)
            ],
        ),
        "detail_pages": _with_duplicates(
            rng,
            [
                {
                    "fetch_id": 3 * n,
                    "job_id": rng.choice([*IDS, "N/A"]),
                    "attempt": rng.randrange(1, 3),
                    "fetched_at": _random_timestamp(rng),
                    "url": f"https://board.example/job/{n % 9}",
                    "html": html,
                }
                for n, html in enumerate(detail_html)
            ],
        ),
        "job_cards": _with_duplicates(
            rng,
            [
                {
                    "card_id": n,
                    **random_page_key(),
                    "pos": rng.randrange(3),
                    "seen_at": _random_timestamp(rng),
                    "title": rng.choice([*TITLES, "\t\u3000 a  b\xa0\n"]),
                    "href": rng.choice(links),
                    "company": rng.choice([None, " ", "甲 "]),
                    "salary": rng.choice(SALARIES),
                    "tags": rng.choice(
                        [None, [], [None], [" "], ["a\u3000", None, "", "a"]]
                    ),
                    "date_text": rng.choice([None, " 1/02"]),
                }
                for n in range(250)
            ],
        ),
        "postings": [
            {"row_id": n, "run_date": date(2025, 12, 27) + timedelta(rng.randrange(9))}
            | _random_list_fields(rng)
            for n in rng.sample(range(-(2**40), 2**40), 500)
        ],
        "posting_files": [
            {"file_id": 2**60 - n, "file_name": "same.csv", "content": content}
            for n, content in enumerate(file_contents)
        ],
        "job_records": _with_duplicates(
            rng,
            [
                {
                    "record_id": n,
                    "saved_at": _random_timestamp(rng),
                    "jobcat_short": rng.choice(category_codes),
                }
                | _random_list_fields(rng)
                | _random_detail_fields(rng)
                | ({"job_id": f"r{n}"} if n % 2 else {})
                for n in range(160)
            ],
        ),
        "stored_jobs": [
            {"stored_id": 900 - n, "jobcat_short": rng.choice(category_codes)}
            | _random_list_fields(rng)
            | _join_list_fields(_random_detail_fields(rng))
            for n in range(30)
        ],
        "skill_terms": [
            {"term": term, "skill": skill}
            for term, skill in {
                "": "Nothing",
                "SQL": "SQL",
                "mysql": "SQL",
                "C++": "C++",
                "n/a": "Placeholder",
                "${x} it'": "Quoting",
                "git ": "Git",
                "p.thon": "Dot",
            }.items()
        ],
    }
