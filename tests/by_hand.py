"""Pure-Python reference implementations of the extraction rules and pipelines, using a DOM tree."""

import csv
import io
import json
import re
from datetime import UTC
from functools import cache
from html.parser import HTMLParser

from jobmart.schemas import ENRICHED_COLUMNS, NUMERIC_COLUMNS, LIST_COLUMNS

# Duplicated rather than imported, so that an error in the library's lists fails a test.
DESCRIPTION_SKILLS = (
    "MySQL, PostgreSQL, MS SQL, MongoDB, Redis, AWS, GCP, Cloud SQL, CI/CD, IaC, GDPR, ASP.NET, "
    "MVC, C#, SQL, SAP, S/4 HANA, JavaScript, Python, Java, Docker, Kubernetes, Hadoop, Spark, "
    "Kafka, Airflow, Talend, Luigi, Tableau, Power BI, Looker, Scala, R, Pandas, NumPy, "
    "Terraform, Helm, Jenkins, Elasticsearch, Snowflake, Databricks"
).split(", ")
TITLE_SKILLS = (
    "python, sql, etl, big data, hadoop, spark, aws, gcp, azure, machine learning, llm, mongodb, "
    "mysql, pandas, tableau, docker, kubernetes, data analysis, cloud, power bi, tensorflow, "
    "pytorch"
).split(", ")
TITLE_STOP_WORDS = (
    "工程師 資料 數據 analyst engineer scientist developer 人工智慧 機器學習 資深 主任 專案 管理 "
    "系統 技術 資訊 研發 助理 中心 維運 應屆 新鮮人 應用 軟體 it php ml"
).split()
MISSING_TOKENS = (
    ", N/A, n/a, NA, <NA>, #N/A, #N/A N/A, #NA, NULL, null, None, NaN, nan, -NaN, -nan, 1.#IND, "
    "-1.#IND, 1.#QNAN, -1.#QNAN"
).split(", ")


class Element:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.parent = parent
        self.children = []
        self.attributes = {key: value or "" for key, value in reversed(attributes)}

    def elements(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.elements()

    def raw_text(self):
        parts = (
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )
        return "\n" if self.name == "br" else "".join(parts)

    @property
    def text(self):
        return self.raw_text().strip()

    def fits(self, selector):
        if not selector.startswith(self.name):
            return False
        name, classes, attr_name, operator, expected = re.fullmatch(
            r"(\w+)([.\w-]*)(?:\[([\w-]+)(\*?=)(.*)\])?", selector
        ).groups()
        actual = self.attributes.get(attr_name, "")
        return (
            self.name == name
            and set(classes.split(".")[1:])
            <= set(self.attributes.get("class", "").split())
            and (
                not attr_name
                or (actual == expected if operator == "=" else expected in actual)
            )
        )

    def select(self, *selectors):
        matched = {self}
        for selector in selectors:
            matched = {
                node
                for ancestor in matched
                for node in ancestor.elements()
                if node.fits(selector)
            }
        return [element for element in self.elements() if element in matched]

    def first_text(self, *selectors, default=None):
        matches = self.select(*selectors)
        return matches[0].text if matches else default


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("root")

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs, self.current)
        self.current.children.append(element)
        if tag not in ("br", "hr", "img", "meta", "link", "input"):
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element.parent and element.name != tag:
            element = element.parent
        self.current = element.parent or self.current

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(data)


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(re.sub(r"<[/a-z][^<>]*\Z", "", html or ""))
    builder.close()
    return builder.root


def problem(html):
    if html is None:
        return "failed"
    return (
        "challenge"
        if "Just a moment..." in tree(html).first_text("title", default="")
        else None
    )


def first_per_key(rows, key, sort_key=lambda row: 0):
    """Return a dict mapping each key to its first row when ordered by `sort_key`."""
    first_rows = {}
    for row in sorted(rows, key=sort_key):
        first_rows.setdefault(key(row) if callable(key) else row[key], row)
    return first_rows


def word_after(prefix, text, default):
    matches = re.findall(prefix + r"(\w+)", text or "")
    return matches[0] if matches else default


def category(url):
    return word_after("jobcat=", url, "nown")[-4:]


def salary(text):
    low = high = None
    note = "無薪資資訊" if text in (None, "", "待遇面議") else "無法解析薪資格式"
    salary_match = re.match(
        r"(.)薪(\d{1,12})(?:~(\d{1,12}))?元", (text or "").replace(",", "")
    )
    match salary_match and (
        salary_match[1],
        int(salary_match[2]),
        salary_match[3] and int(salary_match[3]),
    ):
        case ("月", low, high):
            note = "" if high else "最低保證薪資"
        case ("年", annual_low, annual_high):
            low = annual_low // 12
            high = annual_high and annual_high // 12
            note = "年薪轉換為月薪"
        case ("時", hourly_rate, None):
            low = hourly_rate * 176
            note = "推估（時薪 × 8小時 × 22天）"
        case ("日", daily_rate, None):
            low = daily_rate * 22
            note = "推估（日薪 × 22天）"
    mean = None if low is None else (low + (high or low)) / 2
    return {
        "salary_min": low,
        "salary_max": high,
        "salary_avg": mean,
        "salary_note": note,
    }


def skills(texts, whole_words):
    def is_word_char(character):
        return character.isalnum() or character == "_"

    def matches_at(term, text, offset):
        candidate = text[offset : offset + len(term)]
        if whole_words:
            adjacent_chars = (
                text[max(offset - 1, 0) : offset] + text[offset + len(term) :][:1]
            )
            return candidate.lower() == term.lower() and not any(
                map(is_word_char, adjacent_chars)
            )
        return re.fullmatch(term, candidate, re.IGNORECASE)

    all_skills = set()
    for text in filter(None, texts):
        text_skills, offset = set(), 0
        while offset < len(text):
            terms = [
                term
                for term in DESCRIPTION_SKILLS
                if term[0].lower() == text[offset].lower()
            ]
            match_length = next(
                (len(term) for term in terms if matches_at(term, text, offset)), 0
            )
            text_skills.add(text[offset : offset + match_length])
            offset += match_length or 1
        trigrams = zip(text, text[1:], text[2:])
        if whole_words and any(
            b in "rR" and is_word_char(a) and is_word_char(c) for a, b, c in trigrams
        ):
            text_skills -= {"r", "R"}
        all_skills |= text_skills - {""}
    return sorted(all_skills)


def cards(fetch):
    if problem(fetch["html"]):
        return []
    root = tree(fetch["html"])
    dates = [element.text for element in root.select("div.date-container")]
    field_labels = {
        "location": "地區",
        "experience": "經歷",
        "education": "學歷",
        "salary": "薪資",
    }
    field_selectors = {
        "job_title": ("h2", "a[data-gtm-joblist=職缺-職缺名稱]"),
        "company": ("a[data-gtm-joblist=職缺-公司名稱]",),
        "industry": ("span[data-gtm-joblist*=職缺-產業]", "a"),
        **{
            k: ("div.info-tags", f"a[data-gtm-joblist*=職缺-{v}]")
            for k, v in field_labels.items()
        },
    }
    rows = []
    for pos, card in enumerate(root.select("div.info-container")):
        fields = {
            name: card.first_text(*selectors, default="N/A")
            for name, selectors in field_selectors.items()
        }
        links = [
            link.attributes.get("href")
            for link in card.select(*field_selectors["job_title"])
        ]
        tags = [tag.text for tag in card.select("div.info-othertags", "a")]
        fields |= {
            "pos": pos,
            "job_id": word_after("/job/", links and links[0], "N/A"),
            "tags": ", ".join(tags or ["N/A"]),
            "update_date": (dates[pos:] or ["N/A"])[0],
            "source_url": fetch["url"],
        }
        rows.append(fetch | fields | salary(fields["salary"]))
    return rows


def details(fetch, absent_tools="不拘"):
    root = tree(fetch["html"])

    def get_values_by_label(scope, label, *selectors):
        rows = root.select(*scope, "div.list-row")
        matching_rows = (
            row for row in rows if label in row.first_text("h3.h3", default="")
        )
        return [value.text for row in matching_rows for value in row.select(*selectors)]

    def follows_heading(element):
        previous_siblings = element.parent.children[
            : element.parent.children.index(element)
        ]
        return any(
            getattr(e, "name", "") == "h2" and "工作內容" in e.text
            for e in previous_siblings
        )

    def get_link_labels(selector):
        return [
            link.first_text("u") for link in root.select(selector) if link.select("u")
        ]

    matches_by_rule = [
        root.select("p.job-description__content"),
        list(
            filter(follows_heading, root.select("p[class*=job-description__content]"))
        ),
        root.select("div.job-description__content", "p"),
    ]
    rule, text = next(
        (
            (n, matches[0].text)
            for n, matches in enumerate(matches_by_rule, 1)
            if matches
        ),
        (None, ""),
    )
    conditions_selectors = (
        "div.list-row__data",
        "div.job-requirement-table__data",
        "p[class*=m-0 r3 w-100]",
    )
    field_labels = {
        "management_responsibility": "管理責任",
        "work_shift": "上班時段",
        "remote_work": "遠端工作",
        "bt_exp": "出差外派",
    }
    categories = [u.text for u in root.select("div.category-item", "div.v-popper", "u")]
    return fetch | {
        "rule": rule,
        "described": bool(text),
        "good": bool(text) and rule < 3,
        "job_description": text or "未知",
        "other_conditions": [
            *get_values_by_label([], "其他條件", *conditions_selectors),
            "無",
        ][0],
        "job_categories": categories or ["未知"],
        **{
            name: [
                *get_values_by_label(
                    ["div.job-description-table"], label, "div.t3.mb-0"
                ),
                "未知",
            ][0]
            for name, label in field_labels.items()
        },
        "languages": [
            *get_values_by_label(["div.job-requirement-table"], "語文條件", "u"),
            "",
        ][0]
        or "不拘",
        "tools": get_link_labels("a.tools") or [absent_tools],
        "work_skills": get_link_labels("a.skills") or ["不拘"],
    }


def read_csv(file):
    """Parse a CSV file and return its header, valid records and malformed record numbers."""
    text = (file["content"] or "").removeprefix("\ufeff") + "\nEND"
    lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
    # An unclosed quote consumes the END sentinel, in which case the last record is malformed.
    lines[-1:] = [] if lines[-1] == ["END"] else [[]]
    header = lines[0] if lines else None
    valid_records = []
    malformed_indices = []
    for record_no, line in enumerate(
        lines[1:] if header and "job_id" in header else []
    ):
        fields = dict(reversed(list(zip(header, line))))
        row = {
            k: None if fields.get(k) in MISSING_TOKENS else fields.get(k)
            for k in LIST_COLUMNS
        }
        numeric_fields = {name: row[name] for name in NUMERIC_COLUMNS if row[name]}
        has_valid_numbers = all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
            for value in numeric_fields.values()
        )
        if len(line) == len(header) and has_valid_numbers:
            record_key = {"file_id": file["file_id"], "record_no": record_no}
            valid_records.append(
                record_key
                | row
                | {name: float(value) for name, value in numeric_fields.items()}
            )
        else:
            malformed_indices.append(record_no)
    return header, valid_records, malformed_indices


def marker(run):
    try:
        last_page = json.loads(run["marker_json"])["last_page"]
    except (TypeError, ValueError, KeyError):
        return 1
    return last_page if type(last_page) is int else 1


def run_cards(runs, list_pages, resume=False):
    rows = []
    for run in runs:
        start_page = (
            max(run["start_page"], marker(run)) if resume else run["start_page"]
        )
        run_pages = (p for p in list_pages if p["run_id"] == run["run_id"])
        parsed_pages = filter(
            None,
            (
                cards(p)
                for p in run_pages
                if start_page <= p["page_no"] <= run["end_page"]
            ),
        )
        cards_by_page = first_per_key(
            parsed_pages,
            lambda c: c[0]["page_no"],
            lambda c: (c[0]["attempt"], c[0]["page_id"]),
        )
        run_metadata = {
            "jobcat_short": category(run["query_params"]),
            "run_date": run["started_at"].astimezone(UTC).date(),
        }
        rows += [
            run | run_metadata | card
            for page_cards in cards_by_page.values()
            for card in page_cards
        ]
    return rows


def crawl(runs, list_pages, detail_pages, stored_jobs):
    def get_store_key(row):
        return row["jobcat_short"], row["job_id"] or "N/A"

    def normalize_value(value):
        value = ",".join(value) if isinstance(value, list) else value
        return None if value in ("", "N/A") else value

    existing_jobs = first_per_key(
        stored_jobs, get_store_key, lambda row: row["stored_id"]
    )
    stored_metadata = {"origin": "stored", "run_id": None, "skills": None}
    jobs_by_key = {key: row | stored_metadata for key, row in existing_jobs.items()}
    valid_fetches = (fetch for fetch in detail_pages if not problem(fetch["html"]))
    first_fetches = first_per_key(
        valid_fetches, "job_id", lambda fetch: fetch["fetch_id"]
    )
    first_cards = first_per_key(
        run_cards(runs, list_pages, resume=True),
        get_store_key,
        lambda c: (c["started_at"], c["run_id"], c["page_no"], c["pos"]),
    )
    for key, card in first_cards.items():
        if key not in jobs_by_key and card["job_id"] in first_fetches:
            row = card | details(first_fetches[card["job_id"]], absent_tools="--")
            matched_skills = skills(
                [row["job_description"], row["other_conditions"]], whole_words=True
            )
            jobs_by_key[key] = row | {"origin": "new", "skills": matched_skills}
    return [
        row
        | {name: normalize_value(row[name]) for name in ENRICHED_COLUMNS}
        | {"job_id": job_id}
        for (_, job_id), row in jobs_by_key.items()
    ]
