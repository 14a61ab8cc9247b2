"""Normalize company names for entity resolution."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literal

# Chinese and English legal form suffixes, longest match first.
CHINESE_LEGAL_FORMS = (
    "股份有限公司 有限公司 公司 集團 工作室 顧問社 企業社 事務所 商行".split()
)
ENGLISH_LEGAL_FORMS = "co ltd inc corp llc".split()

# Industry keywords that appear between the brand and the legal form.
INDUSTRY_WORDS = (
    "科技 國際 電子 資訊 實業 企業 工業 貿易 顧問 人才派遣 labs technology".split()
)

# Regex patterns for legal form variants, mapped to their canonical spelling.
LEGAL_FORM_REPLACEMENTS = {
    r"(?:\( ?股 ?\)|㈱) ?(?:有限)?(?:公司)?": "股份有限公司",
    r"\bcompany\b": "co",
    r"\blimited\b": "ltd",
    r"\bincorporated\b": "inc",
    r"\bcorporation\b": "corp",
}

# Suffixes that identify a company branch.
BRANCH_WORDS = "分公司 分行 分店 辦事處 營業所 branch".split()

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_ASCII = "".join(chr(ord(char) + 0xFEE0) for char in _ASCII)

_CHINESE_FORM = "|".join(CHINESE_LEGAL_FORMS)
_ENGLISH_FORM = f"(?<![a-z0-9])(?:{'|'.join(ENGLISH_LEGAL_FORMS)})(?![a-z0-9])"
_LEGAL_FORM = f"(?:{_CHINESE_FORM}| ?{_ENGLISH_FORM}){{1,3}}$"
_INDUSTRY_SUFFIX = f"(?: ?(?:{'|'.join(INDUSTRY_WORDS)})){{1,3}}"
_PUNCTUATION = r"[^\p{L}\p{N}+#]+"
_SPACE_OUTSIDE_ENGLISH = "(?<![a-z0-9]) | (?![a-z0-9])"

# A branch suffix follows a separator or a legal form and cannot itself contain a legal form
# (except the 公司 in 分公司). A hyphen inside an English word is not a separator.
_SEPARATOR = "(?<=.)(?:[_(]|(?<![a-z])-|-(?![a-z]))"
_AFTER_FORM = f"(?<={_CHINESE_FORM}|{_ENGLISH_FORM})"
_NO_FORM_AHEAD = f"(?!.*(?<!分)(?:{_CHINESE_FORM}|{_ENGLISH_FORM}))"
_BRANCH = f"(?:{_SEPARATOR}|{_AFTER_FORM}){_NO_FORM_AHEAD}[^_(]*(?:{'|'.join(BRANCH_WORDS)})[) ]*$"


def _regexp_replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def normalize_company_name(company: str) -> Column:
    """Return a struct with the normalized company `name` and an `is_branch` flag."""
    text = f"translate({company}, {literal(_FULL_WIDTH_ASCII + '臺')}, {literal(_ASCII + '台')})"
    text = _regexp_replace(f"lower({text})", r"(?U)\s+", " ")
    for pattern, replacement in LEGAL_FORM_REPLACEMENTS.items():
        text = _regexp_replace(text, pattern, replacement)
    name = _regexp_replace(
        _regexp_replace(_regexp_replace(text, _BRANCH), _PUNCTUATION, " "),
        _SPACE_OUTSIDE_ENGLISH,
    )
    return expr(f"""named_struct('name', coalesce(nullif({name}, ''), {company}),
                         'is_branch', {text} RLIKE {literal(_BRANCH)})""")


def brands(name: str) -> Column:
    """Derive brand aliases by stripping the legal form, and then the industry suffix as well."""
    aliases = ", ".join(
        _regexp_replace(name, suffix)
        for suffix in (_LEGAL_FORM, _INDUSTRY_SUFFIX + _LEGAL_FORM)
    )
    return expr(f"array_except(array({aliases}), array({name}, ''))")
