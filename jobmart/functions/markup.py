"""Detect failed and blocked fetches with a regular expression evaluated in the JVM.

All quantifiers are possessive, so matching takes linear time and constant stack space on any page.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.functions.expressions import literal

# Title of the bot-challenge page served in place of the requested page.
CHALLENGE_TITLE = "Just a moment..."

_NAME_END = r"(?![^\s/>])"
_VALUE = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|{_VALUE})*+"


def _build_element_pattern(name: str) -> str:
    return rf"<{name}{_NAME_END}(?:[^<]++|<(?!/{name}{_NAME_END}))*+[^>]*+>?+"


# Matches one markup token: a comment, a whole script or style element, a tag, or a declaration.
# An unterminated token extends to the end of the page.
_MARKUP = "|".join(
    [
        r"<!--(?:[^-]++|-(?!->))*+(?:-->)?+",
        _build_element_pattern("script"),
        _build_element_pattern("style"),
        rf"</?[a-z]{_REST_OF_TAG}>?+",
        r"<[!?/][^>]*+>?+",
    ]
)
_TITLE_TAG = f"<title{_NAME_END}{_REST_OF_TAG}>"
_FIRST_TITLE = rf"(?i)^(?:[^<]++|(?!{_TITLE_TAG})(?>{_MARKUP}|<))*+{_TITLE_TAG}((?:[^<]++|<(?!/title))*+)"


def classify_fetch_problem(html: str) -> Column:
    """Return `failed` for null HTML, `challenge` for a bot-challenge page, otherwise null."""
    title = f"regexp_extract({html}, {literal(_FIRST_TITLE)})"
    title_text = f"regexp_replace({title}, {literal('(?i)' + _MARKUP)}, '')"
    challenge_pattern = "".join(
        f"(?:{re.escape(char)}|&#0*{ord(char)};|(?i:&#x0*{ord(char):x};))"
        for char in CHALLENGE_TITLE
    )
    return expr(
        f"""CASE WHEN {html} IS NULL THEN 'failed'
                 WHEN {title_text} RLIKE {literal(challenge_pattern)} THEN 'challenge' END"""
    )
