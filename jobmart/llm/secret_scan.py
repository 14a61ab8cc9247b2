"""Detect credentials and classify them by owner count, using only built-in Spark functions.

A real credential belongs to one owner, even if it appears in many of that owner's repositories. A
value shared by unrelated owners is assumed to be copied from documentation. Values are hashed as
soon as they are matched, so plaintext secrets are never shuffled, stored or returned.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobmart.llm.corpus import doc_id, salted_join, materialize, text_or_empty


class Detector(NamedTuple):
    """A regex rule that finds leftmost non-overlapping matches of `pattern`.

    The span is the full match. The value is capture group `value_group` and must have at least
    `min_length` characters. Matches from a `certain` detector are always reported; other matches
    are reported only if classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    certain: bool = False


# Credential formats as published by their issuers.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=12,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", certain=True),
    Detector("hex", r"[0-9a-f]{16,}", certain=True),
    Detector(
        "vendor",
        r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer ([\w.~+/=-]{20,})", value_group=1),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]{8,}+)@", value_group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END [A-Z ]++-----",
        value_group=1,
    ),
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[A-Za-z0-9]{32})(?=[a-z0-9]*+[A-Z])(?=[A-Za-z]*+\d)\w++",
    ),
)

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)

# Requires six distinct characters: each group captures a new one after skipping those already seen.
_MIN_DISTINCT_CHARS_PATTERN = r"(?s)^(.)\1*+(.)(?:\1|\2)*+(.)(?:\1|\2|\3)*+(.)(?:\1|\2|\3|\4)*+(.)(?:\1|\2|\3|\4|\5)*+."


def find_candidates(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return a row per match with `document`, `holder`, `kind`, `start`, `end` and `secret` hash.

    `repository` and `owner` are column names in `docs`. Offsets are zero-based code point positions
    and `end` is exclusive. `detector` is the index into `detectors`, and `looks_live` indicates
    whether the value looks like a real secret.
    """
    holder = struct(col(owner).alias("owner"), col(repository).alias("repository"))
    texts = docs.select(_document_key(), holder.alias("holder"), text_or_empty())
    match_array = concat(
        *(_extract_matches(detector, i) for i, detector in enumerate(detectors))
    )
    matches = texts.select("document", "holder", inline(match_array)).distinct()
    match_window = Window.partitionBy("document", "holder", "detector").orderBy(
        "serial"
    )
    end = F.sum(col("gap") + col("length")).over(match_window)
    with_offsets = matches.withColumns({"start": end - col("length"), "end": end})
    return with_offsets.filter("long_enough").drop(
        "serial", "gap", "length", "long_enough"
    )


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct `repositories` and `owners` per `secret`. Null counts as a distinct value."""
    holders = candidates.select("secret", "holder").distinct()
    per_owner = holders.groupBy("secret", "holder.owner").count()
    return per_owner.groupBy("secret").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = 3,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return `doc_id` and `findings` for each row, with findings sorted by start, then detector.

    Each finding has `start`, `detector`, `end`, `kind`, `certain`, the `secret` hash, corpus-wide
    `repositories` and `owners` counts, and a `verdict`:

    - `example`: shared by at least `example_owners` owners, or by multiple owners across at least
      `example_repositories` repositories;
    - `placeholder`: not an example, and does not look like a generated value;
    - `live`: owner-specific and looks like a real secret.

    Null texts and texts without findings get an empty list. Duplicate rows get the same findings
    and are counted once.
    """
    candidates = materialize(
        find_candidates(docs, repository, owner, detectors), "candidates"
    )
    with_counts = salted_join(
        candidates, count_ownership(candidates), "secret", "document"
    )
    owners = col("owners")
    repositories = col("repositories")
    is_example = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = with_counts.withColumn("verdict", verdict).filter(
        "certain OR verdict = 'live'"
    )
    fields = (
        "start detector end kind certain secret repositories owners verdict".split()
    )
    doc_findings = classified.groupBy("document").agg(
        collect_set(struct(*fields)).alias("findings")
    )
    findings = coalesce(sort_array("findings"), array()).alias("findings")
    joined = docs.select(_document_key()).join(doc_findings, "document", "left")
    return joined.select("document.doc_id", findings)


def _document_key() -> Column:
    """Build a composite join key that distinguishes documents with null or duplicate IDs."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Extract matches from `text`, each with its `length` and `gap` from the previous match."""

    def build_match_struct(part: Column, match_index: Column) -> Column:
        value = part.match
        if detector.value_group:
            value = regexp_extract(value, detector.pattern, detector.value_group)
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.certain).alias("certain"),
            match_index.alias("serial"),
            part.gap.alias("gap"),
            length(part.match).alias("length"),
            (length(value) >= detector.min_length).alias("long_enough"),
            sha2(value, 256).alias("secret"),
            _is_plausible_secret(value).alias("looks_live"),
        )

    parts = zip_with(
        regexp_extract_all("text", lit(detector.pattern), 0),
        split("text", detector.pattern),
        lambda match, gap: struct(match.alias("match"), length(gap).alias("gap")),
    )
    matches = transform(
        F.filter(parts, lambda part: part.match.isNotNull()), build_match_struct
    )
    return when(col("text").rlike(detector.pattern), matches).otherwise(array())


def _is_plausible_secret(value: Column) -> Column:
    return (
        value.rlike(_MIN_DISTINCT_CHARS_PATTERN)
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
