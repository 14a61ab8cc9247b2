"""Parse postings CSV files into typed records.

Spark's CSV reader cannot number a file's records or handle a different column order in each
file, and hand-edited files need both. Files are therefore loaded as `posting_files` rows and parsed
with regular expressions in the JVM. Only records from large files are shuffled, for parallelism.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from jobmart.functions.expressions import literal, literals, aliased_exprs
from jobmart.operators.joins import lookup_join
from jobmart.operators.ranking import with_row_index
from jobmart.operators.shaping import with_column_no_pushdown
from jobmart.schemas import NUMERIC_COLUMNS, LIST_COLUMNS
from jobmart.workspace import checkpoint

# Tokens that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LARGE_FILE_BYTES = 2 << 20
WHOLE_FILE_BYTES = 64 << 20
RECORDS_PER_PIECE = 2000

_CSV_FILES = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote is special only at the start of a field. An unclosed quote extends to the end of the file.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_IN_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"(?!^{_BYTE_ORDER_MARK}|\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)^"({_IN_QUOTES})"?(.*)'
_OPEN_FIELD = rf'^"{_IN_QUOTES}\z'
_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def scan_csv_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `path`, `uri`, `length` and text `content` for each CSV file at or under `paths`."""
    text = "make_valid_utf8(string(content))"
    files = spark.read.load(list(paths), "binaryFile", **_CSV_FILES)
    return files.select(
        "path", "length", *aliased_exprs(uri="_metadata.file_path", content=text)
    )


def read_posting_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the CSV files at or under `paths` as a `posting_files` table, numbered in path order.

    Files larger than `WHOLE_FILE_BYTES` are read in parallel and split into one row per chunk. Each
    chunk contains the header and the records starting at offset `first_record`.
    """
    files = scan_csv_files(spark, paths)
    file_ids = with_row_index(files.select("path", "uri"), ["path"])
    file_ids = checkpoint(
        file_ids.selectExpr("uri", "row_idx AS file_id", "path AS file_name")
    )
    is_single_chunk = col("length") <= WHOLE_FILE_BYTES
    chunks = files.filter(is_single_chunk).selectExpr(
        "uri", "0 AS first_record", "content"
    )
    if not files.filter(~is_single_chunk).select("path").isEmpty():
        chunks = chunks.union(_split_large_files(spark, paths))
    numbered = lookup_join(chunks, file_ids, "uri", ["first_record"])
    return numbered.select("file_id", "file_name", "content", "first_record")


def concatenate_parts(chunks: DataFrame) -> DataFrame:
    """Number records consecutively across the part files of each `file_id`, ordered by `part`.

    `chunks` is a materialized `posting_files` table whose `first_record` is relative to its part.
    Only per-part record counts are aggregated, never the file contents.
    """
    record_count = f"sum(greatest(regexp_count(content, {literal(_RECORD)}) - 1, 0))"
    offset_expr = (
        "sum(records) OVER (PARTITION BY file_id ORDER BY part) - records AS before"
    )
    part_counts = chunks.groupBy("file_id", "part").agg(
        *aliased_exprs(records=record_count)
    )
    offsets = checkpoint(part_counts.selectExpr("part", offset_expr))
    return lookup_join(chunks, offsets, "part", ["first_record"]).selectExpr(
        "file_id", "file_name", "content", "int(before + first_record) AS first_record"
    )


def _split_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read large files line by line and split them into chunks at record boundaries.

    Each line preserves the "inside quotes" state, toggles it, or resets it to a fixed value. A
    line's starting state is therefore the most recent reset value with all later toggles applied.
    """
    open_quote_pattern = literal(rf'^(?:{_FIELD},)*+"{_IN_QUOTES}\z')
    lines = (
        spark.read.text(list(paths), lineSep="\n", **_CSV_FILES)
        .filter(f"_metadata.file_size > {WHOLE_FILE_BYTES}")
        .select(
            *aliased_exprs(
                uri="_metadata.file_path", block="_metadata.file_block_start"
            ),
            *aliased_exprs(
                place="monotonically_increasing_id()", line="make_valid_utf8(value)"
            ),
        )
        .selectExpr("*", f"line RLIKE {open_quote_pattern} AS opens")
        .selectExpr("*", f"concat('\"', line) RLIKE {open_quote_pattern} AS stays")
    )
    lines = _aggregate_preceding_lines(
        checkpoint(lines), "flips", "sum", "int(opens AND NOT stays)"
    )
    state_reset = (
        "if(opens = stays, struct(block, place, int(opens) - flips AS base), NULL)"
    )
    in_quotes = "pmod(coalesce(settled.base, 0) + flips, 2) = 1"
    lines = _aggregate_preceding_lines(lines, "settled", "max", state_reset)
    lines = lines.selectExpr(
        "uri", "block", "place", "line", f"int(NOT {in_quotes}) AS begins"
    )
    lines = lines.filter("begins = 0 OR line NOT IN ('', '\\r')")
    lines = _aggregate_preceding_lines(lines, "begun", "sum", "begins")

    # The header is record -1, so it forms its own chunk.
    record_no = "(begun + begins - 2)"
    chunk_start = f"int({record_no} - pmod({record_no}, {RECORDS_PER_PIECE}))"
    text = (
        "array_join(sort_array(collect_list(struct(block, place, line))).line, '\\n')"
    )
    chunks = checkpoint(
        lines.groupBy("uri", *aliased_exprs(first_record=chunk_start)).agg(
            *aliased_exprs(text=text)
        )
    )
    headers = chunks.filter("first_record < 0").selectExpr("uri", "text AS header")
    bodies = lookup_join(
        chunks.filter("first_record >= 0"), headers, "uri", ["first_record"]
    )
    return bodies.selectExpr(
        "uri", "first_record", "concat(header, '\\n', text) AS content"
    )


def _aggregate_preceding_lines(
    lines: DataFrame, name: str, agg_func: str, value: str
) -> DataFrame:
    """Add the running `sum` or `max` of `value` over a file's earlier lines, computed per block."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    blocks = lines.groupBy("uri", "block").agg(
        *aliased_exprs(total=f"{agg_func}({value})")
    )
    prior_blocks = (
        f"{agg_func}(total) OVER (PARTITION BY uri ORDER BY block {frame}) AS carried"
    )
    in_block = (
        f"{agg_func}({value}) OVER (PARTITION BY uri, block ORDER BY place {frame})"
    )
    combined = {
        "sum": f"nvl(carried, 0) + coalesce({in_block}, 0)",
        "max": f"greatest(carried, {in_block})",
    }
    joined = lines.join(
        blocks.selectExpr("uri", "block", prior_blocks), ["uri", "block"]
    )
    return checkpoint(
        joined.selectExpr("* EXCEPT (carried)", f"{combined[agg_func]} AS {name}")
    )


def _fields(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD})')})"


def _unquote_fields(fields: str) -> str:
    quoted, suffix = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD)}, {n})" for n in (1, 2)
    )
    value = f"""concat(replace({quoted}, '""', '"'), {suffix})"""
    return (
        f"""transform({fields}, field -> if(startswith(field, '"'), {value}, field))"""
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add a `header` array of column names, which is null for an empty file."""
    first_line = f"nullif(regexp_extract(content, {literal(_RECORD)}, 0), '')"
    return with_column_no_pushdown(
        files, "header", expr(_unquote_fields(_fields(first_line)))
    )


def _extract_raw_records(
    files: DataFrame, columns: Sequence[str], ignore_case: bool
) -> DataFrame:
    """Explode files that have a `job_id` column into one row per raw `record`.

    `width` is the header's field count and `places` holds the 1-based positions of `columns`.
    """
    names = "transform(header, cell -> lower(cell))" if ignore_case else "header"
    positions = (
        f"transform(array({literals(columns)}), name -> array_position({names}, name))"
    )
    records = f"regexp_extract_all(content, {literal(_RECORD)}, 0)"
    offset = "first_record" if "first_record" in files.columns else "0 AS first_record"
    return (
        _with_header(files)
        .filter(f"array_contains({names}, 'job_id')")
        .selectExpr(
            "file_id",
            offset,
            "content",
            "size(header) AS width",
            f"{positions} AS places",
        )
        .selectExpr("* EXCEPT (content)", f"posexplode({records}) AS (line_no, record)")
        .filter("line_no > 0")
    )


def split_records(
    files: DataFrame,
    columns: Sequence[str] = LIST_COLUMNS,
    ignore_case: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse every record in the files that have a `job_id` column.

    Returns `file_id`, a zero-based `record_no` and `columns`, matched by header name. Tokens in
    `missing` become null. Malformed records have a `reason` and their raw text in `record`.
    """
    is_large = f"octet_length(content) > {LARGE_FILE_BYTES}"
    small_file_records = _extract_raw_records(
        files.filter(f"NOT {is_large}"), columns, ignore_case
    )
    large_file_records = _extract_raw_records(
        files.filter(is_large), columns, ignore_case
    )
    records = small_file_records.union(
        large_file_records.repartition("file_id", "line_no")
    )
    records = with_column_no_pushdown(records, "fields", expr(_fields("record")))
    ordered_fields = _unquote_fields(
        "transform(places, place -> get(fields, int(place) - 1))"
    )
    cells = f"transform({ordered_fields}, cell -> if(cell IN ({literals(missing)}), NULL, cell))"
    records = with_column_no_pushdown(records, "cells", expr(cells))

    exprs = {name: f"get(cells, {index})" for index, name in enumerate(columns)}
    has_bad_number = " OR ".join(
        f"{exprs[n]} NOT RLIKE {literal(_DECIMAL)}" for n in NUMERIC_COLUMNS
    )
    reason = f"""
        CASE WHEN element_at(fields, -1) RLIKE {literal(_OPEN_FIELD)} THEN 'open_quote'
             WHEN size(fields) <> width THEN 'field_count'
             WHEN {has_bad_number} THEN 'bad_figure'
        END"""
    typed_exprs = exprs | {
        name: f"try_cast({exprs[name]} AS double)" for name in NUMERIC_COLUMNS
    }
    return with_column_no_pushdown(records, "reason", expr(reason)).select(
        "file_id",
        *aliased_exprs(record_no="first_record + line_no - 1", **typed_exprs),
        *aliased_exprs(reason="reason", record="if(reason IS NULL, NULL, record)"),
    )


def good_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter("reason IS NULL").selectExpr(
        "file_id", "record_no", *LIST_COLUMNS
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their `reason` and raw text."""
    return records.filter("reason IS NOT NULL").select(
        "file_id", "record_no", "reason", "record"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, missing and extra columns, and good and bad record counts."""
    counts = (
        split_records(files)
        .groupBy("file_id")
        .agg(*aliased_exprs(records="count(*)", bad="count(reason)"))
    )
    expected = f"array({literals(LIST_COLUMNS)})"
    status = """
        CASE WHEN unreadable THEN 'unreadable'
             WHEN header IS NULL THEN 'empty'
             WHEN NOT array_contains(header, 'job_id') THEN 'foreign'
             WHEN records IS NULL THEN 'no_records'
             WHEN bad > 0 THEN 'damaged'
             ELSE 'ok'
        END"""
    return (
        _with_header(files)
        .selectExpr("file_id", "file_name", "header", "content IS NULL AS unreadable")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            *aliased_exprs(
                status=status,
                missing_columns=f"sort_array(array_except({expected}, header))",
                extra_columns=f"sort_array(array_except(header, {expected}))",
                good_records="coalesce(records - bad, 0)",
                bad_records="coalesce(bad, 0)",
            ),
        )
    )
