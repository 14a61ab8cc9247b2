"""Read and write WARC records as rows of `headers` (name/value pairs) and a binary `block`."""

import re
import string
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    instr,
    length,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.arrays import BATCH_BYTES

_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into rows of `file`, `headers` and `block`.

    Files are streamed, so only one record needs to fit in memory. Malformed records keep their
    available bytes and have `problem` set to `no_length`, `truncated` or `trailing_bytes`. Large
    uncompressed files are split across tasks; a record that contains nested WARC records and spans
    a split boundary is reported as truncated. Gzipped files are never split.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (file, chunk.as_py())
            for batch in batches
            for file, chunk in zip(batch["file"].to_pylist(), batch["piece"])
        )
        rows, buffered_bytes = [], 0
        for file, file_chunks in groupby(chunks, itemgetter(0)):
            for raw_headers, block, problem in _parse_records(
                map(itemgetter(1), file_chunks)
            ):
                rows.append(
                    (file, raw_headers.decode(errors="replace"), block, problem)
                )
                buffered_bytes += len(raw_headers) + len(block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(
                        [*map(list, zip(*rows))], schema=_RAW_RECORD_SCHEMA
                    )
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch([*map(list, zip(*rows))], schema=_RAW_RECORD_SCHEMA)

    raw_df = spark.read.text(
        path,
        lineSep=(_HEADER_TERMINATOR + _VERSION_PREFIX).decode(),
        recursiveFileLookup=True,
    )
    chunks_df = raw_df.selectExpr(
        "_metadata.file_path AS file", "binary(value) AS piece"
    )
    records_df = chunks_df.mapInArrow(
        parse_batches, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )
    return records_df.select(
        "file", parse_headers(col("head")).alias("headers"), "block", "problem"
    )


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write `records` to a new `output_dir` as WARC 1.1, one file per partition.

    Spark's text writer commits the files, so they are named `part-*.txt` or `part-*.txt.gz`, and a
    gzipped file is a single stream rather than one gzip member per record.
    """
    lines = transform(
        "headers", lambda field: concat(field["name"], lit(": "), field.value)
    )
    raw_headers = concat_ws("\r\n", lit("WARC/1.1"), lines).cast("binary")
    serialized = concat(
        raw_headers, lit(_HEADER_TERMINATOR), coalesce("block", lit(b""))
    ).cast("string")
    records.select(serialized).write.text(
        output_dir, compression, lineSep=_HEADER_TERMINATOR.decode()
    )


def parse_headers(raw_headers: Column) -> Column:
    """Parse WARC or HTTP headers into `name`/`value` structs, skipping the start line.

    Preserves order, case and duplicate names, and unfolds continuation lines.
    """
    unfolded = regexp_replace(raw_headers, r"\r?\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\n([^:\r\n]++:[^\r\n]*)"))

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def make_headers(fields: Mapping[str, Column], block: Column) -> Column:
    """Build headers from the non-null `fields`, adding the digest and length of `block`."""
    fields = {
        **fields,
        "WARC-Block-Digest": warc_sha1_digest(block),
        "Content-Length": length(block),
    }
    header_structs = [
        struct(lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    ]
    return transform(
        F.filter(array(*header_structs), lambda field: field.value.isNotNull()),
        lambda field: field.withField(
            "value", regexp_replace(field.value, r"[\r\n]+", " ")
        ),
    )


def header(name: str) -> Column:
    """Return the first value for `name` in `headers` (case-insensitive), or null if absent."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0).value


def warc_sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC format: `sha1:` followed by 32 Base32 characters."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            conv(substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        base32hex_alphabet = string.digits + string.ascii_uppercase[:22]
        return translate(digits, base32hex_alphabet, string.ascii_uppercase + "234567")

    return concat(lit("sha1:"), transform(array(sha1(content)), hex_to_base32)[0])


def record_id(*parts: Column) -> Column:
    """Build a name-based UUID from `parts`, so record IDs are stable across reruns."""
    digest = md5(concat_ws("\n", *parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Yield (raw headers, block, problem) from a file split at candidate record boundaries.

    The delimiter can also occur inside a block, so chunks are rejoined when the result matches the
    declared Content-Length.
    """
    lookahead = []
    while (chunk := lookahead.pop() if lookahead else next(chunks, None)) is not None:
        raw_headers, _, block = chunk.partition(_HEADER_TERMINATOR)
        length_match = _CONTENT_LENGTH.search(raw_headers)
        if not length_match:
            yield raw_headers, block, "no_length"
            continue
        content_length = int(length_match[1])
        bytes_read = len(block)
        extra_chunks = []
        while (
            bytes_read < content_length
            and (next_chunk := lookahead.pop() if lookahead else next(chunks, None))
            is not None
        ):
            extra_chunks.append(next_chunk)
            bytes_read += len(_HEADER_TERMINATOR + _VERSION_PREFIX) + len(next_chunk)
        merged_block = (_HEADER_TERMINATOR + _VERSION_PREFIX).join(
            [block, *extra_chunks]
        )
        if bytes_read >= content_length and not merged_block[content_length:].strip(
            b"\r\n"
        ):
            yield raw_headers, merged_block[:content_length], None
        else:
            lookahead += reversed(extra_chunks)
            yield raw_headers, block[:content_length], (
                "truncated" if len(block) < content_length else "trailing_bytes"
            )
