"""Derive linked metadata and plain-text records from the responses in a web archive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    struct,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from jobmart.llm.arrays import split_text_batches
from jobmart.llm.corpus import materialize
from jobmart.llm.responses import read_response
from jobmart.llm.warc import (
    header,
    make_headers,
    parse_headers,
    record_id,
    warc_sha1_digest,
    write_warc,
)

_RESPONSE_SCHEMA = pa.schema(
    {
        "http_head": pa.string(),
        "status": pa.int32(),
        "media_type": pa.string(),
        "payload_length": pa.int64(),
        "actual_payload_digest": pa.string(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "payload_problem": pa.string(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a `metadata` record for each response, plus a `conversion` record if it contains text.

    Takes the output of `read_warc`. Returns `warc_type`, `record_id`, `refers_to`, `target_uri`,
    the response's `source_block_digest` and `source_payload_digest`, `headers` and `block`.

    - A conversion block is the visible text in UTF-8, which may be empty.
    - A metadata block is JSON: all WARC and HTTP headers of the response, its status, title and
      links, SHA-1 digest verification results, any error, and the ID of its conversion record.

    Declared digests are preserved and missing ones are computed. A missing response ID is derived
    from the content, and a null block is treated as empty. IDs are deterministic, so duplicate
    responses produce duplicate derivatives. Other record types are skipped. Requires no shuffle.
    """
    responses = records.where(lower(header("WARC-Type")) == "response").select(
        "headers", "problem", coalesce("block", lit(b"")).alias("block")
    )
    parsed = _parse_responses(
        responses.withColumn("actual_block_digest", warc_sha1_digest(col("block")))
    )
    uri = header("WARC-Target-URI")
    date = header("WARC-Date")
    fallback_id = record_id(uri, date, col("actual_block_digest"))
    sources = parsed.withColumns(
        {
            "refers_to": coalesce(header("WARC-Record-ID"), fallback_id),
            "target_uri": uri,
            "date": date,
            "source_block_digest": coalesce(
                header("WARC-Block-Digest"), "actual_block_digest"
            ),
            "source_payload_digest": coalesce(
                header("WARC-Payload-Digest"), "actual_payload_digest"
            ),
        }
    )
    derivative_structs = array(
        _build_derivative("metadata", "application/json", _build_metadata_envelope()),
        _build_derivative("conversion", "text/plain; charset=utf-8", col("text")),
    )
    source_columns = [
        "refers_to",
        "target_uri",
        "source_block_digest",
        "source_payload_digest",
    ]
    derived = sources.select(*source_columns, "date", inline(derivative_structs)).where(
        "block IS NOT NULL"
    )
    fields = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Refers-To-Block-Digest": "source_block_digest",
        "WARC-Refers-To-Payload-Digest": "source_payload_digest",
        "Content-Type": "content_type",
    }
    headers = make_headers(
        {name: col(column) for name, column in fields.items()}, col("block")
    )
    return derived.select(
        "warc_type", "record_id", *source_columns, headers.alias("headers"), "block"
    )


def write_derivatives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write derivatives as WARC files to `OUTPUT_DIR/metadata` and `OUTPUT_DIR/conversion`."""
    derived = materialize(build_derivatives(records), "derivatives")
    for warc_type in ("metadata", "conversion"):
        write_warc(
            derived.where(col("warc_type") == warc_type),
            f"{output_dir}/{warc_type}",
            compression,
        )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `block` with the fields that `read_response` parses from it."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "block"):
            parsed_columns = zip(*map(read_response, batch["block"].to_pylist()))
            output_batch = batch.drop_columns("block")
            for field, values in zip(_RESPONSE_SCHEMA, parsed_columns):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    schema = StructType(
        [*responses.drop("block").schema, *from_arrow_schema(_RESPONSE_SCHEMA)]
    )
    return responses.mapInArrow(parse_batches, schema)


def _derived_id(warc_type: str) -> Column:
    return record_id(lit(warc_type), col("refers_to"))


def _build_derivative(warc_type: str, content_type: str, content: Column) -> Column:
    return struct(
        lit(warc_type).alias("warc_type"),
        _derived_id(warc_type).alias("record_id"),
        lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _build_metadata_envelope() -> Column:
    def build_digest_struct(part: str) -> Column:
        declared = col(f"source_{part}_digest")
        actual = col(f"actual_{part}_digest")
        is_verified = when(
            declared.rlike("(?i)^sha1:[A-Z2-7]{32}$"), upper(declared) == upper(actual)
        )
        return struct(declared.alias("value"), is_verified.alias("verified")).alias(
            f"{part}_digest"
        )

    metadata = struct(
        "refers_to",
        when(col("text").isNotNull(), _derived_id("conversion")).alias("conversion"),
        col("headers").alias("warc_headers"),
        build_digest_struct("block"),
        build_digest_struct("payload"),
        "status",
        parse_headers(col("http_head")).alias("http_headers"),
        "media_type",
        "payload_length",
        "title",
        "links",
        coalesce("problem", "payload_problem").alias("problem"),
    )
    return to_json(metadata, {"ignoreNullFields": "true"})
