"""SentencePiece encoding and decoding, using a corpus-wide table of distinct chunks to encode.

Normalization replaces spaces with word boundary markers. If no piece has a marker after another
character, no piece can span two marker-prefixed words (chunks), so a text's token ids are the
concatenation of its chunks' ids. Each distinct chunk in the corpus is therefore encoded once, by
the shard that owns it, and its ids are joined back to every occurrence.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from jobmart.llm.arrays import (
    Vocabulary,
    build_list_array,
    hash_for_bucketing,
    find_run_starts,
)
from jobmart.llm.bundles import (
    BUNDLE_BYTES,
    get_group_id,
    reply_to_messages,
    bundle_texts,
    build_messages,
    iter_bundle_texts,
)

_WORD_BOUNDARY_MARKER = "▁"
_CHUNK_BATCH_SIZE = 20_000
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})

# This byte never occurs in valid UTF-8.
_CHUNK_DELIMITER = b"\xff"

# Appending these protobuf fields to a model disables its normalizer: no character map, no added
# leading marker and no whitespace collapsing. Chunks are already normalized.
_NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(
    docs: DataFrame, model_path: str, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row of `docs`, matching sentencepiece's output.

    No sampling is applied and no BOS or EOS tokens are added. A null or empty text has no tokens.
    `doc_id` may be null or duplicated; each row is encoded independently. The model file is read on
    the driver and is rejected if its pieces can span words.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if multiword_pieces := [
        piece
        for piece in pieces
        if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
    ]:
        raise ValueError(
            f"pieces such as {multiword_pieces[0]!r} cross white-space markers"
        )
    id_dtype = np.min_scalar_type(len(processor))
    bundles = bundle_texts(docs, bundle_bytes)
    shards = bundles.count

    def build_requests(bundle: pa.Table) -> pa.Table:
        distinct_chunks = _split_into_chunks(bundle, model).distinct
        order, shard_ids = _sort_by_shard(distinct_chunks, shards)
        starts = find_run_starts(shard_ids)
        chunks_by_shard = build_list_array(
            np.diff(starts, append=len(order)), distinct_chunks.take(order)
        )
        payloads = pc.binary_join(
            chunks_by_shard, pa.scalar(_CHUNK_DELIMITER)
        ).to_pylist()
        return build_messages(
            get_group_id(bundle),
            shard_ids[starts],
            [*map(zstandard.compress, payloads)],
        )

    def encode_shard(messages: pa.Table) -> pa.Table:
        requested = _split_on_delimiter(
            [*map(zstandard.decompress, messages["payload"].to_pylist())]
        )
        encoded_chunks = _encode_chunks(requested.distinct, model, id_dtype)
        codes_by_sender = (
            requested.codes[start:stop] for start, stop in pairwise(requested.offsets)
        )
        payloads = [_pack_ids(encoded_chunks.take(codes)) for codes in codes_by_sender]
        return build_messages(get_group_id(messages), messages["sender"], payloads)

    def assemble_token_ids(bundle: pa.Table, replies: pa.Table) -> pa.Table:
        chunks = _split_into_chunks(bundle, model)
        payloads = replies.sort_by("sender")["payload"].to_pylist()
        encoded_chunks = pa.concat_arrays(
            [_unpack_ids(payload, id_dtype) for payload in payloads]
        )
        ids = chunks.spell(
            encoded_chunks.take(np.argsort(_sort_by_shard(chunks.distinct, shards)[0]))
        )
        return pa.table(
            [bundle["doc_id"], ids.cast(pa.list_(pa.int32()))], schema=_RESULT_SCHEMA
        )

    return bundles.receive(
        reply_to_messages(bundles.ask(build_requests), encode_shard),
        assemble_token_ids,
        _RESULT_SCHEMA,
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode token `ids` to text with sentencepiece. Null `ids` decode to an empty string."""
    model = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            values = batch.values.to_numpy()
            rows = (
                values[start:stop] for start, stop in pairwise(batch.offsets.to_numpy())
            )
            texts = (processor.decode(row.tolist()) if len(row) else "" for row in rows)
            yield pa.array(texts, pa.string())

    return arrow_udf(decode, "string")(ids)


def _split_into_chunks(bundle: pa.Table, model: bytes) -> Vocabulary:
    """Normalize each text and split it before every run of word boundary markers."""
    normalize = SentencePieceProcessor(model_proto=model).normalize
    marker = _WORD_BOUNDARY_MARKER.encode()
    delimited = (
        normalize(text).replace(marker, _CHUNK_DELIMITER + marker)
        for text in iter_bundle_texts(bundle)
    )
    return _split_on_delimiter(
        [text.replace(marker + _CHUNK_DELIMITER, marker) for text in delimited]
    )


def _split_on_delimiter(delimited: list[bytes]) -> Vocabulary:
    return Vocabulary.of(
        pc.split_pattern(pa.array(delimited, pa.binary()), _CHUNK_DELIMITER)
    )


def _sort_by_shard(chunks: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort distinct chunks by shard and content, and the sorted shard ids."""
    shard_ids = (hash_for_bucketing(chunks) % shards).astype(np.int32)
    keys = pa.table({"shard": shard_ids, "chunk": chunks})
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    return order, shard_ids[order]


def _encode_chunks(chunks: pa.Array, model: bytes, id_dtype: np.dtype) -> pa.ListArray:
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALISER)
    batches = []
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        ids = processor.encode(
            chunks.slice(start, _CHUNK_BATCH_SIZE).to_pylist(), num_threads=1
        )
        batches.append(
            build_list_array(
                [*map(len, ids)], np.fromiter(chain.from_iterable(ids), id_dtype)
            )
        )
    return pa.concat_arrays(batches)


def _pack_ids(ids: pa.ListArray) -> bytes:
    """Serialize and compress token id lists.

    Each list is terminated by the dtype's maximum value, which is never a valid token id.
    """
    values = ids.values.to_numpy()
    terminated = np.insert(
        values, ids.offsets.to_numpy()[1:], np.iinfo(values.dtype).max
    )
    return zstandard.compress(terminated.tobytes())


def _unpack_ids(payload: bytes, id_dtype: np.dtype) -> pa.ListArray:
    terminated = np.frombuffer(zstandard.decompress(payload), id_dtype)
    is_id = terminated != np.iinfo(id_dtype).max
    return build_list_array(
        np.diff(np.flatnonzero(~is_id), prepend=-1) - 1, terminated[is_id]
    )
