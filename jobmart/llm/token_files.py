"""Read and write binary shards of concatenated token IDs with Elias-Fano document boundaries.

Each shard is a single file in `FOLDER/shard=RANGE-SERIAL-TOKENS`. Sorted by that name, the shards
contain the documents in ascending `doc_id` order. Shard layout (little-endian):

    header      8 magic bytes, uint32 bytes per token ID, uint32 count of leading documents with
                a null doc_id, uint64 token count, int64 first doc_id
    token IDs   uint16, or uint32 if the vocabulary requires it
    boundaries  Elias-Fano: 0, followed by each document's end offset
    doc IDs     Elias-Fano: each doc_id minus the first
    trailing newline

Shards are written with Spark's text writer, so any file system Spark can write to is supported and
task retries leave no partial files. This is also why the files have a `.txt` extension and a
trailing newline.
"""

import math
import re
import struct
from collections.abc import Iterator
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    regexp_extract,
    substring,
    substring_index,
    xxhash64,
)
from tokenizers import Tokenizer

from jobmart.llm.arrays import (
    BATCH_BYTES,
    Vocabulary,
    build_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from jobmart.llm.corpus import materialize, measure_text_bytes, select_texts
from jobmart.llm.elias_fano import EliasFano, encode_ascending
from jobmart.operators.joins import lookup_join
from jobmart.session import preferring

SHARD_TOKENS = 4 << 20
RANGE_BYTES = 96 << 20

_MAGIC = b"TOKENEF1"
_HEADER_FORMAT = "<8sIIQq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_DIGITS = 5
_PLAIN_WORD_PATTERN = "^[a-z]+$"
_WORD_CACHE_SIZE = 1_500_000
_WORD_BATCH_SIZE = 512
_DOCUMENT_BATCH_SIZE = 512
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


class TokenShard:
    """Random-access reader for one shard, backed by bytes or a memory-mapped file."""

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content)
        magic, width, self._unnamed, n_tokens, self._first_id = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self.ids = np.frombuffer(content, f"<u{width}", n_tokens, _HEADER_BYTES)
        index = content[_HEADER_BYTES + self.ids.nbytes :]
        self.boundaries = EliasFano(index)
        self._doc_ids = EliasFano(index[self.boundaries.nbytes :])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token IDs of the document at index `place`."""
        start, end = self.boundaries.values(place, place + 2)
        return self.ids[start:end]

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Return the `doc_id` of each document in the index range [`start`, `stop`)."""
        deltas = self._doc_ids.values(
            max(0, start - self._unnamed), max(0, stop - self._unnamed)
        )
        return [None] * (stop - start - len(deltas)) + [
            self._first_id + n for n in deltas.tolist()
        ]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Tokenize each row of `docs`, append `end_id` and write shards to a new `output_dir`.

    Encoding matches the tokenizers library with `add_special_tokens=False`. Null or empty text
    produces only `end_id`. Rows with a null ID sort first, and ties on ID are broken by text hash.
    A shard is closed after the document that brings it to at least `shard_tokens`, and each task
    processes about `range_bytes` of text. Empty input produces a directory with no shards.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TokenEncoder(tokenizer_json, id_dtype)
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], encoder(batch["text"])], ["doc_id", "ids"]
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, rows in enumerate(
            _shards(encode_batches(batches), shard_tokens)
        ):
            content = _serialize_shard(rows, end_id)
            n_tokens = len(TokenShard(content).ids)
            name = f"{TaskContext.get().partitionId():08}-{shard_index:08}-{n_tokens}"
            yield pa.record_batch([[name], [content]], ["shard", "content"])

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * max(
        1, math.ceil(measure_text_bytes(docs) / range_bytes / parallelism)
    )
    sort_keys = ["doc_id", "text_hash"]
    hashed = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    ordered = hashed.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = ordered.mapInArrow(build_shards, "shard string, content binary")
    as_text = shards.withColumn("content", col("content").cast("string"))
    with preferring(docs.sparkSession, _ARROW_BATCH_CONF):
        as_text.write.partitionBy("shard").text(
            output_dir, compression="none", lineSep="\n"
        )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read shards into one row per document: `doc_id`, global token offset `start`, and `ids`.

    `ids` is a list or, if `packed`, little-endian uint32 bytes regardless of the stored ID width.
    """

    def build_ids_column(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        if not packed:
            return build_list_array(lengths, ids)
        offsets = pa.py_buffer(lengths_to_offsets(4 * lengths).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
        )

    def deserialize_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, base in zip(batch["content"], batch["base"].to_pylist()):
                shard = TokenShard(content.as_buffer())
                for start in range(0, len(shard), _DOCUMENT_BATCH_SIZE):
                    stop = min(start + _DOCUMENT_BATCH_SIZE, len(shard))
                    bounds = shard.boundaries.values(start, stop + 1).astype(np.int64)
                    ids = shard.ids[bounds[0] : bounds[-1]].astype("<i4")
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(shard.doc_ids(start, stop), pa.int64()),
                            "start": base + bounds[:-1],
                            "ids": build_ids_column(ids, np.diff(bounds)),
                        }
                    )

    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    files = files.withColumn(
        "shard", regexp_extract("path", r"/shard=([0-9-]+)/[^/]+$", 1)
    )
    base_offsets = materialize(_shard_offsets(files.select("shard")), "shard-offsets")
    with_offsets = lookup_join(files, base_offsets, "shard", ["path"]).select(
        "content", "base"
    )
    ids_type = "binary" if packed else "array<int>"
    return with_offsets.mapInArrow(
        deserialize_shards, f"doc_id long, start long, ids {ids_type}"
    )


def _shard_offsets(shard_names: DataFrame) -> DataFrame:
    """Compute each `shard`'s global token offset, `base`, using only the shard names.

    The prefix sum is computed in blocks of 1,000 range partitions. The naming scheme supports up to
    100,000 blocks.
    """

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("tokens").over(window) - col("tokens")

    n_tokens = substring_index("shard", "-", -1).cast("long").alias("tokens")
    shards = shard_names.select(
        "shard", n_tokens, substring("shard", 1, _BLOCK_DIGITS).alias("block")
    )
    totals = shards.groupBy("block").agg(F.sum("tokens").alias("tokens"))
    block_offsets = totals.select(
        "block", sum_preceding_tokens(Window.orderBy("block")).alias("carried")
    )
    base = col("carried") + sum_preceding_tokens(
        Window.partitionBy("block").orderBy("shard")
    )
    return shards.join(broadcast(block_offsets), "block").select(
        "shard", base.alias("base")
    )


class _TokenEncoder:
    """Encodes texts as token IDs, with a per-task word cache if the tokenizer drops whitespace."""

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = " One  two's,\n\n3\tfour\r\nfive\x0bsix\x0c! "
        per_word_ids = self._encode_words(probe.split()).flatten()
        self._drops_space = per_word_ids.equals(self._encode_texts([probe]).flatten())
        self._keeps_plain_words = self._model_gets_plain_words_unchanged()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_space:
            return self._encode_texts(texts.to_pylist())
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        vocab = Vocabulary.of(pc.ascii_split_whitespace(texts))
        # Look up cached words in the batch so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, vocab.distinct)
        cache_indices = np.full(len(vocab.distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        new_words = vocab.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        return vocab.spell(self._ids.take(cache_indices))

    def _model_gets_plain_words_unchanged(self) -> bool:
        """Check whether a-z words can safely skip normalization and pre-tokenization.

        Tests every letter, every letter pair, a long word and the tokenizer's added tokens.
        """
        tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_words = [token.content.lower() for token in tokens]
        pairs = map("".join, product(ascii_lowercase, repeat=2))
        words = [*ascii_lowercase, *pairs, 8 * ascii_lowercase, *added_words]
        probe = [word for word in words if re.fullmatch(_PLAIN_WORD_PATTERN, word)]
        return self._encode_plain(probe).equals(self._encode_words(probe))

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, passing a-z words directly to the model when safe.

        Normalization and pre-tokenization cost far more than the model itself.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._keeps_plain_words
        plain_ids = self._encode_plain(words.filter(is_plain).to_pylist())
        other_ids = self._encode_words(words.filter(~is_plain).to_pylist())
        order = np.argsort(~is_plain, kind="stable")
        return pa.concat_arrays([plain_ids, other_ids]).take(np.argsort(order))

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        lengths, ids = [], []
        for tokens in map(self._tokenizer.model.tokenize, words):
            lengths.append(len(tokens))
            ids += [token.id for token in tokens]
        return build_list_array(lengths, np.array(ids, self._id_type))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), self._encode_words([])

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return build_list_array(
            [*map(len, ids)], np.fromiter(chain.from_iterable(ids), self._id_type)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        lengths, ids = np.zeros(len(words), np.int64), []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            np.add.at(lengths, start + np.array(encoded.word_ids, np.int64), 1)
            ids += encoded.ids
        return build_list_array(lengths, np.array(ids, self._id_type))


def _shards(batches: Iterator[pa.RecordBatch], shard_tokens: int) -> Iterator[pa.Table]:
    """Rebatch encoded documents into tables of about `shard_tokens` tokens, including end IDs."""
    buffer, remaining = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            n_rows = min(len(batch), np.searchsorted(cumulative_tokens, remaining) + 1)
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_tokens[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], shard_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_shard(rows: pa.Table, end_id: int) -> bytes:
    lengths = pc.list_value_length(rows["ids"]).to_numpy()
    ids = np.insert(pc.list_flatten(rows["ids"]).to_numpy(), np.cumsum(lengths), end_id)
    non_null_doc_ids = rows["doc_id"].drop_null().to_numpy()
    first_id = int(non_null_doc_ids[0]) if len(non_null_doc_ids) else 0
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        ids.itemsize,
        len(rows) - len(non_null_doc_ids),
        len(ids),
        first_id,
    )
    boundaries = encode_ascending(lengths_to_offsets(lengths + 1))
    doc_ids = encode_ascending((non_null_doc_ids - first_id).view(np.uint64))
    return b"".join([header, ids.tobytes(), boundaries, doc_ids])
