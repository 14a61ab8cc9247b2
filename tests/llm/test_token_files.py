import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from jobmart.llm import queries, token_files
from jobmart.llm.elias_fano import EliasFano, encode_ascending
from jobmart.llm.settings import get_tokenizer_path
from jobmart.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus_df,
    make_documents,
    edge_case_rows,
    generate_text,
)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted), st.data())
def test_elias_fano_decodes_any_slice(values, data):
    encoded = EliasFano(encode_ascending(np.array(values, np.uint64)) + b"what follows")
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert len(encoded) == len(values)
    assert encoded.values(start, stop).tolist() == values[start:stop]


def test_encoded_offsets_use_near_optimal_space_and_support_random_access():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 5000))
    encoded = EliasFano(encode_ascending(offsets))
    assert 8 * encoded.nbytes / len(offsets) < 2.2 + math.log2(
        offsets[-1] / len(offsets)
    )
    assert [
        encoded.values(i, i + 1)[0] for i in range(len(offsets))
    ] == offsets.tolist()
    with pytest.raises(IndexError):
        encoded.values(5000, 5001)


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_dir, documents
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    report = queries.token_offsets(spark, corpus_dir).toArrow().sort_by("start")
    assert_same_rows(
        report.drop_columns("start"), brute_force.token_lengths(documents, tokenizer)
    )
    assert (
        report["start"].to_pylist()
        == [0, *accumulate(report["n_tokens"].to_pylist())][:-1]
    )
    doc_ids = report["doc_id"].to_pylist()
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))


@pytest.mark.parametrize("change", [None, "added word", "respelling"])
def test_plain_word_fast_path_respects_added_tokens_and_normalizers(change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    if change == "added word":
        tokenizer.add_tokens(["bakelo"])
    if change == "respelling":
        tokenizer.normalizer = normalizers.Replace("ph", "f")
    texts = [row["text"] or "" for row in edge_case_rows()] + [
        "a photo of Bakelo, or bakelomi"
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = token_files._TokenEncoder(tokenizer.to_str(), np.dtype("<u2"))
    for _ in range(2):
        assert encoder(pa.array(texts)).to_pylist() == expected


def test_shard_offsets_accumulate_across_range_blocks(spark):
    sizes = [2**31 + n for n in range(40)]
    names = [f"{n // 2 * 400:08}-{n % 2:08}-{size}" for n, size in enumerate(sizes)]
    shards_df = spark.createDataFrame(
        [(name,) for name in reversed(names)], "shard string"
    )
    expected = [
        {"shard": n, "base": base} for n, base in zip(names, [0, *accumulate(sizes)])
    ]
    assert_same_rows(token_files._shard_offsets(shards_df), expected)


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_small_shards_round_trip_via_spark_and_memmap(spark, tmp_path, name, end_id):
    rows = make_documents(
        f" {generate_text(n, n % 40)}\n\nEnd  {n}" for n in range(1200)
    )
    shard_dir = tmp_path / "shards"
    tokenizer_path = get_tokenizer_path(name)
    write_token_files(
        make_corpus_df(spark, rows[::-1]),
        str(shard_dir),
        tokenizer_path,
        end_id,
        shard_tokens=5000,
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        [*encode(row["text"], add_special_tokens=False).ids, end_id] for row in rows
    ]

    actual = collect_rows(read_token_files(spark, str(shard_dir)).orderBy("start"))
    assert [(row["doc_id"], row["ids"]) for row in actual] == list(enumerate(expected))
    shards = [
        TokenShard(np.memmap(path, mode="r"))
        for path in sorted(shard_dir.glob("*/part-*"))
    ]
    assert len(shards) > 10
    assert [
        shard[i].tolist() for shard in shards for i in range(len(shard))
    ] == expected
