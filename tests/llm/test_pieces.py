import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from jobmart.llm import queries
from jobmart.llm.bundles import bundle_texts
from jobmart.llm.pieces import decode_pieces, encode_pieces
from jobmart.llm.settings import get_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, document, make_documents


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path("piece_bpe_32k.model")


def test_report_matches_sentencepiece(spark, model, corpus_dir, documents):
    expected = brute_force.piece_round_trip(
        documents, SentencePieceProcessor(model_file=model)
    )
    assert_same_rows(queries.piece_round_trip(spark, corpus_dir), expected)


def test_whitespace_and_marker_round_trip_matches_sentencepiece(spark, model):
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_file=model)
    fragments = [*"  ▁\n\té語😀.0\x00", "  ", " " * 17, "the", "ing"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    encoded_df = encode_pieces(
        make_corpus_df(spark, make_documents(texts)), model, bundle_bytes=5000
    )
    expected = [
        {"doc_id": doc_id, "ids": ids, "text": processor.decode(ids) or ""}
        for doc_id, ids in enumerate(processor.encode(texts))
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode_pieces(col("ids"), model)), expected
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model, tmp_path):
    piece = "▁of▁the".encode()
    proto_field = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "spanning.model").write_bytes(Path(model).read_bytes() + proto_field)
    with pytest.raises(ValueError, match="cross white-space markers"):
        encode_pieces(make_corpus_df(spark, []), str(tmp_path / "spanning.model"))


def test_duplicate_rows_are_distributed_across_bundles(spark):
    bundles = bundle_texts(make_corpus_df(spark, [document(7, "the same row")] * 800))
    assert bundles.rows.groupBy("bundle").count().agg(F.max("count")).first()[0] < 200
