from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from jobmart.llm.corpus import materialize
from jobmart.llm.settings import get_tokenizer_path
from tests.helpers import load, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    document,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    clean, exact_dup, near_dup = (generate_text(f"planted {n}", 400) for n in range(3))
    # Synthetic toxic text, written for this test.
    toxic = f"{generate_text('abusive', 60)} stupid idiot, pathetic worthless moron, loser, trash, scum"
    injected_texts = [
        clean,
        toxic,
        exact_dup,
        exact_dup.upper(),
        near_dup,
        replace_random_words(near_dup, 0, 3),
    ]
    rows = edge_case_rows() + [
        document(1000 + n, text, "planted") for n, text in enumerate(injected_texts)
    ]
    docs, ids_by_stage = make_corpus_df(spark, rows), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, sample_dir), name)
        assert docs.columns == input_df.columns
        ids_by_stage.append(
            {row["doc_id"] for row in collect_rows(docs.filter("source = 'planted'"))}
        )
    assert ids_by_stage[:3] == [
        {1000, 1002, 1003, 1004, 1005},
        {1000, 1003, 1004, 1005},
        {1000, 1003, 1004},
    ]

    encode = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    ).encode
    expected = Counter(
        (row["doc_id"], *encode(row["text"] or "")) for row in collect_rows(docs)
    )
    encoded_rows = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir))
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded_rows) == expected
    assert max(expected.values()) == 2


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_pipeline_runs_end_to_end_without_usable_labels(spark, request, kind):
    input_dir = request.getfixturevalue(f"{kind}_corpus_dir")
    input_ids = {row["doc_id"] for row in load(input_dir, "documents")}
    output_ids = {
        row["doc_id"] for row in collect_rows(corpus_pipeline.run(spark, input_dir))
    }
    assert output_ids <= input_ids and bool(output_ids) == bool(input_ids)
