"""Configuration shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import SparkSession

from jobmart.llm.corpus import read_corpus_table
from jobmart.llm.exact_dedup import DigestIndex
from jobmart.llm.mixing import cyclic_weights
from jobmart.llm.toxicity import CategoryClassifier, train_classifier_chain
from jobmart.workspace import scratch_folder

# Target a mix 1.5 times the corpus size, with at most two epochs per source.
MIX_CONFIG = {"weighting": cyclic_weights([5, 2, 1]), "budget": 1.5, "max_epochs": 2}

INDEX_LOADS = 2
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def build_moderation_chain(
    spark: SparkSession, data_dir: str
) -> list[CategoryClassifier]:
    """Train a classifier chain on the `labels` table: `spam` (low quality), then `toxic`."""
    labels = read_corpus_table(spark, data_dir, "labels")
    categories = labels.selectExpr("doc_id", "quality = 0 AS spam", "toxic")
    return train_classifier_chain(
        read_corpus_table(spark, data_dir), categories, ["spam", "toxic"]
    )


def create_empty_index(spark: SparkSession) -> DigestIndex:
    """Create an empty digest index in shared scratch storage to deduplicate a standalone corpus."""
    return DigestIndex(spark, scratch_folder(spark, "digest-index"))
