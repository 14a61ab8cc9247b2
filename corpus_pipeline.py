"""From raw documents to training ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, and all accept an empty DataFrame. Null text is
treated as an empty string.

    python corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from jobmart.llm import settings
from jobmart.llm.corpus import materialize, read_corpus_table
from jobmart.llm.exact_dedup import drop_exact_duplicates
from jobmart.llm.minhash import MinHash, drop_near_duplicates
from jobmart.llm.mixing import mix
from jobmart.llm.pieces import encode_pieces
from jobmart.llm.toxicity import drop_toxic
from jobmart.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier chain trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, settings.build_moderation_chain(spark, sf_dir), ["toxic"])


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(
        docs, settings.create_empty_index(spark), settings.INDEX_LOADS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, plus all rows with a null id."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return mix(docs, **settings.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `ids` and `n_tokens` for every row, including duplicates."""
    encoded = encode_pieces(docs, settings.get_tokenizer_path(settings.PIECE_MODEL))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
