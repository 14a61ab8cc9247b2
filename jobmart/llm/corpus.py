"""Corpus table access and DataFrame helpers shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from jobmart.operators.dedup import keep_first_per_key
from jobmart.session import preferring
from jobmart.sources.files import write_files
from jobmart.workspace import scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `NAME.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.select(doc_id(), text_or_empty())


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def measure_text_bytes(docs: DataFrame) -> int:
    """Measure the corpus size in bytes, adding a per-row overhead so that empty texts count."""
    return (
        select_texts(docs)
        .select(F.sum(octet_length("text").cast("long") + 64))
        .first()[0]
        or 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back so that the data survives executor loss.

    Upstream shuffle files are never read again, so Spark is configured to delete them immediately.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with preferring(spark, _SHUFFLE_CLEANUP_CONF):
        write_files(df, path)
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant inner or left join to a lookup table with one row per `join_key`.

    Rows are salted by `salt_by`, and each lookup row is replicated only for the salts seen with its
    key. Rare keys add no overhead, and hot keys need not be detected. Reads `df` twice.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def semi_join_deduplicated(
    docs: DataFrame, selected_keys: DataFrame, **key_exprs: Column
) -> DataFrame:
    """Return one matching row of `docs`, with all its columns, per key in `selected_keys`.

    `key_exprs` maps each key column to the expression that computes it from a document. The join is
    null-safe. Ties between documents with equal keys are broken by a hash of the text.
    """
    keyed = docs.select(
        struct(*(expr.alias(name) for name, expr in key_exprs.items())).alias("key"),
        struct("*").alias("document"),
    )
    matched = keyed.join(
        selected_keys.select(struct(*key_exprs).alias("key")), "key", "left_semi"
    )
    return keep_first_per_key(matched, ["key"], ["xxhash64(document.text)"]).select(
        "document.*"
    )
