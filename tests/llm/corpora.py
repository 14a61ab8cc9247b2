"""Small synthetic corpora with edge-case rows."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key document digest kept keep_id size copies origin target draw bundle ids scores toxic "
    "component group tile n_words start end kind secret holder findings _salt _place col a.b"
).split()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    syllables = "ba ke lo mi nu pa re so ti vu".split()
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def replace_random_words(text, seed, num_replacements):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def document(doc_id, text, source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts, start_id=0):
    return [document(start_id + i, text) for i, text in enumerate(texts)]


def edge_case_rows():
    """Return rows with null, blank and very long texts, duplicates, and boundary IDs."""
    base_text = generate_text("story", 120)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "  Éa b  éa　B \n\n 😀 ｆｕｌｌ ﬁ ́x İ ΟΔΟΣ \x00 \x1c\x85 ",
        "▁marked ▁▁ text▁ <s> </s> <|endoftext|> it's a<|startoftext|>b 12,345",
        "again and " * 200,
        "x" * 30_000,
        generate_text("long", 30_000),
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n"),
        replace_random_words(base_text, 1, 1),
        f"{generate_text('before', 70)} {base_text} {generate_text('after', 70)}",
    ]
    sources = ["web", "books", None, "", "Émile", "web", "web"]
    rows = [document(10 + n, text, sources[n % 7]) for n, text in enumerate(texts)]
    return rows + [
        *[document(40, generate_text("twice", 80))] * 3,
        document(41, generate_text("first text", 60)),
        document(41, generate_text("second text", 60), "books"),
        document(None, base_text),
        document(None, generate_text("unnamed", 60), None),
        document(None, None, None),
        document(-(2**63), generate_text("extreme", 90)),
        document(2**63 - 1, generate_text("extreme", 90)),
    ]


def make_corpus_table(rows):
    table = pa.Table.from_pylist(rows, SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def make_corpus_df(spark, rows):
    """Build a DataFrame from the rows, adding a column for each conflicting name."""
    return spark.createDataFrame(make_corpus_table(rows))


def write_corpus(output_dir, rows, labels=()):
    pq.write_table(make_corpus_table(rows), f"{output_dir}/documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), schema), f"{output_dir}/labels.parquet"
    )
    return str(output_dir)
