"""Brute-force reference implementations that compute the expected output of each report."""

import hashlib
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.llm.corpora import tokenize


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def word_ngrams(words, ngram_size):
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]


def sampling_targets(sizes, weights, budget, max_epochs):
    remaining_budget, capped_targets = Fraction(budget) * sum(sizes.values()), {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        total_weight = sum(weights[source] for source in uncapped_sources) or 1
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        sources_over_cap = [
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return {
                source: float(word_count)
                for source, word_count in (capped_targets | targets).items()
            }
        for source in sources_over_cap:
            capped_targets[source] = max_epochs * sizes[source]
            remaining_budget -= capped_targets[source]


def repeated_passages(rows, ngram_size=50):
    first_doc_by_ngram = {}
    rows_with_id = [row for row in rows if row["doc_id"] is not None]
    for row in sorted(rows_with_id, key=lambda row: row["doc_id"]):
        for ngram in word_ngrams(tokenize(row["text"]), ngram_size):
            first_doc_by_ngram.setdefault(ngram, row["doc_id"])
    for row in rows:
        words, removed_positions = tokenize(row["text"]), set()
        for i, ngram in enumerate(word_ngrams(words, ngram_size)):
            if row["doc_id"] is not None and first_doc_by_ngram[ngram] < row["doc_id"]:
                removed_positions.update(range(i, i + ngram_size))
        text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        counts = {"n_words": len(words), "n_removed": len(removed_positions)}
        yield {"doc_id": row["doc_id"], **counts, "kept_sha256": sha256(text)}


def near_duplicates(rows, shingle_size):
    shingle_sets = []
    for row in rows:
        words = (row["text"] or "").encode().lower().split()
        shingle_sets.append(
            set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
    component_ids = {row["doc_id"]: row["doc_id"] for row in rows}
    candidates = [
        (r["doc_id"], shingles)
        for r, shingles in zip(rows, shingle_sets)
        if shingles and r["doc_id"] is not None
    ]
    for (left_id, a), (right_id, b) in combinations(candidates, 2):
        if component_ids[left_id] != component_ids[right_id] and 5 * min(
            len(a), len(b)
        ) >= 4 * len(a):
            intersection_size = len(a & b)
            if 100 * intersection_size >= 80 * (len(a) + len(b) - intersection_size):
                min_id, max_id = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                component_ids = {
                    doc_id: min_id if old_id == max_id else old_id
                    for doc_id, old_id in component_ids.items()
                }
    for row, shingles in zip(rows, shingle_sets):
        component_label = {"component_id": component_ids[row["doc_id"]]}
        is_canonical = component_ids[row["doc_id"]] == row["doc_id"]
        yield {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            **component_label,
            "kept": is_canonical,
        }


def quality_measures(rows):
    for row in rows:
        text, words = row["text"] or "", tokenize(row["text"])
        lines = [line for line in text.split("\n") if tokenize(line)]
        trigrams = word_ngrams(words, 3)
        counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(character in "#*$%&|<>" for character in text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": len(words) < 50
            or 100 * len(repeated_positions) > 50 * len(words),
        }


def piece_round_trip(rows, processor):
    for row in rows:
        token_ids = processor.encode(row["text"] or "")
        yield {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(",".join(map(str, token_ids))),
            "decoded_sha256": sha256(processor.decode(token_ids) or ""),
        }


def token_lengths(rows, tokenizer):
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        checksum = zlib.crc32(np.array(token_ids, "<u4").tobytes())
        yield {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_crc32": checksum,
        }


def high_confidence_secrets(rows):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    for row in rows:
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        )
        counts = {
            f"n_{kind}": sum(span[2] == kind for span in spans) for kind, *_ in rules
        }
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        yield {
            "doc_id": row["doc_id"],
            **counts,
            "base_sha256": sha256(serialized_spans),
        }
