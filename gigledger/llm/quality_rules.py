"""Quality rules: two fixed heuristics, plus gradient-boosted trees over document statistics.

Each row is evaluated independently on its full text, without a shuffle, even if its id is null or
duplicated. Null text has no words, so it fails the minimum length rule. Other columns are ignored,
and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gigledger.llm.batches import counts_to_offsets, map_chunks
from gigledger.llm.boosted_trees import BoostedTrees, fit_trees
from gigledger.llm.corpus import sample_labelled_docs, select_text_bytes
from gigledger.llm.units import Words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MAX_TRAINING_ROWS = 20_000

FEATURES = (
    "n_words",
    "word_length",
    "symbols_per_word",
    "dup_line_share",
    "repeat_word_share",
    "words_per_line",
    "capital_share",
    "digit_share",
    "punctuation_share",
)
# More words can only raise the score; more symbols or repetition can only lower it.
MONOTONIC_CONSTRAINTS = {
    "n_words": 1,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
}

_OUTPUT_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r"),
    "n_symbols": SYMBOLS,
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": b"0123456789",
    "n_punctuation": [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()],
}


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit the trees on at most ``max_rows`` documents with a ``quality`` of 0 or 1 in ``labels``.

    ``monotonic`` maps names in ``FEATURES`` to a constraint: 1 (increasing) or -1 (decreasing).
    If there are no labels, every score is 0.5.
    """
    if unknown := set(monotonic) - set(FEATURES):
        raise ValueError(f"There is no feature {', '.join(sorted(unknown))}.")

    def featurize(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["label"],
            *build_feature_matrix(compute_text_statistics(batch["text"])).T,
        ]

    schema = ", ".join(
        ["doc_id bigint, label bigint", *(f"{name} double" for name in FEATURES)]
    )
    training_df = sample_labelled_docs(docs, labels, "quality", max_rows)
    sample = map_chunks(training_df, featurize, schema).toArrow().sort_by("doc_id")
    return fit_trees(
        np.column_stack([sample[name].to_numpy() for name in FEATURES]),
        sample["label"].to_numpy() > 0,
        [monotonic.get(name, 0) for name in FEATURES],
        trees=trees,
        depth=depth,
        learning_rate=learning_rate,
    )


def apply_rules(
    docs: DataFrame, model: BoostedTrees, *, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and the model ``score`` per row.

    A text fails the fixed rules if it has fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of its words are in repeated n-grams. Otherwise it is kept if its
    score is at least ``min_score``.
    """

    def evaluate_batch(batch: pa.RecordBatch) -> list:
        counts = compute_text_statistics(batch["text"])
        score = model.probabilities(build_feature_matrix(counts))
        n_words = counts["n_words"]
        is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        is_kept = ~base_failed & (score >= min_score)
        return [
            batch["doc_id"],
            *(counts[name] for name in _OUTPUT_COUNT_COLUMNS),
            base_failed,
            is_kept,
            score,
        ]

    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("doc_id", *_OUTPUT_COUNT_COLUMNS)
    )
    schema = f"{bigint_fields}, base_failed boolean, kept boolean, score double"
    return map_chunks(select_text_bytes(docs).drop("variant"), evaluate_batch, schema)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts for each text.

    ``word_chars`` counts the code points in words, and ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by an n-gram of
    ``REPEAT_WINDOW`` words that occurs more than once in the text, including its first occurrence.
    """
    histograms, n_lines, n_dup_lines = [], [], []
    for text in texts.to_pylist():
        histograms.append(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        n_lines.append(len(lines))
        n_dup_lines.append(len(lines) - len(set(lines)))
    words, histograms = Words(texts), np.array(histograms)
    return {
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "n_words": np.diff(words.bounds),
        "n_lines": np.array(n_lines),
        "n_dup_lines": np.array(n_dup_lines),
        "n_repeat_words": _count_repeat_words(texts, words),
    }


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one column per entry in ``FEATURES``."""
    ratio_specs = (
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_words", "n_lines"),
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
        ("n_punctuation", "word_chars"),
    )
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in ratio_specs
    ]
    return np.column_stack([counts["n_words"], *ratios])


def _count_repeat_words(texts: pa.Array, words: Words) -> np.ndarray:
    """Count words in repeated n-grams: prefilter texts by hash, then compare the exact words."""
    starts = np.flatnonzero(words.starts_gram(REPEAT_WINDOW))
    text_indices = words.text_of(starts)
    index_bits = np.uint64(len(texts).bit_length())
    hashes = np.sort(
        words.gram_hashes(REPEAT_WINDOW)[starts] << index_bits
        | text_indices.view(np.uint64)
    )
    candidates = np.unique(
        hashes[1:][hashes[1:] == hashes[:-1]] % (np.uint64(1) << index_bits)
    )

    words = Words(texts.take(candidates))
    starts = np.flatnonzero(words.starts_gram(REPEAT_WINDOW))
    ngram_keys = words.gram_ids(REPEAT_WINDOW)[starts] * len(texts) + words.text_of(
        starts
    )
    _, ngram_indices, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(words.bounds[-1], bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts[ngram_counts[ngram_indices] > 1] + offset] = True
    counts = np.zeros(len(texts), np.int64)
    counts[candidates] = np.diff(counts_to_offsets(is_covered)[words.bounds])
    return counts
