"""Brute-force reference implementations of the operators over lists of ``(doc_id, text)``."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def ngrams(tokens, length: int) -> list:
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def near_copies(
    rows, shingle_words: int, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    tokenized = [tuple(encode_utf8(text).lower().split()) for _, text in rows]
    shingle_sets = [
        set(ngrams(words, min(shingle_words, len(words)))) if words else set()
        for words in tokenized
    ]
    shingle_sets = [set(map(hash, shingles)) for shingles in shingle_sets]
    components = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (row[0], shingles)
        for row, shingles in zip(rows, shingle_sets)
        if shingles and row[0] is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        if min(len(left), len(right)) >= 0.3 * max(len(left), len(right)):
            overlap = len(left & right)
            if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
                low, high = sorted((components[left_id], components[right_id]))
                if low != high:
                    components = {
                        key: low if label == high else label
                        for key, label in components.items()
                    }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def repeats(rows, length: int, *, words: bool) -> list[tuple]:
    """Remove repeated n-grams and return each row's ID, size, removed spans and remaining text.

    Repeats within a single document are removed only in byte mode.
    """
    tokenized = [
        (key, tuple(encode_utf8(text).split()) if words else encode_utf8(text))
        for key, text in rows
    ]
    first_seen = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for start, window in enumerate(ngrams(tokens, length)):
            first_seen.setdefault(window, (doc_id, start))
    results = []
    for doc_id, tokens in tokenized:
        removal_mask = [False] * len(tokens)
        for start, window in enumerate(
            ngrams(tokens, length) if doc_id is not None else ()
        ):
            if first_seen[window] < (doc_id, 0 if words else start):
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        retained = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                spans,
                b" ".join(retained) if words else bytes(retained),
            )
        )
    return results


def repeated_lines(rows, min_chars: int = 40, min_documents: int = 5) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in encode_utf8(text).split(b"\n") if doc_id is not None else ():
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep(doc_id: int | None, key: bytes) -> bool:
        is_boilerplate = (
            len(key.decode()) >= min_chars
            and len(doc_ids_by_line[key]) >= min_documents
        )
        return (
            doc_id is None or not is_boilerplate or doc_id == max(doc_ids_by_line[key])
        )

    results = []
    for doc_id, text in rows:
        lines = encode_utf8(text).split(b"\n")
        retained = [line for line in lines if should_keep(doc_id, line.strip().lower())]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained),
                b"\n".join(retained).decode(),
            )
        )
    return results


def compute_text_stats(doc_id: int | None, text: str | None) -> tuple:
    words = tuple(encode_utf8(text).split())
    lines = [line for line in encode_utf8(text).split(b"\n") if line.split()]
    windows = ngrams(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )
