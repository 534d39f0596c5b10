"""Tests for license detection. The notices are synthetic test data and grant no license."""

from __future__ import annotations

import re

import pytest

from gigledger.llm import queries
from gigledger.llm.license_rules import RULES, LicenseRule
from gigledger.llm.license_scan import scan_licenses
from tests.llm.brute_force import encode_utf8
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    get_executed_plan,
    sample_texts,
    table,
)

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0 International": ["cc-by-nc"],
    "a Creative Commons Attribution 3.0 Unported licence": ["cc-by"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Namensnennung - Keine Bearbeitungen": ["cc-by-nd"],
    "Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU GPL v3": ["gpl-3.0"],
    "the Affero GPL": ["agpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Apache License,\n Version 2.0 or the MIT license": ["apache-2.0", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this": [
        "mit"
    ],
    "CC0 1.0 Universal Public Domain Dedication": ["cc0"],
    "Copyright (c) 2019. Tous droits réservés.": ["copyright", "proprietary"],
    "Er kam mit Lizenz. The Apache helicopters submit licenses by cc.": [],
}


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower().decode()
    )


def build_minimal_notice(pattern: str) -> str:
    """Build a matching notice by dropping optional parts and taking each first alternative."""
    substitutions = {r"\[(.)[^]]*\]": r"\1", r"\\d": "0", r"[^)]\?": "", r"\.": "'"}
    for regex, replacement in substitutions.items():
        pattern = re.sub(regex, replacement, pattern)
    innermost_group = re.compile(r"\(([^()|]*)[^()]*\)(\?|\{0,\d+\})?")
    while "(" in pattern:
        pattern = innermost_group.sub(
            lambda match: "" if match[2] else match[1], pattern
        )
    return pattern


def test_no_rule_is_unreachable_or_shadowed(spark):
    notices = [
        (rule_id, f"See: {build_minimal_notice(rule.pattern)}.")
        for rule_id, rule in enumerate(RULES)
    ]
    rows = (
        scan_licenses(table(spark, notices))
        .select("doc_id", "detections.rule")
        .collect()
    )
    assert len(rows) == len(RULES)
    assert [RULES[rule_id] for rule_id, detected in rows if detected != [rule_id]] == []


def test_labels_each_notice_with_most_specific_rule(spark):
    result = scan_licenses(table(spark, list(enumerate(NOTICES))))
    assert_rows_equal(
        result.select("doc_id", "labels"), list(enumerate(NOTICES.values()))
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(result)
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    text = " ".join(NOTICES)
    words = words_of(text)
    expected = {
        (start, start + len(regex_match[0].split(" ")), rule_id)
        for rule_id, rule in enumerate(RULES)
        for start in range(len(words))
        if (
            regex_match := re.match(
                f"(?:{rule.pattern})(?![^ ])", " ".join(words[start:])
            )
        )
    }
    matches = scan_licenses(table(spark, [(1, text)])).first().matches
    assert {match[:3] for match in matches} == expected


def test_plan_only_splits_full_text_and_uses_set_lookup(spark, tmp_path):
    table(spark, [(1, "MIT License")]).write.parquet(str(tmp_path / "documents"))
    result = scan_licenses(spark.read.parquet(str(tmp_path / "documents")))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"(\w+)\(coalesce\(text#", plan) == ["split"]
    assert "INSET" in plan


def test_splits_words_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(256)), "İ", "\u2028", "😀"]
    texts = [
        None,
        "",
        *(f"{char}MIT{char}{char}License{char}" for char in chars),
        *chars,
    ]
    result = scan_licenses(table(spark, list(enumerate(texts))))
    expected = [
        (doc_id, len(words), ["mit"] if words == ["mit", "license"] else [])
        for doc_id, words in enumerate(map(words_of, texts))
    ]
    assert_rows_equal(result.select("doc_id", "n_words", "labels"), expected)


def test_matching_is_case_insensitive_for_ascii_only(spark):
    rules = [
        LicenseRule(pattern, 1.0, pattern) for pattern in ("kit été", "École x", "ΟΣ")
    ]
    # Synthetic input with the Kelvin sign in place of K, and non-ASCII uppercase letters.
    text = "KIT éTé, \u212ait été, kit ÉTÉ, ÉCOLE X, école x, ΟΣ.ος"
    result = scan_licenses(table(spark, [(1, text)]), rules).first()
    starts = [(match.start, match.label) for match in result.matches]
    assert starts == [(0, "kit été"), (6, "École x"), (10, "ΟΣ")]


def test_span_containment_overrides_rule_priority(spark):
    patterns = ["b", "c d", "a b", "d e", "x y", "x( y)?"]
    rules = [
        LicenseRule(pattern, 1 / rank, pattern)
        for rank, pattern in enumerate(patterns, 1)
    ]
    result = scan_licenses(table(spark, [(1, "a b c d e b x y")]), rules).first()
    spans = [(match.start, match.stop, match.label) for match in result.detections]
    assert spans == [(0, 2, "a b"), (2, 4, "c d"), (5, 6, "b"), (6, 8, "x y")]
    assert result.score == 1


@pytest.mark.parametrize("pattern", ["(a|b) c", "colou?r x", "MIT"])
def test_rule_requires_literal_keyword(pattern):
    with pytest.raises(ValueError):
        LicenseRule("label", 1, pattern)


def test_query_finds_all_base_phrases_including_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "CC-BY cc by,MIT_LICENSE " * 5000,
        "mİt license émit license",
    ]
    rows = [
        *sample_texts(),
        *enumerate(texts),
        (None, "cc cc by by"),
        (None, "cc cc by by"),
    ]
    docs = table(spark, rows).select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = words_of(text)
        matches = {
            start: label
            for phrase, label in queries.BASE_PHRASES.items()
            for phrase_words in [phrase.split()]
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    result = queries.license_notices(spark, str(tmp_path))
    assert_rows_equal(result, [build_expected_row(*row) for row in rows])
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
