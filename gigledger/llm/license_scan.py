"""Detect licence notices with prioritized rules, in pure Spark SQL and without a shuffle.

A rule is evaluated only where its keyword occurs, and only on a short window of words from there,
so cost scales with text length rather than the number of rules. Overlaps are then resolved: a
match contained in another is suppressed, and remaining overlaps go to the higher-priority rule.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.llm.corpus import doc_id, text_or_empty
from gigledger.llm.expressions import once
from gigledger.llm.license_rules import RULES, LicenseRule

# Any non-alphanumeric ASCII character separates words. Listing them individually lets Java's regex
# engine use a lookup table, which is several times faster than a negated union of ranges.
WORD_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
MAX_RULE_WORDS = 32

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = "struct<rule: int, label: string, confidence: double, pattern: string>"


def scan_licenses(
    docs_df: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    *,
    max_rule_words: int = MAX_RULE_WORDS,
) -> DataFrame:
    """Scan each document for licence notices.

    Returns ``doc_id``, ``n_words``, ``matches``, ``detections``, ``labels`` and ``score`` per row.
    ``matches`` holds all rule matches, and ``detections`` those left after overlap resolution. Each
    has zero-based ``start`` and ``stop`` word offsets, the ``rule`` index in ``rules`` (lower takes
    priority), and the rule's ``label`` and ``confidence``. ``labels`` holds the sorted, distinct
    labels of the detections, and ``score`` is their highest confidence, or 0 if there are none. No
    rule may span more than ``max_rule_words``.

    Null text is treated as empty. Each row is scanned independently, even if its id is null or
    duplicated. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    words = F.array_remove(F.split(text_or_empty(), WORD_SEPARATOR_PATTERN), "")

    def scan_words(words: Column) -> Column:
        return once(
            _find_matches_by_position(words, rules, max_rule_words),
            lambda matches_by_position: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.flatten(matches_by_position).alias("matches"),
                _resolve_overlaps(matches_by_position, max_rule_words).alias(
                    "detections"
                ),
            ),
        )

    return docs_df.select(
        doc_id(), F.inline(F.array(once(words, scan_words)))
    ).selectExpr(
        "*",
        "array_sort(array_distinct(detections.label)) AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def _find_matches_by_position(
    words: Column, rules: Sequence[LicenseRule], max_words: int
) -> Column:
    """Return one array of matches for each word position where a rule matches, in text order."""
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        anchored = f"^(?:{rule.pattern})(?![^ ])"
        rules_by_keyword[rule.keyword].append(
            {**vars(rule), "rule": priority, "pattern": anchored}
        )
    # The optimizer constant-folds this; building it from individual literals would take seconds.
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )

    def find_matches_at(start: Column) -> Column:
        def apply_rule(context: Column, rule: Column) -> Column:
            matched_text = F.regexp_substr(context, rule["pattern"])
            stop = start + F.array_size(F.split(matched_text, " "))
            rule_fields = (
                rule[name].alias(name) for name in ("rule", "label", "confidence")
            )
            return F.struct(start.alias("start"), stop.alias("stop"), *rule_fields)

        candidate_rules = rule_map[_lower_ascii(words[start])]
        results = once(
            _lower_ascii(F.array_join(F.slice(words, start + 1, max_words), " ")),
            lambda context: F.transform(
                candidate_rules, lambda rule: apply_rule(context, rule)
            ),
        )
        return F.filter(results, lambda match: match["stop"].isNotNull())

    # Prefilter with the faster ``lower``. It also lowercases non-ASCII letters, so a few false
    # positives pass and then miss in the rule lookup.
    keywords = [F.lower(F.lit(keyword)) for keyword in rules_by_keyword]
    keyword_positions = F.transform(
        words, lambda word, i: F.when(F.lower(word).isin(keywords), i)
    )
    matches_by_position = F.transform(
        F.array_compact(keyword_positions), find_matches_at
    )
    return F.filter(matches_by_position, lambda matches: F.size(matches) > 0)


def _lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, as the rules expect. Too slow to apply to whole texts."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _resolve_overlaps(matches_by_position: Column, max_words: int) -> Column:
    def get_longest_match(matches: Column) -> Column:
        return F.aggregate(
            matches,
            matches[0],
            lambda best, m: F.when(m["stop"] > best["stop"], m).otherwise(best),
        )

    def contains(other: Column, match: Column) -> Column:
        return (other["start"] < match["start"]) & (other["stop"] >= match["stop"])

    def takes_priority(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["stop"]) & (other["stop"] > match["start"])
        return overlaps & (other["rule"] < match["rule"])

    outermost = _drop_dominated_matches(
        F.transform(matches_by_position, get_longest_match), contains, max_words
    )
    return _drop_dominated_matches(outermost, takes_priority, max_words)


def _drop_dominated_matches(
    matches: Column, dominates: Callable[[Column, Column], Column], radius: int
) -> Column:
    """Drop each match that is dominated by a neighbouring match.

    Matches start at distinct words, so only the ``radius`` matches on either side can overlap one.
    """

    def drop_dominated(candidates: Column) -> Column:
        def is_undominated(match: Column, i: Column) -> Column:
            neighbours = F.slice(
                candidates, F.greatest(i - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return ~F.exists(neighbours, lambda other: dominates(other, match))

        return F.filter(candidates, is_undominated)

    return once(matches, drop_dominated)
