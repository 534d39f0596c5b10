"""Evaluation of arbitrarily large rule tables.

The bounds of all rules on a measure split its values into histogram buckets (*cells*): one for
each bound and one for each interval around them. A single scan counts the rows per bucket, at a
per-row cost logarithmic in the number of rules. Each rule's outcome is then derived from the sum
over a range of buckets.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gigledger.operators.rules import COMPLETENESS, Rule
from gigledger.schemas import TABLES
from gigledger.sources.scratch import materialize

RULES_PER_SCAN = 20_000

OUTCOME_SCHEMA = pa.schema(
    {
        "rule_id": pa.int64(),
        "outcome": pa.string(),
        "checked_rows": pa.int64(),
        "failed_rows": pa.int64(),
        "pass_share": pa.float64(),
    }
)

_NULL_CELL, _NAN_CELL, _LOWEST_CELL = range(3)


def iter_rules(rule_table: DataFrame) -> Iterator[Rule]:
    return (
        Rule(*row)
        for row in rule_table.select(*TABLES["quality_rules"]).toLocalIterator()
    )


def evaluate_rule_table(
    events: DataFrame, rule_table: DataFrame, rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Evaluate each user rule as ``passed``, ``failed`` or ``invalid`` (schema mismatch)."""
    rules, batch_results = iter_rules(rule_table), []
    while len(batch := list(islice(rules, rules_per_scan))) == rules_per_scan:
        batch_results.append(materialize(_evaluate_rule_batch(events, batch)))
    return reduce(DataFrame.union, batch_results, _evaluate_rule_batch(events, batch))


def _evaluate_rule_batch(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    schema = events.schema
    outcomes = []
    rules_by_measure = defaultdict(list)
    for rule in rules:
        if rule.suits(schema):
            rules_by_measure[rule.kind, rule.column].append(rule)
        else:
            outcomes.append({"rule_id": rule.number, "outcome": "invalid"})

    histograms = [
        _RuleHistogram(measure_rules) for measure_rules in rules_by_measure.values()
    ]
    if histograms:
        cells_sql = ", ".join(histogram.cell_sql(schema) for histogram in histograms)
        bucketed = events.selectExpr(
            f"posexplode(array({cells_sql})) AS (measure, cell)"
        )
        for measure_idx, cell, row_count in (
            bucketed.groupBy("measure", "cell").count().collect()
        ):
            histograms[measure_idx].rows[cell] = row_count
    outcomes += [
        outcome for histogram in histograms for outcome in histogram.outcomes()
    ]
    return events.sparkSession.createDataFrame(
        pa.Table.from_pylist(outcomes, OUTCOME_SCHEMA)
    )


class _RuleHistogram:
    """Histogram for the rules of one kind on one column; ``rows`` holds the count per cell."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        ranges = [
            (rule.min_value, rule.max_value)
            for rule in rules
            if rule.kind != COMPLETENESS
        ]
        distinct_bounds = {
            bound for pair in ranges for bound in pair if bound is not None
        }
        self.bounds = sorted(
            bound for bound in distinct_bounds if not math.isnan(bound)
        )
        self.rows = [0] * (_LOWEST_CELL + 2 * len(self.bounds) + 1)

    def cell_sql(self, schema: StructType) -> str:
        """Return SQL that finds a row's cell by binary search.

        Each bound has two positions: the odd one tests ``>=`` and the following one tests ``>``.
        """
        value = self.rules[0].measure_sql(schema)
        offset = "0"
        if self.bounds:
            bounds_sql = f"CAST(split('{' '.join(map(repr, self.bounds))}', ' ') AS array<double>)"
            bound = f"get({bounds_sql}, shiftright(n + stride - 1, 1))"
            strides = [
                1 << bit for bit in reversed(range((2 * len(self.bounds)).bit_length()))
            ]
            can_advance = (
                f"IF((n + stride) % 2 = 1, {value} >= {bound}, {value} > {bound})"
            )
            step = f"(n, stride) -> IF({can_advance}, n + stride, n)"
            offset = f"aggregate(array{tuple(strides)}, 0, {step})"
        return (
            f"CASE WHEN {value} IS NULL THEN {_NULL_CELL} WHEN isnan({value}) THEN {_NAN_CELL}"
            f" ELSE {_LOWEST_CELL} + {offset} END"
        )

    def outcomes(self) -> Iterator[dict]:
        prefix_sums = [0, *accumulate(self.rows)]
        total = prefix_sums[-1]
        nulls = self.rows[_NULL_CELL]
        for rule in self.rules:
            if rule.kind == COMPLETENESS:
                checked, valid = total, total - nulls
                passed = checked and rule.allows(valid / checked)
            else:
                start, end = self._cells_allowed(rule)
                checked = total - nulls * rule.skip_nulls
                valid = max(prefix_sums[end] - prefix_sums[start], 0)
                passed = checked and valid == checked
            yield {
                "rule_id": rule.number,
                "outcome": "passed" if passed else "failed",
                "checked_rows": checked,
                "failed_rows": checked - valid,
                "pass_share": valid / checked if checked else None,
            }

    def _cells_allowed(self, rule: Rule) -> tuple[int, int]:
        def find_cell(bound: float) -> int:
            return _LOWEST_CELL + 2 * bisect_left(self.bounds, bound) + 1

        low, high = rule.min_value, rule.max_value
        if math.isnan(low or 0) or math.isnan(high or 0):
            return 0, 0
        start = (
            _LOWEST_CELL if low is None else find_cell(low) + (not rule.bounds_included)
        )
        return start, (
            len(self.rows) if high is None else find_cell(high) + rule.bounds_included
        )
