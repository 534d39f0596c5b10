"""Declarative data quality rules, both built-in and loaded from user-defined rule tables."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, NumericType, StringType, StructType

from gigledger.settings import CITY_BOUNDS, FIRST_EDITION, WORLD_BOUNDS

VALUES = "values"
LENGTH = "length"
COMPLETENESS = "completeness"


@dataclass(frozen=True)
class Rule:
    """A range constraint on a column; a bound of ``None`` leaves that side unbounded.

    ``values`` checks numeric values and ``length`` checks string or array lengths. For both, nulls
    fail unless ``skip_nulls`` is set, and the rule passes if no row fails. ``completeness`` checks
    the fraction of non-null values instead.
    """

    number: int
    ruleset: str
    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    bounds_included: bool = True
    skip_nulls: bool = False

    def suits(self, schema: StructType) -> bool:
        """Return whether the schema has the column, with a type this kind of rule supports."""
        kind_types = {
            VALUES: NumericType,
            LENGTH: (StringType, ArrayType),
            COMPLETENESS: object,
        }
        return self.column in schema.names and isinstance(
            schema[self.column].dataType, kind_types.get(self.kind, ())
        )

    def allows(self, value: float) -> bool:
        """Return whether ``value`` is within the rule's bounds."""
        compare = operator.le if self.bounds_included else operator.lt
        pairs = (self.min_value, value), (value, self.max_value)
        return all(compare(*pair) for pair in pairs if None not in pair)

    def measure_sql(self, schema: StructType) -> str:
        """Return SQL for the per-row value to check, as a double that is null for null input."""
        column = self._quoted_column
        is_array = isinstance(schema[self.column].dataType, ArrayType)
        measures = {
            VALUES: column,
            LENGTH: f"array_size({column})" if is_array else f"length({column})",
            COMPLETENESS: f"IF({column} IS NULL, NULL, 0)",
        }
        return f"double({measures[self.kind]})"

    def checks_sql(self) -> str:
        """Return a SQL predicate that selects the rows to check."""
        excludes_nulls = self.skip_nulls and self.kind != COMPLETENESS
        return f"{self._quoted_column} IS NOT NULL" if excludes_nulls else "true"

    def fails_sql(self, schema: StructType) -> str:
        """Return a SQL predicate that is true for failing rows and never evaluates to null."""
        column = self._quoted_column
        if self.kind == COMPLETENESS:
            return f"{column} IS NULL"
        in_range = self._in_range_sql(self.measure_sql(schema))
        return f"IF({column} IS NULL, {not self.skip_nulls}, NOT ({in_range}))"

    def passes_sql(self) -> str:
        """Return the rule's pass condition as SQL over ``failed_rows`` or ``pass_share``."""
        return (
            self._in_range_sql("pass_share")
            if self.kind == COMPLETENESS
            else "failed_rows = 0"
        )

    @property
    def _quoted_column(self) -> str:
        return "`" + self.column.replace("`", "``") + "`"

    def _in_range_sql(self, measure: str) -> str:
        or_equal = "=" if self.bounds_included else ""
        predicates = [
            (
                "false"
                if math.isnan(bound)
                else f"{measure} {op}{or_equal} double('{bound}')"
            )
            for op, bound in ((">", self.min_value), ("<", self.max_value))
            if bound is not None
        ]
        return " AND ".join([f"NOT isnan({measure})", *predicates])


def _make_accuracy_rule(
    number: int, column: str, *bounds: float, **options: bool
) -> Rule:
    return Rule(
        number, "accuracy", VALUES, column, *bounds, **{"skip_nulls": True, **options}
    )


def _make_completeness_rule(
    number: int, column: str, threshold: float, kind: str = COMPLETENESS
) -> Rule:
    return Rule(number, "completeness", kind, column, threshold, bounds_included=False)


# The standard rules: valid value ranges and minimum completeness thresholds.
ACCURACY_RULES = (
    _make_accuracy_rule(1, "latitude", WORLD_BOUNDS.south, WORLD_BOUNDS.north),
    _make_accuracy_rule(2, "longitude", WORLD_BOUNDS.west, WORLD_BOUNDS.east),
    _make_accuracy_rule(3, "price_presale", 0),
    _make_accuracy_rule(4, "price_door", 0),
    _make_accuracy_rule(5, "capacity", 0, bounds_included=False),
    _make_accuracy_rule(6, "event_duration_min", 0),
    _make_accuracy_rule(7, "edition", FIRST_EDITION, skip_nulls=False),
    _make_accuracy_rule(8, "latitude", CITY_BOUNDS.south, CITY_BOUNDS.north),
    _make_accuracy_rule(9, "longitude", CITY_BOUNDS.west, CITY_BOUNDS.east),
)
COMPLETENESS_RULES = (
    _make_completeness_rule(10, "event_name", 0.99),
    _make_completeness_rule(11, "start_date", 0.99),
    _make_completeness_rule(12, "end_date", 0.99),
    _make_completeness_rule(13, "venue_name", 0.95),
    _make_completeness_rule(14, "address", 0.95),
    _make_completeness_rule(15, "latitude", 0.9),
    _make_completeness_rule(16, "longitude", 0.9),
    _make_completeness_rule(17, "edition", 0.99),
    _make_completeness_rule(18, "price_presale", 0.98),
    _make_completeness_rule(19, "price_door", 0.98),
    _make_completeness_rule(20, "lineup", 0, LENGTH),
    _make_completeness_rule(21, "genre", 0, LENGTH),
)
STANDARD_RULES = ACCURACY_RULES + COMPLETENESS_RULES
RULE_SETS = {
    "accuracy": ACCURACY_RULES,
    "completeness": COMPLETENESS_RULES,
    "all": STANDARD_RULES,
}

# Row-level rules; the remaining rules check table-level completeness ratios.
ROW_RULES = tuple(rule for rule in STANDARD_RULES if rule.kind != COMPLETENESS)
