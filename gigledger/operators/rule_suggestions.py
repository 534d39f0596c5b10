"""Data quality rule suggestions, derived by profiling a trusted table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.distributions import histogram, compute_trimmed_ranges
from gigledger.operators.rules import COMPLETENESS, LENGTH, VALUES, Rule
from gigledger.schemas import CLEAN_COLUMNS, TABLES
from gigledger.sources.scratch import materialize

SUGGESTED_RULESET = "suggested"

# Suggested ranges trim one in this many values from each tail.
OUTLIER_ONE_IN = 200


def suggest_rules(history: DataFrame) -> DataFrame:
    """Suggest a rule table covering all clean columns except ``edition``.

    The rules require each column to keep its observed completeness, rounded down to a whole
    percent, and to stay within the trimmed range of its finite values or its lengths. An empty
    history yields no rules.
    """
    schema = history.schema
    checks = [
        (kind, name)
        for name in CLEAN_COLUMNS
        for kind in (COMPLETENESS, VALUES, LENGTH)
    ]
    candidates = [
        Rule(0, SUGGESTED_RULESET, kind, name)
        for kind, name in checks
        if name != "edition"
    ]
    rules = [rule for rule in candidates if rule.suits(schema)]
    measures_sql = ", ".join(rule.measure_sql(schema) for rule in rules)
    values = history.selectExpr(f"posexplode(array({measures_sql})) AS (rule, value)")
    counts = materialize(histogram(values, ["rule"], "value"))

    kind = F.get(F.lit([rule.kind for rule in rules]), "rule")
    percent_sql = "100 * sum(IF(value IS NULL, 0, copies)) DIV sum(copies)"
    completeness = (
        counts.filter(kind == COMPLETENESS)
        .groupBy("rule")
        .agg(F.expr(f"{percent_sql} / 100"))
    )
    finite_counts = counts.filter(
        (kind != COMPLETENESS) & (F.abs("value") < float("inf"))
    )
    return (
        compute_trimmed_ranges(finite_counts, ["rule"], OUTLIER_ONE_IN)
        .unionByName(completeness.toDF("rule", "min_value"), allowMissingColumns=True)
        .withColumns(
            {
                "rule_id": F.col("rule").cast("bigint") + 1,
                "ruleset": F.lit(SUGGESTED_RULESET),
                "kind": kind,
                "column_name": F.get(F.lit([rule.column for rule in rules]), "rule"),
                "bounds_included": F.lit(True),
                "skip_nulls": F.lit(True),
            }
        )
        .select(*TABLES["quality_rules"])
    )
