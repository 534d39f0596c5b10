"""Data quality rule evaluation. All rules share a single scan and a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gigledger.operators.rules import ROW_RULES, STANDARD_RULES, Rule

OUTCOME_COLUMNS = (
    "rule_no",
    "column_name",
    "checked_rows",
    "failed_rows",
    "pass_share",
    "passed",
)


def evaluate_rules(
    events: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per rule and group, with ``group_cols``, ``ruleset`` and ``OUTCOME_COLUMNS``.

    A rule with no rows to check has a null ``pass_share`` and does not pass.
    """
    _require_compatible_rules(rules, events.schema)
    rule_counts = [
        F.struct(
            F.lit(rule.ruleset).alias("ruleset"),
            F.lit(rule.column).alias("column_name"),
            F.expr(
                f"struct({rule.number} AS rule_no, count_if({rule.checks_sql()}) AS checked_rows,"
                f" count_if({rule.fails_sql(events.schema)}) AS failed_rows) AS counts"
            ),
        )
        for rule in rules
    ]
    pass_cases = " ".join(
        f"WHEN {rule.number} THEN {rule.passes_sql()}" for rule in rules
    )
    return (
        events.groupBy(*group_cols)
        .agg(F.array(*rule_counts).alias("tallies"))
        .selectExpr(*group_cols, "inline(tallies)")
        .selectExpr("*", "counts.*")
        .selectExpr(
            "*", "try_divide(checked_rows - failed_rows, checked_rows) AS pass_share"
        )
        .selectExpr(
            "*", f"checked_rows > 0 AND CASE rule_no {pass_cases} END AS passed"
        )
        .selectExpr(*group_cols, "ruleset", *OUTCOME_COLUMNS)
    )


def failed_rules(schema: StructType, rules: Sequence[Rule] = ROW_RULES) -> Column:
    """Return an array of the rule numbers that a row violates, in ascending order."""
    _require_compatible_rules(rules, schema)
    numbers_sql = ", ".join(
        f"IF({rule.fails_sql(schema)}, {rule.number}, NULL)" for rule in rules
    )
    return F.expr(f"sort_array(array_except(array({numbers_sql}), array(int(NULL))))")


def passes_all_rules(schema: StructType, rules: Sequence[Rule] = ROW_RULES) -> Column:
    """Return a predicate that is true for rows that violate none of the rules."""
    _require_compatible_rules(rules, schema)
    return ~F.expr(" OR ".join(rule.fails_sql(schema) for rule in rules) or "false")


def flag_rows(events: DataFrame, rules: Sequence[Rule] = ROW_RULES) -> DataFrame:
    """Add ``failed_rules`` and ``passed`` to every event."""
    schema = events.schema
    return events.withColumns(
        {
            "failed_rules": failed_rules(schema, rules),
            "passed": passes_all_rules(schema, rules),
        }
    )


def scorecard(outcomes: DataFrame) -> DataFrame:
    """Summarize passed and failed rules per ruleset, with an ``all`` row for the overall totals."""
    return (
        outcomes.withColumn("ruleset", F.explode(F.array("ruleset", F.lit("all"))))
        .groupBy("ruleset")
        .agg(
            F.expr("count(*) AS rules"),
            F.expr("count_if(passed) AS rules_passed"),
            F.expr("count_if(NOT passed) AS rules_failed"),
            F.expr("count_if(passed) / count(*) AS score"),
            F.expr(
                "sort_array(collect_list(rule_no) FILTER (WHERE NOT passed)) AS failed_rules"
            ),
        )
    )


def count_violations(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row with ``row_count`` and a ``breaking`` map of ruleset to failing row count."""
    entries = []
    for ruleset in sorted({rule.ruleset for rule in rules}):
        is_valid = passes_all_rules(
            events.schema, [rule for rule in rules if rule.ruleset == ruleset]
        )
        entries += [F.lit(ruleset), F.count_if(~is_valid)]
    violation_counts = F.create_map(*entries).cast("map<string, bigint>")
    return events.agg(
        F.count("*").alias("row_count"), violation_counts.alias("breaking")
    )


def build_stage_scorecard(results: DataFrame, stage_violations: DataFrame) -> DataFrame:
    """Summarize user-defined rule outcomes and failing row counts per ``ruleset`` and ``stage``."""
    summary = results.groupBy("ruleset", "stage").agg(
        F.expr("count_if(outcome = 'passed') AS rules_passed"),
        F.expr("count_if(outcome = 'failed') AS rules_failed"),
        F.expr("count_if(outcome = 'invalid') AS rules_invalid"),
        F.expr(
            "avg(int(outcome = 'passed')) FILTER (WHERE outcome != 'invalid') AS score"
        ),
        F.expr(
            "sort_array(collect_list(IF(outcome = 'failed', rule_id, NULL))) AS failed_rules"
        ),
    )
    row_count_exprs = ["row_count", "coalesce(breaking[ruleset], 0) AS breaking_rows"]
    return summary.join(F.broadcast(stage_violations), "stage").selectExpr(
        "ruleset", "stage", *row_count_exprs, *summary.columns[2:]
    )


def evaluate_by_edition(
    events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Evaluate rules per edition, flagging those that fail after passing in the previous one."""
    edition_window = Window.partitionBy("rule_no", F.isnull("edition")).orderBy(
        "edition"
    )
    return evaluate_rules(events, rules, ["edition"]).select(
        "edition",
        *OUTCOME_COLUMNS,
        F.lag("pass_share").over(edition_window).alias("previous_share"),
        (F.lag("passed", 1, False).over(edition_window) & ~F.col("passed")).alias(
            "newly_failed"
        ),
    )


def rank_addresses_by_failures(
    events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, top_n: int = 5
) -> DataFrame:
    """Return each rule's ``top_n`` addresses by failing rows, with their share of its failures."""
    failures = evaluate_rules(events, rules, ["address"]).filter("failed_rows > 0")
    rule_totals = failures.groupBy("rule_no").agg(
        F.sum("failed_rows").alias("all_failures")
    )
    rank_window = Window.partitionBy("rule_no").orderBy(
        F.desc("failed_rows"), "address"
    )
    return (
        failures.filter("address IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(F.broadcast(rule_totals), "rule_no")
        .selectExpr(
            "rule_no",
            "place",
            "address",
            "checked_rows",
            "failed_rows",
            "failed_rows / all_failures AS share_of_failures",
        )
    )


def _require_compatible_rules(rules: Sequence[Rule], schema: StructType) -> None:
    incompatible = [
        f"{rule.number} ({rule.column})" for rule in rules if not rule.suits(schema)
    ]
    if incompatible:
        raise ValueError("These rules don't suit the table: " + ", ".join(incompatible))
