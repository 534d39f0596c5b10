"""Run data quality checks on a clean table and publish only the rows that pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gigledger.functions.text import is_event
from gigledger.operators import quality
from gigledger.operators.cleaning import clean_listings
from gigledger.operators.rule_suggestions import suggest_rules
from gigledger.operators.rule_tables import evaluate_rule_table, iter_rules
from gigledger.operators.rules import ACCURACY_RULES, COMPLETENESS, STANDARD_RULES, Rule
from gigledger.schemas import CLEAN_COLUMNS, to_ddl
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.sources.scratch import materialize
from gigledger.sources.tables import (
    read_validated_parquet,
    read_event_table,
    read_input,
    read_parquet,
    overwrite_event_table,
    overwrite_partitions,
    overwrite_table,
    quarantine_rows,
    repartition_small_input,
)

log = logging.getLogger(__name__)


def check_table(
    spark: SparkSession,
    table_path: str,
    results_path: str,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Evaluate the rules on a clean table and write one row per rule. Failed rules do not raise."""
    events = read_validated_parquet(spark, table_path, CLEAN_COLUMNS)
    return overwrite_table(quality.evaluate_rules(events, rules), results_path)


def check_user_rules(
    spark: SparkSession, table_path: str, rules_path: str, results_path: str
) -> DataFrame:
    """Evaluate user-defined rules on a table with any schema and write one row per rule."""
    rule_table = read_input(spark, rules_path, "quality_rules")
    results = evaluate_rule_table(spark.read.parquet(table_path), rule_table)
    return overwrite_table(results, results_path)


def propose_rules(
    spark: SparkSession, table_path: str, proposal_path: str
) -> DataFrame:
    """Write ``rules`` inferred from earlier editions, and their ``results`` on the latest edition.

    Rows that violate an accuracy rule are excluded from inference. The rules can be edited and
    passed to any job that accepts a rule table.
    """
    events = read_validated_parquet(spark, table_path, CLEAN_COLUMNS)
    latest_edition = events.agg(F.max("edition")).first()[0]
    is_baseline = (F.col("edition") < latest_edition) & quality.passes_all_rules(
        events.schema, ACCURACY_RULES
    )
    rules = overwrite_table(
        suggest_rules(events.filter(is_baseline)), f"{proposal_path}/rules"
    )
    results = evaluate_rule_table(
        events.filter(F.col("edition") == latest_edition), rules
    )
    return rules.join(overwrite_table(results, f"{proposal_path}/results"), "rule_id")


def record_scorecard(
    spark: SparkSession,
    table_path: str,
    history_path: str,
    run_label: str,
    rules_path: str | None = None,
) -> DataFrame:
    """Add a table's ``rule_results`` and ``scorecard`` to the dashboard history.

    A run with the same label is overwritten; other runs are preserved. If ``rules_path`` is given,
    its rules are used instead of the standard rules.
    """
    record_history = _make_history_recorder(history_path, run_label)
    events = read_validated_parquet(spark, table_path, CLEAN_COLUMNS)
    rules = _load_valid_rules(spark, rules_path) if rules_path else STANDARD_RULES
    if not rules:
        raise ValueError(f"There is no valid rule at {rules_path}.")
    results = record_history(quality.evaluate_rules(events, rules), "rule_results")
    return record_history(quality.scorecard(results), "scorecard")


def release(
    spark: SparkSession,
    raw_path: str,
    rules_path: str,
    release_path: str,
    run_label: str,
    gating: Sequence[str] = (),
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Clean raw listings, quarantine those that fail the ``gating`` rulesets, and score the rest.

    Overwrites ``events`` and ``quarantine`` under ``release_path``. The ``rule_results`` and
    ``scorecard`` for both the cleaned and the published rows are recorded under ``run_label``.
    """
    record_history = _make_history_recorder(release_path, run_label)
    table_path = f"{release_path}/events"
    row_rules = [
        rule
        for rule in _load_valid_rules(spark, rules_path)
        if rule.kind != COMPLETENESS
    ]
    gating_rules = [rule for rule in row_rules if rule.ruleset in gating]
    flagged, _ = _apply_quality_gate(
        spark, raw_path, f"{release_path}/quarantine", gating_rules, naming
    )
    overwrite_event_table(flagged.filter("passed").select(*CLEAN_COLUMNS), table_path)

    rule_table = read_input(spark, rules_path, "quality_rules")
    cleaned = flagged.select(*CLEAN_COLUMNS)
    published = read_event_table(spark, table_path)

    def evaluate_both_stages(evaluate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        cleaned_metrics = evaluate(cleaned).withColumn("stage", F.lit("cleaned"))
        return cleaned_metrics.union(
            evaluate(published).withColumn("stage", F.lit("published"))
        )

    stage_results = evaluate_both_stages(lambda df: evaluate_rule_table(df, rule_table))
    results = record_history(rule_table.join(stage_results, "rule_id"), "rule_results")
    violation_counts = evaluate_both_stages(
        lambda df: quality.count_violations(df, row_rules)
    )
    return record_history(
        quality.build_stage_scorecard(results, violation_counts), "scorecard"
    )


def publish_valid(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    quarantine_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
    rules_path: str | None = None,
) -> DataFrame:
    """Clean raw listings, publish those that pass the accuracy rules and quarantine the rest.

    If ``rules_path`` is given, its row-level rules are used instead of the accuracy rules. Returns
    each raw row's ``outcome`` based on the written tables, after reconciling the output row count
    with the input.
    """
    rules = _load_valid_rules(spark, rules_path) if rules_path else ACCURACY_RULES
    gating_rules = [rule for rule in rules if rule.kind != COMPLETENESS]
    flagged, quarantined = _apply_quality_gate(
        spark, raw_path, quarantine_path, gating_rules, naming
    )
    overwrite_event_table(
        flagged.filter("passed").selectExpr("row_id", *CLEAN_COLUMNS), table_path
    )

    listings = read_input(spark, raw_path, "raw_listings")
    empty_failed_rules = "CAST(array() AS array<int>)"
    published = read_event_table(spark, table_path, row_id="bigint")
    excluded = listings.filter(~is_event("name", naming))
    outcomes = (
        quarantined.selectExpr("row_id", "'quarantined' AS outcome", "failed_rules")
        .union(published.selectExpr("row_id", "'published'", empty_failed_rules))
        .union(excluded.selectExpr("row_id", "'excluded'", empty_failed_rules))
    )
    output_count = outcomes.count()
    input_count = listings.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} rows were read, but the outputs account for {output_count}."
        )
    return outcomes


def _apply_quality_gate(
    spark: SparkSession,
    raw_path: str,
    quarantine_path: str,
    gating_rules: Sequence[Rule],
    naming: NamingConfig,
) -> tuple[DataFrame, DataFrame]:
    """Quarantine failing listings; return all clean rows with flags and the quarantined raw rows."""
    listings = read_input(spark, raw_path, "raw_listings")
    events = clean_listings(
        repartition_small_input(listings, raw_path), naming, keep=["row_id"]
    )
    flagged = quality.flag_rows(materialize(events), gating_rules)
    failures = flagged.filter("NOT passed").select("row_id", "failed_rules")
    return flagged, quarantine_rows(listings.join(failures, "row_id"), quarantine_path)


def _load_valid_rules(spark: SparkSession, rules_path: str) -> list[Rule]:
    """Load the rules compatible with the clean table's schema, and log a warning for the rest."""
    rules = list(iter_rules(read_input(spark, rules_path, "quality_rules")))
    schema = StructType.fromDDL(to_ddl(CLEAN_COLUMNS))
    if invalid_rule_ids := [rule.number for rule in rules if not rule.suits(schema)]:
        log.warning("The rules %s don't suit the clean table.", invalid_rule_ids)
    return [rule for rule in rules if rule.suits(schema)]


def _make_history_recorder(
    history_path: str, run_label: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that overwrites and reads back a history table's ``run_label`` partition."""
    if not run_label:
        raise ValueError("A run needs a label.")

    def record_history(df: DataFrame, table_name: str) -> DataFrame:
        labelled = df.withColumn("run_label", F.lit(run_label))
        overwrite_partitions(labelled, f"{history_path}/{table_name}", "run_label")
        history = read_parquet(
            df.sparkSession, f"{history_path}/{table_name}", dict(labelled.dtypes)
        )
        return history.filter(F.col("run_label") == run_label).drop("run_label")

    return record_history
