"""Data quality checks on published events and profiling of the raw fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import festival_week, profiling, quality
from gigledger.operators.rules import ACCURACY_RULES, COMPLETENESS_RULES
from gigledger.plans import validation
from gigledger.sources.scratch import create_scratch_folder
from gigledger.sources.tables import read_table, table_path

EVENTS = "published_events"


def quality_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the nine accuracy rules.

    These are range checks on coordinates, prices, capacity, duration and edition. A rule passes
    only if it checked at least one row and none failed. Nulls are skipped, except that a null
    edition fails.
    """
    events_path = table_path(data_dir, EVENTS)
    results_dir = create_scratch_folder(spark)
    return validation.check_table(spark, events_path, results_dir, ACCURACY_RULES).drop(
        "ruleset"
    )


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the twelve completeness rules.

    Ten require a column's non-null rate to exceed a threshold. The other two require every event
    to have a line-up and a genre.
    """
    events_path = table_path(data_dir, EVENTS)
    results_dir = create_scratch_folder(spark)
    return validation.check_table(
        spark, events_path, results_dir, COMPLETENESS_RULES
    ).drop("ruleset")


def quality_scorecard(
    spark: SparkSession, data_dir: str, run_label: str = "latest"
) -> DataFrame:
    """Count the passing rules in each ruleset.

    These are the dashboard's summary metrics, stored under ``run_label`` with the per-rule
    results. The ``all`` ruleset totals the other two.
    """
    events_path = table_path(data_dir, EVENTS)
    return validation.record_scorecard(
        spark, events_path, create_scratch_folder(spark), run_label
    )


def quality_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each event with the row-level rules it fails.

    Use this to trace a failed rule to the offending rows. Table-level threshold rules don't apply
    to individual rows and are never listed.
    """
    flagged_df = quality.flag_rows(read_table(spark, data_dir, EVENTS))
    return flagged_df.select("event_id", "failed_rules", "passed")


def quality_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rules in the rules table.

    Adding a check requires no code change. A rule of an unknown kind, or on a missing or
    incompatible column, is marked ``invalid`` and doesn't block the others.
    """
    events_path = table_path(data_dir, EVENTS)
    rules_path = table_path(data_dir, "quality_rules")
    return validation.check_user_rules(
        spark, events_path, rules_path, create_scratch_folder(spark)
    )


def quality_rule_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from earlier editions and evaluate them on the latest edition.

    Only rows that pass the accuracy rules are used for inference. The rules require the historical
    completeness, and values and lengths between the 0.5th and 99.5th percentiles. No rules are
    suggested without an earlier edition.
    """
    suggestions_df = validation.propose_rules(
        spark, table_path(data_dir, EVENTS), create_scratch_folder(spark)
    )
    outcome_columns = ["outcome", "checked_rows", "failed_rows", "pass_share"]
    return suggestions_df.select(
        "column_name", "kind", "min_value", "max_value", *outcome_columns
    )


def rule_table_publish(
    spark: SparkSession, data_dir: str, gating: Sequence[str] = ("plausible", "map")
) -> DataFrame:
    """Score each user-defined ruleset before and after the gating rulesets filter out rows.

    A row that fails several rules in a ruleset is counted once. Invalid rules are counted but
    excluded from the score.
    """
    input_paths = table_path(data_dir, "raw_listings"), table_path(
        data_dir, "quality_rules"
    )
    return validation.release(
        spark, *input_paths, create_scratch_folder(spark), "latest", gating
    )


def quality_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all standard rules per edition and flag new failures.

    Early and recent years differ too much for a single overall result. Events with a null edition
    form a separate group that is excluded from comparisons.
    """
    return quality.evaluate_by_edition(read_table(spark, data_dir, EVENTS))


def quality_worst_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five addresses by failure count for each rule.

    Failures cluster by venue, so this helps prioritise fixes. Ties are broken by address; rows
    without an address count only towards the rule's total.
    """
    return quality.rank_addresses_by_failures(read_table(spark, data_dir, EVENTS))


def quality_gate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw listing is published, quarantined or excluded, and why.

    A row is quarantined if it fails any accuracy rule. Venue names are resolved before the
    quality gate, so quarantining a row doesn't change the names on other rows.
    """
    scratch_dir = create_scratch_folder(spark)
    raw_path = table_path(data_dir, "raw_listings")
    return validation.publish_valid(
        spark, raw_path, f"{scratch_dir}/events", f"{scratch_dir}/quarantine"
    )


def festival_week_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings dated outside the busiest five-day window of their ``file_year``.

    Ties go to the earliest window. ``days_off`` is negative for dates before the window, and
    ``reason`` distinguishes a mistyped year from an out-of-window date in the correct year.
    """
    return festival_week.find_events_outside_festival_week(
        read_table(spark, data_dir, "raw_listings")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field per year: missing values, cardinality, lengths and mode.

    Nulls and blanks are counted separately; the other metrics describe the remaining values
    exactly as scraped. A jump between years usually means that the site changed.
    """
    return profiling.profile_columns(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank raw values that are lost during parsing.

    A missing value in the clean table can originate in the source or in cleaning. This counts
    the latter per year and field, with one lost value as an example.
    """
    return profiling.count_parse_losses(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of raw dates, numbers and prices.

    Runs of digits become ``9`` and runs of letters become ``a``, reducing millions of values to a
    list short enough to spot formats that cleaning doesn't support.
    """
    return profiling.profile_value_formats(read_table(spark, data_dir, "raw_listings"))
