"""The quality and profiling queries in DuckDB SQL."""

from gigledger.queries.cleaning_sql import (
    CLEAN_COLUMN_LIST,
    CLEANED_SUBQUERY,
    TYPED_SUBQUERY,
)
from gigledger.schemas import CLEAN_COLUMNS, RAW_FIELDS, TABLES, Columns

# Per rule: number, column, row predicate (null if skipped) and the pass rate it must exceed.
_RULES = """
  (1, 'latitude', latitude BETWEEN -90 AND 90, NULL),
  (2, 'longitude', longitude BETWEEN -180 AND 180, NULL),
  (3, 'price_presale', price_presale >= 0, NULL),
  (4, 'price_door', price_door >= 0, NULL),
  (5, 'capacity', capacity > 0, NULL),
  (6, 'event_duration_min', event_duration_min >= 0 AND NOT isnan(event_duration_min), NULL),
  (7, 'edition', (edition >= 2005) IS TRUE, NULL),
  (8, 'latitude', latitude BETWEEN 52.28 AND 52.50, NULL),
  (9, 'longitude', longitude BETWEEN 4.63 AND 5.08, NULL),
  (10, 'event_name', event_name IS NOT NULL, 0.99),
  (11, 'start_date', start_date IS NOT NULL, 0.99),
  (12, 'end_date', end_date IS NOT NULL, 0.99),
  (13, 'venue_name', venue_name IS NOT NULL, 0.95),
  (14, 'address', address IS NOT NULL, 0.95),
  (15, 'latitude', latitude IS NOT NULL, 0.9),
  (16, 'longitude', longitude IS NOT NULL, 0.9),
  (17, 'edition', edition IS NOT NULL, 0.99),
  (18, 'price_presale', price_presale IS NOT NULL, 0.98),
  (19, 'price_door', price_door IS NOT NULL, 0.98),
  (20, 'lineup', (len(lineup) > 0) IS TRUE, NULL),
  (21, 'genre', (len(genre) > 0) IS TRUE, NULL)"""
_RULE_CHECKS = (
    f"LATERAL (VALUES {_RULES}) AS tests (rule_no, column_name, ok, least_share)"
)


def outcomes(*group_by: str, events: str = "published_events") -> str:
    """Build a subquery that evaluates each standard rule on ``events``, grouped by ``group_by``."""
    group_keys = ", ".join([*group_by, "rule_no", "column_name"])
    return f"""(
SELECT {group_keys}, count(ok) AS checked_rows, count(*) FILTER (NOT ok) AS failed_rows,
  count(*) FILTER (ok) / nullif(count(ok), 0) AS pass_share,
  IF(least_share IS NULL, bool_and(ok), count(*) FILTER (ok) > least_share * count(ok)) IS TRUE
    AS passed
FROM {events}, {_RULE_CHECKS} GROUP BY {group_keys}, least_share)"""


QUALITY_ACCURACY = f"FROM {outcomes()} WHERE rule_no <= 9"

QUALITY_COMPLETENESS = f"FROM {outcomes()} WHERE rule_no >= 10"

QUALITY_SCORECARD = f"""
SELECT ruleset, count(*) AS rules, count(*) FILTER (passed) AS rules_passed,
  count(*) FILTER (NOT passed) AS rules_failed, avg(passed::int) AS score,
  coalesce(list(rule_no ORDER BY rule_no) FILTER (NOT passed), []) AS failed_rules
FROM (SELECT *, unnest([IF(rule_no <= 9, 'accuracy', 'completeness'), 'all']) AS ruleset
      FROM {outcomes()})
GROUP BY ruleset"""

QUALITY_ROW_FLAGS = f"""
SELECT event_id, coalesce(list(rule_no ORDER BY rule_no) FILTER (NOT ok), []) AS failed_rules,
  bool_and(ok) AS passed
FROM published_events, {_RULE_CHECKS} WHERE least_share IS NULL GROUP BY event_id"""

QUALITY_BY_EDITION = f"""
SELECT now.*, before.pass_share AS previous_share,
  (before.passed AND NOT now.passed) IS TRUE AS newly_failed
FROM {outcomes("edition")} AS now ASOF LEFT JOIN {outcomes("edition")} AS before
  ON now.rule_no = before.rule_no AND now.edition > before.edition"""

QUALITY_WORST_ADDRESSES = f"""
SELECT rule_no,
  (row_number() OVER (PARTITION BY rule_no ORDER BY failed_rows DESC, address))::int AS place,
  address, checked_rows, failed_rows, failed_rows / failures AS share_of_failures
FROM (SELECT *, sum(failed_rows) OVER (PARTITION BY rule_no) AS failures
      FROM {outcomes("address")})
WHERE address IS NOT NULL AND failed_rows > 0 QUALIFY place <= 5"""

QUALITY_GATE_PUBLISH = f"""
SELECT r.row_id,
  CASE WHEN is_event IS NOT TRUE THEN 'excluded' WHEN bool_and(ok) THEN 'published'
       ELSE 'quarantined' END AS outcome,
  coalesce(list(rule_no ORDER BY rule_no) FILTER (is_event AND NOT ok), []) AS failed_rules
FROM (SELECT *, location AS venue_name FROM {TYPED_SUBQUERY}), {_RULE_CHECKS}
WHERE rule_no <= 9 GROUP BY r.row_id, is_event"""


def _build_measure_selects(column: str, data_type: str, events: str) -> list[str]:
    measures = {"completeness": f"IF({column} IS NULL, NULL, 0)"}
    if "string" in data_type:
        measures["length"] = f"len({column})"
    elif data_type not in ("date", "boolean"):
        measures["values"] = column
    return [
        f"SELECT event_id, '{column}' AS column_name, '{kind}' AS kind, {expr}::double AS x"
        f" FROM {events}"
        for kind, expr in measures.items()
    ]


def _measures_sql(events: str, columns: Columns = CLEAN_COLUMNS) -> str:
    selects = [
        select
        for column in columns.items()
        for select in _build_measure_selects(*column, events)
    ]
    return f"({' UNION ALL '.join(selects)})"


def _in_range_sql(expr: str) -> str:
    return f"""NOT isnan({expr})
      AND (min_value IS NULL OR {expr} > min_value OR (bounds_included AND {expr} = min_value))
      AND (max_value IS NULL OR {expr} < max_value OR (bounds_included AND {expr} = max_value))"""


def _row_checks_sql(rules: str, measures: str) -> str:
    """Build a subquery that checks each event against each valid rule; ``ok`` is null if skipped."""
    return f"""(
SELECT event_id, rule_id, ruleset, kind, CASE WHEN kind = 'completeness' THEN x IS NOT NULL
  WHEN x IS NULL THEN IF(skip_nulls, NULL, false) ELSE {_in_range_sql("x")} END AS ok
FROM {rules} JOIN {measures} USING (column_name, kind))"""


def _rule_outcomes_sql(rules: str, measures: str) -> str:
    return f"""(
SELECT rule_id,
  CASE WHEN checked_rows IS NULL THEN 'invalid'
       WHEN IF(kind = 'completeness', {_in_range_sql("pass_share")}, pass_share = 1) THEN 'passed'
       ELSE 'failed' END AS outcome,
  checked_rows, failed_rows, pass_share
FROM {rules} LEFT JOIN (
  SELECT rule_id, count(ok) AS checked_rows, count(*) FILTER (NOT ok) AS failed_rows,
    count(*) FILTER (ok) / nullif(count(ok), 0) AS pass_share
  FROM {_row_checks_sql(rules, measures)} GROUP BY rule_id) USING (rule_id))"""


def _stage_scores_sql(stage: str) -> str:
    return f"""
SELECT ruleset, '{stage}' AS stage, (SELECT count(*) FROM {stage}) AS row_count,
  (SELECT count(*) FROM breaches SEMI JOIN {stage} USING (event_id)
   WHERE breaches.ruleset = quality_rules.ruleset) AS breaking_rows,
  count(*) FILTER (outcome = 'passed') AS rules_passed,
  count(*) FILTER (outcome = 'failed') AS rules_failed,
  count(*) FILTER (outcome = 'invalid') AS rules_invalid,
  rules_passed / nullif(rules_passed + rules_failed, 0) AS score,
  coalesce(list(rule_id ORDER BY rule_id) FILTER (outcome = 'failed'), []) AS failed_rules
FROM quality_rules JOIN {_rule_outcomes_sql("quality_rules", _measures_sql(stage))} USING (rule_id)
GROUP BY ruleset"""


_ALL_MEASURES = _measures_sql("published_events", TABLES["published_events"])

QUALITY_RULE_TABLE = f"FROM {_rule_outcomes_sql('quality_rules', _ALL_MEASURES)}"

RULE_TABLE_PUBLISH = f"""
WITH cleaned AS MATERIALIZED (SELECT r.row_id AS event_id, {CLEAN_COLUMN_LIST} FROM {CLEANED_SUBQUERY}),
breaches AS MATERIALIZED (
  SELECT DISTINCT event_id, ruleset FROM {_row_checks_sql("quality_rules", _measures_sql("cleaned"))}
  WHERE kind != 'completeness' AND NOT ok),
published AS MATERIALIZED (
  FROM cleaned ANTI JOIN (FROM breaches WHERE ruleset IN ('plausible', 'map')) USING (event_id))
{_stage_scores_sql("cleaned")} UNION ALL {_stage_scores_sql("published")}"""

QUALITY_RULE_SUGGEST = f"""
WITH trial AS MATERIALIZED (FROM published_events QUALIFY edition = max(edition) OVER ()),
history AS MATERIALIZED (
  FROM published_events ANTI JOIN (
    SELECT event_id FROM published_events, {_RULE_CHECKS} WHERE rule_no <= 9 AND NOT ok) USING (event_id)
  WHERE edition < (SELECT max(edition) FROM trial)),
seen AS (
  SELECT column_name, kind, 100 * count(x) // count(*) AS filled,
    list(x ORDER BY x) FILTER (isfinite(x)) AS xs, (len(xs) + 199) // 200 AS k
  FROM {_measures_sql("history")} WHERE column_name != 'edition' GROUP BY column_name, kind),
rules AS MATERIALIZED (
  SELECT column_name || kind AS rule_id, '' AS ruleset, column_name, kind,
    IF(kind = 'completeness', filled / 100, xs[k]) AS min_value,
    IF(kind = 'completeness', NULL, xs[-k]) AS max_value,
    true AS bounds_included, true AS skip_nulls
  FROM seen WHERE kind = 'completeness' OR k > 0)
SELECT column_name, kind, min_value, max_value, outcome, checked_rows, failed_rows, pass_share
FROM rules JOIN {_rule_outcomes_sql("rules", _measures_sql("trial"))} USING (rule_id)"""

FESTIVAL_WEEK_AUDIT = f"""
WITH dated AS MATERIALIZED (
  SELECT r.row_id, r.file_year, start_date FROM {TYPED_SUBQUERY} WHERE is_event AND start_date IS NOT NULL),
weeks AS (
  SELECT file_year, week_start
  FROM (SELECT DISTINCT file_year, start_date AS week_start FROM dated
        WHERE year(start_date) = file_year) JOIN dated USING (file_year)
  WHERE start_date BETWEEN week_start AND week_start + 4 GROUP BY file_year, week_start
  QUALIFY row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, week_start) = 1)
SELECT row_id, file_year, start_date, week_start,
  (start_date - IF(start_date < week_start, week_start, week_start + 4))::int AS days_off,
  IF(year(start_date) = file_year, 'off_week', 'other_year') AS reason
FROM dated LEFT JOIN weeks USING (file_year)
WHERE week_start IS NULL OR start_date NOT BETWEEN week_start AND week_start + 4"""

_RAW_VALUES = f"""(
SELECT file_year, unnest({list(RAW_FIELDS)}) AS field, unnest([{", ".join(RAW_FIELDS)}]) AS value
FROM raw_listings)"""

RAW_COLUMN_PROFILE = f"""
SELECT file_year, field, count(*) AS row_count, count(*) - count(value) AS null_count,
  count(value) - count(given) AS blank_count, count(DISTINCT given) AS distinct_values,
  min(length(given))::int AS min_length, max(length(given))::int AS max_length,
  any_value(given ORDER BY copies DESC, given) AS top_value, nullif(max(copies), 0) AS top_count
FROM (SELECT *, IF(trim(value, ' ') = '', NULL, value) AS given,
        count(given) OVER (PARTITION BY file_year, field, value) AS copies
      FROM {_RAW_VALUES})
GROUP BY ALL"""

PARSE_LOSS_AUDIT = f"""
SELECT r.file_year, field, count(*) FILTER (trim(raw, ' ') != '') AS given_rows,
  count(*) FILTER (trim(raw, ' ') != '' AND lost) AS lost_rows,
  lost_rows / nullif(given_rows, 0) AS loss_share,
  min(raw) FILTER (trim(raw, ' ') != '' AND lost) AS example
FROM {TYPED_SUBQUERY}, LATERAL (VALUES
  ('name', r.name, event_name = ''),
  ('start_date', r.start_date, start_date IS NULL),
  ('end_date', r.end_date, end_date IS NULL),
  ('latitude', r.latitude, latitude IS NULL),
  ('longitude', r.longitude, longitude IS NULL),
  ('capacity', r.capacity, capacity IS NULL),
  ('price', r.price, price_presale + price_door IS NULL),
  ('genre', r.genre, len(genre) = 0),
  ('lineup', r.lineup, len(lineup) = 0),
  ('state', r.state, NOT is_sold_out AND NOT is_cancelled)) AS fields (field, raw, lost)
WHERE is_event GROUP BY r.file_year, field"""

VALUE_SHAPES = f"""
SELECT field,
  regexp_replace(regexp_replace(regexp_replace(trim(value, ' '),
    '[a-zA-Z]+', 'a', 'g'), '[0-9]+', '9', 'g'), ' +', ' ', 'g') AS shape,
  count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
  min(file_year) AS first_year, max(file_year) AS last_year, min(value) AS example
FROM {_RAW_VALUES}
WHERE value IS NOT NULL
  AND field IN ('start_date', 'end_date', 'latitude', 'longitude', 'capacity', 'price')
GROUP BY field, shape"""
