"""DuckDB SQL for the raw value repair queries."""

from gigledger.functions.respelling import QUALIFIER_PATTERN, CAPACITY_UNIT_PATTERN
from gigledger.operators.mending import REPAIRABLE_FIELDS
from gigledger.queries.cleaning_sql import (
    CLEANED_SUBQUERY,
    WHITE_SPACE,
    cleaned,
    parse_time_sql,
    day,
    price,
)
from gigledger.queries.quality_sql import outcomes

_NON_DIGIT_PATTERN = r"([^\d.,]|[.,]\D|[.,]?$)"
_CAPACITY_PATTERN = (
    rf"(?i) *(({QUALIFIER_PATTERN})\.? *)?\d{{1,9}} *({CAPACITY_UNIT_PATTERN})? *"
)


def _repair_timestamp_sql(expr: str) -> str:
    iso_expr = rf"regexp_replace({expr}, '^ *(\d\d)-(\d\d)-(\d{{4}})', '\3-\2-\1')"
    return f"""CASE WHEN {day(iso_expr)} IS NULL THEN {expr}
      WHEN trim({expr}, ' ') LIKE '%T24:00' THEN ({day(iso_expr)} + 1) || 'T00:00'
      ELSE {iso_expr} END"""


def _normalize_price_sql() -> str:
    expr = "IF(lower(trim(price, ' ')) = 'free entrance', 'Free entrance', price)"
    for label in ("Presale:", "Door:"):
        euros_pattern = (
            rf"{label}[{WHITE_SPACE}\xa0]*(?:€|EUR)?[{WHITE_SPACE}\xa0]*(\d{{1,3}})[.,]"
        )
        expr = rf"regexp_replace({expr}, '{euros_pattern}(\d\d){_NON_DIGIT_PATTERN}', '{label} \1,\2\3', 'gi')"
        expr = rf"regexp_replace({expr}, '{euros_pattern}-', '{label} \1,00', 'gi')"
    return expr


def _extract_prices_sql(expr: str) -> str:
    return f"[{price(expr, 'Presale', 'Door')}, {price(expr, 'Door', 'Presale')}]"


def _decimal_coordinates_sql(latitude: str, longitude: str) -> str:
    latitude, longitude = (
        rf"regexp_replace(regexp_extract({expr}, '^ *[+-]?(\d+[.,]?\d*) *$', 1), '[.,]', '')"
        for expr in (latitude, longitude)
    )
    return f"[{latitude}[:2] || '.' || {latitude}[3:], {longitude}[:1] || '.' || {longitude}[2:]]"


_REPAIRED_LISTINGS = rf"""(
SELECT * REPLACE (
  starts AS start_date,
  IF({day("ends")} = {day("starts")} - at_24::int AND {parse_time_sql("ends")} < '12:00'
      AND (at_24 OR {parse_time_sql("starts")} >= '18:00'),
    ({day("ends")} + 1) || 'T' || {parse_time_sql("ends")}, ends) AS end_date,
  coalesce(points[1][1], latitude) AS latitude, coalesce(points[1][2], longitude) AS longitude,
  IF(capacity ~ '{_CAPACITY_PATTERN}' AND capacity ~ '.*[A-Za-z].*',
    regexp_extract(capacity, '\d+'), capacity) AS capacity,
  IF(list_count({_extract_prices_sql("usual")}) = 2 AND {_extract_prices_sql("usual")} IS DISTINCT FROM {_extract_prices_sql("price")},
    usual, price) AS price)
FROM (
  SELECT *, {_repair_timestamp_sql("start_date")} AS starts, {_repair_timestamp_sql("end_date")} AS ends,
    {_normalize_price_sql()} AS usual, trim(start_date, ' ') LIKE '%T24:00' AS at_24,
    list_filter(
      [[latitude, longitude], {_decimal_coordinates_sql("latitude", "longitude")}, {_decimal_coordinates_sql("longitude", "latitude")}],
      lambda p: try_cast(p[1] AS double) BETWEEN 52.28 AND 52.50
        AND try_cast(p[2] AS double) BETWEEN 4.63 AND 5.08) AS points
  FROM raw_listings))"""

_CHANGES = ", ".join(
    f"('{field}', old.{field}, new.{field})" for field in REPAIRABLE_FIELDS
)

LISTING_MENDS = f"""
SELECT row_id, changes.* FROM raw_listings AS old JOIN {_REPAIRED_LISTINGS} AS new USING (row_id),
  LATERAL (VALUES {_CHANGES}) AS changes (field, old_value, new_value)
WHERE old_value != new_value"""

MENDING_IMPACT = f"""
SELECT rule_no, column_name, old.failed_rows, new.failed_rows AS failed_after,
  old.passed, new.passed AS passed_after
FROM {outcomes(events=CLEANED_SUBQUERY)} AS old
JOIN {outcomes(events=f"({cleaned(_REPAIRED_LISTINGS)})")} AS new USING (rule_no, column_name)"""
