"""The repair queries in DuckDB SQL, comparing all pairs where the library avoids that."""

IN_CITY = "latitude BETWEEN 52.28 AND 52.50 AND longitude BETWEEN 4.63 AND 5.08"
_HAS_VALID_COORDINATES = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)


def modal_coordinates_sql(condition: str) -> str:
    return f"""(
SELECT address, latitude, longitude FROM published_events WHERE address != '' AND {condition}
GROUP BY address, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, latitude, longitude) = 1)"""


def haversine_distance_sql(a: str, b: str) -> str:
    return f"""2 * 6371000 * asin(least(1, sqrt(sin(radians({a}.latitude - {b}.latitude) / 2) ^ 2
  + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
    * sin(radians({a}.longitude - {b}.longitude) / 2) ^ 2)))"""


def _edit_distance_sql(a: str, b: str) -> str:
    """The edit distance in characters. DuckDB counts bytes, so wide ones get a narrow stand-in."""
    wide = rf"array_to_string(list_distinct(regexp_extract_all({a} || {b}, '[^\x00-\x7f]')), '')"
    narrow = "array_to_string([chr(code::int) FOR code IN range(14, 32)], '')"
    return f"levenshtein(translate({a}, {wide}, {narrow}), translate({b}, {wide}, {narrow}))::int"


GEO_BOX_FILTER = f"""
SELECT event_id, edition, event_name, address, latitude, longitude
FROM published_events WHERE {IN_CITY}"""

PRICE_OUTLIERS = """
WITH paid AS (FROM published_events WHERE price_door > 0),
usual AS (
  SELECT edition, list(price_door ORDER BY price_door)[(count(*) + 1) // 2] AS median_door
  FROM paid GROUP BY edition)
SELECT event_id, edition, price_door, median_door,
  IF(price_door < median_door, 'low', 'high') AS side
FROM paid JOIN usual USING (edition)
WHERE price_door * 3 < median_door OR price_door > 3 * median_door"""

COORDINATE_OUTLIERS = f"""
SELECT event_id, address, u.latitude AS usual_latitude, u.longitude AS usual_longitude,
  {haversine_distance_sql("e", "u")} AS distance_m
FROM (FROM published_events WHERE {_HAS_VALID_COORDINATES}) AS e
JOIN {modal_coordinates_sql(_HAS_VALID_COORDINATES)} AS u USING (address)
WHERE distance_m > 250"""

COORDINATE_FILL = f"""
SELECT event_id, latitude, longitude, 'own' AS origin FROM published_events WHERE {IN_CITY}
UNION ALL
SELECT event_id, u.latitude, u.longitude, IF(u.latitude IS NULL, 'none', 'address')
FROM (FROM published_events WHERE ({IN_CITY}) IS NOT TRUE)
LEFT JOIN {modal_coordinates_sql(IN_CITY)} AS u USING (address)"""

CAPACITY_FILL = """
SELECT event_id, capacity, event_id AS donor_id, 0 AS age_days
FROM published_events WHERE capacity > 0
UNION ALL
SELECT e.event_id, d.capacity, d.event_id, (e.start_date - d.start_date)::int
FROM published_events AS e LEFT JOIN (FROM published_events WHERE capacity > 0) AS d
  ON d.address = nullif(e.address, '') AND d.start_date <= e.start_date
WHERE (e.capacity > 0) IS NOT TRUE
QUALIFY row_number() OVER (
  PARTITION BY e.event_id ORDER BY d.start_date DESC, d.event_id DESC) = 1"""

DUPLICATE_MERGE = """
SELECT min(e.event_id) AS event_id, count(*) AS copies, event_name, start_date, address,
  any_value(start_time ORDER BY e.event_id) AS start_time,
  any_value(capacity ORDER BY e.event_id) AS capacity,
  any_value(price_presale ORDER BY e.event_id) AS price_presale,
  any_value(price_door ORDER BY e.event_id) AS price_door,
  list_sort(list_distinct(flatten(list(lineup)))) AS lineup,
  list_sort(list_distinct(flatten(list(genre)))) AS genre,
  bool_or(is_sold_out) AS is_sold_out, bool_or(is_cancelled) AS is_cancelled
FROM published_events AS e
GROUP BY event_name, start_date, address,
  IF(event_name = '' OR start_date IS NULL OR coalesce(address, '') = '', e.event_id, NULL)"""

NEAR_DUPLICATE_EVENTS = f"""
WITH named AS (FROM published_events WHERE address != '' AND length(event_name) >= 8)
SELECT a.event_id, b.event_id AS match_id, a.event_name, b.event_name AS match_name,
  {_edit_distance_sql("a.event_name", "b.event_name")} AS distance
FROM named AS a JOIN named AS b USING (address, start_date, start_time)
WHERE b.event_id < a.event_id AND distance IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY distance, b.event_id) = 1"""

ADDRESS_VARIANTS = f"""
WITH known AS (
  SELECT address, count(*) AS events, regexp_extract_all(address, '[0-9]') AS digits
  FROM published_events GROUP BY address)
SELECT a.address, a.events AS event_count, b.address AS suggestion, b.events AS suggestion_count,
  {_edit_distance_sql("lower(a.address)", "lower(b.address)")} AS distance
FROM known AS a JOIN known AS b USING (digits)
WHERE len(digits) > 0 AND b.events > a.events AND distance <= 2
QUALIFY row_number() OVER (
  PARTITION BY a.address ORDER BY distance, b.events DESC, b.address) = 1"""
