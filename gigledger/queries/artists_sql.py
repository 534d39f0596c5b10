"""DuckDB SQL for the artist queries, using all-pairs joins where the library avoids them."""

BOOKINGS = "(SELECT *, unnest(list_distinct(lineup)) AS artist FROM published_events)"


def _timestamp_sql(prefix: str) -> str:
    is_valid = f"regexp_full_match({prefix}_time, '([01][0-9]|2[0-3]):[0-5][0-9]')"
    return f"{prefix}_date + IF({is_valid}, {prefix}_time, NULL)::time"


def held(events: str) -> str:
    """Build a subquery of non-cancelled events with valid ``begins`` and ``ends`` timestamps."""
    return f"""(
SELECT *, {_timestamp_sql("start")} AS begins, {_timestamp_sql("end")} AS ends
FROM {events} WHERE NOT is_cancelled AND begins < ends)"""


TOP_ARTISTS = f"""
SELECT edition,
  (row_number() OVER (PARTITION BY edition ORDER BY count(*) DESC, artist))::int AS place, artist,
  count(*) AS event_count, count(DISTINCT address) AS addresses,
  count(*) FILTER (is_sold_out) AS sold_out, count(*) FILTER (lineup[1] = artist) AS first_billed
FROM {BOOKINGS} WHERE edition IS NOT NULL AND NOT is_cancelled AND artist != 'TBA'
GROUP BY edition, artist QUALIFY place <= 10"""

ARTIST_CAREERS = f"""
WITH booked AS (FROM {BOOKINGS} WHERE edition IS NOT NULL),
careers AS (
  SELECT artist, count(*) AS event_count, list(DISTINCT edition) AS years,
    min(edition) AS first_edition, max(edition) AS last_edition
  FROM booked GROUP BY artist),
drawn AS (
  SELECT *, array_to_string(
    [IF(y IN years, 'x', '.') FOR y IN range(first_edition, last_edition + 1)], '') AS strip
  FROM careers),
homes AS (
  SELECT artist, address AS home_address FROM booked WHERE address != '' GROUP BY artist, address
  QUALIFY row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, address) = 1)
SELECT artist, event_count, len(years) AS editions, first_edition, last_edition,
  len(list_max(string_split(strip, '.')))::int AS longest_run,
  len(list_max(string_split(strip, 'x')))::int AS longest_break, home_address
FROM drawn LEFT JOIN homes USING (artist)"""

ARTIST_RETENTION = f"""
WITH booked AS (FROM {BOOKINGS} WHERE edition >= 2005),
debuts AS (
  SELECT artist, min(edition) AS debut_edition,
    count(*) OVER (PARTITION BY min(edition)) AS cohort_size
  FROM booked GROUP BY artist)
SELECT debut_edition, edition - debut_edition AS years_after, count(DISTINCT artist) AS artists,
  cohort_size, artists / cohort_size AS retention
FROM booked JOIN debuts USING (artist) GROUP BY debut_edition, edition, cohort_size"""

ARTIST_CLASHES = f"""
WITH booked AS (FROM {held(BOOKINGS)} WHERE address != '')
SELECT artist, a.event_id, a.address, count(*) AS clash_count
FROM booked AS a JOIN booked AS b USING (artist)
WHERE a.address != b.address AND a.begins < b.ends AND b.begins < a.ends GROUP BY ALL"""

ARTIST_PAIRS = f"""
WITH booked AS (SELECT *, count(*) OVER (PARTITION BY artist) AS played FROM {BOOKINGS})
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared_events,
  count(*) / (max(a.played + b.played) - count(*)) AS affinity,
  min(a.edition) AS first_edition, max(a.edition) AS last_edition
FROM booked AS a JOIN booked AS b USING (event_id)
WHERE a.artist < b.artist GROUP BY ALL HAVING count(*) >= 2"""

SIMILAR_LINEUPS = f"""
WITH booked AS (SELECT *, list_unique(lineup) AS size FROM {BOOKINGS} WHERE size >= 4)
SELECT a.event_id AS event_a, b.event_id AS event_b, count(*)::int AS shared_artists,
  count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM booked AS a JOIN booked AS b USING (artist)
WHERE a.event_id < b.event_id GROUP BY ALL HAVING similarity >= 0.8"""
