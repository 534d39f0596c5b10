"""The venue queries in DuckDB SQL, comparing all pairs where the library avoids that."""

from gigledger.queries.artists_sql import held
from gigledger.queries.repair_sql import (
    IN_CITY,
    haversine_distance_sql,
    modal_coordinates_sql,
)

VENUE_PROFILE = """
WITH genres AS (
  SELECT address, list(tag ORDER BY events DESC, tag)[:3] AS tags
  FROM (SELECT address, tag, count(*) AS events
        FROM (SELECT address, unnest(list_distinct(genre)) AS tag FROM published_events)
        GROUP BY ALL)
  GROUP BY address)
SELECT address,
  any_value(venue_name ORDER BY start_date DESC NULLS LAST, event_id DESC) AS latest_name,
  count(*) AS event_count, min(edition) AS first_edition, max(edition) AS last_edition,
  median(capacity) FILTER (capacity > 0) AS median_capacity,
  avg(is_sold_out::int) AS sold_out_share, list_unique(flatten(list(lineup)))::bigint AS artists,
  coalesce(any_value(tags), []) AS top_genres
FROM published_events LEFT JOIN genres USING (address) WHERE address != '' GROUP BY address"""

VENUE_IDENTITY_GROUPS = f"""
WITH RECURSIVE seen AS (
  SELECT address, nullif(venue_name, '') AS name,
    IF({IN_CITY}, [latitude, longitude], NULL) AS spot, count(*) AS events
  FROM published_events WHERE address != '' GROUP BY ALL),
links AS (
  SELECT a.address, b.address AS other FROM seen AS a JOIN seen AS b USING (name)
  UNION SELECT a.address, b.address FROM seen AS a JOIN seen AS b USING (spot)),
reached AS (
  SELECT address, address AS other FROM seen
  UNION SELECT r.address, l.other FROM reached AS r JOIN links AS l ON l.address = r.other)
SELECT address, first(other ORDER BY events DESC, other) AS group_address,
  count(*) AS group_size, sum(events)::bigint AS group_events
FROM reached JOIN (SELECT address AS other, sum(events) AS events FROM seen GROUP BY ALL)
  USING (other)
GROUP BY address"""

VENUE_OVERLAPS = f"""
WITH held AS (FROM {held("published_events")} WHERE address != '')
SELECT a.event_id, address, count(*) - 1 AS overlap_count,
  count(*) FILTER (a.begins = b.begins AND a.ends = b.ends) - 1 AS same_time_count
FROM held AS a JOIN held AS b USING (address)
WHERE a.begins < b.ends AND b.begins < a.ends GROUP BY ALL"""

CITY_LOAD_TIMELINE = f"""
WITH held AS (FROM {held("published_events")})
SELECT moment, count(*) FILTER (begins = moment) AS starting,
  count(*) FILTER (ends = moment) AS ending, count(*) FILTER (ends > moment) AS running,
  sum(IF(ends > moment AND capacity > 0, capacity, 0))::bigint AS open_capacity
FROM (SELECT DISTINCT unnest([begins, ends]) AS moment FROM held)
JOIN held ON moment BETWEEN begins AND ends GROUP BY moment"""

NEAREST_VENUES = f"""
WITH points AS {modal_coordinates_sql(IN_CITY)},
pairs AS (
  SELECT a.address, b.address AS neighbour, floor({haversine_distance_sql("a", "b")} + 0.5)::int AS distance_m
  FROM points AS a JOIN points AS b ON a.address != b.address)
SELECT address,
  (row_number() OVER (PARTITION BY address ORDER BY distance_m, neighbour))::int AS place,
  neighbour, distance_m
FROM pairs WHERE distance_m <= 500 QUALIFY place <= 3"""

MAP_GRID_DENSITY = f"""
WITH cells AS (
  SELECT edition, round(latitude * 1e6)::int // 2500 AS cell_y,
    round(longitude * 1e6)::int // 4000 AS cell_x,
    count(*) AS event_count, count(DISTINCT address) AS addresses
  FROM published_events WHERE {IN_CITY} GROUP BY ALL)
SELECT a.*, sum(b.event_count)::bigint AS area_count,
  bool_and(a.event_count >= b.event_count) AS is_peak
FROM cells AS a JOIN cells AS b
  ON a.edition = b.edition AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
GROUP BY ALL"""
