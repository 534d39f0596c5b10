"""The programme queries in DuckDB SQL."""

from gigledger.queries.cleaning_sql import upper

_TAGS = "(SELECT event_id, edition, unnest(list_distinct(genre)) AS tag FROM published_events)"

EDITION_SUMMARY = """
SELECT ['day', 'edition', NULL, 'all'][grouping(edition, weekday_no) + 1] AS grain, edition,
  weekday_no, count(*) AS event_count, count(*) FILTER (is_sold_out) AS sold_out,
  count(*) FILTER (is_cancelled) AS cancelled, count(*) FILTER (price_door = 0) AS free_events,
  count(DISTINCT address) AS addresses, avg(price_door) FILTER (price_door > 0) AS mean_door,
  median(event_duration_min) FILTER (event_duration_min > 0 AND isfinite(event_duration_min))
    AS median_duration_min
FROM (SELECT *, isodow(start_date)::int AS weekday_no FROM published_events)
GROUP BY ROLLUP (edition, weekday_no)"""

EDITION_DRIFT = """
WITH measured AS (
  FROM (SELECT edition, unnest(['price_door', 'capacity', 'event_duration_min']) AS measure,
          unnest([price_door::double, capacity, event_duration_min]) AS x
        FROM published_events)
  WHERE edition IS NOT NULL AND NOT isnan(x)),
steps AS (
  SELECT measure, edition, lag(edition) OVER timeline AS previous_edition,
    count(*) AS value_count, lag(count(*)) OVER timeline AS previous_count
  FROM measured GROUP BY measure, edition
  WINDOW timeline AS (PARTITION BY measure ORDER BY edition)),
gaps AS (
  SELECT s.*, abs(count_if(m.edition = s.edition) OVER up_to_x / value_count
    - count_if(m.edition != s.edition) OVER up_to_x / previous_count) AS gap
  FROM steps AS s JOIN measured AS m
    ON m.measure = s.measure AND m.edition BETWEEN s.previous_edition AND s.edition
  WINDOW up_to_x AS (PARTITION BY s.measure, s.edition ORDER BY x))
SELECT * EXCLUDE (gap), max(gap) AS distance FROM gaps GROUP BY ALL"""

PRICE_INDEX = """
WITH prices AS (
  SELECT address, edition, dense_rank() OVER (ORDER BY edition) AS step, avg(price_door) AS price
  FROM published_events WHERE edition >= 2005 AND address != '' AND price_door > 0
  GROUP BY address, edition),
links AS (
  SELECT now.edition, count(before.price) AS matched_addresses,
    geomean(now.price / before.price) AS price_ratio
  FROM prices AS now LEFT JOIN prices AS before
    ON before.address = now.address AND before.step = now.step - 1
  GROUP BY now.edition)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (ORDER BY edition) AS price_index
FROM links"""

GENRE_SPELLING_MAP = f"""
SELECT tag AS genre_tag, event_count,
  first_value(tag) OVER (PARTITION BY skeleton ORDER BY event_count DESC, tag) AS canonical_tag,
  count(*) OVER (PARTITION BY skeleton) AS spellings
FROM (SELECT tag, count(*) AS event_count,
        regexp_replace({upper("tag")}, '[^A-Za-z0-9]', '', 'g') AS skeleton
      FROM {_TAGS} GROUP BY tag)
WHERE skeleton != ''"""

GENRE_TRENDS = f"""
WITH tagged AS (SELECT edition, count(DISTINCT event_id) AS events FROM {_TAGS} GROUP BY edition),
shares AS (
  SELECT edition, tag AS genre, count(*) AS event_count, count(*) / events AS share,
    (rank() OVER (PARTITION BY edition ORDER BY count(*) DESC))::int AS place
  FROM {_TAGS} JOIN tagged USING (edition) GROUP BY edition, tag, events)
SELECT now.*, IF(tagged.events > 0, coalesce(before.share, 0), NULL) AS previous_share
FROM shares AS now
LEFT JOIN shares AS before ON before.edition = now.edition - 1 AND before.genre = now.genre
LEFT JOIN tagged ON tagged.edition = now.edition - 1"""

GENRE_BUNDLES = f"""
WITH RECURSIVE tags AS (
  SELECT event_id, tag, count(DISTINCT event_id) OVER () AS events,
    count(*) OVER (PARTITION BY tag) / events AS support
  FROM {_TAGS}),
sets AS (
  SELECT event_id, [tag] AS genres, events, support AS expected FROM tags
  UNION ALL
  SELECT event_id, list_append(genres, tag), sets.events, expected * support
  FROM sets JOIN tags USING (event_id) WHERE tag > genres[-1] AND len(genres) < 4)
SELECT genres, count(*) AS event_count, count(*) / max(events) AS support,
  support / max(expected) AS lift
FROM sets WHERE len(genres) > 1 GROUP BY genres
HAVING count(*) >= 3 AND count(*) * 200 >= max(events)"""
