"""DuckDB SQL for the listing update queries. For streaming queries, it gives the final result."""

from gigledger.queries.cleaning_sql import (
    CLEAN_COLUMN_LIST,
    VENUE_CANONICAL,
    day,
    strict_lineup_split_sql,
    typed_listings_sql,
)
from gigledger.schemas import RAW_FIELDS

_RAW_FIELD_LIST = ", ".join(RAW_FIELDS)
_DISTINCT_UPDATES = "(SELECT DISTINCT * FROM listing_updates)"
_VISIT_WINDOW = "(PARTITION BY listing_id ORDER BY scraped_at, update_id)"

LISTING_UPSERT = f"""
SELECT listing_id, origin, file_year, scraped_at, {_RAW_FIELD_LIST}
FROM (SELECT *, 'base' AS origin, row_id AS update_id, false AS removed FROM raw_listings
      UNION ALL BY NAME SELECT *, 'update' AS origin FROM listing_updates)
WHERE listing_id IS NOT NULL
QUALIFY NOT removed AND 1 = row_number() OVER (
  PARTITION BY listing_id ORDER BY scraped_at DESC, origin DESC, update_id DESC)"""

LISTING_HISTORY = f"""
WITH compared AS (
  SELECT *, to_json((removed, {_RAW_FIELD_LIST}))::text AS seen,
    seen IS DISTINCT FROM lag(seen) OVER {_VISIT_WINDOW} AS is_new
  FROM {_DISTINCT_UPDATES}),
versions AS (
  SELECT listing_id, run, removed, {_RAW_FIELD_LIST}, min(scraped_at) AS valid_from, count(*) AS sightings
  FROM (SELECT *, sum(is_new::int) OVER {_VISIT_WINDOW} AS run FROM compared) GROUP BY ALL)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY run))::int AS version_no,
  valid_from, valid_to, sightings, {_RAW_FIELD_LIST}
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY run) AS valid_to
      FROM versions)
WHERE NOT removed"""

LINEUP_CHANGES = f"""
WITH compared AS (
  SELECT *, lag(artists) OVER {_VISIT_WINDOW} AS before
  FROM {strict_lineup_split_sql(_DISTINCT_UPDATES)} WHERE NOT removed AND lineup IS NOT NULL)
SELECT update_id, listing_id, scraped_at, artist,
  IF(artist IN artists, 'added', 'dropped') AS change
FROM (SELECT *, unnest(list_distinct(artists || before)) AS artist FROM compared)
WHERE (artist IN artists) != (artist IN before)"""

SELLOUT_LEAD_TIMES = f"""
WITH firsts AS (
  SELECT {day("start_date")} AS starts, (starts - scraped_at::date)::int AS lead_days
  FROM listing_updates
  WHERE NOT removed AND upper(state) LIKE '%SOLD OUT%' AND upper(state) NOT LIKE '%CANCELLED%'
  QUALIFY row_number() OVER {_VISIT_WINDOW} = 1)
SELECT year(starts)::int AS edition, count(*) AS sold_out,
  count(*) FILTER (lead_days > 0) AS sold_out_ahead, max(lead_days) AS longest_lead_days,
  median(lead_days) AS median_lead_days
FROM firsts WHERE starts IS NOT NULL GROUP BY edition"""

STREAM_CLEAN_LISTINGS = f"""
SELECT r.update_id, r.listing_id, {CLEAN_COLUMN_LIST}
FROM (SELECT u.*, CASE WHEN v.address IS NOT NULL THEN v.venue_name
                       WHEN u.address IS NOT NULL THEN u.location END AS venue_name
      FROM ({typed_listings_sql(_DISTINCT_UPDATES)}) AS u LEFT JOIN ({VENUE_CANONICAL}) AS v ON u.address = v.address)
WHERE is_event AND NOT r.removed"""

STREAM_LATEST_LISTING = f"""
SELECT listing_id, update_id, scraped_at,
  min(scraped_at) OVER (PARTITION BY listing_id) AS first_scraped_at, removed, {_RAW_FIELD_LIST}
FROM {_DISTINCT_UPDATES} QUALIFY lead(update_id) OVER {_VISIT_WINDOW} IS NULL"""

STREAM_VENUE_NAMES = VENUE_CANONICAL

STREAM_STATE_CHANGES = f"""
SELECT update_id, listing_id, scraped_at,
  lag(new_status, 1, 'on_sale') OVER {_VISIT_WINDOW} AS old_status, new_status
FROM (SELECT *, CASE WHEN upper(state) LIKE '%CANCELLED%' THEN 'cancelled'
                     WHEN upper(state) LIKE '%SOLD OUT%' THEN 'sold_out'
                     ELSE 'on_sale' END AS new_status
      FROM {_DISTINCT_UPDATES} WHERE NOT removed)
QUALIFY old_status != new_status"""

STREAM_QUALITY_DAILY = f"""
SELECT scraped_at::date AS scrape_day, count(*) AS updates,
  count(*) FILTER (received_at > scraped_at + INTERVAL 1 HOUR) AS late,
  count(*) FILTER (removed) AS removals,
  count(*) FILTER (NOT removed AND trim(name, ' ') != '') AS with_name,
  count(*) FILTER (NOT removed AND trim(start_date, ' ') != '') AS with_start_date,
  count(*) FILTER (NOT removed AND trim(address, ' ') != '') AS with_address,
  count(*) FILTER (NOT removed AND trim(price, ' ') != '') AS with_price,
  updates > removals AND NOT (least(with_name, with_start_date) > 0.99 * (updates - removals)
    AND with_address > 0.95 * (updates - removals)
    AND with_price > 0.98 * (updates - removals)) AS alert
FROM {_DISTINCT_UPDATES} GROUP BY scrape_day"""
