"""DuckDB SQL for the cleaning queries, written step by step and not optimized for speed."""

from gigledger.schemas import CLEAN_COLUMNS

WHITE_SPACE = r" \t\n\x0b\f\r"
CLEAN_COLUMN_LIST = ", ".join(CLEAN_COLUMNS)
IS_EVENT = "lower(trim(name, ' ')) NOT IN ('placeholder night', 'placeholder nights')"


def upper(expr: str) -> str:
    """Build a Unicode uppercase expression; DuckDB's ``upper`` doesn't expand sharp s to SS."""
    return f"upper(replace({expr}, chr(223), 'SS'))"


def normalize_text_sql(expr: str) -> str:
    words = rf"string_split(trim(regexp_replace({expr}, '\(.*\)', ''), ' '), ' ')"
    return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {words}], ' ')"


def _event_name_sql() -> str:
    name = upper("trim(name, ' ')")
    for patterns in (
        ("^FEST ", " FEST$"),
        ("^FEST: ", " FEST$"),
        ("@.*",),
        (r"^\W+", r"\W+$"),
    ):
        for pattern in patterns:
            name = f"regexp_replace({name}, '{pattern}', '', 's')"
        name = f"trim({name}, ' ')"
    return name


def day(expr: str) -> str:
    date_part = f"split_part(trim({expr}, ' '), 'T', 1)"
    is_iso_date = rf"regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d') AND {date_part} >= '0001'"
    return f"IF({is_iso_date}, try_cast({date_part} AS date), NULL)"


def parse_time_sql(expr: str) -> str:
    time_part = f"regexp_extract(trim({expr}, ' '), 'T(.*)', 1, 's')"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    return (
        f"IF(regexp_full_match({time_part}, '{time_pattern}'), {time_part}[:5], NULL)"
    )


def _parse_number_sql(expr: str, pattern: str, sql_type: str) -> str:
    digits = f"regexp_extract({expr}, '^[{WHITE_SPACE}]*([+-]?{pattern})[{WHITE_SPACE}]*$', 1)"
    return f"try_cast({digits} AS {sql_type})"


def price(expr: str, *labels: str) -> str:
    amounts = ", ".join(
        rf"nullif(regexp_extract({expr}, '{label}:[{WHITE_SPACE}]*(\d{{1,3}},\d\d)', 1), '')"
        for label in labels
    )
    amount = f"try_cast(replace(coalesce({amounts}), ',', '.') AS decimal(4,2))"
    return f"IF(trim({expr}, ' ') = 'Free entrance', 0, {amount})::decimal(4,2)"


def _split_artists_sql(expr: str) -> str:
    return f"[trim(p, ' ') FOR p IN string_split({upper(expr)}, ',') IF trim(p, ' ') != '']"


_FLOAT_PATTERN = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_GENRES = f"""list_filter(
    [regexp_replace(trim({upper("p")}, ' '), '[^A-Za-z0-9{WHITE_SPACE}]', '', 'g')
     FOR p IN regexp_split_to_array(r.genre, '[,.]')], lambda tag: tag != '')"""
_LINEUP = _split_artists_sql(
    rf"""regexp_replace(regexp_replace(regexp_replace(trim(r.lineup, ' '),
    '[''\x{{2019}}\x{{fffd}}]', '', 'g'), '\([^)\r\n]*\)', '', 'g'),
    '[{WHITE_SPACE}]([vV][sS]|[eE][nN]|[bB]2[bB])[{WHITE_SPACE}]*', ',', 'g')"""
)


def typed_listings_sql(listings: str) -> str:
    """Build a query that derives all row-level columns and keeps the source row as ``r``."""
    return f"""
SELECT *, year(start_date)::int AS edition,
  epoch((end_date + end_time::time) - (start_date + start_time::time)) / 60 AS event_duration_min
FROM (
  SELECT r, {IS_EVENT} AS is_event, {_event_name_sql()} AS event_name,
    {day("r.start_date")} AS start_date, {parse_time_sql("r.start_date")} AS start_time,
    {day("r.end_date")} AS end_date, {parse_time_sql("r.end_date")} AS end_time,
    {normalize_text_sql("r.location")} AS location, {normalize_text_sql("r.address")} AS address,
    {_parse_number_sql("r.latitude", _FLOAT_PATTERN, "double")} AS latitude,
    {_parse_number_sql("r.longitude", _FLOAT_PATTERN, "double")} AS longitude,
    {_parse_number_sql("r.capacity", "[0-9]+", "int")} AS capacity,
    {price("r.price", "Presale", "Door")} AS price_presale,
    {price("r.price", "Door", "Presale")} AS price_door,
    {_GENRES} AS genre, {_LINEUP} AS lineup,
    contains(upper(state), 'SOLD OUT') IS TRUE AS is_sold_out,
    contains(upper(state), 'CANCELLED') IS TRUE AS is_cancelled
  FROM {listings} AS r)"""


def cleaned(listings: str) -> str:
    """Build a query that filters ``typed_listings_sql`` to events and adds the venue name."""
    return f"""
SELECT *, IF(address IS NULL, NULL, first_value(location) OVER (
    PARTITION BY address ORDER BY length(location) NULLS FIRST, location)) AS venue_name
FROM ({typed_listings_sql(listings)}) WHERE is_event"""


def strict_lineup_split_sql(listings: str) -> str:
    """Build a subquery that splits each line-up on whole-word separators into ``artists``."""
    return rf"""(
WITH words AS (
  SELECT *, string_split(replace(regexp_replace(regexp_replace(
    trim(regexp_replace(lineup, '[\xa0\t\r\n]', ' ', 'g'), ' '),
    '[''\x92\x{{2019}}\x{{fffd}}]', '', 'g'), '\([^)]*\)', '', 'g'), '|-|', ','), ' ') AS words
  FROM {listings}),
joined AS (
  SELECT *, array_to_string(list_transform(words, lambda word, i:
    IF(i = 1, word, regexp_replace(word, '^(vs\.|vs|en|b2b)(,|$)', ',', 'i'))), ' ') AS text
  FROM words)
SELECT *, {_split_artists_sql("text")} AS artists FROM joined)"""


TYPED_SUBQUERY = f"({typed_listings_sql('raw_listings')})"
CLEANED_SUBQUERY = f"({cleaned('raw_listings')})"

CLEAN_LISTINGS = f"SELECT r.row_id, {CLEAN_COLUMN_LIST} FROM {CLEANED_SUBQUERY}"

NAME_CLEAN = f"SELECT r.row_id, event_name FROM {TYPED_SUBQUERY} WHERE is_event"

SCHEDULE_PARSE = f"""
SELECT r.row_id, start_date, start_time, end_date, end_time, event_duration_min, edition
FROM {TYPED_SUBQUERY}"""

PRICE_EXTRACT = f"SELECT r.row_id, price_presale, price_door FROM {TYPED_SUBQUERY}"

NUMBERS_AND_FLAGS = f"""
SELECT r.row_id, latitude, longitude, capacity, is_sold_out, is_cancelled FROM {TYPED_SUBQUERY}"""

GENRE_SPLIT = f"SELECT r.row_id, genre FROM {TYPED_SUBQUERY}"

LINEUP_SPLIT = f"SELECT r.row_id, lineup FROM {TYPED_SUBQUERY}"

LINEUP_SPLIT_STRICT = f"""
SELECT row_id, artists AS lineup, artists IS DISTINCT FROM {_LINEUP} AS differs
FROM {strict_lineup_split_sql("raw_listings")} AS r"""

LINEUP_TIMETABLE = r"""
WITH pieces AS (
  SELECT row_id, i, unnest(regexp_extract(trim(piece, ' '),
    '(?s)^(\d\d?)[.:]([0-5]\d) *- *(\d\d?)[.:]([0-5]\d) +(.+)$', ['h1', 'm1', 'h2', 'm2', 'act']))
  FROM (SELECT row_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS i
        FROM (SELECT row_id, string_split(lineup, '|-|') AS parts FROM raw_listings))),
slots AS (
  SELECT row_id, i, act, printf('%02d:%s', h1::int % 24, m1) AS from_time,
    printf('%02d:%s', h2::int % 24, m2) AS to_time
  FROM pieces WHERE try_cast(h1 AS int) <= 24 AND try_cast(h2 AS int) <= 24)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY i))::int AS slot_no, act,
  from_time, to_time,
  ((date_diff('minute', from_time::time, to_time::time) + 1440) % 1440)::int AS set_minutes
FROM slots"""

VENUE_CANONICAL = f"""
SELECT address, venue_name, count(*) AS listings
FROM {CLEANED_SUBQUERY} WHERE address IS NOT NULL GROUP BY ALL"""

VENUE_ALIASES = f"""
SELECT address, location AS alias_name, venue_name, count(*) AS listings,
  min(r.file_year) AS first_year, max(r.file_year) AS last_year,
  contains(lower(location), lower(nullif(venue_name, ''))) IS TRUE AS related
FROM {CLEANED_SUBQUERY}
WHERE address IS NOT NULL AND location IS NOT NULL AND location IS DISTINCT FROM venue_name
GROUP BY address, location, venue_name"""

EDITION_RELOAD = f"""
WITH latest AS (FROM raw_listings QUALIFY file_year = max(file_year) OVER ()),
fresh AS (SELECT {CLEAN_COLUMN_LIST} FROM ({cleaned("latest")}) WHERE edition = r.file_year),
reloaded AS (
  SELECT *, true AS reloaded FROM fresh
  UNION ALL SELECT {CLEAN_COLUMN_LIST}, false FROM published_events ANTI JOIN fresh USING (edition))
SELECT edition, reloaded, count(*) AS event_count, count(DISTINCT address) AS addresses,
  count(DISTINCT venue_name) AS venue_names, sum(price_door)::decimal(18,2) AS door_total
FROM reloaded GROUP BY ALL"""

YEARLY_BACKFILL = f"""
WITH years AS (SELECT file_year, count(*) AS rows_read FROM raw_listings GROUP BY ALL),
events AS (SELECT r.file_year AS loaded, address, location FROM {TYPED_SUBQUERY} WHERE is_event),
after_load AS (
  SELECT file_year, address, count(*) AS total, count_if(loaded < file_year) AS older,
    first(location ORDER BY length(location) NULLS FIRST, location) AS new_name,
    first(location ORDER BY length(location) NULLS FIRST, location)
      FILTER (loaded < file_year) AS old_name
  FROM years JOIN events ON loaded <= file_year GROUP BY ALL)
SELECT file_year, rows_read, coalesce(sum(total - older), 0)::bigint AS rows_loaded,
  count(address) FILTER (older = 0) AS new_addresses,
  sum(IF(address IS NOT NULL AND new_name IS DISTINCT FROM old_name, older, 0))::bigint
    AS rows_renamed,
  coalesce(sum(total), 0)::bigint AS table_rows
FROM years LEFT JOIN after_load USING (file_year) GROUP BY ALL"""


def _latest_cleaned_sql(versions: str) -> str:
    return f"""
SELECT r.listing_id, {CLEAN_COLUMN_LIST} FROM ({cleaned(f"({versions} {_QUALIFY_LATEST} AND NOT removed)")})"""


_QUALIFY_LATEST = """QUALIFY row_number() OVER (
  PARTITION BY listing_id ORDER BY scraped_at DESC, update_id DESC NULLS LAST, row_id DESC) = 1"""

CLEAN_TABLE_REFRESH = f"""
WITH versions AS (
  SELECT *, false AS removed FROM raw_listings UNION ALL BY NAME FROM listing_updates),
known AS (FROM versions WHERE listing_id IS NOT NULL),
before AS MATERIALIZED ({_latest_cleaned_sql("FROM known WHERE update_id IS NULL")}),
after AS MATERIALIZED ({_latest_cleaned_sql("FROM known")}),
same AS (FROM before INTERSECT FROM after),
alike AS (
  SELECT * EXCLUDE (venue_name) FROM before INTERSECT SELECT * EXCLUDE (venue_name) FROM after)
SELECT listing_id,
  CASE WHEN listing_id IN (SELECT listing_id FROM same) THEN 'unchanged'
       WHEN listing_id IN (SELECT listing_id FROM alike) THEN 'renamed'
       WHEN listing_id IN (SELECT listing_id FROM before) THEN 'updated'
       ELSE 'inserted' END AS change, {CLEAN_COLUMN_LIST}
FROM after
UNION ALL
SELECT listing_id, 'deleted', {CLEAN_COLUMN_LIST} FROM before ANTI JOIN after USING (listing_id)"""
