"""DuckDB SQL for the raw CSV file queries."""

from gigledger.schemas import RAW_FIELDS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_LINES = rf"""(
SELECT *, bool_or(line_no = 1 AND lower(regexp_replace(text, '^\x{{feff}}', ''))
    = '{",".join(RAW_FIELDS)}') OVER (PARTITION BY file_name) IS TRUE AS accepted,
  regexp_extract_all(',' || text, ',{_FIELD_PATTERN}', 1) AS written,
  CASE WHEN line_no = 1 THEN NULL
       WHEN coalesce(trim(text, ' '), '') = '' THEN 'blank'
       WHEN NOT regexp_full_match(text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'broken'
       WHEN len(written) < 14 THEN 'short' WHEN len(written) > 14 THEN 'long'
       ELSE 'good' END AS class
FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM csv_lines))"""

_FIELD_PROJECTION = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(RAW_FIELDS, 1)
)

CSV_INGEST = f"""
SELECT file_name, {_FIELD_PROJECTION}
FROM (SELECT *, [IF(w[1] = '"', replace(w[2:-2], '""', '"'), w) FOR w IN written] AS fields
      FROM {_LINES})
WHERE accepted AND class IN ('short', 'long', 'good')"""

CSV_FILE_AUDIT = f"""
SELECT file_name, accepted,
  CASE WHEN bool_or(line != text) IS NOT TRUE THEN 'LF'
       WHEN bool_and(line != text) THEN 'CRLF' ELSE 'mixed' END AS line_ends,
  count(class) AS data_lines,
  count(*) FILTER (class = 'blank') AS blank_lines,
  count(*) FILTER (class = 'broken') AS broken_lines,
  count(*) FILTER (class = 'short') AS short_lines,
  count(*) FILTER (class = 'long') AS long_lines,
  count(*) FILTER (class = 'good') AS good_lines,
  count(text) FILTER (class != 'blank') - count(DISTINCT text) FILTER (class != 'blank')
    AS repeated_lines
FROM {_LINES} GROUP BY file_name, accepted"""

_EMPTY_TO_NULL_PROJECTION = ", ".join(
    f"nullif({name}, '') AS {name}" for name in RAW_FIELDS
)

CSV_EXPORT = f"SELECT file_year, {_EMPTY_TO_NULL_PROJECTION} FROM raw_listings"
