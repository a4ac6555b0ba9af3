"""DuckDB reference queries that the tests use to verify the text readers."""

from daybook.functions.sql import cast_matching
from daybook.schemas import CSV_DROP, ORDER_SCHEMA

LANDED_DELIVERIES_SQL = """
SELECT *, count(DISTINCT received_at) OVER file AS deliveries
FROM drop_lines
WINDOW file AS (PARTITION BY file_name, run_date)
QUALIFY received_at = max(received_at) OVER file
"""

_IMPORT_FIELDS = ", ".join(
    rf"nullif(nullif(fields[{index}], ''), '\N') AS {name}_text"
    for index, name in enumerate(ORDER_SCHEMA.names, 1)
)
_INTEGER_PATTERN = r"-?\d+"
_PRICE_PATTERN = r"-?\d{1,8}(\.\d\d?)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

IMPORT_ROWS_SQL = f"""
WITH split AS (
    SELECT file_name, run_date, line_no, string_split(line, ',') AS fields, {_IMPORT_FIELDS}
    FROM import_lines WHERE line != ''
), typed AS (
    SELECT *,
           {cast_matching('order_id_text', _INTEGER_PATTERN, 'BIGINT')} AS order_id,
           {cast_matching('customer_id_text', _INTEGER_PATTERN, 'BIGINT')} AS customer_id,
           product_name_text AS product_name, region_text AS region,
           {cast_matching('quantity_text', _INTEGER_PATTERN, 'INTEGER')} AS quantity,
           {cast_matching('unit_price_text', _PRICE_PATTERN, 'DECIMAL(10, 2)')} AS unit_price,
           order_date_text AS order_date,
           CASE WHEN regexp_full_match(created_at_text, '{_TIMESTAMP_PATTERN}') AND created_at_text >= '0001'
                THEN TRY_CAST(created_at_text || '+00' AS TIMESTAMPTZ) END AS created_at
    FROM split
), judged AS (
    SELECT *, CASE WHEN len(fields) != 8 THEN 'field_count'
                   WHEN (order_id IS NULL AND order_id_text IS NOT NULL)
                     OR (customer_id IS NULL AND customer_id_text IS NOT NULL)
                     OR (quantity IS NULL AND quantity_text IS NOT NULL)
                     OR (unit_price IS NULL AND unit_price_text IS NOT NULL)
                     OR (created_at IS NULL AND created_at_text IS NOT NULL) THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM typed
)
SELECT file_name, run_date, line_no, status,
       {', '.join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in ORDER_SCHEMA.names)}
FROM judged
"""

IMPORT_COLUMN_ORDER_SQL = r"""
SELECT file_name, run_date,
       count(*) FILTER (line != '') AS line_count,
       count(*) FILTER (line != '' AND len(fields) != 8) AS wrong_width,
       count(*) FILTER (len(fields) = 8 AND regexp_matches(fields[8], time_shape)) AS time_last,
       count(*) FILTER (len(fields) = 8 AND regexp_matches(fields[1], time_shape)) AS time_first,
       CASE WHEN time_last > time_first THEN 'pinned'
            WHEN time_last < time_first THEN 'alphabetical' ELSE 'unknown' END AS layout
FROM (
    SELECT *, string_split(line, ',') AS fields, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AS time_shape
    FROM import_lines
)
GROUP BY file_name, run_date
"""

_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(CSV_DROP)) + "$"
_DROP_FIELDS = ", ".join(
    f"if(status = 'ok', nullif(fields[{index}], ''), NULL) AS {name}"
    for index, name in enumerate(CSV_DROP.names, 1)
)

DROP_ROWS_SQL = f"""
WITH bare AS (
    SELECT *, if(line_no = 1 AND starts_with(line, chr(65279)), line[2:], line) AS record
    FROM drop_lines
), split AS (
    SELECT *, regexp_matches(record, '{_RECORD_PATTERN}') AS well_formed,
           list_transform(
               [{', '.join(f"regexp_extract(record, '{_RECORD_PATTERN}', {n + 1})" for n in range(len(CSV_DROP)))}],
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM bare
), judged AS (
    SELECT *, CASE WHEN NOT bool_or(line_no = 1 AND well_formed AND fields = {CSV_DROP.names})
                            OVER (PARTITION BY file_name, run_date, received_at) THEN 'bad_header'
                   WHEN well_formed THEN 'ok' ELSE 'malformed' END AS status
    FROM split
)
SELECT file_name, run_date, received_at, line_no, status, {_DROP_FIELDS}
FROM judged WHERE line_no > 1 AND line != ''
"""

DROP_HEADERS_SQL = f"""
WITH deliveries AS (
    SELECT file_name, run_date, received_at, {CSV_DROP.names} AS expected,
           max(line) FILTER (line_no = 1 AND line != '') AS header,
           count(*) FILTER (line_no > 1 AND line != '') AS data_lines
    FROM drop_lines GROUP BY file_name, run_date, received_at
), named AS (
    SELECT *, replace(regexp_replace(header, '^' || chr(65279), ''), '"', '') AS bare,
           coalesce(string_split(bare, ','), []) AS names
    FROM deliveries
)
SELECT file_name, run_date, received_at,
       CASE WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            WHEN list_has_any(names, expected) THEN 'changed' ELSE 'no_header' END AS status,
       coalesce(array_to_string(list_filter(expected, lambda n: n NOT IN names), ','), '')
           AS missing_names,
       len(list_filter(names, lambda n: n NOT IN expected))::INTEGER AS unexpected_names,
       data_lines
FROM named
"""
