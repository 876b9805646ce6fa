"""DuckDB reference queries for the CSV and JSON Lines readers, used to verify them in tests."""

from __future__ import annotations

from ordermill.functions.sql import normalize_text, money, number, whole
from ordermill.model import CUSTOMERS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_COLUMNS = ", ".join(CUSTOMERS.column_names)
_BOUND_VALUES = ", ".join(
    f"if(malformed, NULL, nullif(fields[list_position(names, '{name}')], '')) AS {name}"
    for name in CUSTOMERS.column_names
)

_CSV_RECORDS = f"""
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS fields
        FROM customer_csv_lines
        WHERE line_text <> ''
    ), header_fields AS (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_name
        FROM split_lines
        WHERE line_no = 1
    ), header_columns AS (
        SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
        FROM (SELECT *, replace({normalize_text("raw_name")}, ' ', '_') AS column_name FROM header_fields)
    ), headers AS (
        SELECT file_id, list(column_name ORDER BY column_no) AS names
        FROM header_columns
        GROUP BY file_id
        HAVING NOT bool_or(collides)
    ), csv_records AS (
        SELECT file_id, line_no, {_BOUND_VALUES}, malformed
        FROM (
            SELECT *, fields IS NULL OR len(fields) > len(names) AS malformed
            FROM split_lines JOIN headers USING (file_id)
            WHERE line_no <> 1
        )
    )
"""

STANDARDIZE_COLUMNS = f"WITH {_CSV_RECORDS} SELECT * FROM header_columns"

CSV_SCAN = f"WITH {_CSV_RECORDS} SELECT * FROM csv_records"

CSV_REFUSED_FILES = f"""
    WITH {_CSV_RECORDS}
    SELECT file_id, CASE
               WHEN file_id IN (SELECT file_id FROM header_columns) THEN 'colliding_names'
               WHEN bool_or(line_no = 1) THEN 'unreadable_header'
               ELSE 'missing_header'
           END AS reason,
           count(*) AS line_count
    FROM customer_csv_lines ANTI JOIN headers USING (file_id)
    GROUP BY file_id
"""

CSV_INFER_TYPES = f"""
    WITH {_CSV_RECORDS}
    SELECT file_id, column_name, count(cell) AS filled_count, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN count(cell) = count({whole("cell")}) THEN 'whole'
        WHEN count(cell) = count({number("cell")}) THEN 'number'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'text'
    END AS inferred_type
    FROM (
        SELECT file_id, unnest({CUSTOMERS.column_names}) AS column_name,
               unnest([{_COLUMNS}]) AS cell
        FROM csv_records
        WHERE NOT malformed
    )
    GROUP BY file_id, column_name
"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so detect those separately.
_JSON_WITHOUT_STRINGS = r"""regexp_replace(line_text, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
_NONSTANDARD_JSON_PATTERN = r"(?i),\s*[\]}]|nan|inf"

JSON_ORDERS = f"""
    json_objects AS (
        SELECT *, CASE
            WHEN NOT json_valid(line_text) OR regexp_matches({_JSON_WITHOUT_STRINGS}, '{_NONSTANDARD_JSON_PATTERN}')
                THEN NULL
            WHEN json_type(line_text) = 'OBJECT' THEN line_text
        END AS object
        FROM order_json_lines
    ), json_members AS MATERIALIZED (
        SELECT file_id, line_no, member.key AS key_name, member.type AS member_type,
               member.value ->> '$' AS text
        FROM json_objects, json_each(object) AS member
        QUALIFY row_number() OVER (
            PARTITION BY file_id, line_no, member.key ORDER BY member.id DESC
        ) = 1
    ), json_texts AS (
        SELECT file_id, line_no, map(list(key_name), list(text)) AS texts
        FROM json_members
        GROUP BY ALL
    ), json_orders AS (
        SELECT file_id, line_no,
               {whole("texts['order_id']")} AS order_id,
               {whole("texts['customer_id']")} AS customer_id,
               texts['order_ts'] AS order_ts, texts['status'] AS status,
               {money("texts['total_amount']")} AS total_amount, texts['currency'] AS currency,
               object IS NULL AS malformed
        FROM json_objects LEFT JOIN json_texts USING (file_id, line_no)
    )
"""

JSONL_SCAN = f"WITH {JSON_ORDERS} SELECT * FROM json_orders"

JSONL_FIRST_ERRORS = f"""
    WITH {JSON_ORDERS}
    SELECT file_id, count(*) AS line_count, count(*) - count(object) AS malformed_count,
           count(*) = count(object) AS accepted,
           min(line_no) FILTER (object IS NULL) AS first_bad_line_no,
           arg_min(line_text, line_no) FILTER (object IS NULL) AS first_bad_text
    FROM json_objects
    GROUP BY file_id
"""

JSONL_KEY_UNION = f"""
    WITH {JSON_ORDERS}
    SELECT key_name, CASE
               WHEN member_type = 'VARCHAR' THEN 'string'
               WHEN member_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member_type)
               ELSE 'number'
           END AS json_type,
           count(*) AS line_count, count(DISTINCT file_id) AS file_count
    FROM json_members
    GROUP BY ALL
"""
