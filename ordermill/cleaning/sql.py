"""DuckDB reference queries that compute the expected cleaning results for the tests."""

from __future__ import annotations

from ordermill.functions.sql import (
    boolean,
    normalize_code,
    normalize_text,
    instant,
    money,
    status,
    strip_whitespace,
    is_valid_email,
    whole,
)

CLEANED_FEEDS = f"""
    typed_customers AS (
        SELECT * REPLACE ({normalize_text("email")} AS email, {instant("signup_date")}::DATE AS signup_date)
        FROM raw_customers
    ), cleaned_customers AS MATERIALIZED (
        SELECT *, CASE
            WHEN row_number() OVER (
                PARTITION BY email
                ORDER BY signup_date NULLS LAST, customer_id NULLS LAST, record_no
            ) > 1 THEN 'superseded'
            WHEN {is_valid_email("email")} THEN 'clean'
            ELSE 'invalid_email'
        END AS outcome
        FROM typed_customers
    ), typed_orders AS (
        SELECT * REPLACE (
                   {instant("order_ts")} AS order_ts, {money("total_amount")} AS total_amount
               ),
               {status("status")} AS valid_status
        FROM raw_orders
    ), cleaned_orders AS MATERIALIZED (
        SELECT * EXCLUDE (valid_status) REPLACE (coalesce(valid_status, status) AS status), CASE
            WHEN valid_status IS NULL THEN 'invalid_status'
            WHEN customer_id IN (SELECT customer_id FROM cleaned_customers WHERE outcome = 'clean')
                THEN 'clean'
            ELSE 'missing_customer'
        END AS outcome
        FROM typed_orders
    ), typed_items AS (
        SELECT * REPLACE ({whole("quantity")} AS quantity, {money("unit_price")} AS unit_price)
        FROM raw_order_items
    ), cleaned_items AS MATERIALIZED (
        SELECT * REPLACE (if(quantity > 0, abs(unit_price), unit_price) AS unit_price), CASE
            WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
            WHEN order_id IN (SELECT order_id FROM cleaned_orders WHERE outcome = 'clean')
                THEN 'clean'
            ELSE 'missing_order'
        END AS outcome
        FROM typed_items
    ), outcomes AS (
        SELECT 'customers' AS table_name, record_no, delivered_at, outcome, customer_id,
               NULL::BIGINT AS order_id
        FROM cleaned_customers
        UNION ALL
        SELECT 'orders', record_no, delivered_at, outcome, customer_id, order_id FROM cleaned_orders
        UNION ALL
        SELECT 'order_items', record_no, delivered_at, outcome, NULL, order_id FROM cleaned_items
    )
"""

CLEAN_CUSTOMERS = (
    f"WITH {CLEANED_FEEDS} SELECT * EXCLUDE (delivered_at) FROM cleaned_customers"
)

CLEAN_ORDERS = (
    f"WITH {CLEANED_FEEDS} SELECT * EXCLUDE (delivered_at) FROM cleaned_orders"
)

CLEAN_ORDER_ITEMS = (
    f"WITH {CLEANED_FEEDS} SELECT * EXCLUDE (delivered_at) FROM cleaned_items"
)

CLEAN_GENERIC = f"""
    SELECT * REPLACE (
        {normalize_text("email")} AS email,
        {instant("created_at")} AS created_at,
        {instant("updated_at")} AS updated_at
    )
    FROM support_tickets
"""

REJECT_CASCADE = f"""
    WITH {CLEANED_FEEDS}
    SELECT table_name, record_no, outcome AS reject_reason, customer_id, order_id
    FROM outcomes
    WHERE outcome NOT IN ('clean', 'superseded')
"""

REJECT_MISSING_KEYS = """
    SELECT 'customers' AS table_name, record_no, ['customer_id'] AS missing_columns
    FROM raw_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders', record_no, ['order_id'] FROM raw_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'order_items', record_no, CASE
        WHEN order_id IS NOT NULL THEN ['line_no']
        WHEN line_no IS NOT NULL THEN ['order_id']
        ELSE ['order_id', 'line_no']
    END
    FROM raw_order_items WHERE order_id IS NULL OR line_no IS NULL
"""

DEDUP_KEEP_FIRST = f"""
    WITH {CLEANED_FEEDS}
    SELECT email, record_no, customer_id, full_name,
           count(*) OVER (PARTITION BY email) - 1 AS dropped_rows
    FROM typed_customers
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY record_no) = 1
"""

TIMESTAMPS_TO_UTC = f"""
    SELECT record_no, raw_text, {instant("raw_text")} AS order_ts,
           {instant("raw_text")}::DATE AS order_date
    FROM (SELECT record_no, order_ts AS raw_text FROM raw_orders)
"""

CAST_NUMERIC = (
    f"WITH {CLEANED_FEEDS} SELECT record_no, quantity, unit_price FROM typed_items"
)

STATUS_DEFAULT = f"""
    WITH {CLEANED_FEEDS}
    SELECT record_no, order_id, status AS raw_status, coalesce(valid_status, 'invalid') AS status,
           valid_status IS NULL AS defaulted
    FROM typed_orders
"""

TRIM_TEXT = f"""
    SELECT record_no, customer_id, {strip_whitespace("email")} AS email,
           {strip_whitespace("full_name")} AS full_name, {strip_whitespace("signup_date")} AS signup_date,
           {strip_whitespace("country_code")} AS country_code, {strip_whitespace("is_active")} AS is_active
    FROM raw_customers
"""

CONFORM_SCHEMA = f"""
    WITH readings AS (
        SELECT *, {instant("signup_date")}::DATE AS signup, {normalize_code("country_code")} AS country,
               {boolean("is_active")} AS active
        FROM raw_customers
    )
    SELECT record_no, customer_id, nullif(email, '') AS email, nullif(full_name, '') AS full_name,
           signup AS signup_date, if(length(country) <= 2, country, NULL) AS country_code,
           active AS is_active,
           if(readings.signup_date <> '' AND signup IS NULL, ['signup_date'], [])
               || if(length(country) > 2, ['country_code'], [])
               || if(readings.is_active <> '' AND active IS NULL, ['is_active'], []) AS bad_columns
    FROM readings
"""

NORMALIZE_EMAIL = f"""
    SELECT record_no, email AS raw_email, {normalize_text("email")} AS email FROM raw_customers
"""

VALIDATE_EMAIL = f"""
    WITH {CLEANED_FEEDS}
    SELECT record_no, customer_id, email,
           if({is_valid_email("email")}, 'clean', 'invalid_email') AS outcome
    FROM typed_customers
"""

PARSE_DATES = f"""
    SELECT record_no, signup_date AS raw_text, {instant("signup_date")}::DATE AS signup_date
    FROM raw_customers
"""

DEDUP_KEEP_EARLIEST = f"""
    WITH {CLEANED_FEEDS}
    SELECT email, * EXCLUDE (email, delivered_at, outcome),
           count(*) OVER (PARTITION BY email) - 1 AS dropped_rows
    FROM cleaned_customers
    QUALIFY outcome <> 'superseded'
"""

STATUS_REJECT = f"""
    WITH {CLEANED_FEEDS}
    SELECT record_no, order_id, coalesce(valid_status, status) AS status,
           if(valid_status IS NULL, 'invalid_status', 'clean') AS outcome
    FROM typed_orders
"""

NONPOSITIVE_REJECT = f"""
    SELECT *, CASE
        WHEN coalesce(quantity, 0) <= 0 THEN 'invalid_quantity'
        WHEN coalesce(unit_price, 0) <= 0 THEN 'invalid_unit_price'
        ELSE 'clean'
    END AS outcome
    FROM ({CAST_NUMERIC})
"""

ABSOLUTE_REPAIR = f"""
    SELECT record_no, try_cast(abs(quantity::HUGEINT) AS BIGINT) AS quantity,
           abs(unit_price) AS unit_price
    FROM ({CAST_NUMERIC})
"""

REFERENTIAL_KEEP = """
    SELECT record_no, order_id, line_no FROM raw_order_items SEMI JOIN raw_orders USING (order_id)
"""

REFERENTIAL_REJECT = """
    SELECT record_no, order_id, line_no, 'missing_order' AS outcome
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
"""
