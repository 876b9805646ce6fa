"""DuckDB SQL equivalents of the data quality checks, used as reference queries in tests."""

from __future__ import annotations

from ordermill.cleaning.sql import CLEANED_FEEDS
from ordermill.functions.sql import (
    LINE_VALUE,
    normalize_text,
    instant,
    money,
    to_utc,
    is_valid_email,
    whole,
)

_UNION = "\nUNION ALL\n"

# Required columns per feed, mapped to their SQL parser (``str`` if no parsing is needed).
_REQUIRED = {
    "customers": {"customer_id": str, "email": str, "signup_date": instant},
    "orders": {"order_id": str, "customer_id": str, "order_ts": instant, "status": str},
    "order_items": {
        "order_id": str,
        "line_no": str,
        "sku": str,
        "quantity": whole,
        "unit_price": money,
    },
}

CHECK_NOT_NULL = _UNION.join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS missing_count,
           count(*) FILTER ({name}::VARCHAR <> '' AND {parse(name)} IS NULL) AS unreadable_count
    FROM raw_{table}
    """ for table, parsers in _REQUIRED.items() for name, parse in parsers.items())

CHECK_PREDICATES = f"""
    SELECT 'customers' AS table_name, record_no, 'email_lowercase' AS rule_name, email AS raw_value
    FROM raw_customers WHERE email <> lower(email)
    UNION ALL
    SELECT 'orders', record_no, 'status_allowed', status
    FROM raw_orders WHERE status NOT IN ('', 'placed', 'shipped', 'cancelled', 'refunded')
    UNION ALL
    SELECT 'order_items', record_no, 'quantity_positive', quantity
    FROM raw_order_items WHERE {whole("quantity")} <= 0
    UNION ALL
    SELECT 'order_items', record_no, 'price_not_negative', unit_price
    FROM raw_order_items WHERE {money("unit_price")} < 0
"""

CHECK_UNIQUE = _UNION.join(
    f"""
    SELECT '{table}_{label}' AS rule_name, key_text, count(*) AS batch_rows,
           count(DISTINCT record_no) AS distinct_records, bool_or(is_stored) AS already_stored
    FROM (
        SELECT record_no, {key} AS key_text,
               {key} IN (SELECT {key} FROM stored_{table}) AS is_stored
        FROM raw_{table}
    )
    WHERE key_text <> ''
    GROUP BY key_text
    HAVING count(*) > 1 OR bool_or(is_stored)
    """
    for table, label, key in (
        ("customers", "key", "customer_id::VARCHAR"),
        ("customers", "email", "email"),
        ("orders", "key", "order_id::VARCHAR"),
        ("order_items", "key", "(order_id || ':' || line_no)"),
    )
)

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""
    SELECT '{child}' AS table_name, {key} AS parent_id, count(*) AS child_rows,
           min(record_no) AS first_record_no
    FROM raw_{child} ANTI JOIN raw_{parent} USING ({key}) ANTI JOIN stored_{parent} USING ({key})
    WHERE {key} IS NOT NULL
    GROUP BY {key}
    """
    for child, key, parent in (
        ("orders", "customer_id", "customers"),
        ("order_items", "order_id", "orders"),
    )
)

COLUMN_PROFILE = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count,
           count(*) FILTER ({normalize_text("cell")} = '') AS blank_count,
           count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
           first(cell ORDER BY frequency DESC, cell) AS top_value,
           coalesce(max(frequency), 0) AS top_count
    FROM (
        SELECT {name} AS cell, count({name}) OVER (PARTITION BY {name}) AS frequency
        FROM raw_{table}
    )
    """
    for table, column_names in (
        ("customers", "email full_name signup_date country_code is_active"),
        ("orders", "order_ts status total_amount currency"),
        ("order_items", "sku quantity unit_price category"),
    )
    for name in column_names.split()
)

_DATED_EMAILS = f"""
    dated_emails AS (
        SELECT lower(email) AS email_lower, customer_id,
               {instant("signup_date")}::DATE AS signup_date
        FROM raw_customers
    )
"""

DUPLICATE_EMAILS = f"""
    WITH {_DATED_EMAILS}
    SELECT email_lower, count(*) AS duplicate_count, min(signup_date) AS earliest_signup_date,
           list(customer_id ORDER BY signup_date NULLS LAST, customer_id NULLS LAST) AS customer_ids
    FROM dated_emails
    GROUP BY ALL
    HAVING duplicate_count >= 2
    ORDER BY duplicate_count DESC, email_lower NULLS LAST
"""

DUPLICATE_EMAIL_ACCOUNTS = f"""
    WITH {_DATED_EMAILS}
    SELECT email_lower, sum(row_count) OVER (PARTITION BY email_lower)::BIGINT AS duplicate_count,
           row_number() OVER (
               PARTITION BY email_lower ORDER BY signup_date NULLS LAST, customer_id NULLS LAST
           ) AS account_no,
           customer_id, signup_date, row_count
    FROM (SELECT *, count(*) AS row_count FROM dated_emails GROUP BY ALL)
    QUALIFY duplicate_count >= 2
"""

ORPHAN_ORDERS = f"""
    WITH {CLEANED_FEEDS}
    SELECT order_id, customer_id, order_ts, status, total_amount, currency
    FROM typed_orders ANTI JOIN raw_customers USING (customer_id)
    ORDER BY order_ts NULLS LAST
"""

REJECT_SUMMARY = f"""
    WITH {CLEANED_FEEDS}
    SELECT table_name, outcome, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS rows_processed,
           row_count::DOUBLE / rows_processed AS share
    FROM outcomes
    GROUP BY table_name, outcome
"""

DAILY_DELIVERY_QUALITY = f"""
    WITH {CLEANED_FEEDS}, days AS (
        SELECT table_name, {to_utc("delivered_at")}::DATE AS delivery_date, count(*) AS rows_processed,
               count(*) FILTER (outcome NOT IN ('clean', 'superseded')) AS rows_rejected
        FROM outcomes
        GROUP BY ALL
    )
    SELECT *, rows_rejected::DOUBLE / rows_processed AS reject_rate, (
        SELECT sum(earlier.rows_rejected)::DOUBLE / sum(earlier.rows_processed)
        FROM days earlier
        WHERE earlier.table_name = days.table_name
          AND days.delivery_date - earlier.delivery_date BETWEEN 1 AND 7
    ) AS prior_week_rate
    FROM days
"""

REJECTED_REVENUE_BY_CAUSE = f"""
    WITH {CLEANED_FEEDS}, latest AS (
        SELECT order_id, customer_id, outcome AS order_outcome
        FROM cleaned_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
    ), traced AS (
        SELECT order_id, {LINE_VALUE} AS amount, CASE
            WHEN outcome = 'invalid_quantity' THEN outcome
            WHEN order_outcome IS NULL THEN 'unknown_order'
            WHEN order_outcome = 'invalid_status' THEN order_outcome
            WHEN customer_id IN (
                SELECT customer_id FROM cleaned_customers WHERE outcome = 'invalid_email'
            ) THEN 'invalid_email'
            WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'superseded_customer'
            ELSE 'unknown_customer'
        END AS root_cause
        FROM (SELECT DISTINCT * FROM cleaned_items WHERE outcome <> 'clean')
        LEFT JOIN latest USING (order_id)
    )
    SELECT root_cause, count(*) AS item_count, count(DISTINCT order_id) AS orders_count,
           coalesce(sum(amount) FILTER (root_cause <> 'invalid_quantity'), 0) AS lost_revenue
    FROM traced
    GROUP BY root_cause
"""

REPOINT_SUPERSEDED_ORDERS = f"""
    WITH {CLEANED_FEEDS}, survivors AS (
        SELECT lost.customer_id, min(kept.customer_id) AS survivor_id
        FROM cleaned_customers lost JOIN cleaned_customers kept USING (email)
        WHERE lost.outcome = 'superseded' AND kept.outcome = 'clean'
        GROUP BY lost.customer_id
    )
    SELECT DISTINCT record_no, order_id, customer_id, survivor_id
    FROM cleaned_orders JOIN survivors USING (customer_id)
    WHERE outcome = 'missing_customer' AND survivor_id IS NOT NULL
"""

NEAR_DUPLICATE_EMAILS = f"""
    WITH {CLEANED_FEEDS}, addresses AS (
        SELECT email, customer_id, split_part(email, '@', 1) AS mailbox,
               split_part(email, '@', 2) AS host
        FROM cleaned_customers
        WHERE outcome = 'clean'
    )
    SELECT a.email AS email_a, b.email AS email_b,
           a.customer_id AS customer_id_a, b.customer_id AS customer_id_b
    FROM addresses a JOIN addresses b USING (host)
    WHERE a.email < b.email AND abs(length(a.mailbox) - length(b.mailbox)) <= 1
      AND levenshtein(a.mailbox, b.mailbox) = 1
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE accounts AS (
        SELECT customer_id, {normalize_text("email")} AS email FROM raw_customers
        WHERE customer_id IS NOT NULL
        UNION
        SELECT customer_id, {normalize_text("email")} FROM stored_customers
    ), spokes AS (
        SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b
        FROM accounts
        WHERE {is_valid_email("email")}
    ), links AS MATERIALIZED (
        SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
    ), reached AS (
        SELECT customer_id, customer_id AS origin FROM accounts
        UNION
        SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
    )
    SELECT customer_id, min(origin) AS cluster_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached
    GROUP BY customer_id
"""

ORDER_TOTAL_RECONCILIATION = f"""
    SELECT order_id, CASE
               WHEN line_count = 0 THEN 'no_lines'
               WHEN total_amount IS NULL THEN 'no_total'
               ELSE 'mismatch'
           END AS issue,
           total_amount, line_count, lines_total, total_amount - lines_total AS difference
    FROM (
        SELECT order_id, total_amount, count(line_no) AS line_count,
               sum({LINE_VALUE}) AS lines_total
        FROM stored_orders LEFT JOIN stored_order_items USING (order_id)
        GROUP BY ALL
    )
    WHERE (total_amount = lines_total) IS NOT TRUE
"""

ORDER_STATUS_HISTORY = f"""
    WITH {CLEANED_FEEDS}, records AS (
        SELECT DISTINCT order_id, record_no, valid_status AS status, delivered_at
        FROM typed_orders
        WHERE order_id IS NOT NULL AND valid_status IS NOT NULL
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY record_no)
                - row_number() OVER (PARTITION BY order_id, status ORDER BY record_no) AS run
        FROM records
    ), periods AS (
        SELECT order_id, status, count(*) AS record_count, min(record_no) AS first_record,
               {to_utc("arg_min(delivered_at, record_no)")} AS valid_from
        FROM runs
        GROUP BY order_id, status, run
    )
    SELECT order_id, row_number() OVER in_order::INT AS period_no, status, record_count, valid_from,
           lead(valid_from) OVER in_order AS valid_to
    FROM periods
    WINDOW in_order AS (PARTITION BY order_id ORDER BY first_record)
"""

DOUBLE_SUBMITTED_ORDERS = f"""
    WITH contents AS (
        SELECT order_id, list_sort(list({{'s': sku, 'q': quantity, 'p': unit_price}})) AS basket,
               sum({LINE_VALUE}) AS basket_value
        FROM stored_order_items
        GROUP BY order_id
    ), gaps AS (
        SELECT *, lag(order_id) OVER same AS previous_order_id,
               epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER same AS micros
        FROM stored_orders JOIN contents USING (order_id)
        WINDOW same AS (PARTITION BY customer_id, basket ORDER BY order_ts, order_id)
    )
    SELECT order_id, customer_id, previous_order_id, micros // 1000000 AS gap_seconds, basket_value
    FROM gaps
    WHERE micros <= 300000000
"""

PRICE_OUTLIERS = """
    WITH medians AS (
        SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM stored_order_items
        WHERE unit_price > 0
        GROUP BY sku
    )
    SELECT order_id, line_no, sku, unit_price, median_price,
           if(unit_price > median_price, 'high', 'low') AS direction
    FROM stored_order_items JOIN medians USING (sku)
    WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
"""

CATEGORY_REPAIRS = """
    WITH usual AS (
        SELECT sku, category AS usual_category,
               count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY sku) AS agreement
        FROM stored_order_items
        WHERE category IS NOT NULL
        GROUP BY sku, category
        QUALIFY row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, category) = 1
    )
    SELECT order_id, line_no, sku, category, usual_category, agreement
    FROM stored_order_items LEFT JOIN usual USING (sku)
    WHERE (category = usual_category) IS NOT TRUE
"""

SKU_SPELLING_VARIANTS = f"""
    SELECT sku,
           first(sku) OVER (PARTITION BY {normalize_text("sku")} ORDER BY count(*) DESC, sku) AS usual_sku,
           count(*) AS line_count, sum({LINE_VALUE}) AS revenue
    FROM stored_order_items
    GROUP BY sku
    QUALIFY sku <> usual_sku
"""

IMPLAUSIBLE_ORDER_TIMES = f"""
    WITH {CLEANED_FEEDS}
    SELECT *, floor(epoch(delivered_at - order_ts))::BIGINT AS age_seconds,
           if(order_ts > delivered_at, 'after_delivery', 'too_old') AS issue
    FROM (
        SELECT DISTINCT record_no, order_id, order_ts, {to_utc("delivered_at")} AS delivered_at
        FROM typed_orders
    )
    WHERE age_seconds NOT BETWEEN 0 AND 730 * 86400
"""

ROW_COUNTS = _UNION.join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM raw_{table}"
    for table in _REQUIRED
)
