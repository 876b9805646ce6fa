"""DuckDB reference queries for the streaming jobs, used to verify their final results in tests."""

from __future__ import annotations

from ordermill.analytics.sql import DAILY_METRICS, STORED_SALES
from ordermill.cleaning.sql import CLEANED_FEEDS
from ordermill.functions.sql import instant, status, to_utc
from ordermill.sources.sql import JSON_ORDERS

STREAM_INGEST_ORDERS = f"""
    WITH {JSON_ORDERS}
    SELECT file_id, line_no, order_id, customer_id, {instant("order_ts")} AS order_ts,
           coalesce(valid_status, status) AS status, total_amount, currency, CASE
               WHEN malformed THEN 'malformed'
               WHEN valid_status IS NULL THEN 'invalid_status'
               WHEN customer_id IN (SELECT customer_id FROM stored_customers) THEN 'clean'
               ELSE 'missing_customer'
           END AS outcome
    FROM (SELECT *, {status("status")} AS valid_status FROM json_orders)
"""

STREAM_DEDUP_CUSTOMERS = f"""
    WITH {CLEANED_FEEDS}
    SELECT email, record_no, customer_id, full_name, signup_date,
           count(*) OVER (PARTITION BY email) AS rows_seen
    FROM cleaned_customers
    QUALIFY outcome = 'clean'
"""

STREAM_UPSERT_ORDERS = f"""
    WITH {CLEANED_FEEDS}, versions AS (
        SELECT order_id, customer_id, order_ts, valid_status AS status, total_amount, currency,
               record_no
        FROM typed_orders
        WHERE valid_status IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
          AND order_ts IS NOT NULL
        UNION ALL
        SELECT * REPLACE ({to_utc("order_ts")} AS order_ts), NULL FROM stored_orders
    )
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC NULLS LAST) = 1
"""

STREAM_MATCH_ITEMS_TO_ORDERS = """
    SELECT i.record_no AS item_record_no, o.record_no AS order_record_no, i.order_id,
           floor((o.micros - i.micros) / 1e6)::BIGINT AS wait_seconds
    FROM (SELECT DISTINCT record_no, order_id, epoch_us(delivered_at) AS micros
          FROM raw_order_items) i
    LEFT JOIN (SELECT DISTINCT record_no, order_id, epoch_us(delivered_at) AS micros
               FROM raw_orders) o
        ON i.order_id = o.order_id
        AND o.micros BETWEEN i.micros - 86400000000 AND i.micros + 86400000000
"""

STREAM_DAILY_METRICS = DAILY_METRICS

STREAM_TOP_SKUS = f"""
    WITH {STORED_SALES}, weekly AS (
        SELECT date_trunc('week', date)::DATE AS week_start, sku,
               sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue
        FROM sold_lines
        GROUP BY ALL
    )
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, units_sold DESC, sku)
               ::INT AS sku_rank,
           sku, units_sold, revenue
    FROM weekly
    QUALIFY sku_rank <= 10
"""

STREAM_ITEM_FAULT_COUNTS = f"""
    WITH {CLEANED_FEEDS}, windowed AS (
        SELECT *, time_bucket(INTERVAL 6 HOUR, {to_utc("delivered_at")})
                   - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM typed_items
    )
    SELECT window_start, count(*) AS row_count, count(DISTINCT record_no) AS record_count,
           count(DISTINCT record_no) FILTER (order_id IS NULL OR line_no IS NULL) AS missing_keys,
           count(DISTINCT record_no) FILTER (coalesce(quantity, 0) <= 0) AS invalid_quantities,
           count(DISTINCT record_no) FILTER (unit_price < 0) AS negative_prices
    FROM windowed
    GROUP BY window_start
"""
