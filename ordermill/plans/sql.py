"""DuckDB SQL reference queries used by the tests to verify the warehouse jobs' results."""

from __future__ import annotations

from ordermill.analytics import sql as reports
from ordermill.cleaning.sql import CLEANED_FEEDS
from ordermill.functions.sql import (
    LINE_VALUE,
    boolean,
    normalize_code,
    normalize_text,
    to_utc,
    is_valid_email,
)
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, TableSpec

_CUSTOMER_VIOLATION = f"""CASE
    WHEN customer_id IS NULL OR signup_date IS NULL OR email = '' THEN 'missing_value'
    WHEN length({normalize_code("country_code")}) > 2
        OR (is_active::VARCHAR <> '' AND {boolean("is_active::VARCHAR")} IS NULL) THEN 'bad_type'
END"""

_ORDER_VIOLATION = f"""CASE
    WHEN order_id IS NULL OR order_ts IS NULL THEN 'missing_value'
    WHEN length({normalize_code("currency")}) > 3 THEN 'bad_type'
END"""

_ITEM_VIOLATION = """CASE
    WHEN line_no IS NULL OR coalesce(sku, '') = '' OR unit_price IS NULL THEN 'missing_value'
    WHEN quantity > 2147483647 THEN 'bad_type'
END"""

_BATCH_CTES = f"""
    {CLEANED_FEEDS}, batch_customers AS (
        SELECT record_no, customer_id, email, nullif(full_name, '') AS full_name, signup_date,
               {normalize_code("country_code")} AS country_code, {boolean("is_active")} AS is_active,
               {_CUSTOMER_VIOLATION} AS fault
        FROM cleaned_customers WHERE outcome = 'clean'
    ), batch_orders AS (
        SELECT record_no, order_id, customer_id, order_ts, status, total_amount,
               {normalize_code("currency")} AS currency, {_ORDER_VIOLATION} AS fault
        FROM cleaned_orders WHERE outcome = 'clean'
    ), batch_items AS (
        SELECT record_no, order_id, line_no, sku, try_cast(quantity AS INT) AS quantity, unit_price,
               nullif(category, '') AS category, {_ITEM_VIOLATION} AS fault
        FROM cleaned_items WHERE outcome = 'clean'
    )
"""


def _build_load_ctes(name: str, key: str, has_parent: str) -> str:
    return f"""
        judged_{name} AS MATERIALIZED (
            SELECT *, coalesce(refusal, if(
                row_number() OVER (PARTITION BY {key}, refusal ORDER BY record_no) = 1,
                'loaded', 'duplicate_key'
            )) AS outcome
            FROM (
                SELECT *, coalesce(fault, if({has_parent}, NULL, 'missing_parent')) AS refusal
                FROM batch_{name}
            )
        ), loaded_{name} AS (SELECT * FROM judged_{name} WHERE outcome = 'loaded')
    """


LOADED_FEEDS = f"""
    {_BATCH_CTES},
    {_build_load_ctes("customers", "customer_id", "true")},
    {_build_load_ctes("orders", "order_id", "customer_id IN (SELECT customer_id FROM loaded_customers)")},
    {_build_load_ctes("items", "order_id, line_no", "order_id IN (SELECT order_id FROM loaded_orders)")}
"""

LOAD_WITH_QUARANTINE = f"""
    WITH {LOADED_FEEDS}
    SELECT 'customers' AS table_name, record_no, outcome FROM judged_customers
    UNION ALL SELECT 'orders', record_no, outcome FROM judged_orders
    UNION ALL SELECT 'order_items', record_no, outcome FROM judged_items
"""

LOAD_SKIP_EXISTING = f"""
    WITH {LOADED_FEEDS}, added_customers AS (
        SELECT record_no, customer_id, CASE
            WHEN customer_id IN (SELECT customer_id FROM stored_customers) THEN 'key_exists'
            WHEN email IN (SELECT email FROM stored_customers) THEN 'email_exists'
            ELSE 'inserted'
        END AS outcome
        FROM loaded_customers
    ), added_orders AS (
        SELECT record_no, order_id, CASE
            WHEN order_id IN (SELECT order_id FROM stored_orders) THEN 'key_exists'
            WHEN customer_id IN (
                SELECT customer_id FROM stored_customers
                UNION SELECT customer_id FROM added_customers WHERE outcome = 'inserted'
            ) THEN 'inserted'
            ELSE 'missing_parent'
        END AS outcome
        FROM loaded_orders
    )
    SELECT 'customers' AS table_name, record_no, outcome FROM added_customers
    UNION ALL
    SELECT 'orders', record_no, outcome FROM added_orders
    UNION ALL
    SELECT 'order_items', record_no, CASE
        WHEN [order_id, line_no] IN (SELECT [order_id, line_no] FROM stored_order_items)
            THEN 'key_exists'
        WHEN order_id IN (
            SELECT order_id FROM stored_orders
            UNION SELECT order_id FROM added_orders WHERE outcome = 'inserted'
        ) THEN 'inserted'
        ELSE 'missing_parent'
    END
    FROM loaded_items
"""

# Stored rows satisfy primary and foreign keys, so only invalid values can fail the first attempt.
LOAD_STRICT = f"""
    WITH {_BATCH_CTES}, first_counts AS (
        SELECT 1 AS step, 'customers' AS table_name, count(*) AS batch_rows,
               count({_CUSTOMER_VIOLATION}) AS bad_rows
        FROM stored_customers
        UNION ALL SELECT 2, 'orders', count(*), count({_ORDER_VIOLATION}) FROM stored_orders
        UNION ALL SELECT 3, 'order_items', count(*), count({_ITEM_VIOLATION}) FROM stored_order_items
    ), first_failure AS (
        SELECT coalesce(min(step), 4) AS failed_step FROM first_counts WHERE bad_rows > 0
    ), all_customers AS (
        SELECT customer_id, email, fault, true AS brought FROM batch_customers
        UNION ALL
        SELECT customer_id, email, NULL, false FROM stored_customers
        WHERE (FROM first_failure) > 1
    ), all_orders AS (
        SELECT order_id, fault, true AS brought FROM batch_orders
        UNION ALL SELECT order_id, NULL, false FROM stored_orders WHERE (FROM first_failure) > 2
    ), all_items AS (
        SELECT order_id, line_no, fault, true AS brought FROM batch_items
        UNION ALL
        SELECT order_id, line_no, NULL, false FROM stored_order_items
        WHERE (FROM first_failure) > 3
    ), second_rows AS (
        SELECT 1 AS step, brought, fault IS NOT NULL OR count(*) OVER (PARTITION BY customer_id) > 1
                   OR count(*) OVER (PARTITION BY email) > 1 AS bad
        FROM all_customers
        UNION ALL
        SELECT 2, brought, fault IS NOT NULL OR count(*) OVER (PARTITION BY order_id) > 1
        FROM all_orders
        UNION ALL
        SELECT 3, brought, fault IS NOT NULL OR count(*) OVER (PARTITION BY order_id, line_no) > 1
        FROM all_items
    ), counts AS (
        SELECT 1 AS attempt, * FROM first_counts
        UNION ALL
        SELECT 2, step, table_name, count(*) FILTER (brought), count(*) FILTER (brought AND bad)
        FROM first_counts LEFT JOIN second_rows USING (step)
        GROUP BY step, table_name
    )
    SELECT attempt, table_name, batch_rows, bad_rows, appended,
           sum(if(appended, batch_rows, 0)) OVER (PARTITION BY step ORDER BY attempt)::BIGINT
               AS rows_after
    FROM (
        SELECT *, sum(bad_rows) OVER (PARTITION BY attempt ORDER BY step) = 0 AS appended
        FROM counts
    )
"""


def _build_merge_sql(table: TableSpec, target: str, changes: str) -> str:
    key = ", ".join(table.key)
    columns = ", ".join(table.column_names)
    is_unchanged = " AND ".join(
        f"n.{name} IS NOT DISTINCT FROM t.{name}" for name in table.column_names
    )
    return f"""
        SELECT n.*, CASE
            WHEN t.{table.key[0]} IS NULL THEN 'inserted'
            WHEN {is_unchanged} THEN 'unchanged'
            ELSE 'updated'
        END AS merge_result
        FROM (SELECT {columns} FROM {changes}) n LEFT JOIN {target} t USING ({key})
        UNION ALL
        SELECT {columns}, 'unchanged' FROM {target} ANTI JOIN {changes} USING ({key})
    """


_UPSERT_CTES = f"""
    {_BATCH_CTES}, newest_customers AS (
        SELECT * FROM batch_customers WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no DESC) = 1
    ), customer_changes AS (
        SELECT * FROM newest_customers n
        ANTI JOIN stored_customers t ON n.email = t.email AND n.customer_id <> t.customer_id
    ), merged_customers AS (
        {_build_merge_sql(CUSTOMERS, "stored_customers", "customer_changes")}
    ), order_changes AS (
        SELECT * FROM batch_orders SEMI JOIN merged_customers USING (customer_id)
        WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
    ), earlier_orders AS (
        SELECT * REPLACE ({to_utc("order_ts")} AS order_ts) FROM stored_orders
    ), merged_orders AS (
        {_build_merge_sql(ORDERS, "earlier_orders", "order_changes")}
    ), item_changes AS (
        SELECT * FROM batch_items SEMI JOIN merged_orders USING (order_id)
        WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY record_no DESC) = 1
    ), merged_items AS (
        {_build_merge_sql(ORDER_ITEMS, "stored_order_items", "item_changes")}
    )
"""

UPSERT_CUSTOMERS = f"WITH {_UPSERT_CTES} SELECT * FROM merged_customers"

UPSERT_ORDERS = f"WITH {_UPSERT_CTES} SELECT * FROM merged_orders"

UPSERT_ORDER_ITEMS = f"WITH {_UPSERT_CTES} SELECT * FROM merged_items"

_MONTH_EXPR = f"date_trunc('month', {to_utc('delivered_at')})::DATE AS delivery_month"

# A customer is inserted only if its id and email are both new, so months are processed in order.
# An order or item is inserted in the first month that has a valid version once its parent exists.
INCREMENTAL_MONTHLY_LOADS = f"""
    WITH RECURSIVE {CLEANED_FEEDS}, delivered AS (
        SELECT table_name, {_MONTH_EXPR}, count(*) AS rows_delivered FROM outcomes GROUP BY ALL
    ), months AS (
        SELECT delivery_month, row_number() OVER (ORDER BY delivery_month) AS turn
        FROM (SELECT DISTINCT delivery_month FROM delivered)
    ), kept_customers AS (
        SELECT *, {_MONTH_EXPR} FROM typed_customers WHERE {is_valid_email("email")}
        QUALIFY row_number() OVER (
            PARTITION BY delivery_month, email
            ORDER BY signup_date NULLS LAST, customer_id NULLS LAST, record_no
        ) = 1
    ), loadable_customers AS MATERIALIZED (
        SELECT turn, customer_id, email
        FROM kept_customers JOIN months USING (delivery_month)
        WHERE {_CUSTOMER_VIOLATION} IS NULL
        QUALIFY row_number() OVER (PARTITION BY turn, customer_id ORDER BY record_no) = 1
    ), contenders AS (
        SELECT 1 AS current_turn, * FROM loadable_customers
        UNION ALL
        SELECT current_turn + 1, turn, customer_id, email FROM contenders
        QUALIFY min(turn) OVER (PARTITION BY customer_id) > current_turn
            AND min(turn) OVER (PARTITION BY email) > current_turn
    ), landed_customers AS (
        SELECT customer_id, delivery_month AS landed
        FROM contenders JOIN months USING (turn)
        WHERE turn = current_turn
    ), landed_orders AS (
        SELECT order_id, min(delivery_month) AS landed
        FROM (SELECT *, {_MONTH_EXPR} FROM typed_orders) JOIN landed_customers parent USING (customer_id)
        WHERE valid_status IS NOT NULL AND {_ORDER_VIOLATION} IS NULL
          AND parent.landed <= delivery_month
        GROUP BY order_id
    ), landed_items AS (
        SELECT min(delivery_month) AS landed
        FROM (SELECT *, {_MONTH_EXPR} FROM typed_items) JOIN landed_orders parent USING (order_id)
        WHERE quantity > 0 AND {_ITEM_VIOLATION} IS NULL AND parent.landed <= delivery_month
        GROUP BY order_id, line_no
    ), inserted AS (
        SELECT 'customers' AS table_name, landed AS delivery_month, count(*) AS rows_inserted
        FROM landed_customers GROUP BY landed
        UNION ALL SELECT 'orders', landed, count(*) FROM landed_orders GROUP BY landed
        UNION ALL SELECT 'order_items', landed, count(*) FROM landed_items GROUP BY landed
    )
    SELECT delivery_month, table_name, coalesce(rows_delivered, 0) AS rows_delivered,
           coalesce(rows_inserted, 0) AS rows_inserted,
           sum(coalesce(rows_inserted, 0)) OVER (PARTITION BY table_name ORDER BY delivery_month)
               ::BIGINT AS rows_after
    FROM (
        SELECT delivery_month, unnest(['customers', 'orders', 'order_items']) AS table_name
        FROM months
    )
    LEFT JOIN delivered USING (delivery_month, table_name)
    LEFT JOIN inserted USING (delivery_month, table_name)
"""

SETUP_LANDING_TABLES = "\nUNION ALL\n".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {column_no} AS column_no,
           '{name}' NOT IN (
               'full_name', 'country_code', 'is_active', 'total_amount', 'currency', 'category'
           ) AS required,
           count({name}) AS filled_rows
    FROM stored_{table.name}
    """
    for table in TABLES
    for column_no, name in enumerate(table.column_names, start=1)
)

PUBLISH_VIEWS = f"""
    SELECT 'sku_revenue' AS view_name, count(*) AS row_count,
           coalesce(sum(total_revenue), 0) AS total
    FROM ({reports.SKU_REVENUE})
    UNION ALL
    SELECT 'top_10_customers_lifetime_spend', count(*), coalesce(sum(lifetime_spend), 0)
    FROM ({reports.TOP_CUSTOMERS})
    UNION ALL
    SELECT 'top_10_skus', count(*), coalesce(sum(revenue), 0) FROM ({reports.TOP_SKUS})
    UNION ALL
    SELECT 'duplicate_customers_by_email', count(*), coalesce(sum(holders), 0)::DECIMAL(38, 2)
    FROM (SELECT count(*) AS holders FROM stored_customers GROUP BY lower(email))
    WHERE holders > 1
    UNION ALL
    SELECT 'orders_missing_customers', count(*), coalesce(sum(total_amount), 0)
    FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
"""

LOAD_TO_DATABASE = f"""
    SELECT status, count(DISTINCT order_id) AS orders_count,
           count(DISTINCT customer_id) AS customers_count, {to_utc("max(order_ts)")} AS last_order_ts,
           count(line_no) AS line_count, coalesce(sum({LINE_VALUE}), 0) AS revenue
    FROM stored_orders LEFT JOIN stored_order_items USING (order_id)
    GROUP BY status
"""

REPLAY_REJECTED_ORDERS = f"""
    WITH {CLEANED_FEEDS}, retried AS (
        SELECT DISTINCT record_no, order_id, customer_id,
               (customer_id IN (SELECT customer_id FROM stored_customers)) IS TRUE AS recovered
        FROM cleaned_orders
        WHERE outcome = 'missing_customer'
    ), waiting AS (
        SELECT order_id, count(DISTINCT record_no) AS items
        FROM cleaned_items
        WHERE outcome = 'missing_order'
        GROUP BY order_id
    )
    SELECT retried.*, if(recovered, coalesce(items, 0), 0) AS recovered_items
    FROM retried LEFT JOIN waiting USING (order_id)
"""

REFRESH_DAILY_METRICS = f"""
    WITH {CLEANED_FEEDS}, {reports.STORED_SALES}, latest AS (
        SELECT order_id, arg_max(valid_status, record_no) AS new_status
        FROM typed_orders
        WHERE valid_status IS NOT NULL
        GROUP BY order_id
    ), sold_now AS (
        SELECT * FROM all_lines LEFT JOIN latest USING (order_id)
        WHERE coalesce(new_status, status) IN ('placed', 'shipped')
    )
    SELECT refreshed.*, refreshed.orders_count IS DISTINCT FROM earlier.orders_count
               OR refreshed.total_revenue IS DISTINCT FROM earlier.total_revenue AS changed
    FROM ({reports.daily_metrics_sql("sold_now")}) refreshed
    LEFT JOIN ({reports.daily_metrics_sql("sold_lines")}) earlier USING (date)
"""

ERASE_CUSTOMERS = f"""
    WITH asked AS (
        SELECT {normalize_text("email")} AS address FROM support_tickets WHERE {normalize_text("topic")} = 'account'
    ), counted AS (
        SELECT customer_id, email, count(DISTINCT order_id) AS orders_before,
               count(line_no) AS items_before
        FROM stored_customers
        LEFT JOIN stored_orders USING (customer_id)
        LEFT JOIN stored_order_items USING (order_id)
        GROUP BY ALL
    )
    SELECT customer_id, erased, orders_before, items_before,
           if(erased, 0, orders_before) AS orders_after, if(erased, 0, items_before) AS items_after
    FROM (SELECT *, {normalize_text("email")} IN (FROM asked WHERE address <> '') AS erased FROM counted)
"""
