"""DuckDB SQL reference queries that the tests compare the reports against."""

from __future__ import annotations

from ordermill.functions.sql import LINE_VALUE, to_utc

STORED_SALES = f"""
    all_lines AS (
        SELECT *, {LINE_VALUE} AS amount, {to_utc("order_ts")}::DATE AS date
        FROM stored_order_items JOIN stored_orders USING (order_id)
    ), sold_lines AS (
        SELECT * FROM all_lines WHERE status IN ('placed', 'shipped')
    ), sales AS (
        SELECT order_id, customer_id, order_ts, date, sum(amount) AS revenue
        FROM sold_lines
        GROUP BY ALL
    ), baskets AS MATERIALIZED (
        SELECT DISTINCT order_id, sku FROM sold_lines
    )
"""


def daily_metrics_sql(lines_table: str) -> str:
    """Build the daily metrics query over ``lines_table``, rounding the average to whole cents."""
    return f"""
        SELECT date, count(DISTINCT order_id) AS orders_count, sum(amount) AS total_revenue,
               ((((total_revenue * 200)::HUGEINT + orders_count) // (2 * orders_count))
                   ::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS average_order_value
        FROM {lines_table}
        GROUP BY date
    """


SKU_REVENUE = f"""
    WITH {STORED_SALES}
    SELECT sku, sum(quantity)::BIGINT AS total_units_sold, sum(amount) AS total_revenue
    FROM all_lines
    WHERE status <> 'cancelled'
    GROUP BY sku
"""

TOP_CUSTOMERS = f"""
    WITH {STORED_SALES}
    SELECT customer_id, email, full_name, sum(revenue) AS lifetime_spend, count(*) AS orders_count
    FROM sales JOIN stored_customers USING (customer_id)
    GROUP BY ALL
    ORDER BY lifetime_spend DESC, customer_id
    LIMIT 10
"""

TOP_SKUS = f"""
    WITH {STORED_SALES}
    SELECT sku, sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue
    FROM sold_lines
    GROUP BY sku
    ORDER BY revenue DESC, units_sold DESC, sku
    LIMIT 10
"""

ORDER_REVENUE = f"""
    WITH {STORED_SALES} SELECT order_id, customer_id, revenue AS order_revenue FROM sales
"""

DAILY_METRICS = f"WITH {STORED_SALES} {daily_metrics_sql('sold_lines')}"

ROLLING_DAILY_METRICS = f"""
    WITH {STORED_SALES}, calendar AS (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS today
        FROM sales
    )
    SELECT today AS date,
           coalesce(sum(revenue) FILTER (sales.date = today), 0) AS total_revenue,
           count(*) FILTER (today - sales.date < 7) AS orders_7d,
           coalesce(sum(revenue) FILTER (today - sales.date < 7), 0) AS revenue_7d,
           count(DISTINCT customer_id) FILTER (today - sales.date < 28) AS buyers_28d,
           sum(revenue) AS revenue_to_date
    FROM calendar JOIN sales ON sales.date <= today
    GROUP BY today
"""

REVENUE_ROLLUP = f"""
    WITH {STORED_SALES}
    SELECT (3 - bit_count(grouping(order_month, country_code, category)))::INT AS depth,
           order_month, country_code, category, count(DISTINCT order_id) AS orders_count,
           sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue
    FROM (SELECT *, date_trunc('month', date)::DATE AS order_month FROM sold_lines)
    JOIN stored_customers USING (customer_id)
    GROUP BY ROLLUP (order_month, country_code, category)
    HAVING count(*) > 0
"""

TOP_SKUS_PER_CATEGORY = f"""
    WITH {STORED_SALES}, products AS (
        SELECT category, sku, sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue
        FROM sold_lines
        GROUP BY ALL
    )
    SELECT category, sku,
           row_number() OVER (PARTITION BY category ORDER BY revenue DESC, units_sold DESC, sku)
               ::INT AS sku_rank,
           units_sold, revenue,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
    FROM products
    QUALIFY sku_rank <= 10
"""

SKU_REFUND_RATES = f"""
    WITH {STORED_SALES}
    SELECT sku,
           coalesce(sum(amount) FILTER (status IN ('placed', 'shipped')), 0) AS kept_revenue,
           coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS refunded_revenue,
           coalesce(sum(amount) FILTER (status = 'cancelled'), 0) AS cancelled_revenue,
           refunded_revenue::DOUBLE / nullif(kept_revenue + refunded_revenue, 0) AS refund_rate
    FROM all_lines
    GROUP BY sku
"""

CUSTOMER_VALUE_RANKING = f"""
    WITH {STORED_SALES}, totals AS (
        SELECT customer_id, coalesce(sum(revenue), 0) AS lifetime_spend,
               count(order_id) AS orders_count, {to_utc("max(order_ts)")} AS last_order_ts
        FROM stored_customers LEFT JOIN sales USING (customer_id)
        GROUP BY customer_id
    )
    SELECT *, row_number() OVER by_spend AS spend_rank,
           (sum(lifetime_spend) OVER by_spend)::DOUBLE / nullif(sum(lifetime_spend) OVER (), 0)
               AS cumulative_share
    FROM totals
    WINDOW by_spend AS (ORDER BY lifetime_spend DESC, customer_id)
"""

SIGNUP_COHORTS = f"""
    WITH {STORED_SALES}, members AS (
        SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
        FROM stored_customers
    )
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS buyers, sum(revenue) AS revenue,
           count(DISTINCT customer_id)::DOUBLE / cohort_size AS buyer_share
    FROM sales JOIN members USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size
"""

SKU_PAIRS_BOUGHT_TOGETHER = f"""
    WITH {STORED_SALES}, counted AS (
        SELECT *, count(*) OVER (PARTITION BY sku) AS sku_orders FROM baskets
    )
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders,
           a.sku_orders AS orders_a, b.sku_orders AS orders_b,
           count(*)::DOUBLE * (SELECT count(*) FROM sales) / (a.sku_orders * b.sku_orders) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY a.sku, b.sku, a.sku_orders, b.sku_orders
    HAVING count(*) >= 3
"""

FREQUENT_SKU_SETS = f"""
    WITH RECURSIVE {STORED_SALES}, occurrences AS (
        SELECT [sku] AS skus, order_id
        FROM baskets
        QUALIFY count(*) OVER (PARTITION BY sku) * 1000
            >= greatest(5000, (SELECT count(*) FROM sales))
        UNION ALL
        SELECT list_append(skus, sku), order_id
        FROM occurrences JOIN baskets USING (order_id)
        WHERE sku > skus[-1]
        QUALIFY count(*) OVER (PARTITION BY skus, sku) * 1000
            >= greatest(5000, (SELECT count(*) FROM sales))
    )
    SELECT skus, len(skus)::INT AS set_size, count(*) AS orders_count,
           count(*)::DOUBLE / (SELECT count(*) FROM sales) AS support
    FROM occurrences
    WHERE len(skus) >= 2
    GROUP BY skus
"""
