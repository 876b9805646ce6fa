"""Tests that compare models with simple baselines on held-out data and check for data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from ordermill.analytics.sql import STORED_SALES
from ordermill.functions.sql import to_utc
from ordermill.learning import loss_risk, queries, recommendations, segments
from tests.support import create_df, collect_rows, fetch_sql_rows, collect_column

ORDER_AGE_EXPR = f"(SELECT {to_utc('max(order_ts)')}::DATE FROM stored_orders) - {to_utc('order_ts')}::DATE"
LOST_ORDER_CONDITION = "status IN ('cancelled', 'refunded')"


def area_under_roc(rows):
    positive_scores, negative_scores = (
        np.array([score for _, label, score in rows if label == target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_loss_risk_is_zero_without_training_orders(odd):
    scored_df = loss_risk.score_recent_orders(*odd.stored().values(), recent_days=1000)
    assert collect_column(scored_df, "risk") == [0.0] * 90


def test_segments_have_lower_inertia_than_spend_quintiles(spark, medium_dir):
    expected = fetch_sql_rows(
        medium_dir,
        f"""WITH {STORED_SALES}
        SELECT customer_id, max(max(date)) OVER () - max(date), count(*), sum(revenue) FROM sales
        GROUP BY 1 ORDER BY 1""",
    )
    actual = sorted(collect_rows(queries.customer_segments(spark, medium_dir)))
    assert [row[:4] for row in actual] == expected

    log_features = np.log1p(np.array([row[1:4] for row in actual], dtype=float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = np.array([row[4] for row in actual])
    quintiles = scaled_features[:, 2].argsort().argsort() * 5 // len(scaled_features)

    def compute_centroids(assignments):
        return np.array(
            [
                scaled_features[assignments == cluster].mean(axis=0)
                for cluster in range(5)
            ]
        )

    def compute_inertia(assignments):
        return (
            (scaled_features - compute_centroids(assignments)[assignments]) ** 2
        ).sum()

    nearest_cluster = (
        ((scaled_features[:, None] - compute_centroids(labels)) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert set(labels) == set(range(5))
    assert (nearest_cluster == labels).mean() >= 0.97
    assert compute_inertia(labels) < compute_inertia(quintiles)


def test_single_customer_yields_one_segment(odd):
    orders, items = odd.orders_and_items()
    result = segments.segment_customers(orders.filter("customer_id = 1"), items)
    assert collect_rows(result.select("customer_id", "recency_days", "segment")) == [
        (1, 0, 0)
    ]


def purchases_by_customer(data_dir, condition):
    sql = f"WITH {STORED_SALES} SELECT customer_id, list(sku) FROM sold_lines WHERE {condition}"
    return {
        customer_id: set(skus)
        for customer_id, skus in fetch_sql_rows(data_dir, f"{sql} GROUP BY 1")
    }


def test_reported_hits_count_held_out_purchases_only(spark):
    schema = "customer_id bigint, rec_rank int, sku string"
    recommendations_df = create_df(
        spark, schema, [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")]
    )
    schema = "customer_id bigint, sku string, held_out boolean"
    purchases_df = create_df(
        spark, schema, [(1, "a", True), (2, "a", False), (2, "b", True)]
    )
    assert collect_rows(
        recommendations.evaluate_recommendations(recommendations_df, purchases_df)
    ) == [(2, 3, 1)]


def test_forecast_outperforms_recent_mean_baseline(spark, medium_dir):
    sql = f"""WITH {STORED_SALES}
        SELECT category, date, {ORDER_AGE_EXPR}, sum(amount) FROM sold_lines
        WHERE category IS NOT NULL GROUP BY 1, 2, 3"""
    actual, recent_mean = Counter(), Counter()
    for category, day, age_days, revenue in fetch_sql_rows(medium_dir, sql):
        actual[category, day] = revenue
        if age_days >= 28:
            recent_mean[category] += float(revenue) / 28 if age_days < 56 else 0

    forecasts = collect_rows(queries.daily_revenue_forecast(spark, medium_dir))
    assert Counter(row[0] for row in forecasts) == dict.fromkeys(recent_mean, 28)
    assert all(
        revenue == actual[category, day] for category, day, revenue, _ in forecasts
    )
    forecast_error = sum(
        abs(float(revenue) - prediction) for *_, revenue, prediction in forecasts
    )
    baseline_error = sum(
        abs(float(revenue) - recent_mean[category])
        for category, _, revenue, _ in forecasts
    )
    assert forecast_error < baseline_error


def make_people_with_duplicate_accounts():
    """Generate synthetic customer accounts.

    IDs from 1000 are duplicate accounts; IDs from 2000 are different people with the same name.
    """
    rng, accounts = Random(11), []

    def random_word():
        return "".join(rng.choices("abdegiklmnoprstu", k=7))

    def random_date():
        return date(2023, 1, 1) + timedelta(days=rng.randrange(1000))

    for person_id in range(900):
        first = random_word()
        last = random_word()
        signup = random_date()
        country = rng.choice(["DE", "FR", "NA", "US"])
        name = f"{first} {last}"
        email = f"{first}.{last}@shop.test"
        duplicate_signup = signup + timedelta(days=rng.choice([0, 0, 9, 200]))
        account_email = "till@shop.test" if person_id > 850 else email
        accounts.append((person_id, account_email, name, signup, country))
        if person_id < 200:
            name_variant = rng.choice([name, f"{last}, {first}", name + "x"])
            accounts.append(
                (
                    1000 + person_id,
                    email.upper(),
                    name_variant,
                    duplicate_signup,
                    country,
                )
            )
        elif person_id < 260:
            accounts.append(
                (1000 + person_id, "x" + email[1:], name, duplicate_signup, country)
            )
        elif person_id < 280:
            accounts.append((1000 + person_id, "till@shop.test", name, signup, country))
        elif person_id < 700:
            random_country = rng.choice(["DE", "FR", "NA", "US"])
            accounts.append(
                (
                    2000 + person_id,
                    f"{random_word()}@shop.test",
                    name,
                    random_date(),
                    random_country,
                )
            )
    return [(*account, None) for account in accounts]
