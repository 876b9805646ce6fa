"""Tests comparing approximate aggregates and samples with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest

from ordermill.analytics import queries as analytics
from ordermill.analytics import sketches
from ordermill.analytics.sql import STORED_SALES
from ordermill.cleaning.sql import REJECT_CASCADE
from ordermill.quality import rejects
from ordermill.quality import queries as quality
from tests.support import collect_rows, fetch_sql_rows, collect_column

MONTH_EXPR = "date_trunc('month', date)::DATE"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH {STORED_SALES}
        SELECT category, {MONTH_EXPR} AS month, count(*), count(DISTINCT customer_id) FROM sold_lines
        GROUP BY category, ROLLUP (month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(analytics.approx_distinct_buyers(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for category, month, line_count, buyer_count in exact:
        assert estimates[category, month] == (
            line_count,
            pytest.approx(buyer_count, rel=0.05, abs=2),
        )


def test_large_monthly_sketches_merge_without_double_counting_buyers(spark):
    orders = spark.range(400_000).selectExpr(
        "id AS order_id",
        "id % 300000 AS customer_id",
        "timestamp_seconds(id * 20) AS order_ts",
        "'placed' AS status",
    )
    items = spark.range(400_000).selectExpr("id AS order_id", "'Garden' AS category")
    estimates = sketches.estimate_distinct_buyers(
        sketches.build_monthly_buyer_sketches(orders, items)
    )
    overall = collect_column(estimates.filter("order_month IS NULL"), "buyers_estimate")
    assert overall == [pytest.approx(300_000, rel=0.05)]


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    sql = f"WITH {STORED_SALES} SELECT {MONTH_EXPR}, list(revenue) FROM sales GROUP BY ALL"
    values_by_month = dict(fetch_sql_rows(data_dir, sql))
    quantiles = collect_rows(analytics.approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in quantiles) == list(
        product(sorted(values_by_month), (50, 90, 99))
    )
    for month, percentile, count, value in quantiles:
        values = values_by_month[month]
        assert count == len(values) and value in values
        assert (
            Fraction(100 * sum(other < value for other in values), count)
            <= percentile + 0.5
        )
        assert (
            Fraction(100 * sum(other <= value for other in values), count)
            >= percentile - 0.5
        )


def test_reject_sample_is_stratified_without_replacement(spark, data_dir):
    strata = defaultdict(set)
    sampled = defaultdict(dict)
    for table, record_no, reason, *_ in fetch_sql_rows(data_dir, REJECT_CASCADE):
        strata[table, reason].add(record_no)
    sample_df = quality.reject_review_sample(spark, data_dir)
    for *stratum, sample_rank, stratum_size, record_no in collect_rows(sample_df):
        assert stratum_size == len(strata[tuple(stratum)])
        sampled[tuple(stratum)][record_no] = sample_rank
    for stratum, members in strata.items():
        assert sampled[stratum].keys() <= members
        assert sorted(sampled[stratum].values()) == list(
            range(1, min(25, len(members)) + 1)
        )


def test_reject_sample_is_deterministic_per_seed_and_uniform(spark):
    df = spark.range(10_000).selectExpr("id AS record_no", "'bad' AS outcome")

    def sample_records(feed_df, seed):
        return set(
            collect_column(
                rejects.sample_rejects({"t": feed_df}, 400, seed), "record_no"
            )
        )

    sample = sample_records(df, 1)
    assert (
        sample
        == sample_records(df.union(df.limit(500)).repartition(5), 1)
        != sample_records(df, 2)
    )
    assert all(
        70 < count < 130 for count in Counter(n // 2500 for n in sample).values()
    )
