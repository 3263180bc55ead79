"""Tests that compare approximate aggregation jobs with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from feira.analytics.delivery import QUANTILES, approx_delivery_quantiles
from feira.customers.behaviour import approx_active_buyers
from feira.quality.monitoring import PROFILED_TABLES, approx_column_profile
from feira.sources.schemas import get_file_columns
from tests.support import collect_dicts, run_duckdb_query


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    expected = {}
    for table in PROFILED_TABLES:
        rows = run_duckdb_query(data_dir, f"FROM {table}")
        for column, data_type in get_file_columns(table).items():
            values = [row[column] for row in rows if row[column] is not None]
            max_length = (
                max(map(len, values), default=None) if data_type == "string" else None
            )
            distinct_count = approx_count(len(set(map(repr, values)))) if values else 0
            expected[table, column] = (
                len(rows),
                len(rows) - len(values),
                distinct_count,
                max_length,
            )
    assert {
        row[:2]: row[2:] for row in approx_column_profile(spark, data_dir).collect()
    } == expected


def test_active_buyers(spark, data_dir):
    purchases_query = """
        SELECT DISTINCT order_id, email, order_purchase_timestamp::DATE AS day
        FROM raw_orders JOIN customer_pii USING (customer_id) WHERE day IS NOT NULL AND email IS NOT NULL"""
    buyers_by_day = defaultdict(list)
    for row in run_duckdb_query(data_dir, purchases_query):
        if email := row["email"].strip().lower():
            buyers_by_day[row["day"]].append(email)

    def count_distinct(start, end):
        return approx_count(
            len(
                {
                    email
                    for day in buyers_by_day
                    if start <= day <= end
                    for email in buyers_by_day[day]
                }
            )
        )

    assert {
        row[0]: row[1:] for row in approx_active_buyers(spark, data_dir).collect()
    } == {
        day: (
            len(emails),
            count_distinct(day, day),
            count_distinct(day - timedelta(29), day),
            count_distinct(min(buyers_by_day), day),
        )
        for day, emails in buyers_by_day.items()
    }


def test_delivery_quantiles(spark, data_dir):
    deliveries_query = """
        SELECT order_id, seller_state, customer_state,
            (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 1000000 AS seconds
        FROM raw_orders JOIN raw_customers USING (customer_id)
            JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
        WHERE order_delivered_customer_date >= order_purchase_timestamp"""
    durations_by_route = defaultdict(dict)
    for row in run_duckdb_query(data_dir, deliveries_query):
        route = tuple(
            (row[column] or "").strip().upper()
            for column in ("seller_state", "customer_state")
        )
        if all(route):
            durations_by_route[route][row["order_id"]] = row["seconds"]

    estimates = collect_dicts(approx_delivery_quantiles(spark, data_dir))
    assert len(estimates) == len(durations_by_route)
    for row in estimates:
        durations = sorted(
            durations_by_route[row["seller_state"], row["customer_state"]].values()
        )
        count = len(durations)
        assert row["order_count"] == count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert durations[min_rank - 1] <= row[name] <= durations[max_rank - 1]
