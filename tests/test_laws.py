"""Invariance tests for input changes that must not affect job output."""

import random

import pytest

from feira.analytics.facts import order_fact, seller_scorecard
from feira.analytics.sales import payment_mix, products_bought_together, revenue_rollup
from feira.customers.behaviour import cohort_retention, customer_profile
from feira.customers.crm import crm_golden_record
from feira.customers.identity import customer_fuzzy_match, customer_identity_clusters
from feira.geo.points import geo_first_per_zip
from feira.models import staging
from feira.plans.marts import dim_customers_anonymized
from feira.privacy.pseudonyms import customers_keyed_pseudonyms
from feira.rates.history import rates_daily_refresh
from feira.sources.tables import read_table
from tests.awkward import NBSP, WIDE_SPACE, make_edge_case_tables
from tests.support import assert_same_rows, collect_dicts, count_tuples, write_tables


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def respelled(tmp_path_factory) -> str:
    """Write the edge-case tables with whitespace around all contact values and the case of emails swapped."""
    tables = make_edge_case_tables()
    for row in tables["customer_pii"]:
        row["email"] = row["email"] and row["email"].swapcase()
        columns_to_pad = [
            column
            for column, value in row.items()
            if value is not None and column != "customer_id"
        ]
        row |= {
            column: f"{WIDE_SPACE}\t{row[column]}\r\n{NBSP}"
            for column in columns_to_pad
        }
    return write_tables(tmp_path_factory.mktemp("respelled"), **tables)


@pytest.fixture(scope="module")
def resent(tmp_path_factory) -> str:
    """Write the edge-case tables in random row order, with all orders, order items and payments duplicated."""
    tables = make_edge_case_tables()
    for name in ("raw_orders", "order_items", "order_payments"):
        tables[name] *= 2
    for rows in tables.values():
        random.Random(2).shuffle(rows)
    return write_tables(tmp_path_factory.mktemp("resent"), **tables)


@parametrize_jobs(
    dim_customers_anonymized,
    customers_keyed_pseudonyms,
    crm_golden_record,
    cohort_retention,
    customer_identity_clusters,
    customer_fuzzy_match,
)
def test_output_is_invariant_to_whitespace_padding_and_email_case(
    spark, awkward, respelled, job
):
    assert_same_rows(
        collect_dicts(job(spark, respelled)), collect_dicts(job(spark, awkward))
    )


@parametrize_jobs(
    order_fact,
    seller_scorecard,
    revenue_rollup,
    payment_mix,
    products_bought_together,
    customer_profile,
    geo_first_per_zip,
    rates_daily_refresh,
)
def test_output_is_invariant_to_duplicates_and_row_order(spark, awkward, resent, job):
    assert_same_rows(
        collect_dicts(job(spark, resent)), collect_dicts(job(spark, awkward))
    )


@pytest.mark.parametrize("table", ["customer_pii", "sellers"])
def test_cleaning_is_idempotent(spark, awkward, table):
    clean = getattr(staging, table)
    cleaned_df = clean(read_table(spark, awkward, table))
    assert count_tuples(clean(cleaned_df)) == count_tuples(cleaned_df)
