"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from feira.cli import REPORT_JOBS
from feira.models.lineage import MARTS
from feira.operators.joins import lookup_join
from feira.operators.ranking import top_n_per_group
from feira.quality.checks import find_failing_values
from feira.quality.reports import read_relations
from feira.quality.rules import SOURCE_CHECKS
from feira.rates.answers import BRL_TO_USD, parse_responses, explode_quotes
from feira.sources.tables import read_table
from tests.support import get_query_plan


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_uses_one_scan_and_no_shuffle(spark, sound, mart):
    plan = get_query_plan(mart.derive(read_table(spark, sound, mart.source_table)))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|line_no", plan)


def test_all_source_checks_share_one_scan_per_table_and_one_shuffle(spark, sound):
    plan = get_query_plan(
        find_failing_values(SOURCE_CHECKS, read_relations(spark, sound, SOURCE_CHECKS))
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (10, 1)
    assert not re.search("review_comment|home_address", plan)


def test_response_body_is_parsed_once_and_currency_filter_is_pushed_down(spark, sound):
    payloads_df = read_table(spark, sound, "rate_payloads").filter(BRL_TO_USD.matches())
    plan = get_query_plan(explode_quotes(parse_responses(payloads_df)), "formatted")
    assert plan.count("parseJson") == 1
    assert "EqualTo(target_currency,USD)" in plan


@pytest.mark.parametrize(
    "job",
    [job for jobs in REPORT_JOBS.values() for job in jobs],
    ids=lambda job: job.__name__,
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sound, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python", get_query_plan(job(spark, sound))
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(top_n_per_group(df, ["key"], ["id"], 10)),
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    df = spark.range(0, 90_000, 1, 8).withColumns(
        {"key": skewed_key, "load": F.xxhash64("id")}
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("load"), F.max("count"))
    )
    assert len(joined_df.collect()) == 60_001
    assert "skew=true" in get_query_plan(joined_df)
