"""Pseudonymized customer behaviour analytics: profiles, RFM segments, cohort retention and active buyers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.defaults import AS_OF_DAY
from feira.functions.columns import alias_columns
from feira.functions.hashing import pseudonymize
from feira.functions.numbers import distinct_sketch, total
from feira.functions.times import as_instant, month_of
from feira.models.entities import (
    PURCHASED_AT,
    ShopEntities,
    deduplicate_order_lines,
    is_completed_sale,
    purchase_date,
    valid_score,
)
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.operators.ranking import count_below, most_frequent
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

SCORE_LEVELS = 5

TRAILING_DAYS = 30


def customer_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a customer 360 profile for each person: orders, spend, mean review score and favourite category."""
    shop = ShopEntities(spark, data_dir)
    customer_orders = lookup_join(
        shop.table("raw_orders"), shop.people(), "customer_id", "inner"
    ).dropDuplicates(["order_id"])
    orders, _ = materialize(
        customer_orders.join(shop.paid_per_order(), "order_id", "left")
        .join(shop.latest_reviews(score=valid_score()), "order_id", "left")
        .select("order_id", "email", PURCHASED_AT, "paid", "score")
    )
    measures = alias_columns(
        customer_count=F.count("customer_id"),
        order_count=F.count("order_id"),
        first_purchase_at=as_instant(F.min(PURCHASED_AT)),
        last_purchase_at=as_instant(F.max(PURCHASED_AT)),
        total_paid=total("paid"),
        mean_review_score=F.avg("score"),
    )
    profiles = (
        union_all([shop.people(), orders])
        .groupBy("email")
        .agg(*measures)
        .join(_get_favourite_categories(shop, orders), "email", "left")
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.MARTS, "customer_profile", _pseudonymize_email(profiles)
    )


def compute_rfm(shop: ShopEntities, as_of: date) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``frequency`` and ``monetary`` value from their delivered orders."""
    sales = shop.orders("customer_id", purchase_date(), where=is_completed_sale())
    sales = lookup_join(
        sales.join(shop.paid_per_order(), "order_id", "left"),
        shop.people(),
        "customer_id",
        "inner",
    )
    recency = F.datediff(F.lit(as_of), F.max("purchase_date")).cast("bigint")
    return _pseudonymize_email(
        sales.groupBy("email").agg(
            *alias_columns(
                recency_days=recency, frequency=F.count("*"), monetary=total("paid")
            )
        )
    )


def customer_rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of buyers ranked strictly lower, so ties get the same score.

    Most buyers have one order, so ranking them or joining on their values would cause severe data skew.
    Instead, collect the minimum value for each of the 15 scores and compare buyers against those thresholds.
    """
    buyers, metrics = materialize(compute_rfm(ShopEntities(spark, data_dir), as_of))
    # Input expression for each score. Recency is negated so that higher is always better.
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = buyers.select(*alias_columns(**score_inputs)).unpivot(
        [], list(score_inputs), "score", "value"
    )
    level = 1 + F.floor(SCORE_LEVELS * F.col("rows_below") / metrics["row_count"])
    thresholds = (
        count_below(unpivoted, ["score"], "value")
        .groupBy("score", level)
        .agg(F.min("value"))
        .collect()
    )

    def compute_score(score_name: str) -> Column:
        matched_levels = (
            F.when(score_inputs[score_name] >= min_value, level)
            for name, level, min_value in thresholds
            if name == score_name
        )
        return F.array_max(F.array(F.lit(1), *matched_levels))

    return buyers.withColumns(
        {name: compute_score(name) for name in score_inputs}
    ).withColumn("segment", F.concat(*score_inputs))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    activity = (
        _get_purchases(
            ShopEntities(spark, data_dir), month_of(PURCHASED_AT).alias("month")
        )
        .groupBy("email", "month")
        .count()
    )
    # In both windows, each partition contains at most one row per calendar month.
    return (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("email"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(*alias_columns(active_people=F.count("*"), order_count=F.sum("count")))
        .withColumn(
            "cohort_size",
            F.max("active_people").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_people") / F.col("cohort_size"))
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct buyer counts.

    Buyers are aggregated into daily HyperLogLog sketches, so the windows merge only one row per calendar day.
    """
    daily_sketches = (
        _get_purchases(ShopEntities(spark, data_dir), purchase_date())
        .groupBy("purchase_date")
        .agg(*alias_columns(order_count=F.count("*"), buyers=distinct_sketch("email")))
    )

    def estimate_buyers_since(start_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("purchase_date")).rangeBetween(
            start_offset, Window.currentRow
        )
        return F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window))

    estimates = alias_columns(
        buyers_day=F.hll_sketch_estimate("buyers"),
        buyers_30_days=estimate_buyers_since(1 - TRAILING_DAYS),
        buyers_to_date=estimate_buyers_since(Window.unboundedPreceding),
    )
    return daily_sketches.select("purchase_date", "order_count", *estimates)


def _pseudonymize_email(df: DataFrame) -> DataFrame:
    """Replace ``email`` with the pseudonymous ``email_id`` used in the analysts' customer mart."""
    return df.withColumn("email", pseudonymize("email")).withColumnRenamed(
        "email", "email_id"
    )


def _get_purchases(shop: ShopEntities, period: Column) -> DataFrame:
    dated_orders = shop.orders("customer_id", period, where=F.isnotnull(PURCHASED_AT))
    return lookup_join(dated_orders, shop.people(), "customer_id", "inner")


def _get_favourite_categories(shop: ShopEntities, orders: DataFrame) -> DataFrame:
    products = shop.table("products").select(
        "product_id", F.col("product_category_name").alias("category")
    )
    order_lines = lookup_join(
        shop.table("order_items"),
        products.filter(F.isnotnull("category")),
        "product_id",
        "inner",
    )
    return (
        lookup_join(
            deduplicate_order_lines(order_lines, "category"),
            orders,
            "order_id",
            "inner",
        )
        .groupBy("email", "category")
        .count()
        .groupBy("email")
        .agg(most_frequent("count", "category")["category"].alias("top_category"))
    )
