"""Wide tables with one row per order or per seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import as_money, zero_if_null
from feira.functions.times import as_instant, parsed_time
from feira.models.entities import SHIPPED_AT, PURCHASED_AT, ShopEntities, valid_score
from feira.operators.joins import lookup_join
from feira.storage.warehouse import Layer, Warehouse


def order_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per order with its item totals, payments, review score and customer state.

    Each child table is reduced to one row per order before the join. This prevents fan-out from
    inflating amounts, and the joins need no additional shuffle.
    """
    shop = ShopEntities(spark, data_dir)
    orders = lookup_join(
        shop.table("raw_orders"), shop.customer_states(), "customer_id"
    ).dropDuplicates(["order_id"])
    item_aggs = alias_columns(
        items=F.count("*"),
        sellers=F.count_distinct("seller_id"),
        price=F.sum("price"),
        freight=F.sum("freight_value"),
    )
    item_totals = (
        shop.lines("seller_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(*item_aggs)
    )
    facts = (
        orders.join(item_totals, "order_id", "left")
        .join(shop.paid_per_order(), "order_id", "left")
        .join(shop.latest_reviews(review_score="review_score"), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            as_instant(PURCHASED_AT).alias("purchased_at"),
            "customer_state",
            *alias_columns(
                item_count=zero_if_null("items"),
                seller_count=zero_if_null("sellers"),
                price_total=as_money("price"),
                freight_total=as_money("freight"),
                payment_count=zero_if_null("payment_count"),
                paid_total=as_money("paid"),
            ),
            "review_score",
        )
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.MARTS, "order_fact", facts
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, late shipments and mean review score per seller. Each order's score is counted once."""
    shop = ShopEntities(spark, data_dir)
    orders = shop.orders(SHIPPED_AT).join(
        shop.latest_reviews(score=valid_score()), "order_id", "left"
    )
    order_lines = shop.lines(
        "seller_id", "price", parsed_time("shipping_limit_date").alias("deadline")
    )

    is_late = F.col(SHIPPED_AT) > F.col("deadline")
    additive_aggs = {
        "items": F.count("*"),
        "revenue": F.sum("price"),
        "timed": F.count(is_late),
        "late": F.count_if(is_late),
    }
    per_seller = (
        lookup_join(order_lines, orders, "order_id", "inner")
        .groupBy("seller_id", "order_id", "score")
        .agg(*alias_columns(**additive_aggs))
        .groupBy("seller_id")
        .agg(
            *(F.sum(name).alias(name) for name in additive_aggs),
            *alias_columns(orders=F.count("*"), mean_review_score=F.avg("score")),
        )
    )
    totals = alias_columns(
        item_count=zero_if_null("items"),
        order_count=zero_if_null("orders"),
        revenue=as_money("revenue"),
        timed_items=zero_if_null("timed"),
        late_items=zero_if_null("late"),
    )
    return (
        shop.table("sellers")
        .join(per_seller, "seller_id", "left")
        .select("seller_id", *totals, "mean_review_score")
    )
