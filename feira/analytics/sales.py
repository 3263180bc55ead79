"""Sales reports by product, region and payment type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import zero_if_null, safe_divide, total
from feira.functions.text import null_if_empty
from feira.functions.times import month_of
from feira.models import staging
from feira.models.entities import (
    PURCHASED_AT,
    ShopEntities,
    deduplicate_order_lines,
    is_completed_sale,
    is_delivered,
    purchase_date,
)
from feira.operators.cooccurrence import find_frequent_pairs
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.operators.ranking import top_n_per_group
from feira.rates.conversion import get_effective_rates
from feira.storage.frames import materialize


def category_monthly_revenue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from delivered orders per month and English category name, in BRL and USD."""
    shop = ShopEntities(spark, data_dir)
    categories = lookup_join(
        shop.table("products"),
        shop.table("category_translation"),
        "product_category_name",
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "category"
        ),
    )
    category = F.coalesce("category", F.lit(staging.UNKNOWN)).alias("category")
    order_lines = deduplicate_order_lines(
        lookup_join(shop.table("order_items"), categories, "product_id"),
        category,
        "price",
    )
    measures = alias_columns(
        item_count=F.count("*"),
        order_count=F.count_distinct("order_id"),
        revenue_brl=total("price"),
        revenue_usd=zero_if_null(F.sum(F.col("price") * F.col("exchange_rate"))),
        unconverted_items=F.count_if(F.isnull("exchange_rate")),
    )
    return (
        lookup_join(
            order_lines,
            shop.orders(purchase_date(), where=is_completed_sale()),
            "order_id",
            "inner",
        )
        .join(
            get_effective_rates(shop.table("exchange_rates"), shop.table("raw_orders")),
            "purchase_date",
            "left",
        )
        .groupBy(month_of("purchase_date").alias("purchase_month"), "category")
        .agg(*measures)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from delivered orders by customer state and seller state. A null state marks a total over all states.

    An order has one customer state but may have many seller states. Rolling up seller states within
    each order first lets every subtotal use a plain count of orders instead of a distinct count.
    """
    shop = ShopEntities(spark, data_dir)

    def explode_with_subtotal(state_col: str) -> Column:
        return F.explode(
            F.array(
                F.coalesce(null_if_empty(state_col), F.lit(staging.UNKNOWN)),
                F.lit(None),
            )
        )

    origins = lookup_join(shop.table("order_items"), shop.seller_states(), "seller_id")
    destinations = lookup_join(
        shop.orders("customer_id", where=is_delivered()),
        shop.customer_states(),
        "customer_id",
    )
    per_order = (
        lookup_join(
            deduplicate_order_lines(origins, "seller_state", "price", "freight_value"),
            destinations,
            "order_id",
            "inner",
        )
        .withColumn("seller_state", explode_with_subtotal("seller_state"))
        .groupBy("order_id", "customer_state", "seller_state")
        .agg(
            *alias_columns(
                items=F.count("*"), price=F.sum("price"), freight=F.sum("freight_value")
            )
        )
        .withColumn("customer_state", explode_with_subtotal("customer_state"))
    )
    # Add a placeholder row so the grand total exists even when there are no sales.
    placeholder_row = spark.range(1).select(F.lit(0).alias("items"))
    measures = alias_columns(
        item_count=F.sum("items"),
        order_count=F.count("order_id"),
        price_total=total("price"),
        freight_total=total("freight"),
    )
    return (
        union_all([per_order, placeholder_row])
        .groupBy("customer_state", "seller_state")
        .agg(*measures)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products in each category by delivered revenue, along with the category's total revenue."""
    shop = ShopEntities(spark, data_dir)
    product_revenue, _ = materialize(
        lookup_join(
            shop.lines("product_id", "price"),
            shop.orders(where=is_delivered()),
            "order_id",
            "semi",
        )
        .groupBy("product_id")
        .agg(*alias_columns(item_count=F.count("*"), revenue=total("price")))
        .join(
            staging.products(shop.table("products")).select(
                "product_id", "category_name"
            ),
            "product_id",
        )
    )
    top_products = top_n_per_group(
        product_revenue,
        ["category_name"],
        [F.desc("revenue"), "product_id"],
        top,
        rank="sales_rank",
    )
    category_revenue = product_revenue.groupBy("category_name").agg(
        total("revenue").alias("category_revenue")
    )
    return top_products.join(category_revenue, "category_name").select(
        "category_name",
        "sales_rank",
        "product_id",
        "item_count",
        "revenue",
        "category_revenue",
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders. ``lift`` > 1 means more often than by chance."""
    order_lines = (
        ShopEntities(spark, data_dir)
        .table("order_items")
        .filter(F.isnotnull("product_id"))
    )
    return find_frequent_pairs(
        order_lines.select(*alias_columns(basket="order_id", item="product_id")),
        min_orders,
    ).select(
        *alias_columns(product_a="item_a", product_b="item_b", pair_orders="shared"),
        *alias_columns(orders_a="baskets_a", orders_b="baskets_b"),
        "lift",
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment and order counts, amount, monthly share and mean installments per purchase month and payment type."""
    shop = ShopEntities(spark, data_dir)
    group_keys = ("purchase_month", "payment_type")
    order_months = shop.orders(
        month_of(PURCHASED_AT).alias("purchase_month"), where=F.isnotnull(PURCHASED_AT)
    )
    volume_aggs = {
        "payment_count": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "paid_total": total("payment_value"),
    }
    monthly_payments = (
        lookup_join(shop.payments(), order_months, "order_id", "inner")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                **volume_aggs, mean_installments=F.avg("payment_installments")
            )
        )
    )
    # Each window partition contains only one row per payment type.
    share = safe_divide(
        "paid_total", F.sum("paid_total").over(Window.partitionBy("purchase_month"))
    )
    return monthly_payments.select(
        *group_keys, *volume_aggs, share.alias("paid_share"), "mean_installments"
    )
