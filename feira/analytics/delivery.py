"""Reports on delivery times, freight costs and the effect of delays on review scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import great_circle_km, zero_if_null, safe_divide, total
from feira.functions.text import has_content
from feira.functions.times import SECOND, day_of, elapsed, fractional_days, month_of
from feira.geo.points import ZIP_PREFIX_COLUMN, get_first_point_per_prefix, in_brazil
from feira.models.entities import (
    DELIVERED_AT,
    LOW_SCORE,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    ShopEntities,
    days_late,
    deduplicate_order_lines,
    valid_score,
)
from feira.operators.calendar import fill_missing_days
from feira.operators.joins import lookup_join
from feira.operators.medians import exact_medians
from feira.storage.frames import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Orders with these statuses will never be delivered.
CANCELED_STATUSES = ("canceled", "unavailable")


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and exact median delivery time and the late-order share per customer state and purchase month."""
    deliveries = _get_delivered_orders(
        ShopEntities(spark, data_dir),
        purchase_month=month_of(PURCHASED_AT),
        days=fractional_days(PURCHASED_AT, DELIVERED_AT),
        is_late=days_late() > 0,
    )
    deliveries, _ = materialize(deliveries.drop("order_id", "customer_id"))
    group_keys = ["customer_state", "purchase_month"]
    base_aggs = {"order_count": F.count("*"), "mean_days": F.avg("days")}
    promised_count = F.count("is_late")
    late_count = F.count_if("is_late")
    lateness_aggs = {
        "promised_count": promised_count,
        "late_count": late_count,
        "late_share": safe_divide(late_count, promised_count),
    }
    aggregated = exact_medians(
        deliveries, group_keys, {"median_days": "days"}, **base_aggs, **lateness_aggs
    )
    return aggregated.select(*group_keys, *base_aggs, "median_days", *lateness_aggs)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery-time quantiles by seller state and customer state, for setting delivery estimates."""
    shop = ShopEntities(spark, data_dir)
    route_keys = ("seller_state", "customer_state")
    deliveries = _get_delivered_orders(
        shop, seconds=elapsed(PURCHASED_AT, DELIVERED_AT, SECOND)
    ).filter(F.col("customer_state") != "")
    sellers = shop.seller_states().filter(F.col("seller_state") != "")
    origins = lookup_join(
        shop.table("order_items"), sellers, "seller_id", "inner"
    ).select("order_id", "seller_state")
    quantiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(origins.distinct(), deliveries, "order_id", "inner")
        .groupBy(*route_keys)
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's latest review score by delivery delay, in days past the estimated delivery date."""
    shop = ShopEntities(spark, data_dir)
    reviews = shop.latest_reviews(
        score=valid_score(), commented=has_content("review_comment_message")
    )
    measures = alias_columns(
        order_count=F.count("*"),
        mean_score=F.avg("score"),
        low_share=F.count_if(F.col("score") <= LOW_SCORE) / F.count("*"),
        commented_count=F.count_if("commented"),
    )
    reviewed_orders = shop.orders(days_late().alias("days_late")).join(
        reviews.filter(F.isnotnull("score")), "order_id"
    )
    return reviewed_orders.groupBy("days_late").agg(*measures)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders purchased on each day and the orders open or overdue at the end of that day.

    To avoid joining an order to every day it is open, each order emits a +1 delta when it becomes open
    or overdue and a -1 delta on delivery. The running totals then process only one row per calendar day.
    """
    is_not_canceled = F.isnull("order_status") | ~F.col("order_status").isin(
        *CANCELED_STATUSES
    )
    overdue_from = F.when(
        F.isnotnull(ESTIMATED_DELIVERY_DATE),
        F.greatest(
            day_of(PURCHASED_AT), F.date_add(day_of(ESTIMATED_DELIVERY_DATE), 1)
        ),
    )
    orders = ShopEntities(spark, data_dir).orders(
        *alias_columns(
            purchased=day_of(PURCHASED_AT),
            overdue_from=overdue_from,
            delivered=day_of(DELIVERED_AT),
        ),
        where=F.isnotnull(PURCHASED_AT) & is_not_canceled,
    )

    def build_open_flag(date_col: str) -> Column:
        return zero_if_null(
            (F.isnull("delivered") | (F.col("delivered") > F.col(date_col))).cast("int")
        )

    def build_delta(
        date_col: str,
        purchases: int = 0,
        opened: Column | int = 0,
        overdue: Column | int = 0,
    ) -> Column:
        return F.struct(
            *alias_columns(
                day=date_col,
                purchases=F.lit(purchases),
                opened=F.lit(opened),
                overdue=F.lit(overdue),
            )
        )

    deltas = F.array(
        build_delta("purchased", purchases=1, opened=build_open_flag("purchased")),
        build_delta("overdue_from", overdue=build_open_flag("overdue_from")),
        build_delta(
            "delivered",
            opened=-build_open_flag("purchased"),
            overdue=-build_open_flag("overdue_from"),
        ),
    )
    counters = ("purchases", "opened", "overdue")
    daily_deltas = (
        orders.select(F.inline(deltas))
        .filter(F.isnotnull("day"))
        .groupBy("day")
        .agg(*(F.sum(counter).alias(counter) for counter in counters))
    )
    asc_window = Window.orderBy("day")
    desc_window = Window.orderBy(F.desc("day"))
    in_purchase_range = (F.sum("purchases").over(asc_window) > 0) & (
        F.sum("purchases").over(desc_window) > 0
    )
    deltas_in_range = daily_deltas.withColumn("in_season", in_purchase_range).filter(
        "in_season"
    )
    return fill_missing_days(deltas_in_range, "day", zeros=counters).select(
        *alias_columns(
            calendar_day="day",
            purchased_count="purchases",
            open_count=F.sum("opened").over(asc_window),
            overdue_count=F.sum("overdue").over(asc_window),
        )
    )


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 250
) -> DataFrame:
    """Aggregate item counts, prices and freight by seller-to-customer distance band. Unknown distances get a null band."""
    shop = ShopEntities(spark, data_dir)
    points = get_first_point_per_prefix(shop.table("geolocation")).filter(
        in_brazil("latitude", "longitude")
    )

    def get_coordinates(table: str, role: str) -> DataFrame:
        df = shop.table(table).withColumnRenamed(
            f"{role}_zip_code_prefix", ZIP_PREFIX_COLUMN
        )
        coordinates = lookup_join(df, points, ZIP_PREFIX_COLUMN, "inner").select(
            f"{role}_id", "latitude", "longitude"
        )
        return coordinates.toDF(f"{role}_id", f"{role}_lat", f"{role}_lng")

    origins = lookup_join(
        shop.table("order_items"), get_coordinates("sellers", "seller"), "seller_id"
    )
    order_lines = deduplicate_order_lines(
        origins, "seller_lat", "seller_lng", "price", "freight_value"
    )
    destinations = lookup_join(
        shop.orders("customer_id"),
        get_coordinates("raw_customers", "customer"),
        "customer_id",
        "inner",
    )
    measures = alias_columns(
        item_count=F.count("*"),
        price_total=total("price"),
        freight_total=total("freight_value"),
        mean_km=F.avg("km"),
    )
    return (
        lookup_join(order_lines, destinations, "order_id")
        .withColumn(
            "km",
            great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .groupBy((F.floor(F.col("km") / band_km) * band_km).alias("band_km"))
        .agg(*measures)
    )


def _get_delivered_orders(shop: ShopEntities, **columns: Column) -> DataFrame:
    """Return orders delivered at or after their purchase time, with the given columns and ``customer_state``."""
    orders = shop.orders(
        "customer_id",
        *alias_columns(**columns),
        where=F.col(DELIVERED_AT) >= F.col(PURCHASED_AT),
    )
    return lookup_join(orders, shop.customer_states(), "customer_id")
