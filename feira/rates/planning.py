"""Plan the requests to send to the rate API."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.models.entities import PURCHASED_AT, ShopEntities, purchase_date
from feira.operators.calendar import fill_missing_days
from feira.rates.answers import BRL_TO_USD, Pair

# The longest inclusive date range for which the API still returns daily rates.
CHUNK_DAYS = 91

SATURDAY = 5


def rates_request_plan(
    spark: SparkSession, data_dir: str, pair: Pair = BRL_TO_USD
) -> DataFrame:
    """Split the purchase date range into request chunks, counting the orders and weekdays without a rate in each."""
    shop = ShopEntities(spark, data_dir)
    daily_orders = (
        shop.orders(purchase_date().alias("day"), where=F.isnotnull(PURCHASED_AT))
        .groupBy("day")
        .count()
    )
    rate_dates = (
        shop.table("exchange_rates")
        .filter(pair.matches() & F.isnotnull("exchange_rate"))
        .select(*alias_columns(day="rate_date", has_rate=F.lit(True)))
        .distinct()
    )
    # There is only one row per calendar day, so an unpartitioned window is cheap.
    day_offset = F.datediff("day", F.min("day").over(Window.orderBy("day")))
    return (
        fill_missing_days(daily_orders, "day", zeros=["count"])
        .withColumn("chunk_no", F.floor(day_offset / CHUNK_DAYS) + 1)
        .join(rate_dates, "day", "left")
        .groupBy("chunk_no")
        .agg(
            *alias_columns(
                chunk_start=F.min("day"),
                chunk_end=F.max("day"),
                order_count=F.sum("count"),
                missing_weekdays=F.count_if(
                    (F.weekday("day") < SATURDAY) & F.isnull("has_rate")
                ),
            )
        )
    )
