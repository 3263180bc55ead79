"""Convert amounts using the exchange rate effective on the purchase date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import is_finite
from feira.models.entities import LINE_KEY, ShopEntities, purchase_date
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.rates.answers import BRL_TO_USD, Pair
from feira.sources.schemas import LINE_NO


def get_effective_rates(
    exchange_rates: DataFrame, raw_orders: DataFrame, pair: Pair = BRL_TO_USD
) -> DataFrame:
    """Return the latest valid ``exchange_rate`` and its ``rate_date`` on or before each ``purchase_date``.

    Weekends and gaps are forward-filled with no age limit. Both inputs are aggregated to one row per date
    before the window, so the as-of lookup runs over dates rather than orders. This also bounds the size
    of the result, which is marked for broadcast.
    """
    rate = F.col("exchange_rate")
    date_col = F.col("purchase_date")
    valid_rates = exchange_rates.filter(pair.matches() & (rate > 0) & is_finite(rate))
    daily_rates = (
        union_all(
            [
                valid_rates.withColumnRenamed("rate_date", "purchase_date"),
                raw_orders.select(purchase_date()),
            ]
        )
        .filter(date_col.isNotNull())
        .groupBy(date_col)
        .agg(F.max_by(rate, LINE_NO).alias("exchange_rate"))
    )
    as_of_window = Window.orderBy(date_col)
    return F.broadcast(
        daily_rates.select(
            date_col,
            F.max(F.when(rate.isNotNull(), date_col))
            .over(as_of_window)
            .alias("rate_date"),
            F.last(rate, ignorenulls=True).over(as_of_window).alias("exchange_rate"),
        )
    )


def order_items_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every order line to USD. Amounts are null if there is no purchase date or no rate on or before it."""
    shop = ShopEntities(spark, data_dir)
    rate = F.col("exchange_rate")
    usd_columns = alias_columns(
        price_usd=F.col("price") * rate, freight_usd=F.col("freight_value") * rate
    )
    return (
        lookup_join(
            shop.lines("price", "freight_value"),
            shop.orders(purchase_date()),
            "order_id",
        )
        .join(
            get_effective_rates(shop.table("exchange_rates"), shop.table("raw_orders")),
            "purchase_date",
            "left",
        )
        .select(*LINE_KEY, "purchase_date", "rate_date", rate, *usd_columns)
    )
