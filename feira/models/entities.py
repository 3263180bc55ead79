"""Business entities shared by many reports, each with one row per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import ColumnLike, alias_columns
from feira.functions.text import normalize_email, normalize_state
from feira.functions.times import day_of
from feira.sources.schemas import LINE_NO
from feira.sources.tables import read_table

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"

COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")

LINE_KEY = ["order_id", "order_item_id"]
_LINE_RANGE_BITS = 10

# Reviews at or below this score count as negative.
LOW_SCORE = 2


def is_delivered() -> Column:
    return F.col("order_status") == "delivered"


def is_completed_sale() -> Column:
    return is_delivered() & F.isnotnull(PURCHASED_AT)


def purchase_date() -> Column:
    return day_of(PURCHASED_AT).alias("purchase_date")


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery; negative for early deliveries."""
    return F.datediff(day_of(DELIVERED_AT), day_of(ESTIMATED_DELIVERY_DATE))


def valid_score() -> Column:
    """Return the review score if it is between 1 and 5, otherwise null."""
    score = F.col("review_score")
    return F.when(score.between(1, 5), score)


def deduplicate_order_lines(
    order_items_df: DataFrame, *columns: ColumnLike
) -> DataFrame:
    """Return one row per order line, with its key and the given columns.

    An order's lines are shuffled as a single row and stay in one partition, so a downstream aggregation by order
    shuffles little data. Very large orders are still split by line number range to limit skew.
    """
    lines_df = order_items_df.select(*LINE_KEY, *columns)
    grouped = lines_df.groupBy(
        "order_id", F.shiftright("order_item_id", _LINE_RANGE_BITS)
    )
    line_struct = F.struct(*lines_df.drop("order_id").columns)
    return grouped.agg(F.collect_set(line_struct).alias("lines")).select(
        "order_id", F.inline("lines")
    )


@dataclass(frozen=True)
class ShopEntities:
    """Builds business entities from the raw tables in ``data_dir``.

    Exports contain duplicate rows. Duplicates of an order or order line match in every column, so they
    are dropped after selecting the columns a report needs. This keeps the shuffle small, and each task
    deduplicates its own partition before the shuffle.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def orders(self, *columns: ColumnLike, where: Column | None = None) -> DataFrame:
        """Return one row per order matching ``where``, with ``order_id`` and the given columns."""
        orders_df = self.table("raw_orders")
        if where is not None:
            orders_df = orders_df.filter(where)
        return orders_df.select("order_id", *columns).dropDuplicates(["order_id"])

    def lines(self, *columns: ColumnLike) -> DataFrame:
        return deduplicate_order_lines(self.table("order_items"), *columns)

    def payments(self) -> DataFrame:
        """Return distinct payments. A retry with the same sequence number but a different amount counts separately."""
        return self.table("order_payments").distinct()

    def paid_per_order(self) -> DataFrame:
        return (
            self.payments()
            .groupBy("order_id")
            .agg(
                *alias_columns(payment_count=F.count("*"), paid=F.sum("payment_value"))
            )
        )

    def latest_reviews(self, **columns: ColumnLike) -> DataFrame:
        """Return the given columns of each order's latest review, by source line number."""
        latest_values = {
            name: F.max_by(column, LINE_NO) for name, column in columns.items()
        }
        return (
            self.table("order_reviews")
            .groupBy("order_id")
            .agg(*alias_columns(**latest_values))
        )

    def people(self, *columns: ColumnLike) -> DataFrame:
        """Return the normalized ``email`` for each customer ID that has one.

        The shop issues a new customer ID for each order, so a person is identified by email.
        """
        customers_df = self.table("customer_pii").select(
            "customer_id", normalize_email("email").alias("email"), *columns
        )
        return customers_df.filter(F.col("email") != "")

    def last_purchases(self) -> DataFrame:
        """Return the ``last_purchase`` timestamp for each customer ID, regardless of order status."""
        return (
            self.table("raw_orders")
            .groupBy("customer_id")
            .agg(F.max(PURCHASED_AT).alias("last_purchase"))
        )

    def customer_states(self) -> DataFrame:
        return self.table("raw_customers").select(
            "customer_id", normalize_state("customer_state").alias("customer_state")
        )

    def seller_states(self) -> DataFrame:
        return self.table("sellers").select(
            "seller_id", normalize_state("seller_state").alias("seller_state")
        )
