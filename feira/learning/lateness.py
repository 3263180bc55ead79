"""Predict at purchase time whether an order will be delivered late."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import HOLDOUT_FROM
from feira.functions.columns import all_not_null, alias_columns
from feira.functions.numbers import clamped_log1p, is_finite
from feira.functions.times import day_of, time_literal
from feira.learning.training import BinaryClassifier
from feira.models.entities import (
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    ShopEntities,
    days_late,
)
from feira.operators.joins import lookup_join
from feira.storage.warehouse import Warehouse

LATE_DELIVERY_MODEL = BinaryClassifier(
    "late_delivery", key="order_id", label="is_late", probability="late_probability"
)


def build_order_features(shop: ShopEntities) -> DataFrame:
    """Return the purchase time, ``is_late`` label and features of each order with purchase and estimated delivery dates."""
    weights = (
        shop.table("products")
        .filter(is_finite("product_weight_g"))
        .select("product_id", "product_weight_g")
    )
    items = lookup_join(
        lookup_join(shop.table("order_items"), shop.seller_states(), "seller_id"),
        weights,
        "product_id",
    )
    # Freight cost is a proxy for shipping distance. Duplicate rows don't affect min or max.
    by_freight = F.struct("freight_value", "seller_state")
    shipping_stats = items.groupBy("order_id").agg(
        *alias_columns(
            freight=F.max("freight_value"),
            weight=F.max("product_weight_g"),
            farthest_state=F.max(by_freight)["seller_state"],
            nearest_state=F.min(by_freight)["seller_state"],
        )
    )
    dated_orders = shop.table("raw_orders").filter(
        all_not_null(PURCHASED_AT, ESTIMATED_DELIVERY_DATE)
    )
    orders = lookup_join(
        dated_orders, shop.customer_states(), "customer_id"
    ).dropDuplicates(["order_id"])
    return orders.join(shipping_stats, "order_id", "left").select(
        "order_id",
        PURCHASED_AT,
        *alias_columns(is_late=days_late() > 0, **_build_feature_columns())
    )


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Train on orders purchased before ``holdout_from``, score all orders and evaluate on the held-out ones."""
    df = build_order_features(ShopEntities(spark, data_dir)).withColumn(
        "held_out", F.col(PURCHASED_AT) >= time_literal(holdout_from)
    )
    stages = [
        FeatureHasher(
            inputCols=list(_build_feature_columns()),
            outputCol="features",
            numFeatures=2**12,
        ),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    return LATE_DELIVERY_MODEL.learn_and_score(
        warehouse or Warehouse.trial(spark), Pipeline(stages=stages), df
    )


def _build_feature_columns() -> dict[str, Column]:
    """Return the features, all known at purchase time. ``FeatureHasher`` treats strings as categorical and skips nulls."""
    destination = F.col("customer_state")
    is_intrastate = (destination == F.col("farthest_state")) & (
        destination == F.col("nearest_state")
    )
    return {
        "destination": destination,
        "origin": F.col("farthest_state"),
        "route": F.concat("farthest_state", F.lit(">"), destination),
        "stays_in_state": is_intrastate.eqNullSafe(True),
        "month": F.month(PURCHASED_AT).cast("string"),
        "promised_days": F.datediff(
            day_of(ESTIMATED_DELIVERY_DATE), day_of(PURCHASED_AT)
        ).cast("double"),
        "log_freight": clamped_log1p("freight"),
        "log_weight": clamped_log1p("weight"),
    }
