"""Predict repeat purchases using only the timestamps of each buyer's previous orders."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import HOLDOUT_FROM
from feira.functions.columns import alias_columns
from feira.functions.hashing import pseudonymize
from feira.functions.times import DAY, fractional_days, time_literal
from feira.learning.training import BinaryClassifier, fit_and_save
from feira.models.entities import PURCHASED_AT, ShopEntities
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

REPEAT_PURCHASE_MODEL = BinaryClassifier(
    "repeat_purchase",
    key="email_id",
    label="ordered_again",
    probability="repeat_probability",
)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
    horizon: timedelta = timedelta(days=90),
) -> DataFrame:
    """Predict each buyer's probability of ordering within ``horizon`` after ``holdout_from``, and evaluate the scores.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by ``holdout_from``. If that
    snapshot has no buyers, the probability defaults to 0.5.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    model = REPEAT_PURCHASE_MODEL
    buyers = build_buyer_features(ShopEntities(spark, data_dir), holdout_from, horizon)
    buyers, stats = materialize(buyers, examples=F.count_if(~F.col("held_out")))
    holdout_set = buyers.filter("held_out")
    if stats["examples"]:
        stages = [
            VectorAssembler(
                inputCols=list(_build_feature_columns()), outputCol="features"
            ),
            LogisticRegression(family="binomial", regParam=0.001, maxIter=30),
        ]
        training_set = buyers.filter("NOT held_out").withColumn(
            "label", F.col(model.label).cast("double")
        )
        holdout_set = model.score(
            fit_and_save(warehouse, model.name, Pipeline(stages=stages), training_set),
            holdout_set,
        )
    else:
        holdout_set = holdout_set.withColumn(model.probability, F.lit(0.5))
    scores = holdout_set.select(
        model.key, "order_count", model.label, model.probability
    )
    scores = warehouse.publish(Layer.MARTS, f"{model.name}_scores", scores)
    metrics = model.held_out_quality(scores.withColumn("held_out", F.lit(True)))
    warehouse.record(model.name, examples=stats["examples"], **metrics)
    return scores


def build_buyer_features(
    shop: ShopEntities, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return each buyer's features and repeat-purchase label as of ``cutoff`` (``held_out``) and one horizon earlier."""
    purchases = lookup_join(
        shop.orders("customer_id", PURCHASED_AT), shop.people(), "customer_id", "inner"
    )
    snapshot_time = F.when(F.col("held_out"), time_literal(cutoff)).otherwise(
        time_literal(cutoff - horizon)
    )
    days_ago = F.col("days_ago")
    return (
        purchases.withColumn("held_out", F.explode(F.lit([False, True])))
        .withColumn("days_ago", fractional_days(PURCHASED_AT, snapshot_time))
        .groupBy(pseudonymize("email").alias("email_id"), "held_out")
        .agg(
            F.count_if(days_ago > 0).alias("order_count"),
            F.bool_or((days_ago <= 0) & (days_ago > -horizon / DAY)).alias(
                REPEAT_PURCHASE_MODEL.label
            ),
            *alias_columns(**_build_feature_columns()),
        )
        .filter("order_count > 0")
    )


def _build_feature_columns() -> dict[str, Column]:
    days_since_order = F.when(F.col("days_ago") > 0, F.col("days_ago"))
    return {
        "log_orders": F.log1p(F.count(days_since_order)),
        "has_returned": F.count(days_since_order) > 1,
        "log_days_since_last": F.log1p(F.min(days_since_order)),
        "years_since_last": F.min(days_since_order) / 365,
        "log_days_since_first": F.log1p(F.max(days_since_order)),
        **{
            f"log_orders_in_{days}_days": F.log1p(F.count_if(days_since_order <= days))
            for days in (30, 90, 180)
        },
    }
