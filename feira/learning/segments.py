"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.customers.behaviour import compute_rfm
from feira.defaults import AS_OF_DAY
from feira.functions.numbers import clamped_log1p
from feira.models.entities import ShopEntities
from feira.storage.frames import materialize, create_local_df
from feira.storage.warehouse import Layer, Warehouse

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# Single-row table with the scaling parameters of each feature and the centroids, ordered by cluster number.
SEGMENTS_TABLE = "customer_segments"
SEGMENT_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    segments: int = 5,
    as_of: date = AS_OF_DAY,
) -> DataFrame:
    """Cluster customers by k-means on standardised log RFM; save centroids and scaling to the learned layer."""
    warehouse = warehouse or Warehouse.trial(spark)
    log_features = [clamped_log1p(column) for column in RFM_COLUMNS]
    rfm_df, stats = materialize(
        compute_rfm(ShopEntities(spark, data_dir), as_of),
        means=F.array(*map(F.avg, log_features)),
        deviations=F.array(*map(F.stddev_pop, log_features)),
    )
    scaling = (stats["means"], stats["deviations"])
    centroids = []
    if stats["row_count"]:
        features_df = rfm_df.select(
            array_to_vector(F.array(*_standardise_features(*scaling))).alias("features")
        )
        model = KMeans(k=segments, maxIter=100, tol=0.002, seed=1).fit(features_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    warehouse.table(Layer.LEARNED, SEGMENTS_TABLE).replace(
        create_local_df(spark, [(*scaling, centroids)], SEGMENT_SCHEMA)
    )
    return assign_segments(warehouse, rfm_df)


def assign_segments(warehouse: Warehouse, rfm_df: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of the nearest saved centroid to each row of RFM features."""
    model_params = warehouse.table(Layer.LEARNED, SEGMENTS_TABLE).read().first()
    point = [F.col("_point")[axis] for axis in range(len(RFM_COLUMNS))]
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
        for centroid in model_params.centres
    ]
    nearest = F.array_position("_distances", F.array_min("_distances")) - 1
    return (
        rfm_df.withColumn(
            "_point",
            F.array(
                *_standardise_features(model_params.means, model_params.deviations)
            ),
        )
        .withColumn("_distances", F.array(*distances).cast("array<double>"))
        .select(*rfm_df.columns, nearest.cast("int").alias("cluster_no"))
    )


def _standardise_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (clamped_log1p(column) - mean) / stddev if stddev else F.lit(0.0)
        for column, mean, stddev in zip(RFM_COLUMNS, means, stddevs, strict=True)
    ]
