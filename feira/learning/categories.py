"""Predict a product's category from its weight, dimensions and listing counts."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.numbers import is_finite
from feira.functions.text import null_if_empty
from feira.learning.training import fit_and_save, is_held_out
from feira.sources.schemas import SCHEMAS
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer, Warehouse

MODEL_NAME = "product_category"

MEASURES = [
    name for name, data_type in SCHEMAS["products"].items() if data_type == "double"
]


def with_log_measures(products: DataFrame) -> DataFrame:
    """Log-transform each measure so it is roughly normal within a category. Non-positive or non-finite values become null."""
    return products.withColumns(
        {name: F.when(is_finite(name), F.ln(name)) for name in MEASURES}
    )


def product_category_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a Gaussian naive Bayes classifier on the measures and predict a category for every product.

    Missing measures are imputed with the overall mean. If no measure varies in the training set, every
    product is assigned the most frequent category.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    products = with_log_measures(read_table(spark, data_dir, "products")).withColumns(
        {
            "known_category": null_if_empty("product_category_name"),
            "held_out": is_held_out("product_id"),
        }
    )
    training_set = products.filter("NOT held_out AND known_category IS NOT NULL")
    has_variance = training_set.agg(
        *((F.min(name) < F.max(name)).alias(name) for name in MEASURES)
    ).first()
    feature_columns = [name for name in MEASURES if has_variance[name]]
    # Labels are ordered by descending frequency.
    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        training_set
    )

    if feature_columns:
        stages = [
            Imputer(inputCols=feature_columns, outputCols=feature_columns),
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
            NaiveBayes(modelType="gaussian"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
        model = fit_and_save(
            warehouse,
            MODEL_NAME,
            Pipeline(stages=stages),
            label_indexer.transform(training_set),
        )
        scored = model.transform(products)
    else:
        scored = products.withColumn(
            "predicted_category",
            F.lit(next(iter(label_indexer.labels), None)).cast("string"),
        )

    is_test_row = F.col("held_out") & F.isnotnull("known_category")
    is_correct = F.equal_null("predicted_category", "known_category")
    metrics = {
        "held_out_rows": F.count_if(is_test_row),
        "accuracy": F.avg(F.when(is_test_row, is_correct.cast("double"))),
    }
    table = warehouse.table(Layer.MARTS, "product_category_suggestions")
    version = table.replace(
        scored.select("product_id", "known_category", "held_out", "predicted_category"),
        **metrics
    )
    warehouse.record(MODEL_NAME, **{name: version.facts[name] for name in metrics})
    return table.read(version)
