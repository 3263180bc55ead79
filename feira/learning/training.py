"""Shared helpers to fit, save and load ML pipelines and to evaluate binary classifiers."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.hashing import in_hash_sample
from feira.functions.numbers import zero_if_null, safe_divide
from feira.storage.frames import Facts, materialize
from feira.storage.warehouse import Layer, Warehouse

# Probabilities are rounded to this many decimal places when computing ROC AUC.
ROC_DECIMALS = 4


@dataclass(frozen=True)
class BinaryClassifier:
    """A classifier, saved under ``name``, that predicts the ``probability`` that a row's ``label`` is true."""

    name: str
    key: str
    label: str
    probability: str

    def learn_and_score(
        self, warehouse: Warehouse, pipeline: Pipeline, df: DataFrame
    ) -> DataFrame:
        """Fit on the labelled rows that are not ``held_out``, publish all scores, and record holdout metrics.

        If there are no training examples, every row gets a probability of 0.5.
        """
        is_training_row = ~F.col("held_out") & F.isnotnull(self.label)
        df, stats = materialize(df, examples=F.count_if(is_training_row))
        if stats["examples"]:
            train_df = df.filter(is_training_row).withColumn(
                "label", F.col(self.label).cast("double")
            )
            scored_df = self.score(
                fit_and_save(warehouse, self.name, pipeline, train_df), df
            )
        else:
            scored_df = df.withColumn(self.probability, F.lit(0.5))
        scores = scored_df.select(self.key, "held_out", self.label, self.probability)
        scores = warehouse.publish(Layer.MARTS, f"{self.name}_scores", scores)
        warehouse.record(
            self.name, examples=stats["examples"], **self.held_out_quality(scores)
        )
        return scores

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        return model.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias(self.probability)
        )

    def held_out_quality(self, scores: DataFrame) -> Facts:
        """Return the count and ROC AUC of the labelled holdout rows. The AUC is None if either class is missing.

        Rows are aggregated by rounded probability to bound the size of the unpartitioned window.
        """
        positives, negatives = F.col("yes"), F.col("no")
        histogram = (
            scores.filter(F.col("held_out") & F.isnotnull(self.label))
            .groupBy(F.round(self.probability, ROC_DECIMALS).alias("level"))
            .agg(
                *alias_columns(
                    yes=F.count_if(self.label), no=F.count_if(~F.col(self.label))
                )
            )
            .withColumn(
                "beaten", F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
            )
        )
        auc = safe_divide(
            safe_divide(F.sum(positives * F.col("beaten")), F.sum(positives)),
            F.sum(negatives),
        )
        return (
            histogram.agg(
                *alias_columns(
                    held_out_rows=zero_if_null(F.sum(positives + negatives)),
                    area_under_roc=auc,
                )
            )
            .first()
            .asDict()
        )


def is_held_out(key: str) -> Column:
    """Flag 3/16 of the keys as holdout by hash, so rows that share a key are always in the same split."""
    return in_hash_sample(key, 3)


def fit_and_save(
    warehouse: Warehouse, name: str, pipeline: Pipeline, train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline, publish it as the new version of ``name`` in the learned layer, and return the reloaded model.

    A freshly fitted classifier references the SparkSession through its training summary, so it can't be
    serialised to executors. The reloaded model has no such reference, and is also what later runs will score with.
    """

    def save(path: str) -> Facts:
        pipeline.fit(train_df).save(path)
        return {}

    warehouse.folder(Layer.LEARNED, name).replace(save)
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    path = warehouse.folder(Layer.LEARNED, name).current_path()
    if path is None:
        raise FileNotFoundError(f"No model {name} has been saved.")
    return PipelineModel.load(path)
