"""Sentiment classification: predict low review scores from the review text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.text import has_content, strip_accents
from feira.learning.training import BinaryClassifier, is_held_out
from feira.models.entities import LOW_SCORE, valid_score
from feira.sources.tables import read_table
from feira.storage.warehouse import Warehouse

LOW_REVIEW_MODEL = BinaryClassifier(
    "low_review", key="line_no", label="is_low", probability="low_probability"
)

MESSAGE_COLUMN = "review_comment_message"


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``terms``, the distinct unigrams and bigrams of each full message. Bigrams capture negations."""
    # The round trip through upper case gives consistent case folding for letters such as the sharp s.
    reviews = reviews.withColumn("_folded", F.lower(F.upper(F.lower(MESSAGE_COLUMN))))
    reviews = reviews.withColumn(
        "_words", F.regexp_extract_all(strip_accents("_folded"), F.lit(r"\p{L}+"), 0)
    )
    next_words = F.slice("_words", 2, F.size("_words"))
    bigrams = F.zip_with(
        "_words", next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )
    return reviews.withColumn("terms", F.array_union("_words", bigrams)).drop(
        "_folded", "_words"
    )


def low_review_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a text classifier to detect 1- or 2-star reviews, and score every review that has a message."""
    reviews = with_terms(
        read_table(spark, data_dir, "order_reviews").filter(has_content(MESSAGE_COLUMN))
    )
    labels = alias_columns(
        held_out=is_held_out("review_id"), is_low=valid_score() <= LOW_SCORE
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
        ),
        LogisticRegression(family="binomial", regParam=0.1, maxIter=25, tol=1e-4),
    ]
    dataset = reviews.select("line_no", "terms", *labels)
    return LOW_REVIEW_MODEL.learn_and_score(
        warehouse or Warehouse.trial(spark), Pipeline(stages=stages), dataset
    )
