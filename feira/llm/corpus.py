"""Helpers for reading corpus tables and for sampling and hashing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.tables import ensure_min_partitions


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC32 of ``doc_id``. Rows with a null ID are in no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds, F.lit(fold)
    )


def in_sample(fraction: Column) -> Column:
    """Return whether a row is sampled, based on a hash of ``doc_id``. A fraction of 1 or more selects all rows."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 48)) < fraction * (1 << 48)


def text_hash_key(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a shuffle key. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))
