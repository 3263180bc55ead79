"""Finding the few values that occur twice among many that don't."""

from pyspark.sql import DataFrame

from feira.storage.frames import materialize


def find_duplicate_hashes(rows: DataFrame, column: str) -> DataFrame:
    """The values of a column of 64-bit hashes that occur more than once.

    Only the hashes are shuffled. The result is stored, so a join against it is broadcast if its files
    are small. A repeated hash makes rows suspects; callers still compare the real values.
    """
    suspects, _ = materialize(
        rows.groupBy(column).count().filter("count > 1").drop("count")
    )
    return suspects
