"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes is
logarithmic in the length of the longest path, and the edge count never increases. A node's neighbors are
only aggregated with ``min``, so even a hub with a third of all edges does not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize


class NotConvergedError(RuntimeError):
    """Raised when the components do not converge within the maximum number of passes."""


def find_component_roots(links_df: DataFrame, max_passes: int = 60) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    ``links_df`` must have two columns holding the endpoints of undirected edges.
    """
    src, dst = map(F.col, links_df.columns)
    edges_df = links_df.filter(src != dst).select(
        *alias_columns(node=F.greatest(src, dst), parent=F.least(src, dst))
    )
    edges_df, _ = materialize(edges_df.distinct())
    passes = 0
    while not _is_star_forest(edges_df):
        if passes == max_passes:
            raise NotConvergedError(
                f"The components had not settled after {max_passes} passes."
            )
        edges_df, _ = materialize(_small_star(_large_star(edges_df)).distinct())
        passes += 1
    return edges_df.withColumnRenamed("parent", "root")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return lookup_join(edges_df, grandparents_df, "parent").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return lookup_join(edges_df, _get_min_parents(edges_df), "node").select(
        *alias_columns(node=child, parent="lowest")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "role", "end")
    degrees_df = endpoints_df.groupBy("end").agg(
        *alias_columns(parents=F.count_if(F.col("role") == "node"), degree=F.count("*"))
    )
    return degrees_df.filter("parents > 0 AND degree > 1").isEmpty()
