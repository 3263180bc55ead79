"""Exact co-occurrence counts of item pairs, for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import zero_if_null
from feira.operators.joins import lookup_join
from feira.operators.ranking import top_n_per_group
from feira.storage.frames import materialize

PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame, min_support: int, size_threshold: int = 256
) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing at least ``min_support`` baskets, with basket counts and ``lift``.

    ``df`` must hold non-null (``basket``, ``item``) rows and may contain duplicates. Only baskets of up to
    ``size_threshold`` rows are collected and exploded into pairs, which bounds the fan-out per input row.
    Larger baskets use prefix filtering instead.
    """
    sizes_df = df.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > size_threshold
    large_baskets_df, basket_metrics = materialize(
        sizes_df, keep=is_large, large=F.count_if(is_large)
    )

    if basket_metrics["large"]:
        small_baskets_df = _collect_baskets(
            lookup_join(df, large_baskets_df, "basket", "anti")
        )
        large_df, _ = materialize(
            lookup_join(df, large_baskets_df, "basket", "inner").distinct()
        )
        counts_df = _count_pairs_with_large_baskets(
            _explode_pairs(small_baskets_df), large_df, min_support, size_threshold
        )
        items_df = small_baskets_df.select(F.explode("items").alias("item")).union(
            large_df.select("item")
        )
    else:
        small_baskets_df = _collect_baskets(df)
        counts_df = _count_pairs(_explode_pairs(small_baskets_df))
        items_df = small_baskets_df.select(F.explode("items").alias("item"))

    support_df = items_df.groupBy("item").count()
    pairs_df = counts_df.filter(F.col("shared") >= min_support)
    pairs_df = lookup_join(
        pairs_df, support_df.toDF("item_a", "baskets_a"), "item_a", "inner"
    )
    pairs_df = lookup_join(
        pairs_df, support_df.toDF("item_b", "baskets_b"), "item_b", "inner"
    )
    expected_count = (
        F.col("baskets_a") / basket_metrics["row_count"] * F.col("baskets_b")
    )
    return pairs_df.withColumn("lift", F.col("shared") / expected_count)


def _collect_baskets(df: DataFrame) -> DataFrame:
    return df.groupBy("basket").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _explode_pairs(baskets_df: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return baskets_df.select(
        "items", F.posexplode("items").alias("place", "item_a")
    ).select("item_a", F.explode(later_items).alias("item_b"))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _count_pairs_with_large_baskets(
    small_pairs_df: DataFrame, large_df: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Count pairs, excluding each item's ``min_support - 1`` largest baskets from candidate generation.

    A pair that shares ``min_support`` baskets still co-occurs in the smallest of them, so it becomes
    a candidate. The excluded baskets are then checked by key lookup, for candidate pairs only.
    """
    excluded_df = top_n_per_group(
        large_df, ["item"], [F.desc("size"), "basket"], min_support - 1
    ).select("item", "basket")
    remaining_df = large_df.join(excluded_df, ["item", "basket"], "anti")
    candidates_df, _ = materialize(
        _count_pairs(
            small_pairs_df.union(_generate_tiled_pairs(remaining_df, tile_size))
        )
    )

    items_df = candidates_df.select(
        *PAIR_COLUMNS,
        F.stack(F.lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias(
            "item", "partner"
        )
    )
    probes_df = lookup_join(items_df, excluded_df, "item", "inner").select(
        *PAIR_COLUMNS, "basket", F.col("partner").alias("item")
    )
    extra_counts_df = (
        lookup_join(
            probes_df, large_df.select("basket", "item"), ["basket", "item"], "semi"
        )
        .groupBy(PAIR_COLUMNS)
        .agg(F.count_distinct("basket").alias("also_shared"))
    )
    total_count = F.col("shared") + zero_if_null("also_shared")
    return candidates_df.join(extra_counts_df, PAIR_COLUMNS, "left").select(
        *PAIR_COLUMNS, total_count.alias("shared")
    )


def _generate_tiled_pairs(df: DataFrame, tile_size: int) -> DataFrame:
    """Self-join each basket in tiles of about ``tile_size`` by ``tile_size`` items, with one join key per tile."""
    bucket_counts_df = df.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("strips")
    )
    bucketed_df = lookup_join(df, bucket_counts_df, "basket", "inner").withColumn(
        "strip", F.pmod(F.xxhash64("item"), "strips")
    )
    tile_columns = F.sequence("strip", F.col("strips") - 1)
    tile_rows = F.sequence(F.lit(0), "strip")
    left_df = bucketed_df.select(
        "basket",
        *alias_columns(one="item", row="strip", column=F.explode(tile_columns))
    )
    right_df = bucketed_df.select(
        "basket", *alias_columns(other="item", row=F.explode(tile_rows), column="strip")
    )
    return (
        left_df.join(right_df, ["basket", "row", "column"])
        .filter((F.col("row") < F.col("column")) | (F.col("one") < F.col("other")))
        .select(
            *alias_columns(
                item_a=F.least("one", "other"), item_b=F.greatest("one", "other")
            )
        )
    )
