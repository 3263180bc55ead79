"""Recommend products based on purchase history.

Buyers tend to return to the same categories. Products are ranked by popularity within each ranking scope (the
``shelf`` column): one per category, plus a shop-wide scope where ``shelf`` is null. A buyer's candidates come from
the shop-wide ranking and the rankings of all their categories, excluding products they have already purchased. The
candidates with the highest estimated purchase probability are recommended.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import HOLDOUT_FROM
from feira.functions.columns import alias_columns
from feira.functions.hashing import pseudonymize
from feira.functions.times import time_literal
from feira.models import staging
from feira.models.entities import PURCHASED_AT, ShopEntities
from feira.operators.joins import lookup_join
from feira.operators.ranking import number_rows, top_n_per_group
from feira.session import run_concurrently
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

# The shop-wide popularity prior has the same weight as this many of the buyer's own purchases.
PRIOR_PURCHASES = 2

# Rankings are searched in ranges of this size, so a buyer's purchases in one range fit in a 64-bit bitmask.
_RANK_RANGE_SIZE = 64
_CANDIDATES_PER_TASK = 1_000_000
_BROADCAST_ROWS = 200_000


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
    slots: int = 10,
) -> DataFrame:
    """Recommend products to every buyer with a purchase before ``holdout_from``, and evaluate on later purchases.

    The run log records how many buyers later purchased a recommended product, both for this model
    and for a best-seller baseline.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    purchases, stats = materialize(
        _get_purchases(ShopEntities(spark, data_dir), holdout_from),
        earlier=F.count_if("is_earlier"),
    )
    history = purchases.filter("is_earlier")
    holdout = purchases.filter("NOT is_earlier")
    popularity = history.groupBy("product_id", "category_name").agg(
        F.count("*").alias("buyers")
    )
    rankings = number_rows(
        _explode_ranking_scopes(popularity),
        [F.asc_nulls_first("shelf"), F.desc("buyers"), "product_id"],
        "spot",
    )
    rankings, _ = materialize(rankings)
    products = rankings.filter("shelf IS NULL").withColumnRenamed("spot", "shop_rank")

    ranges = _build_rank_ranges(
        history, rankings, slots, shop_weight=PRIOR_PURCHASES / max(stats["earlier"], 1)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        stats["earlier"] * slots // _CANDIDATES_PER_TASK,
    )
    top_n = top_n_per_group(
        _score_candidates(ranges, rankings, num_partitions),
        ["email"],
        [F.desc("score"), "product_id"],
        slots,
        "slot",
    )
    recommendation_lists, _ = materialize(
        top_n.groupBy("email").agg(
            F.collect_list(F.struct("slot", "product_id")).alias("list")
        )
    )
    output = recommendation_lists.select(
        pseudonymize("email").alias("email_id"), "list"
    ).select("email_id", F.inline("list"))
    published, model_hits, baseline_hits = run_concurrently(
        spark,
        [
            lambda: warehouse.publish(Layer.MARTS, "product_recommendations", output),
            lambda: _count_hits(recommendation_lists, holdout),
            lambda: _count_best_seller_hits(history, holdout, products, slots),
        ],
    )
    warehouse.record(
        "product_recommendations", model_hits=model_hits, baseline_hits=baseline_hits
    )
    return published


def _get_purchases(shop: ShopEntities, cutoff: datetime) -> DataFrame:
    """Return each buyer's distinct products and their categories. ``is_earlier`` flags a first purchase before ``cutoff``."""
    is_earlier = (F.col(PURCHASED_AT) < time_literal(cutoff)).alias("is_earlier")
    orders = shop.orders("customer_id", is_earlier, where=F.isnotnull(PURCHASED_AT))
    purchases = (
        lookup_join(
            shop.table("order_items"),
            lookup_join(orders, shop.people(), "customer_id", "inner"),
            "order_id",
            "inner",
        )
        .groupBy("email", "product_id")
        .agg(F.bool_or("is_earlier").alias("is_earlier"))
    )
    categories = staging.products(shop.table("products")).select(
        "product_id", "category_name"
    )
    return lookup_join(purchases, categories, "product_id", "inner")


def _build_rank_ranges(
    history: DataFrame, rankings: DataFrame, slots: int, shop_weight: float
) -> DataFrame:
    """Return the rank ranges (``start`` to ``end``) covering each buyer's top ``slots`` unpurchased products per scope.

    ``taken`` is a bitmask of the ranks already purchased. ``weight`` is ``shop_weight`` plus, for category scopes, the
    buyer's share of all purchases in the category. The first range of a scope is nearly always enough. Buyers who have
    purchased too much of it also get the next ranges with an unpurchased rank, with no depth limit. Each range is a
    separate row, so a buyer's purchases are never collected into a single list.
    """
    scopes = rankings.groupBy("shelf").agg(
        *alias_columns(
            first=F.min("spot"), last=F.max("spot"), purchases=F.sum("buyers")
        )
    )
    scopes, scope_stats = materialize(scopes)
    scopes = _broadcast_if_small(scopes, scope_stats["row_count"])
    join_keys = ["product_id", "category_name", "shelf"]
    offset = (F.col("spot") - F.col("first")) % _RANK_RANGE_SIZE
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
    rank_bits = lookup_join(rankings, scopes, "shelf", match_nulls=True).withColumns(
        {"start": F.col("spot") - offset, "bit": bit}
    )
    first_range_bits = _broadcast_if_small(
        rank_bits.filter("start = first").select(*join_keys, "bit"),
        scope_stats["row_count"] * _RANK_RANGE_SIZE,
    )

    purchased_mask = F.coalesce(F.bit_or("bit"), F.lit(0)).alias("taken")
    first_ranges = lookup_join(
        _explode_ranking_scopes(history), first_range_bits, join_keys, match_nulls=True
    ).groupBy("email", "shelf")
    first_ranges = lookup_join(
        first_ranges.agg(F.count("*").alias("own"), purchased_mask),
        scopes,
        "shelf",
        match_nulls=True,
    )
    weight = (
        F.when(F.isnotnull("shelf"), F.col("own") / F.col("purchases")).otherwise(0)
        + shop_weight
    )
    max_rank = F.least("last", F.col("first") + F.col("own") + slots - 1)
    first_ranges = first_ranges.select(
        "email",
        "shelf",
        "taken",
        *alias_columns(start="first", weight=weight, deepest=max_rank),
    )
    next_start = F.col("start") + _RANK_RANGE_SIZE
    required_end = F.least(F.col("start") + F.bit_count("taken") + slots - 1, "deepest")
    first_ranges, stats = materialize(
        first_ranges, deep=F.count_if(required_end >= next_start)
    )

    overflowing_ranges = first_ranges.filter(required_end >= next_start)
    overflow_buyers = _broadcast_if_small(
        overflowing_ranges.select("email", "shelf", "weight", "deepest"), stats["deep"]
    )
    overflow_history = _explode_ranking_scopes(
        lookup_join(history, overflow_buyers.select("email"), "email", "semi")
    )
    overflow_history = lookup_join(
        overflow_history, overflow_buyers, ["email", "shelf"], "inner", match_nulls=True
    )
    extra_ranges = (
        lookup_join(
            overflow_history,
            rank_bits.filter("start > first").select(*join_keys, "start", "bit"),
            join_keys,
            "inner",
            match_nulls=True,
        )
        .filter("start <= deepest")
        .unionByName(
            overflowing_ranges.withColumn(
                "start",
                F.explode(F.sequence(next_start, "deepest", F.lit(_RANK_RANGE_SIZE))),
            ),
            allowMissingColumns=True,
        )
        .groupBy("email", "shelf", "start", "weight", "deepest")
        .agg(purchased_mask)
        .filter(F.bit_count("taken") < _RANK_RANGE_SIZE)
    )
    extra_ranges, _ = materialize(
        top_n_per_group(extra_ranges, ["email", "shelf"], ["start"], slots).drop(
            "place"
        )
    )
    return first_ranges.unionByName(extra_ranges).withColumn(
        "end", F.least(required_end, next_start - 1)
    )


def _score_candidates(
    ranges: DataFrame, rankings: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute a ``score`` for each buyer's candidates: the unpurchased products in their rank ranges.

    The score is the product's buyer count weighted by the buyer's share of all purchases in its category, which is
    its expected count among purchases like theirs. Candidates far outnumber purchases, so the ranges are
    repartitioned by buyer first and each task generates and ranks its own candidates.
    """
    merged_ranges = ranges.groupBy("start").agg(
        *alias_columns(end=F.max("end"), taken=F.bit_and("taken"))
    )
    candidate_ranks, stats = materialize(
        _get_unpurchased_ranks(merged_ranges).select("spot")
    )
    candidate_products = lookup_join(
        rankings,
        _broadcast_if_small(candidate_ranks, stats["row_count"]),
        "spot",
        "semi",
    )
    unpurchased_ranks = _get_unpurchased_ranks(
        ranges.repartition(num_partitions, "email")
    )
    candidates = lookup_join(
        unpurchased_ranks,
        _broadcast_if_small(candidate_products, stats["row_count"]),
        "spot",
        "inner",
    )
    return candidates.groupBy("email", "product_id").agg(
        F.max(F.col("buyers") * F.col("weight")).alias("score")
    )


def _get_unpurchased_ranks(ranges: DataFrame) -> DataFrame:
    ranks = ranges.withColumn("spot", F.explode(F.sequence("start", "end")))
    return ranks.filter(
        F.bit_get("taken", (F.col("spot") - F.col("start")).cast("int")) == 0
    )


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. AQE would also broadcast it, but only after shuffling the other side."""
    return F.broadcast(df) if row_count <= _BROADCAST_ROWS else df


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", F.explode(F.array("category_name", F.lit(None))))


def _with_popularity_rank(purchases: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(
        purchases, products.select("product_id", "shop_rank"), "product_id", "inner"
    )


def _count_hits(recommendation_lists: DataFrame, holdout: DataFrame) -> int:
    joined = lookup_join(
        holdout,
        recommendation_lists.select("email", F.col("list.product_id").alias("offered")),
        "email",
        "inner",
    )
    return (
        joined.filter(F.array_contains("offered", F.col("product_id")))
        .select("email")
        .distinct()
        .count()
    )


def _count_best_seller_hits(
    history: DataFrame, holdout: DataFrame, products: DataFrame, slots: int
) -> int:
    """Count buyers with a holdout purchase among the top ``slots`` best sellers they had not already purchased."""
    best_holdout_ranks = (
        _with_popularity_rank(holdout, products)
        .groupBy("email")
        .agg(F.min("shop_rank").alias("wanted"))
    )
    return (
        _with_popularity_rank(
            lookup_join(history, best_holdout_ranks, "email", "inner"), products
        )
        .groupBy("email", "wanted")
        .agg(F.count_if(F.col("shop_rank") < F.col("wanted")).alias("owned_ahead"))
        .filter(F.col("wanted") - F.col("owned_ahead") <= slots)
        .count()
    )
