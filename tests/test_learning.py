"""Tests for the ML models: holdout performance, data leakage and edge-case input."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from feira.customers.behaviour import compute_rfm
from feira.defaults import AS_OF_DAY
from feira.learning import recommendations
from feira.learning.categories import product_category_model
from feira.learning.lateness import late_delivery_model, build_order_features
from feira.learning.loyalty import repeat_purchase_model
from feira.learning.recommendations import PRIOR_PURCHASES, product_recommendations
from feira.learning.segments import RFM_COLUMNS, assign_segments, customer_clusters
from feira.learning.sentiment import LOW_REVIEW_MODEL, low_review_model, with_terms
from feira.learning.training import load_model
from feira.models.entities import ShopEntities
from feira.storage.frames import materialize
from tests.sound import (
    make_customer,
    make_order_item,
    order,
    make_review,
    make_valid_tables,
)
from tests.support import (
    email_id,
    get_last_run_record,
    get_query_plan,
    create_raw_df,
    get_sample_folder,
    run_duckdb_query,
    count_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def large_sample() -> str:
    return get_sample_folder("sf0.1")


def compute_holdout_auc(
    scores: pd.DataFrame, label_col: str, probability_col: str
) -> float:
    """Return the holdout ROC AUC: the probability that a positive row scores above a negative one."""
    holdout = scores[scores.held_out & scores[label_col].notna()]
    is_positive = holdout[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (
        holdout[probability_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def test_late_delivery_model_beats_random_baseline(spark, large_sample, warehouse):
    auc = compute_holdout_auc(
        late_delivery_model(spark, large_sample, warehouse).toPandas(),
        "is_late",
        "late_probability",
    )
    assert auc > 0.65
    assert float(
        get_last_run_record(warehouse, "late_delivery")["area_under_roc"]
    ) == pytest.approx(auc, abs=0.001)


def test_late_delivery_features_do_not_leak_post_purchase_data(spark, tmp_path):
    timestamp_cols = (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    orders = [
        order("o1"),
        order(
            "o2",
            order_status="delivered",
            **dict.fromkeys(timestamp_cols, datetime(2025, 3, 1)),
        ),
    ]
    items = [
        make_order_item("o1"),
        make_order_item("o2", shipping_limit_date="2025-03-01"),
    ]
    data_dir = write_tables(
        tmp_path, **make_valid_tables() | {"raw_orders": orders, "order_items": items}
    )
    assert list(
        count_tuples(
            build_order_features(ShopEntities(spark, data_dir)).drop(
                "order_id", "is_late"
            )
        ).values()
    ) == [2]


def test_low_review_model_meets_auc_threshold_and_saved_model_ignores_case(
    spark, large_sample, warehouse
):
    scores = low_review_model(spark, large_sample, warehouse).toPandas()
    assert compute_holdout_auc(scores, "is_low", "low_probability") > 0.85

    message = "O prazo estourou, não chegou à Straße"
    case_variants = [
        make_review(1, review_comment_message=text)
        for text in (message, message.upper())
    ]
    reviews_df = create_raw_df(spark, "order_reviews", case_variants)
    original, uppercase = LOW_REVIEW_MODEL.score(
        load_model(warehouse, LOW_REVIEW_MODEL.name), with_terms(reviews_df)
    ).collect()
    assert original.low_probability == uppercase.low_probability


def test_category_model_predicts_from_product_measurements(
    spark, large_sample, warehouse
):
    products = product_category_model(spark, large_sample, warehouse).toPandas()
    holdout = products[products.held_out & products.known_category.notna()]
    accuracy = (holdout.known_category == holdout.predicted_category).mean()
    assert accuracy > 0.35
    assert float(
        get_last_run_record(warehouse, "product_category")["accuracy"]
    ) == pytest.approx(accuracy)
    assert set(products.predicted_category) <= set(
        products[~products.held_out].known_category.dropna()
    )


def test_category_model_predicts_majority_class_without_measurements(spark, tmp_path):
    categories = ["velas"] * 20 + ["redes"] * 3 + [None]
    products = [
        {"product_id": f"p{i}", "product_category_name": name}
        for i, name in enumerate(categories)
    ]
    predictions_df = product_category_model(
        spark, write_tables(tmp_path, products=products)
    )
    assert count_tuples(predictions_df.select("predicted_category")) == {
        ("velas",): len(categories)
    }


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, large_sample, warehouse
):
    clustered_df = customer_clusters(spark, large_sample, warehouse)
    buyers = clustered_df.toPandas()
    log_rfm = np.log1p(buyers[list(RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy())
    scaled_rfm = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = np.array(
        [scaled_rfm[buyers.cluster_no == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((scaled_rfm[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == buyers.cluster_no).mean() >= 0.98
    assert ((scaled_rfm - centroids[buyers.cluster_no]) ** 2).sum() <= 0.45 * (
        scaled_rfm**2
    ).sum()
    reassigned_df = assign_segments(
        warehouse, compute_rfm(ShopEntities(spark, large_sample), AS_OF_DAY)
    )
    assert count_tuples(reassigned_df) == count_tuples(clustered_df)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large_sample, warehouse
):
    purchases_sql = """
        SELECT email, product_id, order_purchase_timestamp < '2024-09-01' AS is_earlier
        FROM raw_orders JOIN customer_pii USING (customer_id)
            JOIN order_items USING (order_id) JOIN products USING (product_id)
        WHERE email IS NOT NULL AND is_earlier IS NOT NULL"""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(dict)
    for row in run_duckdb_query(large_sample, purchases_sql):
        if row["email"].strip():
            (train_purchases if row["is_earlier"] else holdout_purchases)[
                email_id(row["email"])
            ].add(row["product_id"])
    for buyer, slot, product in count_tuples(
        product_recommendations(spark, large_sample, warehouse)
    ):
        recommended[buyer][product] = slot
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommended.keys() == train_purchases.keys()
    hits = Counter()
    for buyer, products in train_purchases.items():
        assert sorted(recommended[buyer].values()) == list(range(1, 11))
        assert all(
            product in buyer_counts and product not in products
            for product in recommended[buyer]
        )
        baseline = [
            product
            for product in best_sellers[: len(products) + 10]
            if product not in products
        ][:10]
        hits["model_hits"] += not holdout_purchases[buyer].isdisjoint(
            recommended[buyer]
        )
        hits["baseline_hits"] += not holdout_purchases[buyer].isdisjoint(baseline)
    assert hits["model_hits"] > hits["baseline_hits"]
    assert get_last_run_record(warehouse, "product_recommendations") == {
        name: str(count) for name, count in hits.items()
    }


def test_recommendations_match_brute_force_ranking(spark, tmp_path):
    rng = random.Random(5)
    category_by_product = {f"p{i:03}": f"c{min(i // 15, 6)}" for i in range(150)}
    purchases = {
        f"buyer{n}": set(
            rng.sample(sorted(category_by_product), rng.choice([1, 3, 12, 70]))
        )
        for n in range(40)
    }
    popularity = Counter(
        product for products in purchases.values() for product in products
    )
    purchases["collector"] = {product for product, _ in popularity.most_common(40)}
    data_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": product, "product_category_name": name}
            for product, name in category_by_product.items()
        ],
        customer_pii=[make_customer(name, email=name) for name in purchases],
        raw_orders=[
            order(name, customer_id=name, order_purchase_timestamp=datetime(2024, 1, 1))
            for name in purchases
        ],
        order_items=[
            make_order_item(name, n, product_id=product)
            for name in purchases
            for n, product in enumerate(purchases[name])
        ],
    )
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_sales = Counter(map(category_by_product.get, buyer_counts.elements()))
    expected = []
    for name, products in purchases.items():
        affinity = Counter(map(category_by_product.get, products))
        weights = {
            category: affinity[category] / category_sales[category]
            + PRIOR_PURCHASES / buyer_counts.total()
            for category in category_sales
        }
        ranking = sorted(
            (
                -buyer_counts[candidate] * weights[category_by_product[candidate]],
                candidate,
            )
            for candidate in buyer_counts.keys() - products
        )
        expected += [
            (email_id(name), slot, product)
            for slot, (_, product) in enumerate(ranking[:10], 1)
        ]
    assert count_tuples(product_recommendations(spark, data_dir)) == Counter(expected)


def test_ranking_needs_no_shuffle_after_candidate_generation(
    spark, sound, settings, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df, **kwargs):
        plans.append(get_query_plan(df))
        return materialize(df, **kwargs)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(recommendations, "materialize", capture_plan_and_materialize)
    product_recommendations(spark, sound)
    (ranking_plan,) = (plan for plan in plans if "AS slot#" in plan)
    downstream_plan = ranking_plan[: ranking_plan.index("Generate explode(sequence")]
    assert " Exchange " not in downstream_plan


@pytest.mark.parametrize(
    ("slots", "broadcasts"), [(1, True), (10, True), (10, False), (70, True)]
)
def test_heavy_buyers_get_unpurchased_products_ranked_low_in_category(
    spark, tmp_path, settings, monkeypatch, slots, broadcasts
):
    category_by_product = {
        f"p{i:04}": "large" if i < 1000 else "small" for i in range(1128)
    }
    products = sorted(category_by_product)
    rng = random.Random(7)
    gaps = set(products[63:65] + products[127:129] + products[990:1003])
    purchases = {
        f"first{size}": set(products[:size])
        for size in (1, 54, 55, 63, 64, 65, 128, 900, 1125, 1128)
    }
    purchases |= {
        "gaps": set(products) - gaps,
        "only_gaps": gaps,
        "most": set(rng.sample(products, 1050)),
    }
    purchases["the_rest"] = set(products) - purchases["most"]
    data_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": product, "product_category_name": name}
            for product, name in category_by_product.items()
        ],
        customer_pii=[make_customer(name, email=name) for name in purchases],
        raw_orders=[
            order(name, customer_id=name, order_purchase_timestamp=datetime(2024, 1, 1))
            for name in purchases
        ],
        order_items=[
            make_order_item(name, n, product_id=product)
            for name in purchases
            for n, product in enumerate(purchases[name])
        ],
    )
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    category_sales = Counter(map(category_by_product.get, buyer_counts.elements()))
    expected = []
    for name, purchased in purchases.items():
        affinity = Counter(map(category_by_product.get, purchased))
        weights = {
            category: affinity[category] / category_sales[category]
            + PRIOR_PURCHASES / buyer_counts.total()
            for category in category_sales
        }
        ranking = sorted(
            (
                -buyer_counts[candidate] * weights[category_by_product[candidate]],
                candidate,
            )
            for candidate in buyer_counts.keys() - purchased
        )
        expected += [
            (email_id(name), slot, product)
            for slot, (_, product) in enumerate(ranking[:slots], 1)
        ]
    if not broadcasts:
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            }
        )
        monkeypatch.setattr(recommendations, "_BROADCAST_ROWS", 0)
    assert count_tuples(
        product_recommendations(spark, data_dir, slots=slots)
    ) == Counter(expected)


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, large_sample, warehouse
):
    scores = repeat_purchase_model(spark, large_sample, warehouse).toPandas()
    assert (
        float(get_last_run_record(warehouse, "repeat_purchase")["area_under_roc"])
        >= 0.78
    )
    assert 0.5 < scores.repeat_probability.mean() / scores.ordered_again.mean() < 2


def test_orders_on_or_after_cutoff_affect_labels_but_not_scores(spark, tmp_path):
    def make_purchase(buyer: int, *datetime_parts: int) -> dict:
        return order(
            f"{buyer} {datetime_parts}",
            customer_id=str(buyer),
            order_purchase_timestamp=datetime(2024, *datetime_parts),
        )

    customers = [make_customer(str(buyer), email=str(buyer)) for buyer in range(5)]
    past_orders = [
        *(make_purchase(buyer, buyer + 1, 1) for buyer in range(4)),
        make_purchase(0, 7, 1),
        make_purchase(0, 7, 1),
    ]
    future_orders = [
        make_purchase(1, 9, 1),
        make_purchase(2, 11, 29, 23, 59, 59),
        make_purchase(3, 11, 30),
        make_purchase(4, 10, 1),
    ]
    past_only_scores, full_scores = (
        repeat_purchase_model(
            spark,
            write_tables(tmp_path / name, customer_pii=customers, raw_orders=orders),
        )
        for name, orders in {
            "blind": past_orders,
            "knowing": past_orders + future_orders,
        }.items()
    )
    labels = [(2, False), (1, True), (1, True), (1, False)]
    assert count_tuples(full_scores.drop("repeat_probability")) == Counter(
        (email_id(str(n)), *labels[n]) for n in range(4)
    )
    past_only_scores, full_scores = (
        dict(df.select("email_id", "repeat_probability").collect())
        for df in (past_only_scores, full_scores)
    )
    assert past_only_scores == pytest.approx(full_scores)


def test_buyers_of_all_top_products_get_remaining_products(spark, tmp_path):
    products = [f"p{i:03}" for i in range(52)]
    purchases = {"all": products, "nearly": products[:-3], "shelves": products[:34]}
    data_dir = write_tables(
        tmp_path,
        products=[{"product_id": product} for product in products],
        customer_pii=[make_customer(name, email=name) for name in purchases],
        raw_orders=[
            order(name, customer_id=name, order_purchase_timestamp=datetime(2024, 1, 1))
            for name in purchases
        ],
        order_items=[
            make_order_item(name, n, product_id=product)
            for name in purchases
            for n, product in enumerate(purchases[name])
        ],
    )
    unpurchased = {
        email_id(name): products[len(purchases[name]) :] for name in purchases
    }
    assert count_tuples(product_recommendations(spark, data_dir)) == Counter(
        (buyer, slot, product)
        for buyer in unpurchased
        for slot, product in enumerate(unpurchased[buyer][:10], 1)
    )


@pytest.mark.parametrize(
    "job",
    [
        late_delivery_model,
        low_review_model,
        product_category_model,
        customer_clusters,
        product_recommendations,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward, empty, job):
    predictions = [row[-1] for row in job(spark, awkward).collect()]
    assert predictions and not pd.isna(predictions).any()
    assert job(spark, empty).collect() == []
