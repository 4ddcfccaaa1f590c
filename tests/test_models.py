from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np

from starmart.model import DIM_PRODUCT
from starmart.models import categories, clusters, segments
from starmart.sources.tables import read_feed, read_star
from starmart.storage.outputs import resolve_output_path
from tests.builders import (
    make_date_row,
    make_fact,
    make_df,
    collect_sorted_rows,
    make_feeds,
    make_star,
)
from tests.comparison import get_data_dir, fetch_duckdb_rows

SCALE = "sf0.01"


def read_stored_accuracy(spark, location) -> float:
    return (
        spark.read.parquet(resolve_output_path(spark, f"{location}/accuracy"))
        .first()
        .accuracy
    )


def test_clusters_have_low_inertia_and_saved_model_reproduces_them(spark, tmp_path):
    star = read_star(spark, get_data_dir(SCALE))
    actual = collect_sorted_rows(
        clusters.cluster_customers(star, str(tmp_path), seed=42)
    )
    assert [row[:4] for row in actual] == fetch_duckdb_rows(
        get_data_dir(SCALE),
        "SELECT customer_key, max(max(full_date)) OVER () - max(full_date), count(*), "
        "sum(total_amount) FROM fact_sales JOIN dim_date USING (date_key) GROUP BY 1 ORDER BY 1",
    )

    features = np.log1p(np.array([row[1:4] for row in actual], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] - 1 for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (features**2).sum()
    )

    model_df = spark.read.parquet(resolve_output_path(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(
            clusters.assign_clusters(clusters.customer_activity(star), model_df)
        )
        == actual
    )


def test_customers_with_identical_features_share_a_cluster(spark, tmp_path):
    facts = [make_fact(key, "0.10", customer_key=key) for key in range(3)]
    star = make_star(
        spark, fact_sales=facts, dim_date=[make_date_row(1, date(2025, 1, 1))]
    )
    clustered_df = clusters.cluster_customers(star, str(tmp_path), seed=1)
    assert (
        collect_sorted_rows(clustered_df, "recency_days", "cluster_no") == [(0, 1)] * 3
    )


def test_held_out_segment_accuracy_beats_majority_class_baseline(spark, tmp_path):
    star = read_star(spark, get_data_dir(SCALE))
    actual = collect_sorted_rows(segments.predict_segments(star, str(tmp_path)))
    assert [row[:2] for row in actual] == fetch_duckdb_rows(
        get_data_dir(SCALE),
        "SELECT customer_key, segment FROM dim_customer SEMI JOIN fact_sales USING (customer_key) "
        "ORDER BY 1",
    )
    label_counts = Counter(segment for _, segment, _ in actual if segment is not None)
    accuracy = (
        sum(segment == predicted for _, segment, predicted in actual)
        / label_counts.total()
    )
    assert {predicted for *_, predicted in actual} <= label_counts.keys()
    assert accuracy >= max(label_counts.values()) / label_counts.total() + 0.3
    assert read_stored_accuracy(spark, tmp_path) == accuracy

    rescored = dict(
        collect_sorted_rows(segments.apply_segment_model(star, str(tmp_path)))
    )
    assert sum(rescored[key] == predicted for key, _, predicted in actual) >= 0.9 * len(
        actual
    )


def test_segment_prediction_has_no_label_leakage(spark, tmp_path):
    # Each customer has unique features and a unique segment, so only leakage could predict it.
    star = make_star(
        spark,
        fact_sales=[
            make_fact(key, customer_key=key, quantity=2**key) for key in range(10)
        ],
        dim_customer=[{"customer_key": key, "segment": "s" * key} for key in range(10)],
    )
    actual = collect_sorted_rows(segments.predict_segments(star, str(tmp_path)))
    assert len(actual) == 10
    assert all(predicted not in (segment, None) for _, segment, predicted in actual)


def test_categories_are_predicted_for_new_products(spark, tmp_path):
    data_dir = get_data_dir(SCALE)
    products_df = read_star(spark, data_dir).products
    catalog_df = read_feed(spark, data_dir, "products")
    actual = collect_sorted_rows(
        categories.suggest_categories(products_df, catalog_df, str(tmp_path))
    )
    known_categories = {
        category for (category,) in collect_sorted_rows(products_df, "category")
    }
    is_correct = [
        label == predicted
        for *_, label, predicted in actual
        if label in known_categories
    ]
    assert not {row[:1] for row in actual} & set(
        collect_sorted_rows(products_df, "product_id")
    )
    assert (
        read_stored_accuracy(spark, tmp_path)
        == sum(is_correct) / len(is_correct)
        >= 0.8
    )

    names = ["Große Kettle", "GROSSE KETTLE", "qqq", "123"]
    unseen_df = make_df(spark, DIM_PRODUCT, [{"product_name": name} for name in names])
    predicted = categories.apply_category_model(unseen_df, str(tmp_path))
    predicted = dict(
        collect_sorted_rows(predicted, "product_name", "predicted_category")
    )
    assert predicted[names[0]] == predicted[names[1]]
    assert set(predicted.values()) <= known_categories


def test_suggested_category_is_null_without_training_data(spark, tmp_path):
    empty_df = make_df(spark, DIM_PRODUCT, [])
    catalog_df = make_feeds(spark).products
    suggestions_df = categories.suggest_categories(empty_df, catalog_df, str(tmp_path))
    assert collect_sorted_rows(suggestions_df)[0] == (
        "p1",
        "Desk Lamp",
        "Furniture",
        None,
    )
