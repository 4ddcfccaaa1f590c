"""Customer segment prediction from purchase behaviour, to fill missing labels and flag suspect ones."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    desc,
    expr,
    floor,
    isnull,
    least,
    lit,
    log2,
)

from starmart.functions import complex_literal
from starmart.models.classifier import Classifier, report_accuracy
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.numbering import add_row_numbers
from starmart.session import run_in_parallel
from starmart.star import Star
from starmart.storage.outputs import resolve_output_path, store_table
from starmart.storage.scratch import materialize

# Each fact is counted in one quantity band (0.5 wide on a log2 scale), one discount band (5% wide)
# and one category index. The last band of each kind is open-ended; index 0 is all other categories.
QUANTITY_BANDS = 14
DISCOUNT_BANDS = 10
MAX_CATEGORIES = 64
NUM_FOLDS = 2


def predict_segments(star: Star, location: str) -> DataFrame:
    """Return customer_key, segment and predicted_segment for every customer with purchases.

    Predictions are out-of-fold, so a customer's own label never leaks into their prediction.
    Their accuracy is written to ``<location>/accuracy``, a model trained on all folds to
    ``<location>/model``, and the largest categories, which each get their own feature, to
    ``<location>/categories``.
    """
    category_counts = star.products.groupBy("category").count().dropna()
    top_categories = category_counts.orderBy(desc("count"), "category").limit(
        MAX_CATEGORIES
    )
    categories = store_table(top_categories, f"{location}/categories")
    customers = _count_purchase_features(star, categories).join(
        star.customers, "customer_key"
    )
    # Number labelled customers first so they are distributed evenly across folds.
    numbered = add_row_numbers(
        customers.select("customer_key", "segment", "counts"),
        [isnull("segment"), "customer_key"],
        "_number",
    )
    examples = _with_feature_vector(numbered)
    folds = [col("_number") % NUM_FOLDS == fold for fold in range(NUM_FOLDS)]
    spark = examples.sparkSession
    _, *models = run_in_parallel(
        spark,
        lambda: Classifier.train(examples, "segment").store(spark, f"{location}/model"),
        *(
            partial(Classifier.train, examples.filter(~fold), "segment")
            for fold in folds
        ),
    )
    predictions = union_all(
        model.predict(examples.filter(fold), "predicted_segment")
        for fold, model in zip(folds, models)
    )
    predictions = materialize(predictions.drop("_number"), "segments")
    report_accuracy(predictions, "segment", "predicted_segment", f"{location}/accuracy")
    return predictions


def apply_segment_model(star: Star, location: str) -> DataFrame:
    """Predict segments for customers with purchases, using the model saved at ``location``."""
    spark = star.products.sparkSession
    categories = spark.read.parquet(
        resolve_output_path(spark, f"{location}/categories")
    )
    features = _with_feature_vector(_count_purchase_features(star, categories))
    model = Classifier.load(spark, f"{location}/model")
    return model.predict(features, "predicted_segment")


def _count_purchase_features(star: Star, categories: DataFrame) -> DataFrame:
    """Count the facts in each feature bucket per customer_key."""
    names = sorted(row["category"] for row in categories.collect())
    products = star.products.select("product_key", "category")
    facts = join_lookup_tables(
        star.facts, {"product_key": products}, row_id=["sale_key"]
    )
    buckets = {
        "quantity_band": least(floor(2 * log2("quantity")), lit(QUANTITY_BANDS - 1)),
        "discount_band": least(ceil(20 * col("discount")), lit(DISCOUNT_BANDS - 1)),
        "category_slot": array_position(
            complex_literal(names, "array<string>"), col("category")
        ),
    }
    sizes = zip(buckets, (QUANTITY_BANDS, DISCOUNT_BANDS, len(names) + 1))
    counts_sql = ", ".join(
        f"count_if({name} = {n})" for name, size in sizes for n in range(size)
    )
    return (
        facts.withColumns(
            {name: bucket.cast("int") for name, bucket in buckets.items()}
        )
        .groupBy("customer_key")
        .agg(expr(f"array({counts_sql})").alias("counts"))
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("counts")).drop("counts")
