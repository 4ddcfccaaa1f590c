"""Category prediction from product names, since a product cannot be loaded without a category."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract_all, upper

from starmart.functions.text import null_if_missing
from starmart.model import FEED_ORDER
from starmart.models.classifier import Classifier, report_accuracy
from starmart.operators.dedup import keep_first
from starmart.operators.lookup import join_lookup_tables
from starmart.session import run_in_parallel
from starmart.storage.scratch import materialize

# Number of hash buckets for words, which bounds the model size regardless of the vocabulary.
NUM_HASH_FEATURES = 1 << 14


def suggest_categories(
    products: DataFrame, catalog: DataFrame, location: str
) -> DataFrame:
    """Train on the stored products and predict a category for each new product in a raw catalog.

    The catalog's own categories are only used to measure accuracy, which is written to
    ``<location>/accuracy``. The model is saved to ``<location>/model``.
    """
    spark = products.sparkSession
    valid_df = catalog.select(
        null_if_missing("product_id").alias("product_id"),
        null_if_missing("product_name").alias("product_name"),
        null_if_missing("category").alias("feed_category"),
        *FEED_ORDER,
    ).dropna(subset=["product_id", "product_name"])
    deduplicated_df = keep_first(valid_df, ["product_id"], FEED_ORDER).drop(*FEED_ORDER)
    new_products = deduplicated_df.join(products, "product_id", "left_anti")

    model = Classifier.train(_with_word_features(products), "category")
    _, predictions = run_in_parallel(
        spark,
        lambda: model.store(spark, f"{location}/model"),
        lambda: materialize(
            model.predict(_with_word_features(new_products), "predicted_category"),
            "categories",
        ),
    )
    known_categories = {
        "feed_category": products.select(
            col("category").alias("feed_category")
        ).distinct()
    }
    test_df = join_lookup_tables(
        predictions, known_categories, row_id=["product_id"], how="left_semi"
    )
    report_accuracy(
        test_df, "feed_category", "predicted_category", f"{location}/accuracy"
    )
    return predictions


def apply_category_model(df: DataFrame, location: str) -> DataFrame:
    """Add ``predicted_category`` from ``product_name``, using the model saved at ``location``."""
    model = Classifier.load(df.sparkSession, f"{location}/model")
    return model.predict(_with_word_features(df), "predicted_category")


def _with_word_features(products: DataFrame) -> DataFrame:
    # Case folding via upper case also normalizes variants such as sharp s (U+00DF) and "SS".
    casefolded = lower(upper(lower(coalesce("product_name", lit("")))))
    tokenized_df = products.withColumn(
        "_words", regexp_extract_all(casefolded, lit(r"\p{L}+"), 0)
    )
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.transform(tokenized_df).drop("_words")
