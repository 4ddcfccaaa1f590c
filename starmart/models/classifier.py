"""A multinomial naive Bayes classifier that predicts string labels from count features.

It trains in a single pass over the examples, so it scales to tables of any size.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide

from starmart.storage.outputs import resolve_output_path, new_output, store_table

log = logging.getLogger(__name__)

SMOOTHING = 0.1


class Classifier:
    """Predicts a label from a ``features`` vector, or null if there were no training examples."""

    def __init__(self, model: PipelineModel | None):
        self._model = model

    @classmethod
    def train(cls, examples: DataFrame, label_column: str) -> Classifier:
        """Train on the rows whose label is not null."""
        labelled_df = examples.filter(isnotnull(label_column))
        indexer = StringIndexer(inputCol=label_column, outputCol="_label").fit(
            labelled_df
        )
        if not indexer.labels:
            return cls(None)
        naive_bayes = NaiveBayes(
            labelCol="_label",
            predictionCol="_index",
            rawPredictionCol="",
            probabilityCol="",
            smoothing=SMOOTHING,
        )
        decoder = IndexToString(
            inputCol="_index", outputCol="_predicted", labels=indexer.labels
        )
        return cls(
            PipelineModel([naive_bayes.fit(indexer.transform(labelled_df)), decoder])
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Classifier:
        """Load the latest model saved at ``location``."""
        return cls(
            PipelineModel.read()
            .session(spark)
            .load(resolve_output_path(spark, location))
        )

    def store(self, spark: SparkSession, location: str) -> None:
        if self._model is not None:
            with new_output(spark, location) as folder:
                self._model.write().session(spark).save(folder)

    def predict(self, df: DataFrame, prediction_column: str) -> DataFrame:
        """Add the predicted label as ``prediction_column`` and drop ``features``."""
        if self._model is None:
            return df.withColumn(prediction_column, lit(None).cast("string")).drop(
                "features"
            )
        predictions = self._model.transform(df).withColumnRenamed(
            "_predicted", prediction_column
        )
        return predictions.drop("features", "_index")


def report_accuracy(
    df: DataFrame, label_column: str, prediction_column: str, location: str
) -> float | None:
    """Log, store and return the prediction accuracy on the labelled rows."""
    n_correct = count_if(col(label_column) == col(prediction_column))
    metrics = df.agg(
        count(label_column).alias("tested"),
        try_divide(n_correct, count(label_column)).alias("accuracy"),
    )
    n_tested, accuracy = store_table(metrics, location).first()
    log.info(
        "%s: accuracy %s on %d rows not used for training",
        prediction_column,
        accuracy,
        n_tested,
    )
    return accuracy
