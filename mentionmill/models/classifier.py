"""A persisted logistic regression classifier over hashed string features, shared by the text models."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.sources.folder import Folder
from mentionmill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
FEATURE_SLOTS = 2**15
TOLERANCE = 1e-3
MAX_ITERATIONS = 300
REGULARISATION = 1e-4


def named_features(**values: Column) -> Column:
    """Build an array of ``name=value`` strings. A null value also produces a feature."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in values.items()
        )
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="features", outputCol="vector", numFeatures=num_features, binary=True
    ).transform(df)


@dataclass(frozen=True)
class Classifier:
    model: LogisticRegressionModel
    labels: list[str]

    @staticmethod
    def train(
        examples: DataFrame,
        model_dir: str,
        num_features: int = FEATURE_SLOTS,
        tolerance: float = TOLERANCE,
        max_iterations: int = MAX_ITERATIONS,
    ) -> None:
        """Train on a string ``label`` and an array of string ``features``, and save the model to a new directory.

        Training runs until the loss converges within ``tolerance``. Logs a warning if it reaches ``max_iterations``.
        """
        examples = materialize(examples.select("label", "features").hint("rebalance"))
        labels = sorted(
            label for (label,) in examples.select("label").distinct().collect()
        )
        if not labels:
            raise ValueError("There are no labelled examples to learn from")
        indexed_df = examples.withColumn(
            "label",
            (F.array_position(F.lit(labels), F.col("label")) - 1).cast("double"),
        )
        regression = LogisticRegression(
            featuresCol="vector",
            family="multinomial",
            maxIter=max_iterations,
            tol=tolerance,
            regParam=REGULARISATION,
            standardization=False,
        )
        model = regression.fit(_hash_features(indexed_df, num_features))
        if model.summary.totalIterations >= max_iterations:
            log.warning(
                "The classifier had not converged after %d iterations", max_iterations
            )
        model.save(f"{model_dir}/regression")
        Folder(examples.sparkSession, model_dir).publish_text(
            "labels.json", json.dumps(labels)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifier:
        model = (
            LogisticRegressionModel.read()
            .session(spark)
            .load(f"{model_dir}/regression")
        )
        return cls(model, json.loads(Folder(spark, model_dir).read_text("labels.json")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the most probable ``label`` and its ``confidence``."""
        probability_only_params = {
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        scored_df = self.model.transform(
            _hash_features(df, self.model.numFeatures), probability_only_params
        )
        probabilities = vector_to_array(F.col("probability")).alias("probability")
        predictions = scored_df.withColumn(
            "best",
            F.array_max(F.arrays_zip(probabilities, F.lit(self.labels).alias("label"))),
        )
        # A model trained on a single label returns NaN probabilities.
        confidence = F.nanvl("best.probability", F.lit(1.0)).alias("confidence")
        return predictions.select(
            *(column for column in df.columns if column != "features"),
            "best.label",
            confidence,
        )
