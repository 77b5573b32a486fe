"""A probabilistic classifier for categorical features, built on Spark ML."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from caseloom.operators.shape import union_by_name
from caseloom.session import checkpoint

_NUM_HASH_FEATURES = 2**14
_PRIOR_WEIGHT = 0.5
_L2_PENALTY = 1.0


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Hash ``features`` into a fixed-size vector. This needs no vocabulary, so unseen and null values are safe."""
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df)


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on the hashed one-hot encoding of ``features``."""

    features: Sequence[str]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], num_classes: int = 2
    ) -> "Classifier":
        """Train on all rows with a non-null ``label``, which is a zero-based class index.

        Duplicate rows are first aggregated into one weighted row, so the optimizer only sees distinct combinations.
        A pseudo-count of 0.5 per class serves as a prior, which keeps the model defined for any input.
        """
        labeled_df = df.filter(col("label").isNotNull())
        weighted_df = labeled_df.groupBy(*features, "label").agg(
            count("*").cast("double").alias("weight")
        )
        prior_df = df.sparkSession.range(num_classes, numPartitions=1).select(
            col("id").alias("label"), lit(_PRIOR_WEIGHT).alias("weight")
        )
        training_df = checkpoint(union_by_name([weighted_df, prior_df]))
        (total_weight,) = training_df.agg(F.sum("weight")).first()
        estimator = LogisticRegression(
            weightCol="weight",
            family="binomial" if num_classes == 2 else "multinomial",
            regParam=_L2_PENALTY / total_weight,
            standardization=False,
            maxIter=100,
            tol=1e-4,
        )
        return cls(features, estimator.fit(_hash_features(training_df, features)))

    @classmethod
    def load(cls, path: str, features: Sequence[str]) -> "Classifier":
        """Load the model that ``save`` wrote to ``path``."""
        return cls(features, LogisticRegressionModel.load(path))

    def save(self, folder: str) -> str:
        """Write the model to a new path in ``folder``, and return that path."""
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        self.model.save(path)
        return path

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column with one entry per class."""
        scored_df = self.model.transform(_hash_features(df, self.features))
        return scored_df.select(
            *df.columns, vector_to_array(col("probability")).alias("probabilities")
        )


def evaluate_binary_classifier(scored_df: DataFrame, probability_col: str) -> DataFrame:
    """Return one row of metrics for the labeled rows: row count, mean label, mean probability and ROC AUC."""
    labeled_df = scored_df.filter(col("label").isNotNull())
    metrics_df = labeled_df.agg(
        count("*").alias("labelled_rows"),
        avg("label").alias("mean_label"),
        avg(probability_col).alias("mean_probability"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labeled_df
    )
    has_both_classes = (col("mean_label") > 0) & (col("mean_label") < 1)
    return metrics_df.withColumn("area_under_roc", when(has_both_classes, lit(auc)))
