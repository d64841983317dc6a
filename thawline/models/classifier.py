"""Train and publish a logistic regression classifier, then score examples with the saved model."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.numbers import is_finite
from thawline.sinks.scratch import materialize
from thawline.sinks.versions import resolve_current_path, publishing


def season_features(day: Column) -> dict[str, Column]:
    """Encode the day of year as two Fourier harmonics so that a linear model can capture seasonality."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    return {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    }


def signed_log(value: Column) -> Column:
    """Apply a signed log transform (asinh) so that outliers cannot dominate a feature."""
    return F.asinh(value)


def _assemble_features(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the ``features`` vector, replacing null and non-finite values with 0."""
    values = [F.col(name).cast("double") for name in feature_cols]
    imputed_values = [
        F.when(is_finite(value), value).otherwise(0.0) for value in values
    ]
    return examples.withColumn("features", array_to_vector(F.array(*imputed_values)))


def fit(examples: DataFrame, feature_cols: Sequence[str], model_folder: str) -> None:
    """Train and publish a model that predicts the probability that ``label`` is true.

    One all-zero example per class acts as a prior, so training succeeds even on small or empty input.
    """
    spark = examples.sparkSession
    prior = spark.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    labelled = examples.filter(F.col("label").isNotNull()).select(
        F.col("label").cast("double"), *feature_cols
    )
    training_df = _assemble_features(
        labelled.unionByName(prior, allowMissingColumns=True), feature_cols
    )
    model = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4).fit(training_df)
    with publishing(spark, model_folder) as version_path:
        model.save(f"{version_path}/model")


def score(
    examples: DataFrame, feature_cols: Sequence[str], model_folder: str
) -> DataFrame:
    """Score examples with the published model, replacing the feature columns with ``probability``."""
    model = LogisticRegressionModel.load(
        f"{resolve_current_path(examples.sparkSession, model_folder)}/model"
    )
    predictions = model.transform(_assemble_features(examples, feature_cols))
    passthrough_cols = [name for name in examples.columns if name not in feature_cols]
    return predictions.select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def train_and_score_by_cutoff(
    examples: DataFrame, date_col: str, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on examples before ``cutoff`` and score the rest. All columns except the keys and label are features."""
    examples = materialize(examples, "examples")
    feature_cols = [
        name for name in examples.columns if name not in ("site_no", date_col, "label")
    ]
    fit(examples.filter(F.col(date_col) < cutoff), feature_cols, model_folder)
    return score(examples.filter(F.col(date_col) >= cutoff), feature_cols, model_folder)
