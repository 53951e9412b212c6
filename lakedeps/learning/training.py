"""Shared training utilities: the holdout split, model persistence and a bag-of-words classifier."""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.scratch import materialize_with_metric, new_folder

_REG_PARAM = 1e-3
_MAX_ITERATIONS = 15


def is_held_out(table_col: str = "full_name") -> Column:
    """Return whether a table is in the deterministic 20% holdout set, which no model is trained on."""
    return F.crc32(F.col(table_col).cast("binary")) % 5 == 0


def fit_and_save(
    estimator: Estimator, examples: DataFrame, model_dir: str | None
) -> Model:
    """Fit a model, save it to ``<model_dir>/model`` (a new directory by default) and return the reloaded copy.

    Unlike the fitted model, the reloaded one does not reference the SparkSession, so it can be serialized to tasks.
    """
    spark = examples.sparkSession
    path = f"{model_dir or new_folder(spark, 'model')}/model"
    model = estimator.fit(examples)
    model.write().session(spark).overwrite().save(path)
    return model.read().session(spark).load(path)


def classify_terms(
    examples: DataFrame,
    df: DataFrame,
    model_dir: str | None,
    *,
    classes: int,
    features: int,
) -> DataFrame:
    """Train on ``examples`` to predict ``label`` from ``terms``, and add class probabilities to ``df`` as ``chances``.

    Examples are deduplicated and weighted by count. Feature hashing keeps the model size independent of the
    vocabulary size. With fewer than two observed classes, falls back to smoothed probabilities of the observed labels.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=features, binary=True
    )
    weighted_examples = examples.groupBy("terms", "label").agg(
        F.count("label").alias("weight")
    )
    # Sort so that floating-point sums, and therefore scores, are reproducible across runs.
    weighted_examples = weighted_examples.sortWithinPartitions("terms", "label")
    training_data, observed_labels = materialize_with_metric(
        hashing_tf.transform(weighted_examples).drop("terms"), F.collect_set("label")
    )
    if len(observed_labels) < 2:
        probabilities = [
            (1 + (label in observed_labels)) / (classes + len(observed_labels))
            for label in range(classes)
        ]
        return df.withColumn("chances", F.lit(probabilities))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        maxIter=_MAX_ITERATIONS,
        standardization=False,
    )
    scored = fit_and_save(estimator, training_data, model_dir).transform(
        hashing_tf.transform(df)
    )
    return scored.select(*df.columns, vector_to_array("probability").alias("chances"))
