"""Logistic regression shared by the bounce, click and payment predictions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

from tallyhouse.functions.times import to_epoch_millis
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 12

# Precision of the Gaussian prior on each weight. Limits the influence of rare feature values.
_PRIOR_PRECISION = 2.0


def rounded_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)`` rounded to one decimal, treating null and negative values as 0."""
    return F.round(log1p(greatest(value.cast("double"), lit(0.0))), 1)


def fit_classifier(
    examples: DataFrame, label_col: str, features: Mapping[str, Column], path: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label_col`` and save the model to ``path``.

    String and boolean features are categorical and hashed, so a null or unseen value contributes
    nothing. Identical examples are first aggregated into one weighted row. With coarse features,
    the examples are therefore scanned once and the optimizer iterates over a small table.
    """
    feature_cols = [column.alias(name) for name, column in features.items()]
    weighted = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("_label")
    ).count()
    # Add-one smoothing, which also allows training on a single-class or empty period.
    smoothing = examples.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("_label"), lit(1).alias("count")
    )
    weighted = materialize(union_all([weighted, smoothing]), "training-cells")
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="count",
        regParam=_PRIOR_PRECISION / weighted.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        outputCol="_features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted)
    model.save(path)
    return model


def predict(
    model: PipelineModel, examples: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add each example's ``probability``. Load a saved model with ``PipelineModel.load``."""
    scored = model.transform(examples.withColumns(dict(features)))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def fit_then_predict(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    cutoff: datetime,
    path: str,
) -> DataFrame:
    """Train on the examples whose ``ts`` is before ``cutoff`` and score the rest."""
    is_training = col("ts") < to_epoch_millis(cutoff)
    examples = materialize(examples, "examples")
    model = fit_classifier(examples.filter(is_training), label_col, features, path)
    return predict(model, examples.filter(~is_training), features)
