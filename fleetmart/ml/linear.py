"""Shared train/test cutoff date and training pipeline for the linear models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, month, weekday

from fleetmart.sources.scratch import stage

# Models train on rentals that start before this date and score the rest.
DEFAULT_CUTOFF = date(2024, 11, 1)

_NEUTRAL_WEIGHT = 0.01


def fit(
    examples: DataFrame,
    estimator: Estimator,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    merge_equal: bool = False,
    weight: Column | float = 1.0,
) -> PipelineModel:
    """Fit the estimator to ``label``. Null and unseen categories are encoded as all zeros.

    With ``merge_equal``, duplicate examples are merged and their weights summed. The fit is
    unchanged, and an iterative solver's cost scales with distinct examples rather than fact rows.

    Two low-weight neutral examples, one per label, keep the model well defined when the training
    data is empty or contains a single label value.
    """
    neutral = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        lit(_NEUTRAL_WEIGHT).alias("weight"),
        *[lit(0.0).alias(name) for name in numeric_cols],
        *[lit("neutral").alias(name) for name in categorical_cols],
    )
    weighted = examples.select(
        col("label").cast("double"),
        lit(weight).alias("weight"),
        *[col(name).cast("double") for name in numeric_cols],
        *categorical_cols,
    )
    if merge_equal:
        grouped = weighted.groupBy("label", *numeric_cols, *categorical_cols)
        weighted = grouped.agg(F.sum("weight").alias("weight"))
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    encoders = [
        StringIndexer(
            inputCols=list(categorical_cols),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
    ]
    stages = [
        *(encoders if categorical_cols else []),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        estimator.setWeightCol("weight"),
    ]
    return Pipeline(stages=stages).fit(stage(weighted.unionByName(neutral)))


def positive_probability() -> Column:
    """Return a fitted classifier's predicted probability of the positive class (label 1)."""
    return vector_to_array(col("probability"))[1].alias("probability")


def season_and_location_features() -> dict[str, Column]:
    """Return categorical features known at pickup. Requires the start date and car columns."""
    return {
        "car_model": concat("make", lit("|"), "model"),
        "branch": col("pickup_location_key").cast("string"),
        "month": month("start_date").cast("string"),
        "weekday": weekday("start_date").cast("string"),
    }
