"""Linear models trained on earlier recalls to predict outcomes for later ones.

The train/test split is by date, which prevents label leakage from the returned rows. Recalls with identical inputs are
aggregated into one weighted example before distributed training with MLlib.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.trends import duration_days
from feedlake.functions.columns import string_array_literal
from feedlake.functions.dates import compact_date
from feedlake.functions.text import words
from feedlake.recall import CURSOR_FIELD, HAZARD_CLASSES, KEY
from feedlake.sources.storage import materialize

_REASON_COLUMN = "reason_for_recall"
_NUM_HASHED_FEATURES = 2**14
# Disable standardization so that regularization prevents overfitting to rare words such as supplier names.
_FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}
# The largest possible difference between two valid dates.
_MAX_DURATION_DAYS = (date.max - date.min).days


def _with_features(df: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Add a `features` vector by hashing the reason's words and the categorical column values."""
    values = F.array(*(F.concat_ws("=", F.lit(name), name) for name in category_cols))
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        df.withColumn(
            "terms", F.concat(F.coalesce(words(_REASON_COLUMN), F.array()), values)
        )
    )


def _build_training_set(
    weighted_df: DataFrame, category_cols: Sequence[str]
) -> DataFrame:
    return materialize(
        _with_features(weighted_df, category_cols).select("features", "label", "weight")
    )


def predict_classification(recalls: DataFrame, predict_from: date) -> DataFrame:
    """Return the `actual` class, `predicted` class and `confidence` for recalls reported on or after `predict_from`."""
    category_cols = ["product_type"]
    classes = string_array_literal(HAZARD_CLASSES)
    is_test = compact_date(CURSOR_FIELD) >= F.lit(predict_from)
    label = F.array_position(classes, F.col("classification")) - 1

    history_df = recalls.filter(~is_test & (label >= 0))
    train_df = _build_training_set(
        history_df.groupBy(_REASON_COLUMN, *category_cols, label.alias("label")).agg(
            F.count("*").alias("weight")
        ),
        category_cols,
    )
    test_df = recalls.filter(is_test)
    predicted = F.lit(None)
    confidence = F.lit(None)
    if not train_df.isEmpty():
        model = LogisticRegression(
            family="multinomial", regParam=0.002, **_FIT_PARAMS
        ).fit(train_df)
        test_df = model.transform(_with_features(test_df, category_cols))
        predicted = classes[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array("probability"))
    return test_df.select(
        KEY,
        F.when(label >= 0, F.col("classification")).alias("actual"),
        predicted.cast("string").alias("predicted"),
        confidence.cast("double").alias("confidence"),
    )


def predict_termination_days(recalls: DataFrame, predict_from: date) -> DataFrame:
    """Return `actual_days` and `predicted_days` to termination for recalls initiated on or after `predict_from`.

    The model is fitted on log-transformed durations. This targets the typical recall and prevents outliers, such as
    dates that are off by a century, from inflating all predictions.
    """
    category_cols = ["classification", "product_type"]
    is_test = compact_date("recall_initiation_date") >= F.lit(predict_from)
    recalls = recalls.withColumn("actual_days", duration_days())

    history_df = recalls.filter(~is_test & F.col("actual_days").isNotNull())
    weighted_df = history_df.groupBy(_REASON_COLUMN, *category_cols).agg(
        F.avg(F.log1p("actual_days")).alias("label"), F.count("*").alias("weight")
    )
    train_df = _build_training_set(weighted_df, category_cols)
    test_df = recalls.filter(is_test)
    predicted = F.lit(None)
    if not train_df.isEmpty():
        model = LinearRegression(solver="l-bfgs", regParam=0.005, **_FIT_PARAMS).fit(
            train_df
        )
        test_df = model.transform(_with_features(test_df, category_cols))
        predicted = F.least(
            F.greatest(F.expm1("prediction"), F.lit(0)), F.lit(_MAX_DURATION_DAYS)
        )
    return test_df.select(
        KEY, "actual_days", predicted.cast("double").alias("predicted_days")
    )
