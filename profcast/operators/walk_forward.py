"""Validation of forecasting models over folds with a growing training window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profcast.functions.columns import finite
from profcast.operators.forecast import MODELS, linear_models, linear_predict, run_models
from profcast.operators.series import SERIES
from profcast.session import materialize

FOLD = [*SERIES, "fold"]


def with_segments(points: DataFrame, folds: int = 5) -> DataFrame:
    """``points`` with their ``segment``: the last ``folds`` segments have n / (folds + 1)
    points each, rounded down, and segment 0 holds all points before them.  Fold k tests
    segment k with a model of all earlier ones."""
    size = F.floor(F.col("n") / (folds + 1))
    before = F.col("n") - folds * size
    segment = F.when(F.col("pos") <= before, 0).otherwise(F.ceil((F.col("pos") - before) / size))
    return points.withColumn("segment", segment.cast("int"))


def _linear(parted: DataFrame, folds: int) -> DataFrame:
    """Predictions of least squares in each fold."""
    tested = parted.where("segment > 0").withColumnRenamed("segment", "fold")
    return linear_predict(tested, linear_models(parted, folds), FOLD).select(*FOLD, "pos", "y", "prediction")


def refitted(parted: DataFrame, folds: int, model: str) -> DataFrame:
    """Predictions of any model, fitted to each fold anew as if it was a series of its own."""
    of_fold = parted.withColumn("fold", F.explode(F.sequence(F.greatest("segment", F.lit(1)), F.lit(folds))))
    train = F.col("segment") < F.col("fold")
    cut = F.col("n") - (folds + 1 - F.col("fold")) * F.floor(F.col("n") / (folds + 1))
    renamed = of_fold.withColumns({
        "series_code": F.concat(F.col("fold").cast("string"), F.lit("|"), "series_code"), "split": F.when(train, "train").otherwise("test"),
        "step": (F.col("pos") - cut).cast("int"), "n": cut + F.floor(F.col("n") / (folds + 1))})
    renamed = materialize(renamed)
    predicted, _ = run_models(renamed.drop("segment", "fold"), [model], horizon=7)
    code = F.col("series_code")
    tested = renamed.where("split = 'test'").join(
        predicted.where("split = 'test'").select(*SERIES, "step", "prediction"), [*SERIES, "step"], "left")
    return tested.select("dataset_id", F.expr("substring(series_code, instr(series_code, '|') + 1)").alias("series_code"), "fold", "pos", "y", "prediction")


def walk_forward_validation(points: DataFrame, folds: int = 5, model: str = "LinearRegression") -> DataFrame:
    """Errors of ``model`` on every series and fold, beside those of repeating the last value.

    ``points`` come from :func:`profcast.operators.forecast.split_points`.  ``mae`` and
    ``rmse`` are null where the model can't be fitted to the training points of a fold.
    """
    if model not in MODELS:
        raise ValueError(f"unknown model {model}; choose from {MODELS}")
    parted = materialize(with_segments(points, folds))
    predicted = _linear(parted, folds) if model == "LinearRegression" else refitted(parted, folds, model)
    last = parted.where(F.col("segment") < folds).groupBy(*SERIES, (F.col("segment") + 1).alias("fold")).agg(
        F.max("pos").alias("train_points"), F.max_by("y", "pos").alias("last"))
    error, naive = F.col("y") - finite("prediction"), F.col("y") - F.col("last")
    complete = F.count(error) == F.count("*")
    return predicted.join(last, FOLD).groupBy(*FOLD).agg(
        F.max("train_points").alias("train_points"), F.count("*").alias("test_points"), F.when(complete, F.avg(F.abs(error))).alias("mae"),
        F.when(complete, F.sqrt(F.avg(error * error))).alias("rmse"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))
