"""Evaluate models on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class EvaluationResult:
    """A model's ``predictions`` and ``quality`` metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]


def build_evaluation_result(
    model_name: str, predictions: DataFrame, metrics_df: DataFrame
) -> EvaluationResult:
    """Collect and log the single row of ``metrics_df``, and return it with the predictions."""
    metrics = metrics_df.first().asDict()
    log.info("%s on held-out rows: %s", model_name, metrics)
    return EvaluationResult(predictions, metrics)


def split_by_batch(df: DataFrame, first_test_batch: int) -> tuple[DataFrame, DataFrame]:
    """Split by ingestion date into a training set of earlier batches and a test set of later ones."""
    is_train = F.col("date_inserted") < first_test_batch
    return df.filter(is_train), df.filter(~is_train)


def compute_mae(
    predictions: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Compute the mean absolute error of a model and of a baseline."""
    return predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col(actual_col) - F.col(prediction_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col(actual_col) - F.col(baseline_col))).alias("baseline_error"),
    )


def compute_ranking_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC, the mean predicted probability and the observed positive rate.

    Probabilities are grouped into bins of width 0.0001 to bound the number of rows to sort.
    """
    bins = predictions.groupBy(
        F.floor(F.col(probability_col) * _SCORE_BINS).alias("step")
    ).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    positives = F.sum("hits").cast("double")
    negatives = F.sum("misses").cast("double")
    return bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(F.sum("hits") + F.sum("misses"), F.lit(0)).alias("rows"),
        F.try_divide(
            F.sum(F.col("hits") * F.col("outranked")), positives * negatives
        ).alias("roc_area"),
        (F.sum("expected") / (positives + negatives)).alias("mean_chance"),
        (positives / (positives + negatives)).alias("true_share"),
    )
