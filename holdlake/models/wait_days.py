"""Predict how many days a newly placed hold will take to reach the pickup shelf."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.analytics.waits import MAX_PLAUSIBLE_WAIT_DAYS, with_wait
from holdlake.functions.days import date_to_day, day_to_date, parse_day
from holdlake.functions.holds import is_open
from holdlake.models.evaluation import (
    EvaluationResult,
    compute_mae,
    build_evaluation_result,
    split_by_batch,
)
from holdlake.operators.joins import attach_item_type, join_lookup
from holdlake.operators.parsing import apply_code_widths
from holdlake.operators.series import weighted_percentiles
from holdlake.operators.sizing import prepare_lookup, coalesce_if_small
from holdlake.schema import KEY_COLUMNS

FACTOR_COLUMNS = ("pickup_library", "override_flag", "hold_type")
# Minimum sign-test statistic, in standard errors, for a code to get its own factor.
SIGN_TEST_THRESHOLD = 3


@dataclass(frozen=True)
class WaitModel:
    """Multiplicative model: the item type's median wait times a factor for each other code.

    Waits are long-tailed, so all parameters are fitted as medians, which minimise absolute error.
    Unseen item types fall back to ``overall_median`` and unseen codes to a factor of 1.
    """

    overall_median: float
    medians: DataFrame
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> WaitModel:
        """Fit on holds with ``wait_days``, aggregated into a histogram in a single pass."""
        histogram = coalesce_if_small(
            train_df.groupBy("item_type", *FACTOR_COLUMNS, "wait_days").count()
        )
        median = F.percentile("wait_days", 0.5, F.col("count")).alias("value")
        medians = histogram.groupBy(F.col("item_type").alias("code")).agg(median)
        model = cls(
            histogram.agg(median).first().value or 0.0, prepare_lookup(medians), {}
        )
        for column in FACTOR_COLUMNS:
            model.factors[column] = prepare_lookup(
                _fit_factors(model.score(histogram), column)
            )
        return model

    def score(self, holds: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and ``baseline_days``, the item type's unadjusted median."""
        scored_df = join_lookup(
            holds, self.medians, "item_type", "baseline_days", self.overall_median
        )
        prediction = F.col("baseline_days")
        for column, factors in self.factors.items():
            scored_df = join_lookup(
                scored_df, factors, column, f"{column}_factor", unseen=1.0
            )
            prediction *= F.col(f"{column}_factor")
        return scored_df.select(
            *holds.columns, "baseline_days", prediction.alias("predicted_days")
        )


def evaluate_wait_model(holds: DataFrame, first_test_batch: int) -> EvaluationResult:
    """Train on batches before ``first_test_batch`` and evaluate on the remaining batches."""
    train_df, test_df = split_by_batch(
        with_wait(holds, MAX_PLAUSIBLE_WAIT_DAYS), first_test_batch
    )
    scored_df = WaitModel.fit(train_df).score(test_df)
    metrics = compute_mae(scored_df, "wait_days", "predicted_days", "baseline_days")
    return build_evaluation_result(
        "wait", scored_df.select(*KEY_COLUMNS, "wait_days", "predicted_days"), metrics
    )


def predict_arrivals(
    holds: DataFrame,
    live_holds: DataFrame,
    catalog: DataFrame,
    run_day: int,
    *,
    full_codes: bool = False,
) -> DataFrame:
    """Predict the median arrival day for open holds that have not reached the shelf.

    ``days_overdue`` counts from that day to ``run_day``. Both are null if the placement date is
    invalid. Uncatalogued copies get a null item type, and code widths match those of the history.
    """
    model = WaitModel.fit(with_wait(holds))
    pending_df = live_holds.filter(
        is_open() & (F.coalesce("date_available", F.lit(0)) <= 0)
    )
    due_date = F.date_add(
        day_to_date("date_hold_placed"), F.ceil("predicted_days").cast("int")
    )
    days_overdue = F.greatest(
        F.datediff(F.lit(parse_day(run_day)), due_date), F.lit(0)
    ).cast("long")
    enriched_df = attach_item_type(pending_df, catalog, keep_unknown=True)
    return model.score(apply_code_widths(enriched_df, full_codes)).select(
        "item_id",
        "pickup_library",
        "item_type",
        "date_hold_placed",
        date_to_day(due_date).alias("expected_day"),
        F.when(due_date.isNotNull(), days_overdue).alias("days_overdue"),
    )


def _fit_factors(scored_histogram: DataFrame, column: str) -> DataFrame:
    """Fit the prediction multiplier that minimises absolute error for each value of ``column``.

    A sign test drops insignificant factors; if none remain, the model equals its baseline.
    """
    ratios = (
        scored_histogram.filter(F.col("predicted_days") > 0)
        .groupBy(column, (F.col("wait_days") / F.col("predicted_days")).alias("ratio"))
        .agg(
            F.sum(F.col("count") * F.col("predicted_days")).alias("weight"),
            F.sum("count").alias("holds"),
        )
    )
    sign_sum = F.sum(F.signum(F.col("ratio") - 1) * F.col("holds"))
    z_score = (F.abs(sign_sum) / F.sqrt(F.sum("holds"))).alias("evidence")
    factors = weighted_percentiles(
        ratios, [column], "ratio", "weight", {"value": 50}, z_score
    )
    return factors.filter(F.col("evidence") >= SIGN_TEST_THRESHOLD).withColumnRenamed(
        column, "code"
    )
