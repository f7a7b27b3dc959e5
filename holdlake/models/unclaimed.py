"""Predict the risk that a hold on the pickup shelf will go unclaimed."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.analytics.waits import with_wait
from holdlake.functions.holds import is_filled, is_open, wait_days
from holdlake.models.evaluation import (
    EvaluationResult,
    build_evaluation_result,
    compute_ranking_metrics,
    split_by_batch,
)
from holdlake.operators.joins import attach_item_type, join_lookup
from holdlake.operators.parsing import apply_code_widths
from holdlake.operators.sizing import prepare_lookup, coalesce_if_small
from holdlake.schema import KEY_COLUMNS

# Features available when a hold reaches the shelf, in addition to its wait.
CATEGORICAL_COLUMNS = ("pickup_library", "item_type", "hold_type", "override_flag")
NUM_HASHED_FEATURES = 1 << 14
# L2 penalty that shrinks rare codes toward the average, relative to the loss summed over holds.
PRIOR_STRENGTH = 4.0
_WAIT_BINS_PER_UNIT = 4


@dataclass(frozen=True)
class UnclaimedModel:
    """Logistic regression on a hold's categorical codes and log-transformed wait.

    ``effects`` stores each code's log-odds contribution, so scoring needs a few small joins and no
    feature vector. Null and unseen codes contribute 0; a null wait uses the mean training log wait.
    """

    intercept: float
    per_log_wait: float = 0.0
    usual_log_wait: float = 0.0
    effects: DataFrame | None = None

    @classmethod
    def fit(cls, train_df: DataFrame) -> UnclaimedModel:
        """Fit on labelled holds, aggregated into weighted rows to keep iterations cheap.

        If either class is missing, return an intercept-only model with smoothed odds.
        """
        wait_bin = (
            F.rint(F.log1p("wait_days") * _WAIT_BINS_PER_UNIT) / _WAIT_BINS_PER_UNIT
        )
        label = F.col("unclaimed").cast("double").alias("label")
        histogram = coalesce_if_small(
            train_df.groupBy(
                *CATEGORICAL_COLUMNS, wait_bin.alias("log_wait"), label
            ).count()
        )
        class_counts = dict(histogram.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            return cls(
                math.log(
                    (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
                )
            )
        reg_param = PRIOR_STRENGTH / sum(class_counts.values())
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
        )
        lr_model = estimator.fit(_with_features(histogram))
        effects = prepare_lookup(_compute_feature_effects(lr_model, histogram))
        log_wait_coef = effects.filter(F.col("feature") == "log_wait").first().value
        (mean_log_wait,) = histogram.agg(
            F.sum(F.col("log_wait") * F.col("count")) / F.sum("count")
        ).first()
        return cls(lr_model.intercept, log_wait_coef, mean_log_wait, effects)

    def score(self, holds: DataFrame) -> DataFrame:
        """Add ``risk`` to holds. Requires the categorical columns and ``wait_days``."""
        log_wait = F.coalesce(F.log1p("wait_days"), F.lit(self.usual_log_wait))
        scored_df = holds
        log_odds = self.intercept + self.per_log_wait * log_wait
        if self.effects is not None:
            for column in CATEGORICAL_COLUMNS:
                column_effects = self.effects.filter(F.col("feature") == column)
                scored_df = join_lookup(
                    scored_df, column_effects, column, f"{column}_effect", unseen=0.0
                )
                log_odds += F.col(f"{column}_effect")
        return scored_df.select(
            *holds.columns, (1 / (1 + F.exp(-log_odds))).alias("risk")
        )


def evaluate_unclaimed_model(
    holds: DataFrame, first_test_batch: int
) -> EvaluationResult:
    """Train on batches before ``first_test_batch`` and evaluate on the remaining batches."""
    train_df, test_df = split_by_batch(_with_label(holds), first_test_batch)
    scored_df = (
        UnclaimedModel.fit(train_df)
        .score(test_df)
        .select(*KEY_COLUMNS, "unclaimed", "risk")
    )
    return build_evaluation_result(
        "unclaimed risk",
        scored_df,
        compute_ranking_metrics(scored_df, "unclaimed", "risk"),
    )


def score_shelf_holds(
    holds: DataFrame,
    live_holds: DataFrame,
    catalog: DataFrame,
    *,
    full_codes: bool = False,
) -> DataFrame:
    """Return open holds on a pickup shelf, with ``risk`` from a model fitted on the history.

    Staff can send another notice for high-risk holds. Uncatalogued copies get a null item type,
    and unknown or negative waits become null. Code widths match those of the history.
    """
    model = UnclaimedModel.fit(_with_label(holds))
    shelf_df = live_holds.filter(is_open() & (F.col("date_available") > 0))
    with_wait_df = shelf_df.withColumn(
        "wait_days", F.when(wait_days() >= 0, wait_days())
    )
    enriched_df = attach_item_type(with_wait_df, catalog, keep_unknown=True)
    scored_df = model.score(apply_code_widths(enriched_df, full_codes))
    return scored_df.select(
        "item_id", *CATEGORICAL_COLUMNS, "date_available", "wait_days", "risk"
    )


def _with_label(holds: DataFrame) -> DataFrame:
    return with_wait(holds).withColumn("unclaimed", ~is_filled())


def _with_features(df: DataFrame) -> DataFrame:
    columns = [*CATEGORICAL_COLUMNS, "log_wait"]
    hasher = FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(df)


def _compute_feature_effects(
    lr_model: LogisticRegressionModel, histogram: DataFrame
) -> DataFrame:
    """Return the log-odds contribution of each ``feature`` and ``code``, scored in isolation."""
    features = [*CATEGORICAL_COLUMNS, F.lit(None).cast("string").alias("log_wait")]
    masked_cols = {
        name: F.when(F.col("feature") == name, F.col("code"))
        for name in CATEGORICAL_COLUMNS
    }
    single_feature_df = (
        histogram.unpivot([], features, "feature", "code")
        .distinct()
        .withColumns(
            {**masked_cols, "log_wait": F.when(F.col("feature") == "log_wait", 1.0)}
        )
    )
    effect = vector_to_array(F.col("rawPrediction"))[1] - lr_model.intercept
    scored_df = lr_model.transform(_with_features(single_feature_df))
    return scored_df.select("feature", "code", effect.alias("value"))
