"""Score texts for toxicity with a convolutional network and filter by per-language thresholds.

The model is trained on a bounded sample of labelled texts and broadcast, so scoring takes one scan
and no shuffle. The score depends only on the text. The language only selects the rejection
threshold, because the model is less confident in languages with less training data.

Every row is scored on its full text, so duplicate rows get the same score. A null text is treated
as empty and scored by the bias term. A null language forms its own group, and a language without
labels uses a threshold of 0.5. If the labels contain only one class, every text is assigned to it;
with no labels, no text is toxic. Empty input produces an empty result.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.functions.logic import sum_where
from holdlake.llm.columns import with_lookup
from holdlake.llm.convnet import Encoded, train
from holdlake.llm.labelled import SAMPLE_BYTES, SAMPLE_ROWS, LabelledCorpus
from holdlake.llm.workers import make_text_udf
from holdlake.operators.sizing import prepare_lookup
from holdlake.scratch import checkpoint

EPOCHS = 4
DEFAULT_THRESHOLD = 0.5

# Grid of candidate cutoffs: the number of steps on either side of margin 0, and the step size.
_STEPS, _STEP = 80, 0.125
# Regularization: shifting a cutoff by a margin of 1 must eliminate this many errors.
_SHIFT_COST = 0.5


class ToxicityFilter:
    """Toxicity classifier trained on ``docs`` and ``labels``, where label 1 means toxic.

    The training sample is capped at ``sample_rows`` texts and ``sample_bytes`` bytes. Thresholds
    are calibrated on all labelled documents.

    Attributes:
        thresholds: ``lang`` and ``threshold`` for each language that has labels.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        epochs: int = EPOCHS,
        seed: int = 0,
    ):
        spark = docs.sparkSession
        corpus = LabelledCorpus(docs, labels)
        model = spark.sparkContext.broadcast(
            train(corpus.sample(sample_rows, sample_bytes, seed), epochs, seed)
        )
        self._margin = make_text_udf(
            spark,
            lambda texts: pa.array(model.value.margins(Encoded.of(texts))),
            pa.float64(),
        )
        margin = self._margin("text").alias("margin")
        self._cut, self.thresholds = calibrate(
            corpus.rows(lambda df: df.select("doc_id", "lang", margin))
        )

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, the language's ``threshold``, and a ``rejected`` flag."""
        scored_df = docs.withColumn(
            "score", _logistic(self._margin("text") - self._cut)
        )
        return (
            with_lookup(
                scored_df.drop("threshold"), F.col("lang"), self.thresholds, "threshold"
            )
            .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
            .withColumn("rejected", F.col("score") >= F.col("threshold"))
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected documents, preserving the input columns."""
        packed_df = docs.select("text", "lang", F.struct("*").alias("row"))
        return self.assess(packed_df).filter(~F.col("rejected")).select("row.*")


def calibrate(labelled_df: DataFrame) -> tuple[float, DataFrame]:
    """Fit a global cutoff and per-language thresholds from ``lang``, ``margin`` and ``label``.

    The global cutoff is the margin that maps to a score of 0.5. The model is overconfident on its
    training sample, so the cutoff minimizes errors on all labelled documents. Each language's cutoff
    is regularized toward the global one, so languages with few labels stay close to it. Only a
    histogram of the margins is shuffled.
    """
    margin_bin = F.greatest(
        F.least(F.floor(F.col("margin") / _STEP), F.lit(_STEPS)), F.lit(-_STEPS - 1)
    )
    is_misclassified = (F.col("step") * _STEP >= F.col("cut")) != F.col("label")
    error_counts = checkpoint(
        labelled_df.groupBy("lang", "label", margin_bin.alias("step"))
        .count()
        .withColumn("cut", F.explode(F.sequence(F.lit(-_STEPS), F.lit(_STEPS))))
        .withColumn("cut", F.col("cut") * _STEP)
        .groupBy("lang", "cut")
        .agg(sum_where(is_misclassified).alias("errors"))
    )

    def find_best_cutoff(prior: float) -> Column:
        cost = F.col("errors") + _SHIFT_COST * F.abs(F.col("cut") - prior)
        return F.min(F.struct(cost, "cut"))["cut"]

    (cutoff,) = (
        error_counts.groupBy("cut")
        .agg(F.sum("errors").alias("errors"))
        .agg(find_best_cutoff(0.0))
        .first()
    )
    cutoff = cutoff or 0.0
    threshold = _logistic(find_best_cutoff(cutoff) - cutoff).alias("threshold")
    return cutoff, prepare_lookup(error_counts.groupBy("lang").agg(threshold))


def _logistic(margin: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(margin / 2)
