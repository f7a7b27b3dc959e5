"""Join and sample the labelled subset of a corpus for the classifiers.

Labels are a table of ``doc_id`` and ``label``. Rows with a null id, or with a label other than 0
or 1, are ignored. Multiple labels for an id are resolved by majority vote, with ties going to 1.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.scratch import materialize

SAMPLE_ROWS = 8000
SAMPLE_BYTES = 1 << 25
# At this many documents, the broadcast hash table of ids and labels takes tens of megabytes.
MAX_BROADCAST_LABELS = 1_000_000


class Sample(NamedTuple):
    """UTF-8 texts and their labels, in a seeded random order."""

    texts: list[bytes]
    labels: np.ndarray


class LabelledCorpus:
    """A corpus with labels for a subset of its documents."""

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_broadcast_labels: int = MAX_BROADCAST_LABELS,
    ):
        label = F.col("label").try_cast("double")
        valid_labels = labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
        majority_label = (F.avg(label) >= 0.5).alias("label")
        self._docs = docs
        self._labels = materialize(valid_labels.groupBy("doc_id").agg(majority_label))
        self._few = self._labels.count() <= max_broadcast_labels

    def rows(self, featurize: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the ``featurize`` output for each labelled document, with its Boolean ``label``.

        A small label table is broadcast to filter the documents first. A large one is joined to
        the features, which must include ``doc_id``, so that nothing else is shuffled.
        """
        if not self._few:
            return featurize(self._docs).join(self._labels, "doc_id")
        labels = F.broadcast(self._labels)
        return featurize(self._docs.join(labels, "doc_id", "semi")).join(
            labels, "doc_id"
        )

    def sample(
        self, rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES, seed: int = 0
    ) -> Sample:
        """Sample distinct, untruncated texts, up to ``rows`` texts and ``size`` bytes in total.

        Each label gets half of both limits. Sampling depends only on the ids and ``seed``, not on
        partitioning. An id with several texts contributes only the first in byte order, so no id
        can dominate the sample.
        """
        sample_key = F.xxhash64(F.lit(seed), "doc_id")
        ids_by_label = [
            self._labels.filter(F.col("label") == value) for value in (False, True)
        ]
        sampled_ids = DataFrame.union(
            *(ids.orderBy(sample_key).limit(rows // 2) for ids in ids_by_label)
        )
        text = F.coalesce("text", F.lit("")).alias("text")
        texts = (
            self._docs.select("doc_id", text)
            .join(F.broadcast(sampled_ids), "doc_id")
            .filter(F.octet_length("text") <= size // 2)
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .groupBy("text", "label")
            .agg(F.min(sample_key).alias("draw"))
        )
        label_window = Window.partitionBy("label").orderBy("draw", "text")
        capped_df = (
            texts.withColumn("place", F.row_number().over(label_window))
            .filter(F.col("place") <= rows // 2)
            .withColumn("size", F.sum(F.octet_length("text")).over(label_window))
            .filter(F.col("size") <= size // 2)
        )
        sampled_rows = sorted(
            capped_df.select("draw", F.col("text").cast("binary"), "label").collect()
        )
        return Sample(
            [bytes(row.text) for row in sampled_rows],
            np.array([row.label for row in sampled_rows]),
        )


def in_fold(fold: int, *, of: int) -> Column:
    """Return whether a row's id hashes to ``fold`` among ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def training_labels(
    labels: DataFrame, label_col: str, is_held_out: Column
) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` as ``label``, excluding the held-out rows."""
    return labels.filter(~is_held_out).select("doc_id", F.col(label_col).alias("label"))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert margins to scores between 0 and 1; a margin of 0 maps to 0.5."""
    return 0.5 + 0.5 * np.tanh(np.asarray(margins, float) / 2)
