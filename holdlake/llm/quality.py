"""Score text quality with a Naive Bayes support vector machine (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams, both of words (preserving case and
punctuation) and of word *shapes*, which generalize across languages. Spark computes each n-gram's
document frequency per class. The log-count ratio scales the n-gram's binary feature, and a linear
model with hinge loss is fitted to a bounded sample by dual coordinate descent.

Every row is scored solely on its full text, so duplicate rows get the same score. A null text is
treated as empty and scored by the bias. If the labels contain only one class, it is predicted for
every text; with no labels every score is 0.5. Empty input gives an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm import arrays
from holdlake.llm.labelled import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    LabelledCorpus,
    Sample,
    logistic,
)
from holdlake.llm.words import NON_SPACE, TokenizedTexts, split_words, iter_ngram_hashes
from holdlake.llm.workers import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    iter_text_chunks,
    make_text_udf,
)

FEATURE_BITS = 20
WORD_NGRAM = 2
SHAPE_NGRAM = 2

_COUNTS_SCHEMA = pa.schema(
    {"feature": pa.int32(), "bad": pa.int32(), "good": pa.int32()}
)
# A text exactly on the margin scores 0.12 or 0.88.
_SLOPE = 2.0


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-grams, with weights premultiplied by their log-count ratios."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        features, offsets = ngram_sets(texts)
        totals = np.bincount(
            arrays.offsets_to_run_ids(offsets), self.weights[features], len(texts)
        )
        return logistic(
            _SLOPE * (totals / np.sqrt(np.maximum(np.diff(offsets), 1)) + self.bias)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1, where 0.5 or more predicts good quality."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(broadcast_model.value.scores(texts)),
            pa.float64(),
        )
        return docs.withColumn("score", score_udf("text"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model to ``labels``, where 1 means good.

    Log-count ratios use all labelled documents. The SVM is trained on a sample of at most
    ``sample_rows`` texts and ``sample_bytes`` bytes. ``cost`` is the margin violation penalty (C).
    """
    corpus = LabelledCorpus(docs, labels)
    sample = corpus.sample(sample_rows, sample_bytes, seed)
    if len(set(sample.labels)) < 2:
        class_sign = sum(1.0 if is_good else -1.0 for is_good in set(sample.labels))
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), class_sign)
    counts = document_frequencies(corpus.rows(lambda df: df.select("doc_id", "text")))
    weights, bias = fit_hinge(_scaled_rows(sample, counts), sample.labels, cost, seed)
    ratios = log_count_ratios(counts, counts.sum(axis=1))
    return QualityModel((weights * ratios).astype(np.float32), bias)


def ngram_sets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array with per-text offsets."""
    words = split_words(texts, NON_SPACE)
    word_hashes = words.hashes()
    views = iter_ngram_hashes(word_hashes, WORD_NGRAM), iter_ngram_hashes(
        _word_shape_hashes(words, word_hashes), SHAPE_NGRAM
    )
    remaining_words = words.offsets[1:].repeat(words.counts) - np.arange(
        len(words.starts)
    )
    columns = []
    for size, hashes in (ngrams for view in views for ngrams in view):
        features = (arrays.mix64(hashes) >> (64 - FEATURE_BITS)).astype(np.int32)
        # Fall back to the shorter n-gram where this one would run past the end of the text.
        padded = np.resize(features, len(remaining_words))
        columns.append(
            np.where(remaining_words >= size, padded, columns[-1])
            if size > 1
            else features
        )
    return arrays.deduplicate_within_runs(
        np.stack(columns, axis=1).ravel(), words.offsets * len(columns)
    )


def document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Count the documents containing each feature per class, given ``text`` and ``label``."""

    def count_features(batches: Batches) -> Batches:
        totals = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.int32)
            for chunk, texts in iter_text_chunks(batch["text"]):
                features, offsets = ngram_sets(texts)
                flat_idx = features + (labels[chunk] << FEATURE_BITS).repeat(
                    np.diff(offsets)
                )
                np.add.at(totals.ravel(), flat_idx, np.int32(1))
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen.astype(np.int32), *totals[:, seen]], schema=_COUNTS_SCHEMA
        )

    partial_counts = map_batches(labelled, count_features, _COUNTS_SCHEMA)
    summed = (
        partial_counts.groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
    )
    feature_ids, *class_counts = (column.to_numpy() for column in summed.columns)
    counts = np.zeros((2, 1 << FEATURE_BITS))
    counts[:, feature_ids] = class_counts
    return counts


def log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's rate in good texts to its rate in bad texts.

    Smoothing is proportional to the class ``totals``, so an unseen feature has a log ratio of 0.
    """
    rates = counts / (totals[:, None] + 1) + 1 / (totals.min() + 1)
    return np.log(rates[1] / rates[0])


def fit_hinge(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    seed: int = 0,
    tolerance: float = 0.01,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse rows by dual coordinate descent (Hsieh et al., 2008).

    Each step solves exactly for one row's dual variable, clipped to between 0 and ``cost``.
    Training stops early once no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    signs = np.where(labels, 1.0, -1.0).tolist()
    curvatures = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(seed)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = signs[row] * (float(weights.take(features) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / curvatures[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[features] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return weights, bias


def _word_shape_hashes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes and its log-scaled consecutive repeat count."""
    data = np.frombuffer(words.data, np.uint8)
    text_ids = arrays.offsets_to_run_ids(words.offsets)
    log_repeats = np.log2(
        arrays.concat_ranges(
            1, np.diff(arrays.run_offsets(hashes.view(np.int64) + text_ids))
        )
    )
    byte_classes = (
        _BYTE_CLASSES[data[words.starts]] << 8 | _BYTE_CLASSES[data[words.ends - 1]]
    )
    return arrays.mix64(byte_classes << 8 | log_repeats.astype(np.uint64))


def _scaled_rows(
    sample: Sample, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's feature indices and values, scaled by leave-one-out log-count ratios.

    Each text is excluded from the counts used to scale it. Otherwise its rare n-grams would leak
    its label, and the model would not generalize.
    """
    rows, totals = [], counts.sum(axis=1)
    for chunk in arrays.slice_by_budget(list(map(len, sample.texts)), CHUNK_BYTES):
        features, offsets = ngram_sets(sample.texts[chunk])
        sizes = np.diff(offsets)
        is_good = sample.labels[chunk].repeat(sizes)
        ratios = log_count_ratios(counts[:, features] - [~is_good, is_good], totals)
        values = (ratios / np.sqrt(sizes).repeat(sizes)).astype(np.float32)
        rows += zip(np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1]))
    return rows
