"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's vector is the sum of a few embedding table rows, selected by hashing the word and its
stems. This needs no vocabulary, tolerates individual hash collisions and generalizes to other
forms of a word. Filters of several widths are convolved over the text and then max-pooled.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from holdlake.llm import arrays
from holdlake.llm.labelled import Sample, logistic
from holdlake.llm.words import LOWER_ALPHANUMERIC, split_words

TABLE_BITS = 20
DIMENSIONS = 8
STEM_BYTES = (5, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_POSITIONS_PER_CHUNK = 1 << 13
_BATCH_TEXTS = 32
_TABLE_STEP, _DENSE_STEP = 0.03, 0.05
# Scales of the random noise and the label association scores used to initialize the weights.
_NOISE, _LEANING_GAIN = 0.3, 5.0
# An embedding row is common if at least this many training texts use it.
_COMMON_DOC_FREQUENCY = 20
# Magnitude of the logit assigned to every text when the sample has only one class.
_CONFIDENCE_THRESHOLD = 4.0
_GRID = 128


class Encoded(NamedTuple):
    """Embedding row indices for each token position. Each text is followed by padding (row 0)."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Encoded":
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        words = split_words(lowercased, LOWER_ALPHANUMERIC)
        word_hashes = words.hashes()
        offsets = arrays.lengths_to_offsets(words.counts + _MAX_FILTER_WIDTH)
        stem_hashes = [
            arrays.mix64(words.prefix_hashes(size) + size) for size in STEM_BYTES
        ]
        hashes = np.stack(
            [arrays.mix64(word_hashes), word_hashes << 32, *stem_hashes], axis=1
        )
        rows = np.zeros((offsets[-1], hashes.shape[1]), np.int32)
        rows[arrays.concat_ranges(offsets[:-1], words.counts)] = np.maximum(
            hashes >> (64 - TABLE_BITS), 1
        )
        return cls(rows, offsets)

    def row_sets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding rows and the text offsets, once per hash function."""
        return (
            arrays.deduplicate_within_runs(column.copy(), self.offsets)
            for column in self.rows.T
        )


class ConvNet:
    """Embeddings, filters, max pooling and a logistic output. Untrained, its logit is ``bias``."""

    def __init__(self, rng: np.random.Generator, bias: float = 0.0):
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self.table = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
        # All filters are stored at the maximum width; the mask zeroes the unused weights.
        self.mask = np.float32(
            np.arange(_MAX_FILTER_WIDTH)[:, None, None] < widths[:, None]
        )
        filters = rng.normal(0, _NOISE, (_MAX_FILTER_WIDTH, len(widths), DIMENSIONS))
        # Initialize every other filter to use the label associations; the rest can learn phrases.
        filters[:, :, 0] = np.arange(len(widths)) % 2
        self.filters = np.float32(filters * self.mask)
        self.output = np.full(len(widths), 2 / len(widths), np.float32)
        self.bias = np.array(bias)

    def margins(self, encoded: Encoded) -> np.ndarray:
        """Return each text's log odds of label 1, pooling in chunks to bound memory use."""
        pooled = np.zeros((len(self.output), len(encoded.offsets) - 1), np.float32)
        text_ids = arrays.offsets_to_run_ids(encoded.offsets)
        for start in range(0, len(text_ids), _POSITIONS_PER_CHUNK):
            chunk_text_ids = text_ids[start : start + _POSITIONS_PER_CHUNK]
            rows = encoded.rows[
                start : start + _POSITIONS_PER_CHUNK + _MAX_FILTER_WIDTH
            ]
            activations = self._responses(rows, self._vectors(rows))[
                :, : len(chunk_text_ids)
            ]
            offsets = arrays.run_offsets(chunk_text_ids)[:-1]
            chunk_max = np.maximum.reduceat(activations, offsets, axis=1)
            pooled[:, chunk_text_ids[offsets]] = np.maximum(
                pooled[:, chunk_text_ids[offsets]], chunk_max
            )
        return (self.output[:, None] * pooled).sum(axis=0, dtype=float) + self.bias

    def gradients(
        self, batch: Encoded, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Compute the log loss gradients for a batch.

        Returns the embedding rows, their gradients, and the filter, output and bias gradients.
        """
        vectors = self._vectors(batch.rows)
        activations = self._responses(batch.rows, vectors)
        bounds = zip(batch.offsets[:-1].tolist(), batch.offsets[1:].tolist())
        max_positions = np.stack(
            [a + activations[:, a:b].argmax(axis=1) for a, b in bounds]
        )
        pooled = activations[np.arange(len(activations)), max_positions]

        grad_logits = np.float32(logistic(pooled @ self.output + self.bias) - labels)
        grad_pooled = (grad_logits[:, None] * self.output)[:, :, None]
        windows = max_positions + np.arange(_MAX_FILTER_WIDTH)[:, None, None]
        grad_words = (grad_pooled * self.filters[:, None])[..., None, :]
        grad_filters = (grad_pooled * vectors[windows]).sum(axis=1) * self.mask
        return (
            batch.rows[windows],
            grad_words,
            [grad_filters, grad_logits @ pooled, grad_logits.sum()],
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(rows) + _MAX_FILTER_WIDTH, DIMENSIONS), np.float32)
        for column in rows.T:
            vectors[: len(rows)] += self.table.take(column, axis=0)
        return vectors

    def _responses(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's activation at each window start position, or 0 for padding."""
        activations = sum(
            weights @ vectors[i:][: len(rows)].T
            for i, weights in enumerate(self.filters)
        )
        activations[:, rows[:, 0] == 0] = 0
        return activations


def train(sample: Sample, epochs: int, seed: int = 0) -> ConvNet:
    """Train a classifier. It predicts a constant score unless the sample has both classes.

    The embedding table uses plain SGD with a lower learning rate for rare rows, so a word's
    updates are proportional to the evidence for it. All other parameters use AdaGrad.
    """
    rng = np.random.default_rng(seed)
    texts, labels = _drop_near_duplicates(sample)
    if len(set(labels)) < 2:
        return ConvNet(
            rng, _CONFIDENCE_THRESHOLD if labels.any() else -_CONFIDENCE_THRESHOLD
        )
    batch_indices = np.array_split(
        rng.permutation(len(texts)), len(texts) // _BATCH_TEXTS + 1
    )

    # Encoded texts are three times the size of the sample, so re-encode them on each pass.
    def iter_batches() -> Iterator[tuple[Encoded, np.ndarray]]:
        for i in rng.permutation(len(batch_indices)):
            yield Encoded.of([texts[n] for n in batch_indices[i]]), labels[
                batch_indices[i]
            ]

    model, (doc_freq, associations) = ConvNet(rng), _label_associations(iter_batches)
    common_rows = np.flatnonzero(doc_freq >= _COMMON_DOC_FREQUENCY)
    model.table[common_rows] = rng.normal(0, _NOISE, (len(common_rows), DIMENSIONS))
    model.table[:, 0] = _LEANING_GAIN * associations
    logits = np.concatenate([model.margins(encoded) for encoded, _ in iter_batches()])
    model.bias -= np.quantile(logits, 1 - labels.mean(), method="midpoint")

    row_learning_rates = (_TABLE_STEP * doc_freq / (doc_freq + _COMMON_DOC_FREQUENCY))[
        :, None
    ]
    adagrad_state = [
        (param, np.ones_like(param))
        for param in (model.filters, model.output, model.bias)
    ]
    for _ in range(epochs):
        for batch in iter_batches():
            rows, grad_rows, grad_dense = model.gradients(*batch)
            np.subtract.at(model.table, rows, row_learning_rates[rows] * grad_rows)
            for (param, squared_grad_sum), gradient in zip(adagrad_state, grad_dense):
                squared_grad_sum += gradient**2
                param -= _DENSE_STEP * gradient / np.sqrt(squared_grad_sum)
    # Quantize so that sums are exact and a score does not depend on the text's position in a batch.
    for param in (model.table, model.filters):
        param *= _GRID
        np.divide(np.rint(param, out=param), _GRID, out=param)
    return model


def _drop_near_duplicates(sample: Sample) -> Sample:
    """Keep one text per label and MinHash. Duplicates would make all their words look predictive."""
    unique_texts = {}
    for text, label in zip(*sample):
        shingles, *_ = split_words([text], LOWER_ALPHANUMERIC).shingles(
            _MAX_FILTER_WIDTH
        )
        unique_texts.setdefault((label, *np.sort(arrays.mix64(shingles))[:1]), text)
    return Sample(
        list(unique_texts.values()), np.array([label for label, *_ in unique_texts])
    )


def _label_associations(
    iter_batches: Callable[[], Iterator[tuple]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each embedding row's document frequency and its association with label 1 (0 to 1).

    Max pooling propagates gradients to only a few positions per text. With random initialization
    these are rarely the predictive ones, so the network overfits instead. The association score
    measures evidence beyond two standard errors above chance, smoothed with a pseudocount of two.
    A second pass recomputes it, down-weighting texts that a stronger word already explains.
    """
    neg_counts, pos_counts = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for encoded, labels in iter_batches():
        for rows, offsets in encoded.row_sets():
            is_positive = labels.repeat(np.diff(offsets))
            np.add.at(pos_counts, rows[is_positive], np.float32(1))
            np.add.at(neg_counts, rows[~is_positive], np.float32(1))
    neg_counts[0] = pos_counts[0] = 0
    base_rate = float(pos_counts.sum() / (pos_counts.sum() + neg_counts.sum() + 1))

    def compute_associations(evidence: np.ndarray) -> np.ndarray:
        totals = evidence + neg_counts
        threshold = base_rate * totals + 2 * np.sqrt(
            totals * base_rate * (1 - base_rate)
        )
        return np.maximum(evidence - threshold, 0) / (1 - base_rate) / (totals + 2)

    initial_scores = compute_associations(pos_counts)
    weighted_counts = np.zeros_like(pos_counts)
    for encoded, labels in iter_batches():
        for rows, offsets in encoded.row_sets():
            scores = initial_scores[rows]
            sizes = np.diff(offsets)
            max_scores = np.maximum.reduceat(scores, offsets[:-1]).repeat(sizes)
            is_predictive = labels.repeat(sizes) & (scores > 0)
            np.add.at(
                weighted_counts,
                rows[is_predictive],
                scores[is_predictive] / max_scores[is_predictive],
            )
    return pos_counts + neg_counts, compute_associations(weighted_counts)
