"""Quality classifier using supervised subword embeddings, based on Joulin et al., "Bag of tricks" (2016).

Words, character n-grams and word bigrams are hashed into an embedding table. A document's embeddings are mean-pooled,
and a softmax layer outputs the probability of label 1. Both layers are trained with stochastic gradient descent on a
bounded sample. Scoring takes a single pass over the full texts and needs no shuffle.

Scores depend only on the text, so duplicate rows and rows with null ids are scored normally. Null text is treated as
empty, and empty text as a single empty word. A model trained without any labels always scores 0.5.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wordkin.llm import documents, ragged
from wordkin.llm.tasks import iter_chunks, map_column, share
from wordkin.llm.training import draw_sample, fit_on_sample
from wordkin.llm.words import hash_to_bucket, split_words, substring_hashes

MIN_SCORE = 0.3
NGRAM_SIZES = (3, 4, 5)
# Weight of a word bigram relative to a character n-gram (a word has a dozen or more). Must be a whole number.
BIGRAM_WEIGHT = 4.0
# Each distinct word expands to about 25 features, so this module uses smaller chunks than the others.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings to train ``2**bucket_bits`` embeddings of size ``dimensions`` for ``epochs``, but at least ``min_steps`` steps.

    The training sample is capped at ``max_documents`` untruncated texts and ``max_bytes`` in total.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 4000
    learning_rate: float = 0.2
    max_documents: int = 6000
    max_bytes: int = 24 << 20
    seed: int = 4


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the output layer's weights and biases for the two classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on a sample of the documents that have a ``(doc_id, label)`` row with a label of 0 or 1."""
    sample = draw_sample(docs, labels, training.max_documents)
    return QualityModel(
        **fit_on_sample(
            sample, partial(_train_sgd, training=training), training.max_bytes
        )
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score is the probability of label 1."""
    return docs.select(documents.doc_id(), _score(docs, model).alias("score"))


def filter_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, keeping all columns."""
    return docs.filter(_score(docs, model) >= min_score)


class _Features:
    """Hashed features for a chunk of texts: word and n-gram buckets per distinct word, and a bucket per word bigram."""

    def __init__(self, texts: pa.Array, bucket_bits: int):
        self.words = split_words(texts)
        self.bucket_bits = bucket_bits
        padded = pc.binary_join_element_wise(
            "", self.words.distinct.cast("string"), "", " "
        )
        code_points, bounds = ragged.code_points(padded)
        word_lengths = np.diff(bounds)
        sizes = np.column_stack(
            [word_lengths, *(np.full(len(word_lengths), size) for size in NGRAM_SIZES)]
        )
        counts = np.maximum(word_lengths[:, None] - sizes + 1, 0)
        starts = ragged.concat_ranges(
            np.repeat(bounds[:-1], sizes.shape[1]), counts.ravel()
        )
        hashes = substring_hashes(
            code_points, starts, np.repeat(sizes.ravel(), counts.ravel())
        )
        self.buckets = hash_to_bucket(hashes, bucket_bits)
        self.bounds = ragged.lengths_to_bounds(counts.sum(axis=1))

        # A bigram's hash is the difference of its word hashes, so all bigrams of two identical words share one embedding.
        word_hashes = hashes[self.bounds[:-1]][self.words.index]
        prev_hashes = np.roll(word_hashes, 1)
        prev_hashes[self.words.bounds[:-1]] = 0
        self.pairs = hash_to_bucket(word_hashes - prev_hashes, bucket_bits)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of ``bucket_values`` (one scalar per bucket) over each text's features."""
        totals = (
            ragged.row_sums(bucket_values[self.buckets], self.bounds)[self.words.index]
            + BIGRAM_WEIGHT * bucket_values[self.pairs]
        )
        weights = np.diff(self.bounds)[self.words.index] + BIGRAM_WEIGHT
        return ragged.row_sums(totals, self.words.bounds) / ragged.row_sums(
            weights, self.words.bounds
        )

    def tallies(self) -> Iterator[np.ndarray]:
        """Yield an array per text with one packed integer per distinct bucket: bucket in the low bits, weight in the rest."""
        for start, stop in zip(self.words.bounds, self.words.bounds[1:]):
            word_ids, word_counts = np.unique(
                self.words.index[start:stop], return_counts=True
            )
            sizes = self.bounds[word_ids + 1] - self.bounds[word_ids]
            buckets = np.append(
                self.buckets[ragged.concat_ranges(self.bounds[word_ids], sizes)],
                self.pairs[start:stop],
            )
            weights = np.append(
                np.repeat(word_counts, sizes), np.full(stop - start, BIGRAM_WEIGHT)
            )
            encoded = pa.array(buckets, pa.int32()).dictionary_encode()
            totals = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
            packed_counts = totals << self.bucket_bits | encoded.dictionary.to_numpy()
            yield packed_counts.astype(np.min_scalar_type(packed_counts.max()))


def _compute_bucket_weights(
    packed_counts: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a text's distinct buckets and their weights, normalized to sum to 1."""
    packed_counts = packed_counts.astype(np.int64)
    weights = packed_counts >> bucket_bits
    return packed_counts & ((1 << bucket_bits) - 1), (weights / weights.sum()).astype(
        np.float32
    )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    # Mean pooling and the output layer are both linear, and a two-class softmax depends only on the logit difference,
    # so precompute that difference for each embedding.
    margins = share(
        docs.sparkSession,
        (model.vectors @ (model.output[:, 1] - model.output[:, 0])).astype(np.float64),
    )
    bucket_bits = len(model.vectors).bit_length() - 1
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> np.ndarray:
        means = [
            _Features(chunk, bucket_bits).means(margins.value)
            for chunk in iter_chunks(texts, CHUNK_BYTES)
        ]
        return 0.5 + 0.5 * np.tanh((np.concatenate(means) + bias) / 2)

    return map_column(documents.text(), score_batch, "double")


def _train_sgd(
    texts: pa.Array, targets: np.ndarray, training: TrainingConfig
) -> dict[str, np.ndarray]:
    """Minimize cross-entropy with per-document SGD and a learning rate that decays linearly to zero."""
    examples = [
        counts
        for chunk in iter_chunks(texts, CHUNK_BYTES)
        for counts in _Features(chunk, training.bucket_bits).tallies()
    ]
    rng = np.random.default_rng(training.seed)
    vectors = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)

    n_epochs = max(training.epochs, -(-training.min_steps // max(len(examples), 1)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    for step, example_idx in enumerate(order):
        buckets, weights = _compute_bucket_weights(
            examples[example_idx], training.bucket_bits
        )
        feature_vectors = vectors.take(buckets, axis=0)
        mean = weights @ feature_vectors
        logits = mean @ output + bias
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum() - np.float32(
            [1 - targets[example_idx], targets[example_idx]]
        )
        error *= training.learning_rate * (1 - step / len(order))
        # Scale the update so that the step size of the mean embedding is independent of the number of features.
        vectors[buckets] = feature_vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(mean, error) / (1 + mean @ mean)
        bias -= error
    return {"vectors": vectors, "output": output, "bias": bias}
