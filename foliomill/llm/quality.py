"""A quality classifier based on averaged subword embeddings.

See Joulin et al., "Bag of tricks for efficient text classification" (2016). A text's features are
its words, word bigrams and the character n-grams of its words, hashed into buckets. Each bucket has
a learned embedding; a softmax layer classifies the mean of a text's embeddings.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliomill.llm.arrays import offsets_to_segment_ids, rolling_hashes
from foliomill.llm.samples import sample_labelled_texts
from foliomill.llm.words import (
    WHITESPACE,
    to_code_points,
    map_text_batches,
    split_words,
    build_vocabulary,
    word_hashes,
)

_BUCKET_BITS = 19
_NGRAM_LENGTHS = (3, 4, 5)
# Special buckets: one occurs once in every text, the other is shared by all repeated-word bigrams.
_END_OF_TEXT, _DOUBLED_WORD = 0, 1
# Upweight bigrams, which would otherwise be dominated by the dozen or more features per word.
_PAIR_COUNT = 2
_VECTOR_RATE, _OUTPUT_RATE = 0.5, 0.02
_MIN_STEPS = 4000


class QualityModel(NamedTuple):
    """An embedding per hash bucket, and the softmax layer's weights for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 12 * 2**20,
    dimensions: int = 8,
    epochs: int = 2,
    seed: int = 0,
) -> QualityModel:
    """Train a model with SGD to predict each ``doc_id``'s ``label``, where 1 means high quality.

    Training uses at most ``sample_rows`` full texts totalling at most ``sample_bytes``, selected by
    ``sample_labelled_texts``. If the sample is empty, the model scores every text 0.5.
    """
    texts, targets = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    feature_bags = [
        _Features.of(texts[row : row + 1]).bag() for row in range(len(texts))
    ]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.standard_normal((2, dimensions), np.float32) / dimensions**0.5
    # Alternate between labels so the minority class is learned as well as the majority class.
    steps_per_label = max(epochs * len(feature_bags), _MIN_STEPS) // 2
    rows_by_label = [
        rng.permutation(np.flatnonzero(targets == label)) for label in set(targets)
    ]
    order = np.ravel([np.resize(rows, steps_per_label) for rows in rows_by_label], "F")
    for step, row in enumerate(order):
        (buckets, weights), decay = feature_bags[row], 1 - step / len(order)
        active_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ active_embeddings
        error = _softmax(output_weights @ mean_embedding)
        error[targets[row]] -= 1
        # Divide by the squared norm of the weights so the mean embedding's update is independent
        # of text length.
        update = decay * _VECTOR_RATE / (weights @ weights) * (error @ output_weights)
        embeddings[buckets] = active_embeddings - np.outer(weights, update)
        output_weights -= decay * _OUTPUT_RATE * np.outer(error, mean_embedding)
    return QualityModel(embeddings, output_weights)


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability of label 1, based only on the full ``text``.

    Every row is kept and scored independently, so identical texts get the same score and empty
    input gives an empty result. A null text is scored as an empty string.
    """
    # The softmax depends only on the difference between the logits, which is linear in the embeddings.
    logit_diffs = model.vectors @ (model.output[1] - model.output[0])
    broadcast_diffs = docs.sparkSession.sparkContext.broadcast(logit_diffs)
    return docs.withColumn(
        column,
        map_text_batches(
            lambda: partial(_score_texts, broadcast_diffs.value), "double"
        ),
    )


def _score_texts(leads: np.ndarray, texts: pa.Array) -> pa.Array:
    logit_diff = _Features.of(texts).means(leads)
    return pa.array(_softmax(np.stack([np.zeros_like(logit_diff), logit_diff]))[1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Word and subword features are stored once per distinct word."""

    n_texts: int
    word_text: np.ndarray
    word_code: np.ndarray
    inner_code: np.ndarray
    inner_bucket: np.ndarray
    pair_text: np.ndarray
    pair_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words = split_words(texts, WHITESPACE, lower=False)
        vocabulary, codes = build_vocabulary(words.spelled)
        hashes = word_hashes(vocabulary)
        text_idx = offsets_to_segment_ids(words.bounds)

        code_points, word_offsets = to_code_points(vocabulary)
        word_idx = offsets_to_segment_ids(word_offsets)
        remaining_chars = word_offsets[word_idx + 1] - np.arange(len(word_idx)) + 1
        subword_codes = [np.arange(len(vocabulary))]
        subword_hashes = [hashes]
        for length in _NGRAM_LENGTHS:
            starts = np.flatnonzero(remaining_chars >= length)
            subword_codes.append(word_idx[starts])
            subword_hashes.append(rolling_hashes(code_points, length)[starts])

        bigrams = np.where(
            codes[1:] == codes[:-1],
            _DOUBLED_WORD,
            _hash_to_bucket(rolling_hashes(hashes[codes], 2)),
        )
        in_same_text = text_idx[1:] == text_idx[:-1]
        subword_features = np.concatenate(subword_codes), _hash_to_bucket(
            np.concatenate(subword_hashes)
        )
        return cls(
            len(texts),
            text_idx,
            codes,
            *subword_features,
            text_idx[1:][in_same_text],
            bigrams[in_same_text]
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features."""

        def sum_per_text(
            subword_values: np.ndarray | None, bigram_values: np.ndarray | None
        ) -> np.ndarray:
            word_sums = np.bincount(self.inner_code, subword_values)[self.word_code]
            bigram_sums = np.bincount(self.pair_text, bigram_values, self.n_texts)
            return (
                np.bincount(self.word_text, word_sums, self.n_texts)
                + _PAIR_COUNT * bigram_sums
            )

        sums = sum_per_text(
            bucket_values[self.inner_bucket], bucket_values[self.pair_bucket]
        )
        return (sums + float(bucket_values[_END_OF_TEXT])) / (
            sum_per_text(None, None) + 1
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a single text's distinct buckets and their relative frequencies."""
        all_buckets = np.concatenate(
            [self.inner_bucket, self.pair_bucket, [_END_OF_TEXT]]
        )
        subword_counts = np.bincount(self.word_code)[self.inner_code]
        counts = np.concatenate(
            [subword_counts, np.full(len(self.pair_bucket), _PAIR_COUNT), [1]]
        )
        buckets, inverse = np.unique(all_buckets, return_inverse=True)
        weights = np.bincount(inverse, counts) / counts.sum()
        return buckets.astype(np.int32), weights.astype(np.float32)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _BUCKET_BITS).view(np.int64)
