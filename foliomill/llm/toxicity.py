"""Toxicity classifier using a string-kernel SVM to detect insults, including obfuscated ones.

The sentence kernel is the sum of the subsequence kernel over all word pairs of two sentences. The
Nyström method approximates it with a few hundred features (a word's kernel values against landmark
words), on which a linear SVM is trained using labelled sentences. A sentence's margin is then a sum
over its words. Because an insult may be split by a space, each pair of adjacent words is also
scored as one word, and the sentence takes the highest margin of any variant. Scoring evaluates the
kernel once per distinct word, and for the few pairs that remain after a coarse and a tighter upper
bound prune those that cannot change the score.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliomill.llm.samples import sample_labelled_texts
from foliomill.llm.sentences import (
    Sentences,
    join_adjacent_words,
    split_sentences,
    find_toxic_indicator_words,
)
from foliomill.llm.string_kernel import JoinedWordUpperBound, LandmarkKernel
from foliomill.llm.words import to_python_list, map_text_batches, remembering

# Margin of a sentence with no similarity to any landmark. The bias is fixed so that unfamiliar
# text is not classified as toxic.
_BIAS = -1.2
_L2_PENALTY = 0.02
_SENTENCE_BATCH_SIZE = 2500
_MINING_PASSES = 4
_MIN_SIMILARITY = 0.02
# L2 penalties for the four calibration features. They favour relying on the most toxic sentence.
_CALIBRATION_PENALTIES = np.array([0.02, 0.02, 1, 2])
_INSERTION_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"


class ToxicityModel(NamedTuple):
    """A sentence's margin is a fixed bias plus its words' kernel values times the ``coefficients``.

    ``calibration`` holds the logistic weights that turn a text's margins into a probability.
    """

    landmarks: pa.Array
    coefficients: np.ndarray
    calibration: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5000,
    sample_bytes: int = 10 * 2**20,
    landmarks: int = 512,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model to ``labels``, which has columns ``doc_id`` and ``label`` (1 if toxic).

    Texts may be single sentences or whole documents. All sentences in a clean text count as clean.
    Sentences in a toxic text count as toxic if they contain an indicator word (see
    ``find_toxic_indicator_words``). Training uses at most ``sample_rows`` whole texts totalling at
    most ``sample_bytes``, drawn by ``sample_labelled_texts``. If no words separate the classes,
    the model classifies every text as clean.
    """
    texts, targets = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    sentences = split_sentences(texts)
    is_toxic = targets == 1
    is_indicator = (
        find_toxic_indicator_words(sentences, is_toxic)
        if 0 < is_toxic.sum() < len(is_toxic)
        else np.zeros(0, bool)
    )
    if not is_indicator.any():
        return ToxicityModel(
            sentences.vocabulary[:0], np.zeros(0), np.array([-3.0, 0, 0, 0])
        )

    rng = np.random.default_rng(seed)
    landmark_words = _select_landmarks(sentences, is_toxic, is_indicator, landmarks)
    kernel = LandmarkKernel(landmark_words)
    coefficients = _fit_sentence_classifier(
        kernel, landmark_words, sentences, is_toxic, is_indicator, rng
    )
    features = _build_calibration_features(
        sentences, _make_toxicity_scorer(kernel, coefficients)(sentences)
    )
    return ToxicityModel(
        landmark_words, coefficients, _fit_logistic(features, is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability of label 1, using all sentences of ``text``.

    Every row is kept and scored independently, so identical texts get identical scores and empty
    input gives empty output. Null and empty texts have no sentences and score as fully clean text.
    """

    def make_batch_scorer() -> Callable[[pa.Array], pa.Array]:
        score_sentences = _make_toxicity_scorer(
            LandmarkKernel(model.landmarks), model.coefficients
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = split_sentences(texts)
            features = _build_calibration_features(
                sentences, score_sentences(sentences)
            )
            return pa.array(_sigmoid(np.einsum("ij,j->i", features, model.calibration)))

        return score_batch

    return docs.withColumn(column, map_text_batches(make_batch_scorer, "double"))


def _select_landmarks(
    sentences: Sentences,
    is_toxic: np.ndarray,
    is_indicator: np.ndarray,
    max_landmarks: int,
) -> pa.Array:
    """Select the most frequent indicator words and the clean words most easily mistaken for them."""
    is_clean = ~is_toxic[sentences.text_of_sentence[sentences.sentence]]
    word_counts = np.bincount(sentences.code)
    clean_counts = np.bincount(sentences.code, is_clean)
    indicator_ids = np.flatnonzero(is_indicator)[
        np.argsort(-word_counts[is_indicator], kind="stable")[: max_landmarks // 2]
    ]
    similarity = np.zeros(len(word_counts))
    indicator_kernel = LandmarkKernel(sentences.vocabulary.take(indicator_ids))
    for word_ids, values in indicator_kernel.blocks(sentences.vocabulary):
        similarity[word_ids] = values.max(axis=1)
    similar_ids = np.flatnonzero(~is_indicator & (similarity > _MIN_SIMILARITY))
    false_positive_risk = similarity[similar_ids] * np.sqrt(clean_counts[similar_ids])
    hard_negative_ids = similar_ids[
        np.argsort(-false_positive_risk, kind="stable")[
            : max_landmarks - len(indicator_ids)
        ]
    ]
    return sentences.vocabulary.take(np.union1d(indicator_ids, hard_negative_ids))


def _fit_sentence_classifier(
    kernel: LandmarkKernel,
    landmarks: pa.Array,
    sentences: Sentences,
    is_toxic: np.ndarray,
    is_indicator: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train on toxic sentences, obfuscated copies of them, and mined hard negatives."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.values(landmarks).astype(float))
    nystrom = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    def build_features(sentence_ids: np.ndarray, obfuscate: bool = False) -> np.ndarray:
        positions = np.flatnonzero(np.isin(sentences.sentence, sentence_ids))
        word_ids = sentences.code[positions]
        row_indices = np.searchsorted(
            np.sort(sentence_ids), sentences.sentence[positions]
        )
        words = to_python_list(sentences.vocabulary.take(word_ids))
        for index in np.flatnonzero(is_indicator[word_ids] & obfuscate):
            words[index] = _insert_random_character(words[index], rng)
        sums = np.zeros((len(sentence_ids), kernel.size), np.float32)
        for word_indices, values in kernel.blocks(pa.array(words, pa.large_binary())):
            for row, word_values in zip(row_indices[word_indices], values):
                sums[row] += word_values
        return sums @ nystrom

    def sample_indices(mask: np.ndarray) -> np.ndarray:
        return rng.permutation(np.flatnonzero(mask))[:_SENTENCE_BATCH_SIZE]

    is_unused_negative = ~is_toxic[sentences.text_of_sentence]
    positive_ids = sample_indices(
        ~is_unused_negative
        & (np.bincount(sentences.sentence, is_indicator[sentences.code]) > 0)
    )
    examples = [
        build_features(positive_ids),
        build_features(positive_ids, obfuscate=True),
    ]
    negative_ids = sample_indices(is_unused_negative)
    for _ in range(_MINING_PASSES):
        is_unused_negative[negative_ids] = False
        examples.append(build_features(negative_ids))
        coefficients = nystrom @ _fit_svm(
            np.concatenate(examples), 2 * len(positive_ids)
        )
        margins = _compute_margins(
            sentences, kernel.weighted(sentences.vocabulary, coefficients)
        )
        violating_ids = np.flatnonzero(is_unused_negative & (margins > -1))
        negative_ids = violating_ids[
            np.argsort(-margins[violating_ids])[:_SENTENCE_BATCH_SIZE]
        ]
        if margins[negative_ids].max(initial=-1) < -0.5:
            break
    return coefficients


def _insert_random_character(word: bytes, rng: np.random.Generator) -> bytes:
    chars = word.decode()
    index = rng.integers(len(chars))
    inserted_char = (
        chars[index]
        if rng.random() < 0.3
        else _INSERTION_ALPHABET[rng.integers(len(_INSERTION_ALPHABET))]
    )
    return (chars[: index + 1] + inserted_char + chars[index + 1 :]).encode()


def _fit_svm(examples: np.ndarray, n_toxic: int) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method. The toxic examples must come first."""
    signs = np.where(np.arange(len(examples)) < n_toxic, 1, -1)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (examples @ weights + _BIAS), 0)

    def loss(weights: np.ndarray) -> float:
        return np.square(slack(weights)).sum() + _L2_PENALTY * weights @ weights

    weights = np.zeros(examples.shape[1])
    while True:
        support_vectors = examples[slack(weights) > 0]
        targets = signs[slack(weights) > 0] - _BIAS
        hessian = support_vectors.T @ support_vectors + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, targets @ support_vectors) - weights
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=loss
        )
        if loss(new_weights) > 0.999 * loss(weights):
            return min(weights, new_weights, key=loss)
        weights = new_weights


def _compute_margins(sentences: Sentences, word_weights: np.ndarray) -> np.ndarray:
    return np.bincount(sentences.sentence, word_weights[sentences.code]) + _BIAS


def _make_toxicity_scorer(
    kernel: LandmarkKernel, coefficients: np.ndarray
) -> Callable[[Sentences], np.ndarray]:
    """Return a function that computes each sentence's maximum margin, floored at 0.

    The maximum covers the original sentence and each variant with two adjacent words joined.
    """
    upper_bound = JoinedWordUpperBound(kernel, coefficients)

    @remembering
    def compute_word_stats(words: pa.Array) -> pa.Array:
        columns = list(kernel.weights_and_pulls(words, coefficients))
        return pa.StructArray.from_arrays(columns, ["weight", "pull"])

    def score_sentences(sentences: Sentences) -> np.ndarray:
        weights, pulls = (
            field.to_numpy()
            for field in compute_word_stats(sentences.vocabulary).flatten()
        )
        margins = _compute_margins(sentences, weights)
        right_positions = np.flatnonzero(sentences.adjoins)
        left_ids = sentences.code[right_positions - 1]
        right_ids = sentences.code[right_positions]
        sentence_ids = sentences.sentence[right_positions]
        toxicity = np.maximum(margins, 0)
        same_sentence = sentences.sentence[right_positions - 1] == sentence_ids
        base_margins = margins[sentence_ids] - (
            weights[right_ids] + weights[left_ids] * same_sentence
        )
        coarse_bounds = base_margins + upper_bound.of_pairs(
            sentences.vocabulary, pulls, left_ids, right_ids
        )
        is_candidate = coarse_bounds >= toxicity[sentence_ids]
        joined_words, pair_ids = join_adjacent_words(
            sentences, right_positions[is_candidate]
        )
        sentence_ids = sentence_ids[is_candidate]
        base_margins = base_margins[is_candidate]
        is_candidate = (
            base_margins + upper_bound.of_joined(joined_words)[pair_ids]
            >= toxicity[sentence_ids]
        )
        candidate_ids, pair_ids = np.unique(pair_ids[is_candidate], return_inverse=True)
        joined_margins = (
            base_margins[is_candidate]
            + kernel.weighted(joined_words.take(candidate_ids), coefficients)[pair_ids]
        )
        np.maximum.at(toxicity, sentence_ids[is_candidate], joined_margins)
        return toxicity

    return score_sentences


def _build_calibration_features(
    sentences: Sentences, toxicity: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept, capped max, and log-scaled total and mean toxicity."""
    text_ids = sentences.text_of_sentence
    n_texts = sentences.n_texts
    max_toxicity = np.zeros(n_texts)
    total_toxicity = np.bincount(text_ids, toxicity, n_texts)
    np.maximum.at(max_toxicity, text_ids, np.minimum(toxicity, 1))
    mean_toxicity = total_toxicity / np.maximum(
        np.bincount(text_ids, minlength=n_texts), 1
    )
    return np.column_stack(
        [
            np.ones(n_texts),
            max_toxicity,
            np.log1p(total_toxicity),
            np.log1p(20 * mean_toxicity),
        ]
    )


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(_CALIBRATION_PENALTIES)
        gradient = (
            features.T @ (probabilities - is_toxic) + _CALIBRATION_PENALTIES * weights
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
