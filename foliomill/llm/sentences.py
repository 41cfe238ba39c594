"""Sentence splitting for the toxicity model, and weak supervision from document-level labels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliomill.llm.arrays import (
    lengths_to_offsets,
    expand_intervals,
    offsets_to_segment_ids,
    rolling_hashes,
    flag_run_starts,
)
from foliomill.llm.words import (
    NON_ALPHANUMERIC_ASCII,
    to_code_points,
    binary_array_from_offsets,
    split_words,
    build_vocabulary,
)

# Longer sentences and words are scored in chunks of this size.
LONGEST_SENTENCE, LONGEST_WORD_BYTES = 20, 64

_CUE_LENGTHS = (4, 5, 6, 7)
# A cue must be this many times as common in toxic texts as in clean ones, and occur mostly there.
_MIN_CUE_ODDS = 8


class Sentences(NamedTuple):
    """A tokenized batch of texts, with each word's ``vocabulary`` index (``code``) and ``sentence``.

    ``adjoins`` flags words that follow another word of the same text with no sentence terminator
    in between.
    """

    vocabulary: pa.Array
    code: np.ndarray
    sentence: np.ndarray
    text_of_sentence: np.ndarray
    n_texts: int
    adjoins: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts on newlines, ``.``, ``!`` and ``?``, chunking overlong sentences and words.

    Punctuation inside a word is dropped and consecutive single letters are merged, so "i.d.i.o.t"
    and "i d i o t" both normalise to "idiot". Words are lowercased.
    """
    tokens = split_words(texts, NON_ALPHANUMERIC_ASCII)
    lengths = tokens.ends - tokens.starts
    whitespace_positions = np.flatnonzero(tokens.data <= ord(" "))
    text_ids = offsets_to_segment_ids(tokens.bounds)
    is_word_start = flag_run_starts(
        np.searchsorted(whitespace_positions, tokens.starts)
    )
    is_word_start[1:] &= (
        (lengths[1:] > 1) | (lengths[:-1] > 1) | (text_ids[1:] != text_ids[:-1])
    )
    buffer = tokens.spelled.buffers()[2]
    word_ids, offsets = _split_long_words(
        buffer, lengths_to_offsets(lengths)[np.append(is_word_start, True)]
    )
    words = binary_array_from_offsets(buffer, offsets)

    after_terminator = np.roll(np.isin(tokens.data[tokens.ends], list(b".!?\n")), 1)
    text_ids = text_ids[is_word_start][word_ids]
    positions = np.arange(len(words))
    starts = flag_run_starts(text_ids) | (
        after_terminator[is_word_start][word_ids] & flag_run_starts(word_ids)
    )
    adjoins = ~starts
    starts = (
        positions - np.maximum.accumulate(np.where(starts, positions, 0))
    ) % LONGEST_SENTENCE == 0
    vocabulary, codes = build_vocabulary(words)
    lowercased = pc.utf8_lower(vocabulary.view(pa.large_string())).view(
        pa.large_binary()
    )
    return Sentences(
        lowercased, codes, np.cumsum(starts) - 1, text_ids[starts], len(texts), adjoins
    )


def join_adjacent_words(
    sentences: Sentences, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Append each word at ``positions`` to its predecessor; return the distinct results and codes."""
    words = sentences.vocabulary
    pairs = sentences.code[positions - 1].astype(int) << 32 | sentences.code[positions]
    unique_pairs, codes = np.unique(pairs, return_inverse=True)
    pair_words = words.take(unique_pairs >> 32), words.take(unique_pairs & 0xFFFFFFFF)
    return pc.binary_join_element_wise(*pair_words, pa.scalar(b"", words.type)), codes


def _split_long_words(
    buffer: pa.Buffer, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chunk long words at UTF-8 character boundaries; return the chunks' word ids and offsets."""
    n_chunks = -(-np.diff(offsets) // LONGEST_WORD_BYTES)
    word_ids, chunk_indices = expand_intervals(np.zeros_like(n_chunks), n_chunks)
    chunk_starts = offsets[word_ids] + chunk_indices * LONGEST_WORD_BYTES
    data = np.frombuffer(buffer, np.uint8)
    while (is_continuation_byte := data[chunk_starts] >> 6 == 0b10).any():
        chunk_starts -= is_continuation_byte
    return word_ids, np.append(chunk_starts, offsets[-1])


def find_toxic_indicator_words(
    sentences: Sentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the vocabulary words that explain the ``is_toxic`` labels.

    Most sentences of a toxic text are harmless. To identify the toxic ones, cues are selected
    greedily: each is the character n-gram most significantly overrepresented in toxic texts, among
    words that contain no cue yet. The search is repeated for toxic texts that remain unexplained,
    such as those in a rare language. An indicator word is one that contains a cue.
    """
    word_text_keys = (
        sentences.code.astype(int) * len(is_toxic)
        + sentences.text_of_sentence[sentences.sentence]
    )
    word_ids, text_ids = np.divmod(
        np.unique_counts(word_text_keys).values, len(is_toxic)
    )
    text_weights = _inverse_duplicate_weights(sentences)
    is_indicator = np.zeros(len(sentences.vocabulary), bool)
    unexplained = is_toxic.copy()
    while unexplained.any():
        weights_by_label = (text_weights * unexplained, text_weights * ~is_toxic)
        has_cue = _find_words_with_cues(
            sentences.vocabulary,
            word_ids,
            text_ids,
            weights_by_label,
            at_least_one=not is_indicator.any(),
        )
        if not has_cue.any():
            break
        is_indicator |= has_cue
        unexplained[text_ids[has_cue[word_ids]]] = False
    return is_indicator


def _find_words_with_cues(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    weights_by_label: tuple[np.ndarray, np.ndarray],
    at_least_one: bool,
) -> np.ndarray:
    """Run one greedy cue search over (word, text) pairs, given per-text toxic and clean weights."""
    n_texts = len(weights_by_label[0])
    n_words = len(vocabulary)
    toxic_counts, clean_counts = (
        np.bincount(word_ids, w[text_ids], n_words) for w in weights_by_label
    )
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    ngram_ids, ngram_word_ids = _find_candidate_ngrams(
        vocabulary, toxic_counts, clean_counts, base_rate
    )

    posting_offsets = lengths_to_offsets(np.bincount(word_ids, minlength=n_words))
    candidate_indices, postings = expand_intervals(
        posting_offsets[ngram_word_ids], posting_offsets[ngram_word_ids + 1]
    )
    pairs, pair_ids = np.unique(
        ngram_ids[candidate_indices] * n_texts + text_ids[postings], return_inverse=True
    )
    pair_ngram_ids, pair_text_ids = np.divmod(pairs, n_texts)
    has_cue = np.zeros(n_words, bool)
    while len(ngram_ids):
        # An n-gram in several words of one text gets extra weight, saturating below two texts.
        word_counts = np.bincount(pair_ids, ~has_cue[ngram_word_ids[candidate_indices]])
        weights = 2 * word_counts / (word_counts + 1)
        scores = _log_likelihood_ratio(
            *(
                np.bincount(pair_ngram_ids, weights * w[pair_text_ids])
                for w in weights_by_label
            ),
            base_rate,
        )
        threshold = (
            0 if at_least_one and not has_cue.any() else np.log(20 * len(scores))
        )
        if scores.max() <= threshold:
            break
        has_cue[ngram_word_ids[ngram_ids == scores.argmax()]] = True
    return has_cue


def _inverse_duplicate_weights(sentences: Sentences) -> np.ndarray:
    """Weight texts by inverse MinHash frequency, so near-duplicates count about once in total."""
    hashes = rolling_hashes(sentences.code.astype(np.uint64), 4)
    text_ids = sentences.text_of_sentence[sentences.sentence]
    within_text = text_ids[: len(hashes)] == text_ids[3:]
    min_hashes = ~np.arange(sentences.n_texts, dtype=np.uint64)
    np.minimum.at(min_hashes, text_ids[3:][within_text], hashes[within_text])
    _, group_ids, group_sizes = np.unique(
        min_hashes, return_inverse=True, return_counts=True
    )
    return 1 / group_sizes[group_ids]


def _find_candidate_ngrams(
    vocabulary: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of n-gram and word ids for n-grams overrepresented in toxic texts."""
    code_points, space_positions = to_code_points(vocabulary)
    word_ids = offsets_to_segment_ids(space_positions)
    remaining_chars = space_positions[word_ids + 1] - np.arange(len(word_ids)) + 1
    ngram_hashes, ngram_word_ids = [], []
    for length in _CUE_LENGTHS:
        starts = np.flatnonzero(remaining_chars >= length)
        hashes, ngram_ids = np.unique(
            rolling_hashes(code_points, length)[starts], return_inverse=True
        )
        toxic_totals, clean_totals = (
            np.bincount(ngram_ids, counts[word_ids[starts]])
            for counts in (toxic_counts, clean_counts)
        )
        is_candidate = (
            _log_likelihood_ratio(toxic_totals, clean_totals, base_rate) > 0
        )[ngram_ids]
        ngram_hashes.append(hashes[ngram_ids[is_candidate]])
        ngram_word_ids.append(word_ids[starts[is_candidate]])
    return np.unique(np.concatenate(ngram_hashes), return_inverse=True)[
        1
    ], np.concatenate(ngram_word_ids)


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the counts' log-likelihood ratio against the base rate, or 0 if the odds are too low."""
    observed_rate = (toxic_counts + 1e-9) / (toxic_counts + clean_counts + 2e-9)
    ratio = toxic_counts * np.log(observed_rate / base_rate) + clean_counts * np.log(
        (1 - observed_rate) / (1 - base_rate)
    )
    return np.where(
        toxic_counts
        > clean_counts * max(_MIN_CUE_ODDS * base_rate / (1 - base_rate), 1),
        ratio,
        0,
    )
