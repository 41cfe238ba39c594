"""Batch tokenization from a tokenizer file, encoding each distinct word only once."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foliomill.llm.arrays import lengths_to_offsets
from foliomill.llm.words import (
    WHITESPACE,
    to_python_list,
    binary_array_from_offsets,
    remembering,
    split_words,
    build_vocabulary,
)

# Config of lowercasing BPE tokenizers that drop whitespace, so that no token spans two words.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# That config maps each of these letters independently and splits letter runs from this punctuation.
_LETTERS = "".join(chr(code) for code in range(256) if chr(code).isalpha())
_PUNCTUATION = ".,;:!?"


def load_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.LargeListArray]:
    """Return a function mapping binary texts to ``encode(text, add_special_tokens=False).ids``.

    Padding and truncation are disabled. Tokenizers that support word-level encoding process each
    distinct word once, which is about ten times faster; all others encode whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    ids_type = pa.large_list(
        pa.uint16() if max(tokenizer.get_vocab().values()) < 2**16 else pa.uint32()
    )

    def encode_texts(texts: pa.Array) -> pa.LargeListArray:
        strings = to_python_list(texts.cast(pa.large_string()))
        return pa.array(
            [tokenizer.encode(s, add_special_tokens=False).ids for s in strings],
            ids_type,
        )

    if not _supports_word_level_encoding(tokenizer):
        return encode_texts

    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
    }
    tokenize = tokenizer.model.tokenize

    @remembering
    def encode_pieces(pieces: pa.Array) -> pa.LargeListArray:
        is_alpha = _is_alphabetic(pieces.view(pa.large_string()))
        alpha_pieces = to_python_list(pieces.filter(is_alpha).view(pa.large_string()))
        alpha_ids = [
            [token.id for token in tokenize(piece.translate(char_map))]
            for piece in alpha_pieces
        ]
        encoded = pa.concat_arrays(
            [encode_texts(pieces.filter(~is_alpha)), pa.array(alpha_ids, ids_type)]
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def encode_by_word(texts: pa.Array) -> pa.LargeListArray:
        words = split_words(texts, WHITESPACE, lower=False)
        vocabulary, codes = build_vocabulary(words.spelled)
        piece_tokens = encode_pieces(
            _split_trailing_punctuation(vocabulary.view(pa.large_string()))
        )
        word_tokens = _concat_list_segments(
            piece_tokens, np.arange(0, len(piece_tokens) + 1, 2)
        )
        return _concat_list_segments(word_tokens.take(codes), words.bounds)

    return encode_by_word


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    steps = {name: getattr(tokenizer, name) for name in _WORD_LEVEL_CONFIG}
    config = {
        name: json.loads(s.__getstate__()) for name, s in steps.items() if s is not None
    }
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokens_supported = all(
        text[0] == "<" and not set(text) & set(WHITESPACE.decode())
        for text in added_tokens
    )
    return config == _WORD_LEVEL_CONFIG and tokens_supported


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into (lowercased letters, trailing punctuation), or else (word, empty)."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = _is_alphabetic(stems)
    lengths = pc.binary_length(words).to_numpy()
    split_at = np.where(is_alpha, pc.binary_length(stems).to_numpy(), lengths)
    data = pc.if_else(is_alpha, pc.ascii_lower(words), words).buffers()[2]
    return binary_array_from_offsets(
        data,
        lengths_to_offsets(np.column_stack([split_at, lengths - split_at]).ravel()),
    )


def _concat_list_segments(
    lists: pa.LargeListArray, offsets: np.ndarray
) -> pa.LargeListArray:
    """Concatenate the lists within each segment defined by ``offsets``."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)
