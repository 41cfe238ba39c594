"""Size-limited text batching and tokenization using arrays rather than Python objects."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.arrays import lengths_to_offsets

Batch = TypeVar("Batch")

# Bytes of text a task processes at a time. A batch may exceed this by at most one document.
BATCH_BYTES = 2 * 2**20

# Word separator sets: ASCII whitespace, or every ASCII character except letters and digits.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC_ASCII = bytes(code for code in range(128) if not chr(code).isalnum())

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOWERCASE_TABLE = bytes(range(256)).lower()
_MOST_REMEMBERED_WORDS = 1_000_000


def text_bytes() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text")


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.

    The JVM holds each batch in off-heap buffers, which it frees only much later.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, BATCH_BYTES)


def slices_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts totalling about ``BATCH_BYTES`` each."""
    return slices_by_size(pc.binary_length(texts).to_numpy())


def slices_by_size(sizes: np.ndarray, limit: int | None = None) -> Iterator[slice]:
    """Return consecutive row slices whose sizes sum to about ``limit`` (default ``BATCH_BYTES``)."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // (limit or BATCH_BYTES)
    boundaries = [*np.unique(batch_ids, return_index=True)[1].tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def release_memory_between_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Release unused Arrow memory after each batch, as reused workers would otherwise retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BATCH_BYTES`` of ``text``."""
    return (
        batch[rows]
        for batch in release_memory_between_batches(batches)
        for rows in slices_by_text_bytes(batch["text"])
    )


def map_text_batches(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]], data_type: str
) -> Column:
    """Compute a column by applying the function from ``make_batch_fn`` to each batch of ``text``."""

    @F.arrow_udf(data_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make_batch_fn()
        for texts in release_memory_between_batches(batches):
            for rows in slices_by_text_bytes(texts):
                yield compute(texts[rows])

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    return process_batches.asNondeterministic()(text_bytes())


class Words(NamedTuple):
    """A tokenized batch of texts. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``, which holds the texts
    separated and surrounded by newlines.
    """

    spelled: pa.Array
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split binary texts on ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    data = b"\n".join([b"", *to_python_list(texts), b""])
    word_byte_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
    word_bytes = data.translate(_LOWERCASE_TABLE if lower else None, separators)
    words = binary_array_from_offsets(
        pa.py_buffer(word_bytes), lengths_to_offsets(ends - starts)
    )
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        words, bounds, np.frombuffer(data, np.uint8), starts, ends, text_starts
    )


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list. ``to_pylist`` is 10x slower for short values."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def binary_array_from_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words)), np.uint64, len(words)
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad the words with spaces, returning the code points and the space positions."""
    joined = b" ".join([b"", *to_python_list(words), b""]).decode(errors="replace")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, np.flatnonzero(code_points == ord(" "))


def remembering(
    compute: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Memoize an expensive function per word, clearing the cache when it is full."""
    empty = pa.array([], pa.large_binary())
    cached_words, cached_values = empty, compute(empty)

    def lookup(words: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_values
        if len(cached_words) > _MOST_REMEMBERED_WORDS:
            cached_words, cached_values = empty, compute(empty)
        vocabulary, word_ids = build_vocabulary(words)
        vocab_indices = pc.index_in(cached_words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        cached_words, cached_values = pa.concat_arrays(
            [cached_words, new_words]
        ), pa.concat_arrays([cached_values, compute(new_words)])
        return cached_values.take(cache_indices[word_ids])

    return lookup
