"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index for each
shard, and searches it for every benchmark window. No shuffle is needed unless the benchmark is too
large for a single broadcast.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.distributed.ordered import with_running_aggregates, running_sum
from foliomill.llm.arrays import (
    find_covered_intervals,
    expand_intervals,
    offsets_to_segment_ids,
)
from foliomill.llm.fm_index import FMIndex
from foliomill.llm.words import (
    NON_ALPHANUMERIC_ASCII,
    Words,
    map_text_batches,
    split_words,
    text_bytes,
    build_vocabulary,
)
from foliomill.storage.workspace import materialize

BLOCK_BYTES = 16 * 2**20

_SPANS_SCHEMA = (
    "array<struct<start_word: long, end_word: long, start_byte: long, end_byte: long>>"
)
_HITS_SCHEMA = f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
_MERGE_SPANS_SQL = f"""
    aggregate(
        array_sort(concat(row.spans, spans)),
        CAST(array() AS {_SPANS_SCHEMA}),
        (merged, span) -> IF(
            span.start_word <= get(merged, 0).end_word,
            array_prepend(slice(merged, 2, size(merged)), named_struct(
                'start_word', merged[0].start_word,
                'end_word', greatest(merged[0].end_word, span.end_word),
                'start_byte', merged[0].start_byte,
                'end_byte', greatest(merged[0].end_byte, span.end_byte))),
            array_prepend(merged, span)),
        merged -> reverse(merged))
"""
_REMOVE_SPANS_SQL = """
    IF(size(spans) = 0, text, array_join(zip_with(
        array_prepend(spans.end_byte, 0L),
        array_append(spans.start_byte, bigint(octet_length(text))),
        (low, high) -> string(substring(binary(text), int(low + 1), int(high - low)))), ''))
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the merged ``spans`` to remove and the sorted ``item_ids`` found in them.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if shorter. Spans are
    zero-based, half-open word and UTF-8 byte ranges; overlapping or adjacent windows are merged.

    The benchmark is broadcast in blocks of ``block_bytes`` plus at most one item, with one pass
    over the documents per block. Additional passes materialize only their hits, not the documents.

    Null and empty texts have no words. Items with a null id produce spans but are not listed, and
    ids are deduplicated. Every row of ``docs`` is searched independently and kept regardless of
    length. Empty input produces empty output. Existing columns with the output names are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    search_exprs = (
        map_text_batches(
            partial(_BenchmarkSearcher, broadcast(block), window_words), _HITS_SCHEMA
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    # Temporarily store the result struct in ``spans`` to avoid reserving another column name.
    fields = {name: F.col(f"spans.{name}") for name in ("spans", "n_words", "item_ids")}
    results = docs.withColumn("spans", next(search_exprs)).withColumns(fields)
    extra_hits = [_materialize_hits(docs, search_expr) for search_expr in search_exprs]
    return (
        _merge_hits(results, reduce(DataFrame.union, extra_hits))
        if extra_hits
        else results
    )


def remove_spans(results: DataFrame) -> DataFrame:
    """Remove the contaminated spans from ``text`` in the output of ``find_contamination``."""
    return results.withColumn("text", F.expr(_REMOVE_SPANS_SQL))


def _text_digest() -> Column:
    """Hash the text as a join key for hits, which are the same for all duplicates of a text."""
    return F.unhex(F.sha2(text_bytes(), 256)).alias("digest")


def _materialize_hits(docs: DataFrame, search_expr: Column) -> DataFrame:
    """Materialize the search result (``found``) for each distinct text with at least one hit."""
    hits = docs.select("text", search_expr.alias("found")).where(
        F.size("found.spans") > 0
    )
    return materialize(hits.select(_text_digest(), "found").dropDuplicates(["digest"]))


def _merge_hits(results: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge hits from additional blocks, at most one row per text and block, into ``results``."""
    aggs = (
        F.flatten(F.collect_list(f"found.{n}")).alias(n) for n in ("spans", "item_ids")
    )
    rows = results.select(_text_digest(), F.struct("*").alias("row"))
    joined = skew_join(rows, hits.groupBy("digest").agg(*aggs), "digest", "left")
    spans = F.coalesce(F.expr(_MERGE_SPANS_SQL), "row.spans")
    item_ids = F.coalesce(
        F.array_sort(F.array_union("row.item_ids", "item_ids")), "row.item_ids"
    )
    merged = F.col("row").withField("spans", spans).withField("item_ids", item_ids)
    return joined.select(merged.alias("row")).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    sized = items.withColumn(
        "size", F.length("text") + F.coalesce(F.length("item_id"), F.lit(1))
    )
    total_bytes = sized.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    order_by = ["item_id", "text"]
    with_offsets = materialize(
        with_running_aggregates(sized, [], order_by, {"before": running_sum("size")})
    )
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.where(
            F.col("before").between(start, start + block_bytes - 1)
        ).toArrow()


class _BenchmarkSearcher:
    """Searches document shards for the windows of one benchmark block."""

    def __init__(self, block: Broadcast, window_words: int):
        words = split_words(
            block.value["text"].combine_chunks(), NON_ALPHANUMERIC_ASCII
        )
        self._vocabulary, self._codes = build_vocabulary(words.spelled)
        widths = np.clip(np.diff(words.bounds), 1, window_words)
        item_idx, self._starts = expand_intervals(
            words.bounds[:-1], words.bounds[1:] - widths + 1
        )
        self._widths = widths[item_idx]
        self._item_ids = block.value["item_id"].combine_chunks().take(item_idx)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NON_ALPHANUMERIC_ASCII)
        vocabulary, codes = build_vocabulary(words.spelled)
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        sentinels = np.arange(len(texts)) + 1
        index = FMIndex(np.insert(codes + len(texts) + 1, words.bounds[1:], sentinels))
        doc_offsets = words.bounds + np.arange(len(texts) + 1)

        shard_codes = pc.add(pc.index_in(self._vocabulary, vocabulary), len(texts) + 1)
        symbols = shard_codes.fill_null(-1).to_numpy()[self._codes]
        low, high = index.search(symbols, self._starts, self._starts + self._widths)

        # Deduplicate windows by index row range and width so each phrase is located only once.
        windows = np.flatnonzero(low < high)
        matches = np.column_stack([low[windows], high[windows], self._widths[windows]])
        phrases, window_phrase_ids = np.unique(matches, axis=0, return_inverse=True)
        phrase_ids, rows = expand_intervals(phrases[:, 0], phrases[:, 1])
        positions = index.locate(rows)

        phrase_docs = pa.table(
            {
                "phrase": phrase_ids,
                "doc": np.searchsorted(doc_offsets, positions, "right") - 1,
            }
        )
        phrase_items = pa.table(
            {"phrase": window_phrase_ids, "item_id": self._item_ids.take(windows)}
        )
        spans = _build_document_spans(
            words,
            doc_offsets,
            *find_covered_intervals(positions, positions + phrases[phrase_ids, 2]),
        )
        fields = [
            pa.array(np.diff(words.bounds)),
            spans,
            _collect_item_ids(phrase_docs, phrase_items, len(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])


def _build_document_spans(
    words: Words, doc_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert intervals of the indexed sequence to per-document word and byte spans."""
    doc_idx = offsets_to_segment_ids(doc_offsets)[starts]
    fields = {
        "start_word": starts - doc_offsets[doc_idx],
        "end_word": ends - doc_offsets[doc_idx],
        "start_byte": words.starts[starts - doc_idx] - words.text_starts[doc_idx],
        "end_byte": words.ends[ends - doc_idx - 1] - words.text_starts[doc_idx],
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(starts, doc_offsets), spans)


def _collect_item_ids(
    holders: pa.Table, phrase_items: pa.Table, n_docs: int
) -> pa.ListArray:
    """Return sorted matching item ids per document. ``holders`` maps phrases to documents."""

    def select_distinct(table: pa.Table, *columns: str) -> pa.Table:
        return table.group_by(columns, use_threads=False).aggregate([])

    distinct_docs = select_distinct(holders, "phrase", "doc")
    distinct_items = select_distinct(phrase_items.drop_null(), "phrase", "item_id")
    pairs = distinct_docs.join(
        distinct_items, "phrase", join_type="inner", use_threads=False
    )
    order_by = [("doc", "ascending"), ("item_id", "ascending")]
    doc_items = select_distinct(pairs, "doc", "item_id").sort_by(order_by)
    offsets = np.searchsorted(doc_items["doc"].to_numpy(), np.arange(n_docs + 1))
    return pa.ListArray.from_arrays(offsets, doc_items["item_id"].combine_chunks())
