"""Detect passages that are near-duplicates of an earlier document, using compact windows.

1. Compute each text's compact windows for several min-hashes. Only the windows are shuffled.
2. Link each window to the earliest window with the same hash, rather than to all of them. This
   keeps the number of comparisons linear, not quadratic, in the documents that share a passage.
3. Use an interval join to find where enough of a document's windows point to one earlier document.
4. Verify those candidate spans by the Jaccard similarity of their shingles.
5. Run an exact search for starts that share enough hashes but remain unmatched, since windows can
   point to an earlier text that shares only part of a passage instead of the true source. This
   ensures that no duplicate sharing enough min-hashes with its source is missed.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.llm.compact_windows import SimilarityConfig
from foliomill.llm.passage_claims import (
    CANDIDATES_SCHEMA,
    EXCERPTS_SCHEMA,
    STARTS_PER_PART,
    VERIFICATION_SCHEMA,
    claims_of,
    excerpts_of,
    verdicts_of,
)
from foliomill.llm.passage_search import find_remaining_matches
from foliomill.llm.window_pointers import window_pointers
from foliomill.llm.words import limit_batch_bytes, text_bytes
from foliomill.storage.workspace import early_shuffle_cleanup, materialize

SECTION_STARTS = 2**14


def find_repeated_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find every passage that is a near-duplicate of one in a document with a smaller ID.

    Returns ``doc_id``, ``start_word``, ``end_word``, the same offsets for ``source_doc_id``, and
    ``similarity``: the lowest among the minimum-length passages merged into this one. Word offsets
    are zero-based and end-exclusive. Words are split on ASCII whitespace, with A-Z lowercased.

    Texts are searched in full. Null, empty and short texts yield no passages, nor do rows with a
    null ID. Rows that share an ID count as one document, and duplicates within a document are not
    reported. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), text_bytes()
    )
    with early_shuffle_cleanup(docs.sparkSession):
        candidates = materialize(
            _build_candidates(window_pointers(texts, config), config)
        )
        results = _verify_candidates(texts, candidates, config)
        results = materialize(
            results.withColumn("stretch", F.monotonically_increasing_id())
        )
        sourceless_spans = results.where(F.isnull("source_id")).select(
            "stretch", "doc_id", "first", "shingles", "unmatched"
        )
        remaining_matches = find_remaining_matches(sourceless_spans, config)
    matches = (
        results.where(F.isnotnull("source_id"))
        .select(*remaining_matches.columns)
        .union(remaining_matches)
    )
    return _merge_overlapping_matches(matches, config.passage_words)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages' words from ``text``, preserving all rows and columns of ``docs``."""

    def is_outside_passages(_: Column, word_idx: Column) -> Column:
        return ~F.exists(
            "cuts", lambda span: word_idx.between(span.start_word, span.end_word - 1)
        )

    words = F.regexp_extract_all(
        "row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0
    )
    filtered_text = F.array_join(F.filter(words, is_outside_passages), "")
    text = F.when(F.isnull("cuts"), F.col("row.text")).otherwise(filtered_text)
    spans = F.collect_set(F.struct("start_word", "end_word"))
    spans_by_doc = passages.groupBy("doc_id").agg(spans.alias("cuts"))
    joined_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _map_batches(
    df: DataFrame, batch_fn: Callable, config: SimilarityConfig, schema: str
) -> DataFrame:
    has_text = "text" in df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches) if has_text else batches:
            yield from batch_fn(batch, config)

    return df.mapInArrow(process_partition, schema)


def _build_candidates(pointers: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group pointers by document section and merge their intervals into candidates."""
    sections_expr = f"sequence(first div {SECTION_STARTS}, (first + starts - 1) div {SECTION_STARTS})"
    with_section = pointers.withColumn("section", F.explode(F.expr(sections_expr)))
    pointer = F.struct("source_id", "shift", "first", "starts", "function")
    per_section = with_section.repartition("doc_id", "section").groupBy(
        "doc_id", "section"
    )
    section_pointers = per_section.agg(F.collect_set(pointer).alias("pointers"))
    eligible_sections = section_pointers.where(F.size("pointers") >= config.agreeing)
    return _map_batches(eligible_sections, claims_of, config, CANDIDATES_SCHEMA)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join each document to the source excerpts its candidates reference, and compare them.

    Both joins on ``texts`` use ``doc_id`` as the join key, so Spark shuffles the texts only once.
    """
    parts_expr = f"sequence((first + shift) div {STARTS_PER_PART}, (end + shift - 1) div {STARTS_PER_PART})"
    with_part = candidates.selectExpr(
        "*", f"explode_outer(IF(source_id IS NULL, NULL, {parts_expr})) AS part"
    )
    required_parts = (
        with_part.groupBy("source_id")
        .agg(F.collect_set("part"))
        .toDF("doc_id", "parts")
    )
    excerpts = _map_batches(
        texts.join(required_parts, "doc_id"), excerpts_of, config, EXCERPTS_SCHEMA
    )

    candidate_list = F.collect_list(F.struct("shift", "first", "end")).alias("claims")
    candidates_by_part = with_part.groupBy("doc_id", "source_id", "part").agg(
        candidate_list
    )
    with_excerpts = skew_join(
        candidates_by_part, excerpts, ["source_id", "part"], "left"
    )
    source = F.struct("source_id", "part", "excerpt", "claims")
    sources = with_excerpts.groupBy("doc_id").agg(
        F.collect_list(source).alias("sources")
    )
    return _map_batches(
        texts.join(sources, "doc_id"), verdicts_of, config, VERIFICATION_SCHEMA
    )


def _merge_overlapping_matches(matches: DataFrame, passage_words: int) -> DataFrame:
    """Merge overlapping matches into passages for each document and source pair."""
    spans = matches.withColumn("end", F.col("end") + passage_words - 1)
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy(
        "first", "end", "shift"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = spans.withColumn("opens", F.col("first") > prev_max_end)
    with_passage_id = with_start_flag.withColumn(
        "passage", F.count_if("opens").over(window_spec)
    )
    passages = with_passage_id.groupBy("doc_id", "source_id", "passage").agg(
        F.min("first").alias("start_word"),
        F.max("end").alias("end_word"),
        F.first("source_id").alias("source_doc_id"),
        F.min(F.col("first") + F.col("shift")).alias("source_start_word"),
        F.max(F.col("end") + F.col("shift")).alias("source_end_word"),
        F.min("similarity").alias("similarity"),
    )
    return passages.drop("source_id", "passage")
