"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import pytest

from foliomill.llm import decontamination, jobs, jobs_sql, words
from foliomill.llm.decontamination import find_contamination, remove_spans
from foliomill.storage.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    plain_words,
    generate_text,
    to_sorted_tuples,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_search(text, items):
    doc_words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(doc_words) - ngram_size + 1):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    boundaries = [
        i
        for i in range(len(doc_words) + 1)
        if (i in matched_positions) != (i - 1 in matched_positions)
    ]
    return (
        len(doc_words),
        boundaries[::2],
        boundaries[1::2],
        sorted(map(str, matched_ids - {None})),
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample, sql):
    assert_same_rows(
        jobs.benchmark_overlap(spark, sample), sql(jobs_sql.BENCHMARK_OVERLAP)
    )


@pytest.mark.parametrize("block_bytes, shard_bytes", [(10**6, 10**6), (170, 300)])
def test_finds_all_matches_regardless_of_block_and_shard_size(
    spark, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(words, "BATCH_BYTES", shard_bytes)
    passage = generate_text(40, 1).split()
    items = [
        (10, " ".join(passage[:25])),
        (9, " ".join(passage[15:]).title()),
        (9, "short item"),
        (7, "item"),
        (None, "no id here"),
        (3, None),
        (4, "?!"),
        (5, "la " * 12),
    ]
    texts = [
        ", ".join(passage),
        " ".join(passage[:9]),
        " ".join([*passage[3:13], "between", *passage[:10]]),
        "ends with short",
        "item starts this",
        "SHORT-ITEM no id here",
        "la " * 300,
        f"{generate_text(30_000, 2)} short item",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        10,
        block_bytes,
    )
    summary = result.select(
        "doc_id", "n_words", "spans.start_word", "spans.end_word", "item_ids"
    )
    assert to_sorted_tuples(summary) == to_sorted_tuples(
        (row[0], *brute_force_search(row[1], items)) for row in rows
    )


def test_additional_blocks_materialize_only_deduplicated_matches(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(1, "first item"), (2, "other item")]
    rows = [
        (n, "first item, other item" if n % 2 else generate_text(20, n))
        for n in range(60)
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result = find_contamination(documents(spark, rows), benchmark, block_bytes=11)
    summary = result.select(
        "doc_id", "n_words", "spans.start_word", "spans.end_word", "item_ids"
    )
    assert to_sorted_tuples(summary) == to_sorted_tuples(
        (n, *brute_force_search(text, items)) for n, text in rows
    )
    assert [df.count() for df in materialized] == [len(items), 1]


def test_remove_spans_preserves_surrounding_text(spark):
    docs = documents(
        spark,
        [(1, "Größe: Short,  item! Bleibt é short item"), (2, None), (3, " clean ")],
    )
    result = find_contamination(
        docs, spark.createDataFrame([(1, "short item")], ITEM_SCHEMA)
    )
    assert to_sorted_tuples(remove_spans(result).select("doc_id", "text")) == [
        (1, "Größe: ! Bleibt é "),
        (2, None),
        (3, " clean "),
    ]


def test_empty_inputs_have_no_contamination(spark):
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert to_sorted_tuples(
        find_contamination(docs, empty_benchmark).select("n_words", "spans", "item_ids")
    ) == [(0, [], []), (2, [], [])]
    assert find_contamination(
        documents(spark, []), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
