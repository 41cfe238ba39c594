"""Tests for duplicate passage detection against a brute-force comparison of all windows."""

import random

import pytest

from foliomill.llm import jobs, passage_search, window_pointers, words
from foliomill.llm.compact_windows import SimilarityConfig
from foliomill.llm.passages import remove_passages, find_repeated_passages
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    spaced_words,
    to_sorted_tuples,
)


def make_shingles(tokens):
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def find_verbatim_duplicates(tokens_by_doc):
    """Return each (doc_id, word position) in a 50-word window seen in an earlier document."""
    first_doc_by_window, duplicates = {}, set()
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        for start in range(len(tokens) - 49):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + 50]), doc_id
                )
                < doc_id
            ):
                duplicates.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
    return duplicates


def assert_complete_and_sound(passages, rows):
    tokens_by_doc = {doc_id: spaced_words(text) for doc_id, text in rows}
    assert find_verbatim_duplicates(tokens_by_doc) <= {
        (p.doc_id, position)
        for p in passages
        for position in range(p.start_word, p.end_word)
    }
    for p in passages:
        shingles, source_tokens = (
            make_shingles(tokens_by_doc[p.doc_id][p.start_word :][:50]),
            tokens_by_doc[p.source_doc_id],
        )
        source_windows = (
            make_shingles(source_tokens[start : start + 50])
            for start in range(p.source_start_word, p.source_end_word - 49)
        )
        assert p.source_doc_id < p.doc_id and any(
            len(shingles & window) >= 0.8 * len(shingles | window)
            for window in source_windows
        )


def test_finds_all_verbatim_duplicates_in_sample(spark, sample, sql):
    rows = zip(*sql("SELECT doc_id, text FROM documents").to_pydict().values())
    assert_complete_and_sound(jobs.duplicate_passages(spark, sample).collect(), rows)


def test_finds_near_duplicates_and_ignores_short_or_dissimilar_passages(spark):
    rows = []
    for base_id in range(0, 400, 4):
        passage = generate_text(70, base_id).split()
        edits = [["changed"], [], [passage[35], "added"]]
        edited = [*passage[:35], *edits[base_id % 3], *passage[36:]]
        dissimilar = [word if i % 12 else "other" for i, word in enumerate(passage)]
        for doc_id, part in enumerate(
            [passage, edited, passage[:40], dissimilar], base_id
        ):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(30, 1000 + doc_id),
                            *part,
                            generate_text(30, 2000 + doc_id),
                        ]
                    ),
                )
            )
    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_complete_and_sound(passages, rows)
    assert all((p.doc_id % 4, p.doc_id - p.source_doc_id) == (1, 1) for p in passages)
    assert len({p.doc_id for p in passages}) >= 97


def test_finds_verbatim_duplicates_despite_earlier_fragments(spark):
    rows = []
    for base_id in range(0, 200, 5):
        passage = generate_text(52, base_id).split()
        parts = [passage[:30], passage[12:42], passage[24:], passage, passage]
        for doc_id, part in enumerate(parts, base_id):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(25, 1000 + doc_id),
                            *part,
                            generate_text(25, 2000 + doc_id),
                        ]
                    ),
                )
            )
    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_complete_and_sound(passages, rows)
    assert {(p.doc_id, p.source_doc_id) for p in passages} == {
        (n + 4, n + 3) for n in range(0, 200, 5)
    }


def test_finds_near_duplicates_despite_earlier_fragments(spark):
    rows = []
    for base_id in range(0, 500, 5):
        passage = generate_text(52, base_id).split()
        # Replace one word to create a synthetic near-duplicate.
        edited = [*passage[:26], "changed", *passage[27:]]
        parts = [passage[:30], passage[12:42], passage[24:], passage, edited]
        for doc_id, part in enumerate(parts, base_id):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(25, 1000 + doc_id),
                            *part,
                            generate_text(25, 2000 + doc_id),
                        ]
                    ),
                )
            )
    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_complete_and_sound(passages, rows)
    assert all((p.doc_id % 5, p.doc_id - p.source_doc_id) == (4, 1) for p in passages)
    assert len({p.doc_id for p in passages}) >= 97


def test_finds_source_among_many_dissimilar_candidates(spark):
    # Synthetic data: the last two texts share their shingles with many earlier, dissimilar texts.
    passage = generate_text(50, 0).split()
    rotated = [
        " ".join([*passage[20:], *generate_text(12, 1).split(), *passage[:30]])
    ] * 3
    near_misses = [
        " ".join([*passage[:10], f"edit{n}", *passage[11:]]) for n in range(80)
    ]
    similar_pair = [" ".join(passage), " ".join([*passage[:-1], "changed"])]
    passages = find_repeated_passages(
        documents(spark, list(enumerate([*rotated, *near_misses, *similar_pair])))
    )
    assert passages.where("doc_id = 84").collect() == [(84, 0, 50, 83, 0, 50, 45 / 47)]


def test_shared_line_below_passage_length_yields_no_candidate_pairs(spark, monkeypatch):
    # Synthetic data: repeating a word before the shared line leaves fewer distinct shingles,
    # so two such passages reach the similarity threshold.
    shared_line, rows = generate_text(44, 0), []
    for doc_id in range(120):
        prefix = (
            generate_text(9, 1000 + doc_id)
            if doc_id % 2
            else " ".join([f"um{doc_id}"] * 6)
        )
        rows.append((doc_id, f"{prefix} {f'own{doc_id} ' * (doc_id % 2)}{shared_line}"))
    original_compare = passage_search._compared
    pair_counts = []

    def spy_compare(pairs, *args):
        pair_counts.append(pairs.select("stretch", "source").distinct().count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(passage_search, "_compared", spy_compare)
    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert {p[1:] for p in passages} == {(0, 50, 0, 0, 50, 0.8)}
    assert {p.doc_id for p in passages} == set(range(2, 120, 2))
    assert sum(pair_counts) == 0


def test_exact_search_matches_brute_force_across_shingle_set_sizes(spark):
    config = SimilarityConfig(passage_words=20)
    rng = random.Random(0)
    width = config.width
    base_shingles = rng.choices(range(40), k=30)
    texts = [
        [
            rng.randrange(60) if rng.random() < 0.15 else shingle
            for shingle in base_shingles
        ]
        for _ in range(60)
    ]
    shingle_sets = {
        (doc_id, start): set(text[start : start + width])
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    }
    expected = {
        key
        for key, shingles in shingle_sets.items()
        if any(
            source_key[0] < key[0] and len(shingles & s) / len(shingles | s) >= 0.8
            for source_key, s in shingle_sets.items()
        )
    }
    segments = spark.createDataFrame(
        [
            (n, n, 0, text, [True] * (len(text) - width + 1))
            for n, text in enumerate(texts)
        ],
        "stretch long, doc_id long, first long, shingles array<long>, unmatched array<boolean>",
    )
    matches = passage_search.find_remaining_matches(
        segments.coalesce(1).localCheckpoint(), config
    )
    starts = [
        (m.doc_id, start) for m in matches.collect() for start in range(m.first, m.end)
    ]
    assert 100 < len(expected) < len(shingle_sets) - 100
    assert sorted(starts) == sorted(expected)


@pytest.mark.parametrize("batch_bytes", [3000, 10**7])
def test_all_duplicates_link_to_first_occurrence(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(words, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(
        "foliomill.llm.window_pointers._WINDOWS_PER_SHIPMENT", batch_bytes
    )
    monkeypatch.setattr("foliomill.llm.passages.SECTION_STARTS", batch_bytes // 50)
    passages = find_repeated_passages(
        documents(spark, [(n, generate_text(200, 0)) for n in reversed(range(300))])
    )
    assert sorted(passages.collect()) == [
        (n, 0, 200, 0, 0, 200, 1.0) for n in range(1, 300)
    ]


def test_route_count_scales_with_corpus_without_losing_passages(spark, monkeypatch):
    monkeypatch.setattr(window_pointers, "WINDOWS_PER_ROUTE", 20)
    docs = documents(spark, [(n, generate_text(200, n // 2)) for n in range(40)])
    route_count, doubled_route_count = (
        window_pointers.choose_route_count(df, SimilarityConfig())
        for df in (docs, docs.union(docs))
    )
    assert route_count > 80 and doubled_route_count >= 2 * route_count - 1
    expected = [(n, 0, 200, n - 1, 0, 200, 1.0) for n in range(1, 40, 2)]
    assert sorted(find_repeated_passages(docs).collect()) == expected


def test_edge_case_rows_are_fully_searched_and_duplicate_passages_removed(spark):
    suffix = " ".join(generate_text(40_000, 910).split()[-60:])
    docs = documents(
        spark,
        [*make_edge_case_rows(), (1, suffix), (2, "la " * 3000), (3, "LA\n" * 2000)],
    )
    passages = find_repeated_passages(docs)
    expected = [(1, 0, 60, -5, 39_940), (3, 0, 2000, 2, 0), (908, 0, 70, 907, 0)]
    assert to_sorted_tuples(passages.drop("source_end_word", "similarity")) == expected
    expected_docs = [
        (r.doc_id, "" if r.doc_id in (1, 3, 908) else r.text, *r[2:])
        for r in docs.collect()
    ]
    assert to_sorted_tuples(remove_passages(docs, passages)) == to_sorted_tuples(
        expected_docs
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_empty_input_or_short_texts_yield_no_passages(spark, rows):
    assert find_repeated_passages(documents(spark, rows)).collect() == []
