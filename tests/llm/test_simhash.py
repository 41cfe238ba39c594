"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from foliomill.llm import jobs
from foliomill.llm.simhash import (
    covering_masks,
    cluster_fingerprints,
    near_duplicate_groups,
    deduplicate_by_group,
)
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    spaced_words,
    to_sorted_tuples,
)


def reference_fingerprint(text):
    words = spaced_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    components = {value: {value} for _, value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= radius and components[left] is not components[
            right
        ]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    rows_with_id = [(d, value) for d, value in fingerprints if d is not None]
    return [
        (d, v, min((e for e, w in rows_with_id if w in components[v]), default=None))
        for d, v in fingerprints
    ]


def to_unsigned_rows(groups):
    return to_sorted_tuples(
        (d, value % 2**64, component) for d, value, component in groups.collect()
    )


@pytest.mark.parametrize(
    "radius, varying", [(0, -1), (1, -1), (3, -1), (3, 0xF0F0), (4, 0xFFFFF << 44)]
)
def test_masks_cover_all_bit_differences_within_radius(radius, varying):
    masks = covering_masks(radius, varying)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(mask & varying and not ~mask & ~varying & 2**64 - 1 for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if varying >> bit & 1], radius
    ):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_sample_groups_match_brute_force(spark, sample, sql):
    rows = sql("SELECT doc_id, text FROM documents").to_pylist()
    expected = reference_components(
        [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    )
    assert to_sorted_tuples(jobs.near_duplicates(spark, sample)) == to_sorted_tuples(
        (d, f"{v:016x}", c) for d, v, c in expected
    )


@pytest.mark.parametrize("largest_bucket", [8, 2048])
def test_clustering_is_exact_for_skewed_buckets_and_long_chains(spark, largest_bucket):
    rng = random.Random(1)
    values = [rng.getrandbits(64)]
    for step in range(40):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), 3 + (step % 15 == 0)))
        )
    values += [
        values[0] ^ sum(1 << 4 * bit + 3 for bit in rng.sample(range(16), 6))
        for _ in range(200)
    ]
    rng.shuffle(values)
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    fingerprints = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    ).coalesce(2)
    assert to_unsigned_rows(
        cluster_fingerprints(fingerprints, 3, largest_bucket)
    ) == to_sorted_tuples(reference_components(list(enumerate(values))))


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(40_000, 910).replace("a", "A") + " more", "a"),
    ]
    docs = documents(spark, rows)
    groups = near_duplicate_groups(docs)
    assert to_unsigned_rows(groups) == to_sorted_tuples(
        reference_components([(r[0], reference_fingerprint(r[1])) for r in rows])
    )
    deduplicated = deduplicate_by_group(docs, groups)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id")) == to_sorted_tuples(
        zip([901, 904, 905, 906, 907, None, -5, 911])
    )


def test_deduplicating_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert deduplicate_by_group(docs, near_duplicate_groups(docs)).collect() == []
