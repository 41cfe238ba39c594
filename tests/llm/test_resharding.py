"""Tests for resharding: transfer planning and the resulting file layout."""

import zlib
from collections import Counter

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from foliomill.llm import jobs
from foliomill.llm.resharding import ShardedCorpus, plan_transfers, reshard, row_size
from tests.llm.made_up import documents, make_edge_case_rows, to_sorted_tuples


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


def get_corpus_files(corpus):
    return {row.file for row in corpus.layout.collect()}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 60), st.sampled_from("abc")),
        min_size=1,
    )
)
def test_transfers_move_only_excess_and_minimize_cross_site_traffic(shards):
    sizes, capacities, sites = zip(*shards)
    assume(sum(sizes) <= sum(capacities))
    transfers = plan_transfers(sizes, capacities, dict(enumerate(sites)))
    final_sizes = list(sizes)
    for origin, destination, size in transfers:
        final_sizes[origin] -= size
        final_sizes[destination] += size
    assert all(0 <= size <= capacity for size, capacity in zip(final_sizes, capacities))
    assert sum(t.size for t in transfers) == sum(
        max(size - capacity, 0) for size, capacity, _ in shards
    )
    site_excesses = (
        sum(
            size - capacity
            for size, capacity, shard_site in shards
            if shard_site == site
        )
        for site in "abc"
    )
    cross_site_sizes = (
        t.size for t in transfers if sites[t.origin] != sites[t.destination]
    )
    assert sum(cross_site_sizes) == sum(max(excess, 0) for excess in site_excesses)


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers([5, 5], [9])


def test_sample_is_split_into_40_balanced_shards(spark, sample, sql):
    report = jobs.balanced_shards(spark, sample)
    texts = zip(*sql("SELECT doc_id, encode(text) FROM documents").to_pydict().values())
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert to_sorted_tuples(
        report.select("doc_id", "size", "text_crc32")
    ) == to_sorted_tuples(expected)
    rows = report.collect()
    shard_sizes = dict(report.groupBy("shard").sum("size").collect())
    assert_contiguous_slots(rows)
    mean_shard_size = sum(shard_sizes.values()) / 40
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - mean_shard_size) <= max_row_size for shard in range(40)
    )


def test_rewrites_only_files_affected_by_transfers(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, f"{doc_id:084}") for doc_id in range(120)], clashing=False
    )
    docs.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(
        str(tmp_path / "old [a b]")
    )
    original = ShardedCorpus.of_files(spark, str(tmp_path / "old [a b]"))
    three_shards = reshard(original, [1, 1, 1], str(tmp_path / "three"))
    assert len(get_corpus_files(three_shards) & get_corpus_files(original)) == 3

    reshard(three_shards, [1, 1, 1, 1], str(tmp_path / "four"))
    four_shards = ShardedCorpus.load(spark, str(tmp_path / "four"))
    assert len(get_corpus_files(four_shards) & get_corpus_files(three_shards)) == 9
    before, after = (
        set(corpus.read().select("doc_id", "shard").collect())
        for corpus in (three_shards, four_shards)
    )
    assert len(after - before) == 30
    assert_contiguous_slots(four_shards.read().collect())
    assert get_corpus_files(
        reshard(four_shards, [1, 1, 1, 1], str(tmp_path / "again"))
    ) == get_corpus_files(four_shards)

    uneven = (
        reshard(four_shards, [1, 0, 5], str(tmp_path / "uneven"))
        .read()
        .withColumn("size", row_size())
    )
    assert to_sorted_tuples(uneven.groupBy("shard").sum("size")) == [
        (0, 2000),
        (2, 10_000),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_all_rows_and_columns(spark, tmp_path, rows):
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "old"))
    resharded = reshard(
        ShardedCorpus.of_files(spark, str(tmp_path / "old")),
        [1] * 5,
        str(tmp_path / "new"),
    )
    assert to_sorted_tuples(resharded.read().drop("shard", "slot")) == to_sorted_tuples(
        docs.drop("shard", "slot")
    )
    assert_contiguous_slots(resharded.read().collect())


def test_rejects_hive_partitioned_table(spark, tmp_path):
    documents(spark, [(1, "a")], clashing=False).write.parquet(
        str(tmp_path / "t"), partitionBy="source"
    )
    with pytest.raises(ValueError, match="columns in folder names"):
        ShardedCorpus.of_files(spark, str(tmp_path / "t"))
