"""Tests for token encoding against the reference tokenizer and for queries on stored shards."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foliomill.llm import jobs
from foliomill.llm.corpus import default_tokenizer
from foliomill.llm.encoding import load_encoder
from foliomill.llm.token_shards import open_shards, write_token_shards
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

# Fragments that can expose boundary errors in a word-by-word encoder.
EDGE_CASE_FRAGMENTS = [
    *"aZÉßÿµªºΣİ.,!?:;'7- \n\x1c\x85\xa0́क़ ",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(request.param).read_text(encoding="utf-8")
    )
    return load_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def build_token_stream(rows):
    """Yield (doc_id, start offset, token ids) for each row in storage order."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    start = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, ids
        start += len(ids)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    actual = encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sample_tokens_round_trip(spark, sample, sql):
    rows = zip(*sql("SELECT doc_id, text FROM documents").to_pydict().values())
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in build_token_stream(rows)
    ]
    assert to_sorted_tuples(jobs.token_files(spark, sample)) == to_sorted_tuples(
        expected
    )


def test_store_reads_counts_and_locates_tokens_in_edge_case_rows(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(90, doc_id)) for doc_id in range(30)),
    ]
    store = write_token_shards(
        documents(spark, rows), str(tmp_path), default_tokenizer(), 2, shard_tokens=700
    )
    expected = list(build_token_stream(rows))
    packed = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in expected
    ]
    assert to_sorted_tuples(store.documents()) == to_sorted_tuples(packed)

    stream = [token for *_, ids in expected for token in ids]
    query_tokens = {2, stream[5], stream[-9], 49_000, 2**20, -1}
    assert dict(store.counts(list(query_tokens)).collect()) == Counter(
        t for t in stream if t in query_tokens
    )
    expected_occurrences = [
        (start + i, doc_id)
        for doc_id, start, ids in expected
        for i, token in enumerate(ids)
        if token == stream[5]
    ]
    assert to_sorted_tuples(store.occurrences(stream[5])) == to_sorted_tuples(
        expected_occurrences
    )
    low = expected[5][1] + 3
    high = expected[20][1] + 7
    assert (
        sorted(store.tokens(low, high).collect()) == list(enumerate(stream))[low:high]
    )

    files = list((tmp_path / "shards").glob("*.parquet"))
    shards = [shard for file in files for shard in open_shards(pq.read_table(file))]
    assert len(shards) == len(files) > 5
    assert [t for shard in sorted(shards) for t in shard.tokens.symbols()] == stream


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_token_shards(
        documents(spark, []), str(tmp_path), default_tokenizer(), 2
    )
    assert (
        store.documents().collect()
        == store.counts([2]).collect()
        == store.tokens(0, 9).collect()
        == []
    )
