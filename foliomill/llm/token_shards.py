"""Storage for a tokenized corpus, with one wavelet matrix per shard.

``shards/`` holds one Zstandard-compressed Parquet file per shard, with a single row: the bit planes
of its tokens, and the ids and lengths of its documents. ``starts/`` holds the global token offset
of each shard, and is written last. The planes are both the data and its index: a token can be
read, counted or located without decoding its shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.distributed.ordered import with_running_aggregates, running_sum
from foliomill.llm.arrays import lengths_to_offsets
from foliomill.llm.encoding import load_encoder
from foliomill.llm.wavelet import WaveletMatrix
from foliomill.llm.words import (
    limit_batch_bytes,
    binary_array_from_offsets,
    slices_by_text_bytes,
    text_bytes,
    release_memory_between_batches,
)
from foliomill.storage.locations import Location

SHARD_TOKENS = 2**23

_SHARD_SCHEMA = "shard long, n_tokens long, planes binary, doc_ids array<long>, doc_lengths array<long>"
_SHARD_OFFSETS_SCHEMA = "shard long, n_tokens long, shard_start long"


class Shard(NamedTuple):
    """A token shard. Document ``i`` spans the token range ``[bounds[i], bounds[i + 1])``."""

    number: int
    tokens: WaveletMatrix
    doc_ids: pa.Array
    bounds: np.ndarray


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each ``text``, append ``eos_id``, and write the token ids to a new directory.

    Documents are never split, and a shard is closed once it reaches ``shard_tokens``. A null or
    empty text is stored as just ``eos_id``. All rows are written, including duplicates, sorted by
    ``order_by`` with nulls first and ties broken by text. Empty input gives a store without shards.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    root = Location(docs.sparkSession, output_dir)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast({"definition": definition})

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, tokenizer.value)
        for shard_index, documents in enumerate(
            release_memory_between_batches(_group_into_shards(encoded, shard_tokens))
        ):
            yield _build_shard_row(documents, shard_index, eos_id)

    keyed = docs.select(
        F.struct(*order_by).alias("key"), F.col("doc_id").cast("long"), "text"
    )
    sorted_docs = keyed.repartitionByRange("key").sortWithinPartitions(
        "key", "text", "doc_id"
    )
    partitioned = sorted_docs.select(
        F.spark_partition_id().alias("part"), "doc_id", text_bytes()
    )
    writer = partitioned.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        f"{root}/shards", compression="zstd"
    )

    store = TokenStore(spark, output_dir)
    sizes = store.shards().select("shard", "n_tokens")
    offsets = with_running_aggregates(
        sizes, [], ["shard"], {"shard_start": running_sum("n_tokens")}
    )
    offsets.write.parquet(f"{root}/starts")
    return store


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: dict
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so those tasks share the encoder's word cache.
    if "encoder" not in tokenizer:
        tokenizer["encoder"] = load_encoder(tokenizer["definition"])
    for batch in limit_batch_bytes(batches):
        yield batch.drop_columns("text").append_column(
            "ids", tokenizer["encoder"](batch["text"])
        )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Regroup batches of documents into one table per shard."""
    buffered, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_tokens = [], shard_tokens
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shard_row(
    documents: pa.Table, shard_index: int, eos_id: int
) -> pa.RecordBatch:
    def flatten_with_eos(ids: pa.LargeListArray) -> np.ndarray:
        tokens = ids.flatten().to_numpy()
        tokens = tokens.astype(
            np.promote_types(tokens.dtype, np.min_scalar_type(eos_id))
        )
        return np.insert(tokens, np.cumsum(ids.value_lengths()), eos_id)

    lengths = pc.list_value_length(documents["ids"]).to_numpy()
    tokens = np.concatenate([flatten_with_eos(ids) for ids in documents["ids"].chunks])
    list_offsets = [0, len(documents)]
    return pa.record_batch(
        {
            "shard": [documents["part"][0].as_py() << 32 | shard_index],
            "n_tokens": [len(tokens)],
            "planes": [WaveletMatrix.of(tokens).to_bytes()],
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, documents["doc_id"].combine_chunks()
            ),
            "doc_lengths": pa.ListArray.from_arrays(list_offsets, lengths + 1),
        }
    )


def open_shards(rows: pa.RecordBatch | pa.Table) -> Iterator[Shard]:
    """Deserialize shard file rows into ``Shard`` objects, regardless of how they were read."""
    for row in range(len(rows)):
        planes = rows["planes"][row].as_buffer()
        length = rows["n_tokens"][row].as_py()
        tokens = WaveletMatrix.from_bytes(memoryview(planes), length)
        offsets = lengths_to_offsets(rows["doc_lengths"][row].values.to_numpy())
        yield Shard(
            rows["shard"][row].as_py(), tokens, rows["doc_ids"][row].values, offsets
        )


class TokenStore:
    """Reads and searches the shards in a directory. Token positions are global and zero-based."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def shards(self) -> DataFrame:
        """Read the shard files as a DataFrame with one row per shard."""
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self._root.pattern}/shards"
        )

    def documents(self, ids_col: Column | str = "ids") -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

        Pass an expression over ``ids`` to select it instead, computed where the shard is decoded.
        """

        def decode(shard: Shard) -> Iterator[dict]:
            ids = binary_array_from_offsets(
                pa.py_buffer(shard.tokens.symbols().astype("<u4")), 4 * shard.bounds
            )
            for rows in slices_by_text_bytes(ids):
                yield {
                    "position": shard.bounds[rows],
                    "doc_id": shard.doc_ids[rows],
                    "ids": pa.concat_arrays([ids[rows]]).cast(pa.binary()),
                }

        decoded = _map_shards(
            self.shards(), decode, "position long, doc_id long, ids binary"
        )
        n_tokens = F.expr("length(ids) div 4").alias("n_tokens")
        docs = self._placed(
            decoded.select("shard", "doc_id", "position", n_tokens, ids_col)
        )
        return docs.withColumnRenamed("position", "start")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count each of the given tokens using rank queries, omitting those that never occur."""
        query_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> list[dict]:
            return [{"token": query_tokens, "count": shard.tokens.count(query_tokens)}]

        shard_counts = _map_shards(
            self.shards(), count_tokens, "token long, count long"
        )
        return (
            shard_counts.where("count > 0")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Find the ``position`` and ``doc_id`` of each occurrence of a token using select queries."""

        def locate(shard: Shard) -> list[dict]:
            positions = shard.tokens.select(
                token, np.arange(shard.tokens.count(np.array([token]))[0])
            )
            doc_ids = shard.doc_ids.take(
                np.searchsorted(shard.bounds, positions, "right") - 1
            )
            return [{"position": positions, "doc_id": doc_ids}]

        return self._placed(
            _map_shards(self.shards(), locate, "position long, doc_id long")
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` for ``[start, end)``, reading only overlapping shards."""
        shard_end = F.col("shard_start") + F.col("n_tokens")
        overlapping = self._starts().where(
            (F.col("shard_start") < end) & (shard_end > start)
        )
        shard_info = F.struct("shard", "shard_start")
        first, last = (
            row or (-1, 0)
            for row in overlapping.agg(F.min(shard_info), F.max(shard_info)).first()
        )

        def read_range(shard: Shard) -> list[dict]:
            local_start = max(start - first[1], 0) if shard.number == first[0] else 0
            local_end = (
                end - last[1] if shard.number == last[0] else shard.tokens.length
            )
            positions = np.arange(local_start, min(local_end, shard.tokens.length))
            return [{"position": positions, "token": shard.tokens.access(positions)}]

        shards = self.shards().where(F.col("shard").between(first[0], last[0]))
        return self._placed(
            _map_shards(shards, read_range, "position long, token long")
        )

    def _starts(self) -> DataFrame:
        return self._spark.read.schema(_SHARD_OFFSETS_SCHEMA).parquet(
            f"{self._root.pattern}/starts"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Convert each shard-local ``position`` to a global position."""
        joined = skew_join(df, self._starts().drop("n_tokens"), "shard")
        position = F.col("shard_start") + F.col("position")
        return joined.withColumn("position", position).drop("shard", "shard_start")


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[Shard], Iterable[dict]], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_between_batches(batches):
            for shard in open_shards(batch):
                for result in map(pa.record_batch, shard_fn(shard)):
                    yield result.append_column(
                        "shard", pa.array(np.full(len(result), shard.number))
                    )

    return shards.mapInArrow(process_batches, f"{schema}, shard long")
