"""Change the number or sizes of a corpus's shards with minimal data movement.

A layout is a table that lists the Parquet files of each shard in order. Resharding solves a
minimum-cost flow from the old sizes to the new capacities, takes the blocks to move from the end
of their shards, and rewrites only the files that overlap those blocks. The new layout references
all other files in place. No text is shuffled and no existing file is modified or deleted.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.distributed.joins import skew_join
from foliomill.distributed.ordered import with_running_aggregates, running_sum
from foliomill.distributed.ranges import range_join
from foliomill.llm.flow import Arc, min_cost_max_flow
from foliomill.sources.tables import create_empty_df
from foliomill.storage.locations import Location, escape_glob
from foliomill.storage.workspace import materialize

ROW_OVERHEAD_BYTES = 16

_LAYOUT_SCHEMA = "shard int, file string, first_slot long, n_rows long"
_PARTITION_COLUMN = "foliomill_piece"


class Transfer(NamedTuple):
    """A block of bytes to move from one shard to another."""

    origin: int
    destination: int
    size: int


def row_size() -> Column:
    """Return a row's size in bytes: the UTF-8 length of ``text`` (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan the transfers that fit shard ``sizes`` into ``capacities`` while moving the fewest bytes.

    Shards keep their indices, and a shard without a capacity is emptied. If ``sites`` maps shards
    to storage sites, cross-site traffic is minimized as well.
    """
    total = sum(sizes)
    if total > sum(capacities):
        raise ValueError(
            f"{total} bytes do not fit into capacities of {sum(capacities)}"
        )
    shards = range(max(len(sizes), len(capacities)))
    hubs = [("site", (sites or {}).get(shard)) for shard in shards]
    # Route transfers through per-site hubs and a backbone to keep the arc count linear, not quadratic.
    outbound_arcs = [Arc(("old", shard), hubs[shard], total, 2) for shard in shards]
    inbound_arcs = [Arc(hubs[shard], ("new", shard), total) for shard in shards]
    other_arcs = [
        *(Arc("source", ("old", shard), size) for shard, size in enumerate(sizes)),
        *(
            Arc(("new", shard), "sink", capacity)
            for shard, capacity in enumerate(capacities)
        ),
        *(Arc(("old", shard), ("new", shard), total) for shard in shards),
        *(Arc(site, "backbone", total, 1) for site in dict.fromkeys(hubs)),
        *(Arc("backbone", site, total) for site in dict.fromkeys(hubs)),
    ]
    flow = min_cost_max_flow(
        [*outbound_arcs, *inbound_arcs, *other_arcs], "source", "sink"
    )
    outflow = flow[: len(shards)]
    inflow = flow[len(shards) : 2 * len(shards)]

    shards_by_site = defaultdict(list)
    for shard in shards:
        shards_by_site[hubs[shard]].append(shard)
    transfers = []
    for shard_group in [*shards_by_site.values(), shards]:
        receivers = deque(shard for shard in shard_group if inflow[shard])
        for sender in shard_group:
            while outflow[sender] and receivers:
                size = min(outflow[sender], inflow[receivers[0]])
                transfers.append(Transfer(sender, receivers[0], size))
                outflow[sender] -= size
                inflow[receivers[0]] -= size
                if not inflow[receivers[0]]:
                    receivers.popleft()
    return sorted(transfers)


class ShardedCorpus(NamedTuple):
    """Parquet files with a common ``schema``, and their ``layout``: shard, file, first_slot, n_rows."""

    layout: DataFrame
    schema: StructType

    @classmethod
    def of_files(cls, spark: SparkSession, table: str) -> "ShardedCorpus":
        """Create a corpus from a Parquet table, with one shard per non-empty file in name order."""
        df = spark.read.parquet(Location(spark, table).pattern)
        counts = df.groupBy(_row_location_columns(df)[0]).count().collect()
        if (
            counts
            and spark.read.parquet(_to_path_pattern(counts[0].file)).columns
            != df.columns
        ):
            raise ValueError(
                f"{table} keeps columns in folder names, which resharding would lose"
            )
        files = [
            (shard, file, 0, n_rows)
            for shard, (file, n_rows) in enumerate(sorted(counts))
        ]
        return cls(_create_metadata_df(spark, files, _LAYOUT_SCHEMA), df.schema)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardedCorpus":
        """Load the corpus that ``reshard`` wrote to ``path``."""
        root = Location(spark, path)
        schema = StructType.fromJson((root / "schema.json").read_json())
        return cls(
            spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{root.pattern}/layout"), schema
        )

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing the ``shard`` and contiguous ``slot`` columns."""
        joined_df = skew_join(self.scan(self.layout), self.layout, "file")
        names = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        data_columns = [joined_df["content"][name].alias(name) for name in names]
        return joined_df.select(
            *data_columns, "shard", (F.col("first_slot") + F.col("row")).alias("slot")
        )

    def scan(self, files: DataFrame) -> DataFrame:
        """Return the ``file``, ``row`` index and ``content`` of every row in the listed files."""
        spark = files.sparkSession
        paths = [
            _to_path_pattern(row.file)
            for row in files.select("file").distinct().collect()
        ]
        if not paths:
            location_schema = StructType().add("file", "string").add("row", "long")
            return create_empty_df(spark, location_schema.add("content", self.schema))
        df = spark.read.schema(self.schema).parquet(*paths)
        return df.select(*_row_location_columns(df), F.struct("*").alias("content"))


def reshard(
    corpus: ShardedCorpus,
    weights: Sequence[int],
    output_dir: str,
    sites: Mapping[int, Hashable] | None = None,
) -> ShardedCorpus:
    """Reshard the corpus into a new directory, with shard byte sizes proportional to ``weights``.

    Rows are never split: each is assigned to the block containing its middle byte, so a block is
    off by at most half a row at either end, and a very long text may leave other shards empty. All
    rows are preserved unchanged, regardless of ID or other columns, and a null text counts as empty.
    An empty corpus gives an empty result.
    """
    if sum(weights) <= 0 or min(weights) < 0:
        raise ValueError("The shares must not be negative, and one must be positive")
    spark = corpus.layout.sparkSession
    root = Location(corpus.layout.sparkSession, output_dir)
    splits = materialize(_plan_file_splits(corpus, weights, sites))
    files_to_rewrite = splits.where(F.col("destination") != F.col("shard")).select(
        "file"
    )
    changed_splits = materialize(splits.join(files_to_rewrite, "file", "left_semi"))
    unchanged_splits = splits.join(files_to_rewrite, "file", "left_anti")
    files = _write_splits(corpus, changed_splits, root / "files").unionByName(
        unchanged_splits.select("destination", "piece", "file", "n_rows")
    )
    aggregates = {"first_slot": running_sum("n_rows")}
    layout = with_running_aggregates(
        materialize(files), ["destination"], ["piece", "file"], aggregates
    )
    layout = layout.select(
        F.col("destination").alias("shard"), "file", "first_slot", "n_rows"
    )
    layout.hint("rebalance").write.parquet(f"{root}/layout")
    (root / "schema.json").create_json(corpus.schema.jsonValue())
    return ShardedCorpus.load(spark, output_dir)


def _plan_file_splits(
    corpus: ShardedCorpus, weights: Sequence[int], sites: Mapping[int, Hashable] | None
) -> DataFrame:
    """Split files into row ranges at transfer boundaries, each with its ``destination`` shard."""
    texts = corpus.scan(corpus.layout).select("file", "row", "content.text")
    with_sizes = skew_join(
        texts.select("file", "row", row_size().alias("size")), corpus.layout, "file"
    )
    row_sizes = materialize(with_sizes.select("shard", "first_slot", "row", "size"))
    size_by_shard = dict(row_sizes.groupBy("shard").sum("size").collect())
    sizes = [
        size_by_shard.get(shard, 0)
        for shard in range(max(size_by_shard, default=0) + 1)
    ]
    boundaries = [
        sum(sizes) * cum_weight // sum(weights)
        for cum_weight in accumulate(weights, initial=0)
    ]
    capacities = [high - low for low, high in zip(boundaries, boundaries[1:])]
    blocks = _plan_byte_ranges(sizes, plan_transfers(sizes, capacities, sites))
    blocks = _create_metadata_df(
        row_sizes.sparkSession,
        blocks,
        "shard int, destination int, low long, high long",
    )

    sort_keys = ["shard", "first_slot", "row"]
    with_offsets = with_running_aggregates(
        row_sizes, [], sort_keys, {"at": running_sum("size")}
    )
    with_midpoints = with_offsets.withColumn("middle", F.expr("at + size div 2"))
    assignments = range_join(with_midpoints, blocks, "middle", ["shard"])
    ranges = assignments.groupBy("shard", "first_slot", "destination").agg(
        F.min("at").alias("piece"),
        F.min("row").alias("first_row"),
        F.count("*").alias("n_rows"),
    )
    return ranges.join(corpus.layout.drop("n_rows"), ["shard", "first_slot"])


def _plan_byte_ranges(
    sizes: list[int], transfers: list[Transfer]
) -> list[tuple[int, int, int, int]]:
    """Return global byte ranges for each old shard: its retained bytes, then its outgoing blocks."""
    retained_sizes = list(sizes)
    for transfer in transfers:
        retained_sizes[transfer.origin] -= transfer.size
    retained_blocks = [
        Transfer(shard, shard, size) for shard, size in enumerate(retained_sizes)
    ]
    sorted_blocks = sorted(
        [*retained_blocks, *transfers], key=lambda block: block.origin
    )
    ends = accumulate(block.size for block in sorted_blocks)
    return [
        (b.origin, b.destination, end - b.size, end)
        for b, end in zip(sorted_blocks, ends)
    ]


def _write_splits(
    corpus: ShardedCorpus, splits: DataFrame, target: Location
) -> DataFrame:
    """Write each split to its own partition directory and return the files written."""
    row_ranges = splits.selectExpr(
        "file", "piece", "first_row AS low", "first_row + n_rows AS high"
    )
    df = range_join(corpus.scan(splits), row_ranges, "row", ["file"])
    writer = df.select(
        "content.*", F.col("piece").alias(_PARTITION_COLUMN)
    ).write.partitionBy(_PARTITION_COLUMN)
    writer.parquet(str(target))
    written_df = target.spark.read.schema(
        f"text string, {_PARTITION_COLUMN} long"
    ).parquet(target.pattern)
    files = (
        written_df.groupBy(_row_location_columns(written_df)[0], _PARTITION_COLUMN)
        .count()
        .toDF("file", "piece", "n_rows")
    )
    return files.join(splits.select("piece", "destination"), "piece")


def _row_location_columns(df: DataFrame) -> tuple[Column, Column]:
    metadata = df.metadataColumn("_metadata")
    return metadata["file_path"].alias("file"), metadata["row_index"].alias("row")


def _to_path_pattern(file: str) -> str:
    return escape_glob(unquote(file))


def _create_metadata_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with one row per file or block, materialized so the planner knows its size."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(1))
