"""Find pairs and connected groups of tickers that are held by the same clients.

The input is ``positions``, the distinct (client, ticker) pairs from ``get_held_tickers``. It is read
several times, so it should be materialized.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.components import connected_components
from foliomill.distributed.joins import skew_join, drop_null_keys
from foliomill.distributed.tiles import TILE_COLUMNS, replicate_to_tiles
from foliomill.functions.numbers import jaccard, jaccard_at_least
from foliomill.operators.exposure import POSITION_KEY
from foliomill.storage.workspace import materialize

MIN_COMMON_HOLDERS = 5
# Minimum Jaccard index of two tickers' holder sets for them to share an edge.
MIN_EDGE_JACCARD = Fraction(15, 100)

# Up to this many of the largest portfolios are stored in a per-ticker bitmask instead of as pairs.
_MASK_BITS = 10
# Portfolios are processed in chunks of roughly this many tickers.
_CHUNK_SIZE = 256
# Tickers with more holders than this are hot keys, so their pair counts are salted across buckets.
_MOST_HOLDERS_PER_TALLY = 100_000
_TALLY_PARTS = 256


def get_held_tickers(holdings: DataFrame) -> DataFrame:
    """Return the distinct (client, ticker) pairs, regardless of the number of units held."""
    return drop_null_keys(holdings, POSITION_KEY).select(*POSITION_KEY).distinct()


def common_holders(positions: DataFrame) -> DataFrame:
    """Compute exact ``common_holders``, ``holders_a`` and ``holders_b`` for frequent ticker pairs.

    Pair generation is quadratic in portfolio size, so the four largest portfolios are excluded. Any
    pair with five common holders still appears in another portfolio; the excluded four are then
    added back from a per-ticker bitmask. Tickers with too few holders are pruned first.
    """
    return _count_common_holders(
        *_encode_excluding_largest_portfolios(positions, MIN_COMMON_HOLDERS - 1)
    )


def _encode_excluding_largest_portfolios(
    positions: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return encoded positions excluding the ``count`` largest portfolios, and the encoded tickers."""
    portfolio_sizes = (
        positions.groupBy("client_id").count().orderBy(F.desc("count"), "client_id")
    )
    top_clients = [row.client_id for row in portfolio_sizes.take(count)]
    tickers = materialize(_encode_tickers(positions, top_clients))
    return (
        skew_join(
            positions.where(~F.col("client_id").isin(top_clients)), tickers, "ticker"
        ),
        tickers,
    )


def _count_common_holders(
    encoded_positions: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Count ``common_holders`` for frequent pairs with at least one in ``encoded_positions``."""
    pairs = _find_frequent_pairs(
        _build_adjacency_lists(encoded_positions.select("client_id", "code")), tickers
    )
    for join_key, side in (("code", "one"), ("partner", "other")):
        ticker_lookup = tickers.select("code", F.struct("ticker", "holders")).toDF(
            join_key, side
        )
        pairs = skew_join(pairs, ticker_lookup, join_key)
    ordered = pairs.withColumns(
        {"a": F.least("one", "other"), "b": F.greatest("one", "other")}
    )
    return ordered.selectExpr(
        "a.ticker AS ticker_a",
        "b.ticker AS ticker_b",
        "common_holders",
        "a.holders AS holders_a",
        "b.holders AS holders_b",
    )


def _encode_tickers(positions: DataFrame, top_clients: list[str]) -> DataFrame:
    """Assign each ticker with enough ``holders`` a ``code`` that increases with its holder count.

    The low bits of the code are a bitmask of which ``top_clients`` hold the ticker.
    """
    bits = (
        F.when(F.col("client_id") == client, 2**index)
        for index, client in enumerate(top_clients)
    )
    code = F.monotonically_increasing_id() * 2**_MASK_BITS + F.col("mask")
    return (
        positions.groupBy("ticker")
        .agg(
            F.count("*").alias("holders"),
            F.sum(F.coalesce(*bits, F.lit(0))).alias("mask"),
        )
        .where(F.col("holders") >= MIN_COMMON_HOLDERS)
        .orderBy("holders", "ticker")
        .select("ticker", "holders", code.alias("code"))
    )


def _build_adjacency_lists(positions: DataFrame) -> DataFrame:
    """Build lists of more popular co-held ``partners`` per ticker ``code``, with ``clients`` counts.

    The lists are shuffled instead of individual pairs. Each pair is stored under its rarer ticker, so
    the most popular tickers have the shortest lists. Identical lists are combined before the shuffle.
    """

    def collect_codes(side: str) -> Column:
        codes = F.collect_list(F.when(F.col(f"on_{side}"), F.col("code")))
        return F.sort_array(codes).alias(side)

    tiles = (
        replicate_to_tiles(positions, ["client_id"], "code", _CHUNK_SIZE)
        .groupBy("client_id", *TILE_COLUMNS)
        .agg(collect_codes("left"), collect_codes("right"))
    )
    is_diagonal = F.col("tile_row") == F.col("tile_column")
    tile_codes = F.when(is_diagonal, F.col("left")).otherwise(F.concat("left", "right"))
    opposite_codes = F.when(F.col("place") < F.size("left"), F.col("right")).otherwise(
        F.col("left")
    )
    return (
        tiles.select("left", "right", F.posexplode(tile_codes).alias("place", "code"))
        .groupBy(
            "code",
            F.filter(opposite_codes, lambda other: other > F.col("code")).alias(
                "partners"
            ),
        )
        .agg(F.count("*").alias("clients"))
    )


def _find_frequent_pairs(adjacency: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return ``(code, partner, common_holders)``, pruning rare unsalted pairs within each task."""
    hot_tickers = tickers.where(F.col("holders") > _MOST_HOLDERS_PER_TALLY)
    is_hot_key = F.col("code") >= hot_tickers.agg(F.min("code")).scalar()
    mask_holders = F.bit_count(
        F.col("code").bitwiseAND(F.col("partner")) % 2**_MASK_BITS
    )
    return (
        adjacency.withColumn(
            "part", F.when(is_hot_key, F.pmod(F.xxhash64("partners"), _TALLY_PARTS))
        )
        .repartition("code", "part")
        .withColumn("partner", F.explode("partners"))
        .groupBy("code", "part", "partner")
        .agg(F.sum("clients").alias("clients"))
        .where(
            F.isnotnull("part")
            | (F.col("clients") + mask_holders >= MIN_COMMON_HOLDERS)
        )
        .groupBy("code", "partner")
        .agg((F.sum("clients") + mask_holders).alias("common_holders"))
        .where(F.col("common_holders") >= MIN_COMMON_HOLDERS)
    )


def find_co_held_pairs(positions: DataFrame) -> DataFrame:
    """Return frequently co-held ticker pairs with the Jaccard index and lift of their holder sets."""
    num_clients = (
        positions.select("client_id")
        .distinct()
        .agg(F.count("*").cast("double"))
        .scalar()
    )
    holders_product = F.col("holders_a").cast("double") * F.col("holders_b")
    return common_holders(positions).select(
        "ticker_a",
        "ticker_b",
        "common_holders",
        jaccard("common_holders", "holders_a", "holders_b").alias("jaccard"),
        (F.col("common_holders") * num_clients / holders_product).alias("lift"),
    )


def links(positions: DataFrame) -> DataFrame:
    """Return enough edges to connect each component, without pairwise expansion of the top portfolios.

    If the largest portfolios alone link two tickers, each is also linked to the least-held ticker
    with the other's mask (its hub), and the two hubs are linked. One hub per mask therefore suffices.
    """
    encoded_positions, tickers = _encode_excluding_largest_portfolios(
        positions, _MASK_BITS
    )
    masked = tickers.withColumn("mask", F.col("code") % 2**_MASK_BITS)
    masked = masked.where(F.bit_count("mask") >= MIN_COMMON_HOLDERS)
    hubs = masked.groupBy("mask").agg(
        F.min(F.struct("holders", "ticker", "mask")).alias("hub")
    )
    # Safe to collect: at most 638 ten-bit masks have five or more bits set.
    hub_pairs = masked.withColumn("hubs", hubs.agg(F.collect_list("hub")).scalar())
    hub_pairs = hub_pairs.withColumn("hub", F.explode("hubs")).selectExpr(
        "ticker", "hub.ticker", "bit_count(mask & hub.mask)", "holders", "hub.holders"
    )
    is_similar = jaccard_at_least(
        MIN_EDGE_JACCARD, "common_holders", "holders_a", "holders_b"
    )
    pairs = _count_common_holders(encoded_positions, tickers).union(hub_pairs)
    return pairs.where(is_similar & (F.col("common_holders") >= MIN_COMMON_HOLDERS))


def find_co_holding_components(positions: DataFrame) -> DataFrame:
    """Assign each held ticker to its connected component, identified by its lowest ticker."""
    roots = connected_components(links(positions), "ticker_a", "ticker_b")
    tickers = positions.select("ticker").distinct()
    members = materialize(
        tickers.join(
            roots.withColumnRenamed("node", "ticker"), "ticker", "left"
        ).select("ticker", F.coalesce("root", "ticker").alias("group_ticker"))
    )
    sizes = members.groupBy("group_ticker").agg(F.count("*").alias("group_size"))
    group_stats = (
        skew_join(positions, members, "ticker")
        .groupBy("group_ticker")
        .agg(F.count_distinct("client_id").alias("group_holders"))
        .join(sizes, "group_ticker")
    )
    return skew_join(members, group_stats, "group_ticker").select(
        "ticker", "group_ticker", "group_size", "group_holders"
    )
