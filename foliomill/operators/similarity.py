"""Set similarity join that finds clients with near-identical holdings without a cross join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.distributed.ordered import with_row_number
from foliomill.distributed.tiles import repartition_by_keys, tiled_join, assign_chunks
from foliomill.functions.numbers import jaccard, jaccard_at_least
from foliomill.storage.workspace import materialize

MIN_TICKERS_TO_COMPARE = 5
JACCARD_THRESHOLD = Fraction(8, 10)

# Number of a model's clients per chunk when pairing them with another client.
_CHUNK_SIZE = 256
# Portfolios up to this size use pairs of rare tickers as join keys; larger ones use single tickers.
_LARGEST_WITH_PAIRED_KEYS = 40
# Portfolios up to this size are compared by array intersection; larger ones by a join on ticker.
_LARGEST_AS_ARRAY = 500


def find_similar_portfolios(holdings: DataFrame) -> DataFrame:
    """Return all client pairs whose ticker sets meet the Jaccard threshold, with exact scores.

    ``holdings`` contains distinct (client, ticker) pairs and is read several times.

    Clients with identical tickers are represented by one of them, their ``model``. Only models
    that share their rarest tickers are compared, and the result is then expanded to all clients.
    """
    members = materialize(_with_model_ids(holdings))
    models = members.where("client_id = model").select("client_id", "size")
    holder_counts = holdings.groupBy("ticker").agg(F.count("*").alias("holders"))
    model_tickers = materialize(
        skew_join(
            skew_join(holdings, models, "client_id"), holder_counts, "ticker"
        ).withColumnRenamed("client_id", "model")
    )
    is_similar = jaccard_at_least(
        JACCARD_THRESHOLD, "common_tickers", "size_a", "size_b"
    )
    similar = _with_common_tickers(
        materialize(_find_candidate_pairs(model_tickers)), model_tickers
    ).where(is_similar)
    shared_models = (
        members.where("client_id != model").select("model", "size").distinct()
    )
    identical = shared_models.select("model", "model", "size", "size", "size")
    return _expand_to_client_pairs(similar.union(identical), members)


def _with_common_tickers(pairs: DataFrame, model_tickers: DataFrame) -> DataFrame:
    """Add the ``common_tickers`` count to model pairs, which must list the smaller model first."""
    small_models = model_tickers.where(F.col("size") <= _LARGEST_AS_ARRAY)
    ticker_arrays = small_models.groupBy("model").agg(F.collect_list("ticker"))
    joined = skew_join(pairs, ticker_arrays.toDF("model_a", "one"), "model_a")
    joined = skew_join(joined, ticker_arrays.toDF("model_b", "other"), "model_b")
    overlap = F.size(F.array_intersect("one", "other")).alias("common_tickers")

    large_pairs = pairs.where(F.col("size_b") > _LARGEST_AS_ARRAY)
    tickers = model_tickers.where(
        F.col("size") > int(_LARGEST_AS_ARRAY * JACCARD_THRESHOLD)
    )
    tickers_a = skew_join(
        large_pairs, tickers.selectExpr("model AS model_a", "ticker"), "model_a"
    )
    tickers_b = tickers.selectExpr("model AS model_b", "ticker")
    shared = skew_join(tickers_a, tickers_b, ["model_b", "ticker"], "left_semi")
    return joined.select(*pairs.columns, overlap).union(
        shared.groupBy(*pairs.columns).count()
    )


def _with_model_ids(holdings: DataFrame) -> DataFrame:
    """Return ``(client_id, size, model)``. Sets with equal 128-bit fingerprints share a model."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "ticker")) for seed in (0, 1)]
    clients = (
        holdings.groupBy("client_id")
        .agg(
            F.count("*").alias("size"), hashes[0].alias("high"), hashes[1].alias("low")
        )
        .where(F.col("size") >= MIN_TICKERS_TO_COMPARE)
    )
    fingerprint = ["size", "high", "low"]
    models = clients.groupBy(*fingerprint).agg(F.min("client_id").alias("model"))
    return skew_join(clients, models, fingerprint).select("client_id", "size", "model")


def _find_candidate_pairs(model_tickers: DataFrame) -> DataFrame:
    """Return candidate pairs of similar models, smaller model first, with no false negatives.

    This is prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With tickers ordered rarest first, two similar sets must have overlapping
    prefixes, so popular tickers do not pair up unrelated portfolios.
    """
    ranked = materialize(
        with_row_number(model_tickers, ["model"], ["holders", "ticker"], "rank")
    )
    threshold = JACCARD_THRESHOLD
    limit = _LARGEST_WITH_PAIRED_KEYS
    size = F.col("size")
    # The smaller of two similar sets has a minimum overlap fraction above the Jaccard threshold.
    smaller_min_overlap = 2 * threshold / (1 + threshold)
    smaller = _build_ticker_pair_keys(
        ranked.where(size <= limit), smaller_min_overlap
    ).union(_build_single_ticker_keys(ranked.where(size > limit), smaller_min_overlap))
    larger = _build_ticker_pair_keys(
        ranked.where(size <= int(limit / threshold)), threshold
    ).union(_build_single_ticker_keys(ranked.where(size > limit), threshold))
    matches = tiled_join(
        materialize(smaller.toDF("key", "model_a", "size_a")),
        materialize(larger.toDF("key", "model_b", "size_b")),
        "key",
        _CHUNK_SIZE,
    )
    is_smaller_first = F.expr(
        "size_a < size_b OR size_a = size_b AND model_a < model_b"
    )
    passes_size_filter = jaccard_at_least(threshold, "size_a", "size_a", "size_b")
    pairs = matches.where(is_smaller_first & passes_size_filter)
    return pairs.select("model_a", "model_b", "size_a", "size_b").distinct()


def _get_prefixes(
    ranked: DataFrame, min_overlap: Fraction, min_matches: int
) -> DataFrame:
    """Return the shortest prefixes with ``min_matches`` tickers of any ``min_overlap`` fraction."""
    unshared = 1 - min_overlap
    max_unshared = F.expr(f"size * {unshared.numerator} DIV {unshared.denominator}")
    return ranked.where(F.col("rank") < max_unshared + min_matches)


def _build_single_ticker_keys(ranked: DataFrame, min_overlap: Fraction) -> DataFrame:
    return _get_prefixes(ranked, min_overlap, 1).select(
        F.xxhash64("ticker"), "model", "size"
    )


def _build_ticker_pair_keys(ranked: DataFrame, min_overlap: Fraction) -> DataFrame:
    prefix = F.collect_list("ticker").alias("prefix")
    return (
        _get_prefixes(ranked, min_overlap, 2)
        .groupBy("model", "size")
        .agg(prefix)
        .withColumn("one", F.explode("prefix"))
        .withColumn("other", F.explode("prefix"))
        .where("one < other")
        .select(F.xxhash64("one", "other"), "model", "size")
    )


def _expand_to_client_pairs(model_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand model pairs to client pairs, salting the join to spread the work across tasks."""
    chunked = assign_chunks(members.drop("size"), ["model"], "client_id", _CHUNK_SIZE)
    salts = chunked.selectExpr("model AS model_b", "chunk").distinct()
    clients_a = members.selectExpr("model AS model_a", "client_id AS one")
    clients_b = chunked.selectExpr("model AS model_b", "chunk", "client_id AS other")
    salted = repartition_by_keys(
        skew_join(skew_join(model_pairs, salts, "model_b"), clients_a, "model_a"), "one"
    )
    client_pairs = skew_join(salted, clients_b, ["model_b", "chunk"])
    return client_pairs.where("model_a != model_b OR one < other").select(
        F.least("one", "other").alias("client_a"),
        F.greatest("one", "other").alias("client_b"),
        "common_tickers",
        jaccard("common_tickers", "size_a", "size_b").alias("jaccard"),
    )
