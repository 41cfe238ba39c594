"""Jobs that run the corpus operators on a directory of tables. Each returns a report DataFrame.

The directory contains ``documents`` (doc_id, text, source) and, as needed, ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored
as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm import neighbours
from foliomill.llm.compact_windows import SimilarityConfig
from foliomill.llm.corpus import (
    END_ID,
    LEAST_QUALITY,
    LEAST_TOXICITY,
    SCHEDULES,
    default_tokenizer,
    is_held_out,
    resolve_output_dir,
    read_table,
    training_labels,
)
from foliomill.llm.curriculum import round_robin_schedules, plan_curriculum
from foliomill.llm.decontamination import find_contamination
from foliomill.llm.licence_templates import BASE_PHRASES
from foliomill.llm.licences import scan_licences
from foliomill.llm.passages import find_repeated_passages
from foliomill.llm.quality import score_quality, train_quality
from foliomill.llm.resharding import ShardedCorpus, reshard, row_size
from foliomill.llm.simhash import near_duplicate_groups
from foliomill.llm.token_shards import write_token_shards
from foliomill.llm.toxicity import score_toxicity, train_toxicity


def licence_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with the licences whose notices it contains.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the three most common
    short phrases. ``labels`` covers all templates, and ``score`` is the highest match score.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    base = F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    scanned = scan_licences(read_table(spark, input_dir, "documents")).withColumn(
        "base", base
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def balanced_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Reshard the document files into shards of equal byte size, minimizing data movement.

    The report reads each document back from its ``shard`` and ``slot``. ``law`` is always 'bytes':
    shards are balanced by size rather than assigned by id, so ``grown_shard`` is null.
    """
    corpus = ShardedCorpus.of_files(spark, f"{input_dir}/documents.parquet")
    stored = reshard(
        corpus, [1] * shards, resolve_output_dir(spark, output_dir, "shards")
    ).read()
    return stored.select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Store all documents as token ids in wavelet matrices, then read back and checksum each one.

    Documents are stored in ascending id order. ``start`` is a document's token offset, and
    ``ids_crc32`` is the checksum of its token ids as little-endian 32-bit integers, including the
    end token.
    """
    docs = read_table(spark, input_dir, "documents")
    tokens_dir = resolve_output_dir(spark, output_dir, "tokens")
    store = write_token_shards(
        docs, tokens_dir, tokenizer_file or default_tokenizer(), END_ID
    )
    return store.documents(F.crc32("ids").alias("ids_crc32"))


def nearest_neighbours(
    spark: SparkSession, input_dir: str, count: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, input_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors, count), queries)


def near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints are within Hamming distance ``radius``.

    ``component_id`` is the smallest id in the group, and ``fingerprint`` is in hexadecimal.
    """
    groups = near_duplicate_groups(
        read_table(spark, input_dir, "documents"), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    docs = read_table(spark, input_dir, "documents")
    model = train_quality(docs, training_labels(spark, input_dir, "quality"))
    return _select_predictions(score_quality(docs, model), LEAST_QUALITY)


def source_mix(spark: SparkSession, input_dir: str, seed: int = 0) -> DataFrame:
    """Plan a curriculum over all sources and report how many words it uses from each document.

    The word budget is 1.5 times the corpus size, and each document is used at most twice.
    """
    docs = read_table(spark, input_dir, "documents")
    return plan_curriculum(docs, round_robin_schedules(*SCHEDULES), seed=seed).usage()


def benchmark_overlap(
    spark: SparkSession, input_dir: str, window_words: int = 10
) -> DataFrame:
    """Report the benchmark items each document overlaps and its number of contaminated words.

    ``items_sha256`` is a digest of the item ids, sorted as strings and joined with commas.
    """
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.start_word)"
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window_words
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_table(spark, input_dir, "documents")
    model = train_toxicity(docs, training_labels(spark, input_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), LEAST_TOXICITY)


def duplicate_passages(
    spark: SparkSession, input_dir: str, passage_words: int = 50
) -> DataFrame:
    """Find passages that are exact or near duplicates of a passage in an earlier document.

    Each row gives a word span and its source. Documents without such passages produce no rows.
    """
    return find_repeated_passages(
        read_table(spark, input_dir, "documents"), SimilarityConfig(passage_words)
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
