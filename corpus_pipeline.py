"""Corpus pipeline that turns raw documents into token shards in training order.

Each stage consumes the output of the previous one. All but the last preserve the input schema;
the last writes the token shards and returns one row per stored document. Extra columns pass
through unchanged, regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm import corpus
from foliomill.llm.curriculum import round_robin_schedules, plan_curriculum
from foliomill.llm.decontamination import find_contamination
from foliomill.llm.quality import score_quality, train_quality
from foliomill.llm.simhash import near_duplicate_groups, deduplicate_by_group
from foliomill.llm.token_shards import write_token_shards
from foliomill.llm.words import use_small_batches
from foliomill.sources.inputs import get_table_location
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize, short_lived_tables

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Each row is scored on its full text, with null treated as empty. Without labels, all rows pass.
    """
    use_small_batches(spark)
    model = train_quality(docs, corpus.training_labels(spark, sf_dir, "quality"))
    scored_df = score_quality(_nest_document_columns(docs), model)
    return scored_df.where(F.col("score") >= corpus.LEAST_QUALITY).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates.

    Exact duplicate rows are kept once. All texts without words, including null, form one group.
    """
    use_small_batches(spark)
    return deduplicate_by_group(
        docs, near_duplicate_groups(docs, shingle_words=3, radius=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains ``benchmark`` text, since nearby text may leak the answer.

    Each row is searched in full and independently. Null and empty texts never match and are kept.
    """
    use_small_batches(spark)
    annotated_df = find_contamination(
        _nest_document_columns(docs), corpus.read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.where(F.size("spans") == 0).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange documents in curriculum order, with one row for each use in training.

    Texts without words are dropped, null counts as its own source, and duplicates stay adjacent.
    """
    return plan_curriculum(docs, round_robin_schedules(*corpus.SCHEDULES)).arrange(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards in input file order, preserving the order from the mixing stage.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back from the shards,
    plus the output ``folder``. A null or empty text is encoded as just the end token ID.
    """
    use_small_batches(spark)
    input_file = F.input_file_name()
    order_cols = [
        F.length(input_file),
        input_file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    tokens_dir = corpus.resolve_output_dir(spark, output_dir, "tokens")
    tokenizer_file = corpus.default_tokenizer()
    store = write_token_shards(
        docs, tokens_dir, tokenizer_file, corpus.END_ID, order_cols
    )
    return store.documents(F.crc32("ids").alias("ids_crc32")).withColumn(
        "folder", F.lit(tokens_dir)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing to Parquet between stages.

    With ``output_dir``, stage outputs and token shards are persisted there, and a rerun skips
    completed stages unless an input table has changed. Without it, only the token shards remain
    after the application exits, in the shared directory.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    if output_dir:
        return _run_checkpointed_stages(spark, docs, sf_dir, Outputs(spark, output_dir))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _run_checkpointed_stages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, outputs: Outputs
) -> DataFrame:
    """Commit each stage with its input fingerprints, and rerun it only if they change."""
    tables = [get_table_location(spark, sf_dir, name) for name in INPUT_TABLES]
    fingerprints = {str(table): table.fingerprint() for table in tables}
    for name, stage in STAGES:
        versions = outputs.versions(name)
        checkpoint = versions.current()
        if checkpoint is None or checkpoint.details["source"] != fingerprints:
            version_dir = versions.next_folder()
            options = {"output_dir": str(version_dir)} if stage is write_tokens else {}
            with short_lived_tables():
                stage(spark, docs, sf_dir, **options).write.parquet(
                    f"{version_dir}/rows"
                )
            versions.commit(version_dir, source=fingerprints)
        rows_path = versions.require_current().folder / "rows"
        docs = spark.read.parquet(rows_path.pattern)
        fingerprints = {str(rows_path): rows_path.fingerprint()}
    return docs


def _nest_document_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``document`` struct to avoid name collisions."""
    return docs.select("text", F.struct("*").alias("document"))
