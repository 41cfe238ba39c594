"""Input readers and settings shared by the corpus jobs and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.sources.inputs import get_table_location
from foliomill.storage.workspace import allocate_folder

END_ID = 2
LEAST_QUALITY, LEAST_TOXICITY = 0.3, 0.5
# Weights at the start and end of training, assigned to sources round-robin. They average 3, 1, 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the input directory."""
    return spark.read.parquet(get_table_location(spark, input_dir, name).pattern)


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout split excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(
    spark: SparkSession, input_dir: str, label_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``label_column`` (aliased as ``label``) for the training split."""
    labels = read_table(spark, input_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(label_column).cast("int").alias("label"))


def default_tokenizer() -> str:
    """Return the path of the word BPE tokenizer, based on environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's output path: under ``output_dir`` if set, else in the shared workspace."""
    return f"{output_dir}/{name}" if output_dir else str(allocate_folder(spark, name))
