"""Size-bounded sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.joins import semi_join
from foliomill.llm.words import text_bytes
from foliomill.storage.workspace import materialize


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts with their 0/1 ``label``, using at most half of each limit per label.

    Rows are sampled by a hash of ``doc_id``, so the result does not depend on partitioning. Other
    labels and null ids are ignored, an id with both labels counts as 1, and texts are deduplicated.
    """
    labels_by_doc = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    matched_labels = semi_join(
        labels_by_doc.agg(F.max("label").alias("label")), docs, "doc_id"
    )
    hashed_labels = materialize(matched_labels.withColumn("draw", F.xxhash64("doc_id")))
    negatives, positives = (
        hashed_labels.where(F.col("label") == label)
        .orderBy("draw")
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    texts = sampled_docs.groupBy("label", "draw").agg(F.max(text_bytes()).alias("text"))
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    candidates = materialize(texts.where(F.length("text") <= max_bytes // 2))
    running_totals = candidates.select("draw", cumulative_bytes.alias("so_far"))
    within_limit = running_totals.where(F.col("so_far") <= max_bytes // 2)
    sample = (
        candidates.join(F.broadcast(within_limit), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    label_by_text = dict(zip(sample["text"].to_pylist(), sample["label"].to_pylist()))
    return pa.array(label_by_text, pa.binary()), np.array(
        list(label_by_text.values()), np.int64
    )
