"""Tests for the quality and toxicity classifiers. All junk text and insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliomill.llm import jobs
from foliomill.llm.corpus import is_held_out, read_table, training_labels
from foliomill.llm.quality import score_quality, train_quality
from foliomill.llm.samples import sample_labelled_texts
from foliomill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

INSULTS = ["dimwit", "nitwit", "blockhead", "buffoon"]
CLASSIFIERS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


def make_labelled_docs(spark, examples):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return docs, spark.createDataFrame(labels, "doc_id long, label int").coalesce(1)


def score_texts(spark, score_fn, model, texts):
    scored = score_fn(documents(spark, list(enumerate(texts))), model)
    return np.array([row.score for row in scored.orderBy("doc_id").collect()])


def generate_sentences(count):
    rng = random.Random(count)
    for i in range(count):
        words = generate_text(9, i).split()
        words.insert(
            rng.randrange(9),
            rng.choice(INSULTS if i % 3 == 0 else ["wit", "block", "head"]),
        )
        yield " ".join(words) + ".", int(i % 3 == 0)


@pytest.mark.parametrize(
    "job, column, least_recall",
    [(jobs.quality_scores, "quality", 0.9), (jobs.toxicity_scores, "toxic", 0.8)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, sample, job, column, least_recall
):
    scores = job(spark, sample).cache()
    assert (
        scores.where("score BETWEEN 0 AND 1").count()
        == read_table(spark, sample, "documents").count()
    )
    held_out = scores.where("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    recall = F.avg((F.col("predicted") == F.col(column)).cast("int"))
    recall_by_label = dict(held_out.groupBy(column).agg(recall).collect())
    scores.unpersist()
    assert min(recall_by_label[0], recall_by_label[1]) >= least_recall


def test_training_labels_exclude_held_out_documents(spark, sample):
    labels = training_labels(spark, sample, "toxic")
    assert labels.count() > 0 and labels.where(is_held_out()).isEmpty()


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    docs, labels = make_labelled_docs(
        spark,
        [*generate_sentences(90), (generate_text(900, 1), 1), ("a", None), ("b", 7)],
    )
    texts, targets = sample_labelled_texts(docs, labels, 20, 10**6)
    assert np.bincount(targets).tolist() == [10, 10]
    assert (
        sample_labelled_texts(docs.repartition(5), labels.union(labels), 20, 10**6)[0]
        == texts
    )
    assert (
        700
        < sum(map(len, sample_labelled_texts(docs, labels, 200, 1000)[0].to_pylist()))
        <= 1000
    )


def test_quality_rejects_unseen_junk_and_scores_full_text(spark):
    def generate_junk(seed):
        words = generate_text(60, seed).split()
        return [
            " | ".join(words),
            " ".join(w + "###" for w in words),
            " ".join(sorted(words[:8] * 8)),
        ][seed % 3]

    model = train_quality(
        *make_labelled_docs(
            spark,
            [(generate_text(60, n), 1) for n in range(90)]
            + [(generate_junk(n), 0) for n in range(90, 150)],
        )
    )
    high_quality = [generate_text(n, n) for n in range(200, 230)]
    low_quality = [generate_junk(n) for n in range(300, 330)]
    high_quality.append(f"{generate_junk(1)} {generate_text(5000, 1)}")
    low_quality.append(
        " ".join([generate_text(60, 1), *map(generate_junk, range(400, 500))])
    )
    assert (
        score_texts(spark, score_quality, model, low_quality).max()
        < 0.3
        < score_texts(spark, score_quality, model, high_quality).min()
    )


def test_toxicity_detects_obfuscated_insults(spark):
    model = train_toxicity(*make_labelled_docs(spark, list(generate_sentences(600))))
    obfuscated = [
        "DIMWIT",
        "dim*wit",
        "d.i.m.w.i.t",
        "n i t w i t",
        "bloc7khead",
        "buffooon",
        "dixmwit",
    ]
    toxic = [
        f"{generate_text(5, 1)} {word} {generate_text(5, 2)}" for word in obfuscated
    ]
    toxic.append(f"{generate_text(20_000, 3)} blockhead")
    clean = [
        f"{generate_text(5, 1)} {word} {generate_text(5, 2)}"
        for word in ["wit", "block", "dim", "buffet"]
    ]
    clean.append(generate_text(20_000, 3))
    assert (
        score_texts(spark, score_toxicity, model, clean).max()
        < 0.5
        < score_texts(spark, score_toxicity, model, toxic).min()
    )


def test_toxicity_detects_insults_split_by_space(spark):
    model = train_toxicity(*make_labelled_docs(spark, list(generate_sentences(600))))
    # These split insults are synthetic test data.
    split_insults = ["block head", "dim wit", "buf foon", "n itwit", "bloc7k head"]
    toxic = [
        f"{generate_text(offset, 1)} {pair} {generate_text(5, 2)}"
        for pair in split_insults
        for offset in (5, 19)
    ]
    clean = [
        f"{generate_text(5, 1)} {pair} {generate_text(5, 2)}"
        for pair in ["block. head", "wit block"]
    ]
    clean += [f"{generate_text(5, 1)} block", f"head {generate_text(5, 2)}"]
    assert (
        score_texts(spark, score_toxicity, model, clean).max()
        < 0.5
        < score_texts(spark, score_toxicity, model, toxic).min()
    )


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_training_and_scoring_handle_edge_case_rows(spark, train, score):
    docs, labels = make_labelled_docs(
        spark,
        [*generate_sentences(60), (None, 1), ("", 0), ("x" * 9000, 0), ("y", None)],
    )
    model = train(docs.union(docs), labels)
    edge_case_docs = documents(spark, make_edge_case_rows())
    scored = score(edge_case_docs, model)
    assert to_sorted_tuples(scored.drop("score")) == to_sorted_tuples(
        edge_case_docs.drop("score")
    )
    results = {(row.text or "", round(row.score, 6)) for row in scored.collect()}
    assert len(results) == len(dict(results)) and all(
        0 <= value <= 1 for _, value in results
    )
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("examples", [[], [("only one label", 0)], [("", 0), (" ", 1)]])
def test_degenerate_training_data_produces_valid_scores(spark, examples):
    quality, toxicity = (
        score_texts(
            spark, score, train(*make_labelled_docs(spark, examples)), ["a b", None]
        )
        for train, score in CLASSIFIERS
    )
    assert toxicity.max() < 0.5 and np.isfinite(quality).all()
    assert examples or quality.tolist() == [0.5, 0.5]
