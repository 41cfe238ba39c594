"""Tests for source mixing and curriculum ordering based on weight schedules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from foliomill.llm import jobs, jobs_sql
from foliomill.llm.corpus import read_table
from foliomill.llm.curriculum import round_robin_schedules, plan_curriculum
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    spaced_words,
    to_sorted_tuples,
)


def make_corpus(spark, **doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(n, generate_text(10, n), source) for n, source in enumerate(sources)]
    )


def test_source_mix_matches_reference_sql_targets(spark, sample, sql):
    usage = jobs.source_mix(spark, sample)
    assert_same_rows(
        usage.drop("taken", "first_position"), sql(jobs_sql.SOURCE_TARGETS)
    )
    assert usage.where("taken NOT IN (0, size, 2 * size)").isEmpty()
    by_source = usage.join(read_table(spark, sample, "documents"), "doc_id").groupBy(
        "source"
    )
    assert all(
        within_tolerance
        for _, within_tolerance in by_source.agg(
            F.expr("abs(sum(taken) - max(target)) <= max(size) / 2")
        ).collect()
    )


def test_redistributes_small_source_shortfall_iteratively(spark):
    # Of 1,500 words, a's quota of 750 is capped at 200. Of the other 1,300, c's 867 is capped at 600.
    docs = make_corpus(spark, a=10, b=60, c=30)
    plan = plan_curriculum(docs, round_robin_schedules([3], [1], [2]))
    assert to_sorted_tuples(plan.sources) == [
        ("a", 100, 200.0),
        ("b", 600, 700.0),
        ("c", 300, 600.0),
    ]
    repartitioned_plan = plan_curriculum(
        docs.repartition(7), round_robin_schedules([3], [1], [2])
    )
    assert to_sorted_tuples(repartitioned_plan.visits) == to_sorted_tuples(plan.visits)


def test_cumulative_source_usage_matches_weight_integral(spark):
    docs = make_corpus(spark, falls=400, rises=400, peaks=400, unlisted=5)
    weights = [
        ("falls", [2.0, 0.0]),
        ("rises", [-1.0, 2.0]),
        ("peaks", [0.0, 0.0, 4.0, 0.0, None]),
    ]
    integrals = {
        "falls": lambda t: 1 - (1 - t) ** 2,
        "rises": lambda t: t**2,
        "peaks": lambda t: (
            8 * max(t - 0.25, 0) ** 2 if t < 0.5 else 1 - 8 * max(0.75 - t, 0) ** 2
        ),
    }
    plan = plan_curriculum(
        docs, spark.createDataFrame(weights, "source string, weights array<double>")
    )
    visits = sorted(plan.visits.select("position", "document.*").collect())
    for progress in (0.1, 0.3, 0.45, 0.6, 0.9, 1.0):
        source_counts = Counter(
            visit.source for visit in visits if visit.position <= progress
        )
        assert all(
            abs(source_counts[name] - 602.5 * integral(progress)) <= 0.501
            for name, integral in integrals.items()
        )
        assert "unlisted" not in source_counts
    assert [row.doc_id for row in plan.arrange(docs).collect()] == [
        visit.doc_id for visit in visits
    ]


def test_counts_edge_case_rows_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    plan = plan_curriculum(docs, round_robin_schedules([1]), budget=9)
    sizes = [len(spaced_words(text)) for _, text, _ in rows]
    usage = plan.usage().select("doc_id", "size", "taken")
    assert to_sorted_tuples(usage) == to_sorted_tuples(
        (row[0], size, 2 * size) for row, size in zip(rows, sizes)
    )
    assert to_sorted_tuples(plan.arrange(docs)) == to_sorted_tuples(
        2 * [r for r in docs.collect() if spaced_words(r.text)]
    )


def test_round_robin_assigns_null_source_last(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(10, n), source)
            for n, source in enumerate([None, "é", "Z"])
        ],
    )
    sources = plan_curriculum(
        docs, round_robin_schedules([3], [1], [2]), budget=1
    ).sources
    assert dict(sources.drop("source_size").collect()) == {"Z": 15, "é": 5, None: 10}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_has_zero_usage(spark, rows):
    plan = plan_curriculum(documents(spark, rows), round_robin_schedules([1]))
    assert plan.usage().collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)
