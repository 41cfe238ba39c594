"""Tests for the pipeline stages, individually and end to end."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foliomill.llm.corpus import read_table
from foliomill.llm.token_shards import TokenStore
from tests.llm.made_up import documents, make_edge_case_rows, to_sorted_tuples


def collect_stage_outputs(spark, docs, sample, output_dir: Path):
    """Run the stages in sequence and return each stage's output rows in file order."""
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample)
        assert name == "tokens" or result.dtypes == docs.dtypes
        result.write.option("maxRecordsPerFile", 300).parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        files = sorted((output_dir / name).glob("*.parquet"))
        outputs[name] = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
    return outputs


def test_stage_results_propagate_to_token_files(spark, sample, sql, tmp_path):
    outputs = collect_stage_outputs(
        spark, read_table(spark, sample, "documents"), sample, tmp_path
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, _ = (
        [row["doc_id"] for row in rows] for rows in outputs.values()
    )

    confusion = Counter(
        (row["quality"], row["doc_id"] in filtered_ids)
        for row in sql("FROM labels").to_pylist()
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )
    assert set(decontaminated_ids) < set(deduplicated_ids) < set(filtered_ids)
    assert len({row["text"] for row in outputs["near_duplicates"]}) == len(
        deduplicated_ids
    )
    benchmark_texts = sql("FROM benchmark")["text"].to_pylist()
    assert not any(
        text in row["text"]
        for row in outputs["decontamination"]
        for text in benchmark_texts
    )
    assert set(mixed_ids) <= set(decontaminated_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2}

    stored = sorted(outputs["tokens"], key=lambda row: row["start"])
    assert [row["doc_id"] for row in stored] == mixed_ids
    assert TokenStore(spark, stored[0]["folder"]).documents().count() == len(mixed_ids)
    rerun = corpus_pipeline.run(spark, sample).drop("folder")
    assert to_sorted_tuples(rerun) == to_sorted_tuples(
        list(row.values())[:-1] for row in stored
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_and_empty_input(spark, sample, rows):
    docs = documents(spark, rows)
    results = {
        name: stage(spark, docs, sample).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert len(results.pop("tokens")) == len(results["decontamination"]) == len(rows)
    assert all(set(result) <= set(docs.collect()) for result in results.values())
    assert len(results["near_duplicates"]) == (8 if rows else 0)
    assert all(row.text.strip() for row in results["mixing"])


def test_resumes_interrupted_run_and_reprocesses_changed_inputs(
    spark, tmp_path, monkeypatch
):
    calls, output_dir = [], str(tmp_path / "out")

    def write_inputs(*texts):
        table = pa.table({"doc_id": range(len(texts)), "text": texts})
        for name in corpus_pipeline.INPUT_TABLES:
            pq.write_table(table, tmp_path / f"{name}.parquet")

    def make_stub_stage(name):
        def stage(_spark, docs, _input_dir):
            calls.append(name)
            if len(calls) == 2:
                raise InterruptedError("stopped by the test")
            return docs

        return name, stage

    def run():
        return corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()

    stages = [
        make_stub_stage("first"),
        make_stub_stage("second"),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_inputs("one text", "another")
    with pytest.raises(InterruptedError):
        run()
    stored = run()
    assert run() == stored and calls == ["first", "second", "second"]

    write_inputs("one text", "another", "a third")
    assert len(run()) == 3 and calls[3:] == ["first", "second"]
    assert output_dir in stored[0].folder
    assert TokenStore(spark, stored[0].folder).documents().count() == 2
