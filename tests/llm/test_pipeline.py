"""Tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from carbontally.llm.corpus import read_table
from carbontally.operators.checkpoints import checkpoint
from tests.faults import SimulatedCrash, crash_before_publishing
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_packing import assert_packed


def collect_stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
        yield docs.collect()


def test_each_stage_produces_expected_output(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    filtered, exact_deduped, near_deduped, mixed, pieces = collect_stage_results(
        spark, docs, medium_dir
    )
    assert (
        set(docs.collect())
        > set(filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )

    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(medium_dir, "labels")
        if row["quality"] == 0
    }
    assert low_quality_ids.isdisjoint(row.doc_id for row in filtered)
    assert sorted("".join(row.text.split()) for row in exact_deduped) == sorted(
        {"".join(row.text.split()) for row in filtered}
    )
    groups = brute_force_near_dedup(
        {row.doc_id: row.text for row in exact_deduped}, 5, 80
    )
    assert {row.doc_id for row in near_deduped} == {
        doc_id for doc_id, *_, is_kept in groups if is_kept
    }
    assert set(Counter(mixed).values()) == {1, 2, 3}
    assert assert_packed(pieces, mixed) < 0.02


def test_edge_case_rows_and_extra_columns(spark, tmp_path):
    make_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    *stage_outputs, pieces = collect_stage_results(spark, docs, str(tmp_path))
    assert [len(rows) for rows in stage_outputs[:3]] == [4, 3, 3]
    assert set(stage_outputs[3]) <= set(docs.collect())
    assert_packed(pieces, stage_outputs[3])


def test_empty_input(spark, tmp_path):
    make_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resumes_after_crash_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    executed_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            executed_stages.append(doc_id)
            return docs.filter(f"doc_id <> {doc_id}")

        return f"without_{doc_id}", stage

    def run_pipeline():
        result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(row.doc_id for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    make_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    make_documents_df(spark, list("abcd")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with crash_before_publishing("without_1"), pytest.raises(SimulatedCrash):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [3] and executed_stages == [0, 1, 1, 2]

    make_documents_df(spark, [(4, "e")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_pipeline() == [3, 4] and executed_stages[4:] == [0, 1, 2]
