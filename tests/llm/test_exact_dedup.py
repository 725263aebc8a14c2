"""Tests for exact deduplication within and across batches using the digest index."""

from hashlib import sha256

import duckdb

from carbontally.crosscheck import build_standalone_sql
from carbontally.llm.__main__ import main
from carbontally.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from carbontally.llm.jobs import exact_duplicates
from tests.comparison import assert_same_rows, assert_same_table
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(build_standalone_sql("exact_duplicates")).to_arrow_table()


def test_sample_data_matches_reference_sql(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert_same_table(exact_duplicates(spark, medium_dir), run_reference_sql(docs))


def test_edge_cases_and_hot_key_match_reference_sql_with_salted_joins(spark, configure):
    configure(CLUSTER_LIKE_SETTINGS)
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((100 + n, "hot" + " " * (n % 3)) for n in range(900))],
    )
    assert_same_table(
        DigestIndex(spark).add(with_conflicting_columns(docs)), run_reference_sql(docs)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (None, "a  b"),
        (1, "ab"),
        (3, "a\n\tb"),
        (2, " ab "),
        (4, "a b"),
        (5, "AB"),
    ]
    result = DigestIndex(spark).add(make_documents_df(spark, rows))
    assert_same_rows(
        result.drop("text_sha256"),
        [
            *((doc_id, 2, 4, doc_id == 2) for doc_id in (None, 1, 2, 3)),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
    )
    assert result.filter("doc_id = 3").first().text_sha256 == sha256(b"ab").hexdigest()


def test_new_batch_uses_persisted_index_and_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "index")
    initial_index = DigestIndex(spark, path, buckets=4)
    initial_index.add(make_documents_df(spark, [(10, "old"), (11, "other")]))
    # Simulate a new Spark application, which has the data files but no catalog entry.
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, path)
    batch = make_documents_df(spark, [(1, " o l d "), (2, "new"), (3, "new")])
    for _ in range(2):
        assert_same_rows(
            index.add(batch).drop("text_sha256"),
            [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)],
        )
    assert index.buckets == 4
    assert_same_rows(index.read().select("keep_id"), [(2,), (10,), (11,)])


def test_cli_persists_index_between_batches(spark, configure, tmp_path):
    for day, rows in enumerate([[(5, "seen")], [(1, "seen"), (2, "new")]]):
        make_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{day}/documents.parquet"
        )
        main(
            [
                "exact_duplicates",
                "--data",
                f"{tmp_path}/{day}",
                "--output",
                f"{tmp_path}/out",
            ]
        )
    result = spark.read.parquet(f"{tmp_path}/out/exact_duplicates")
    assert_same_rows(result.select("doc_id", "keep_id"), [(1, 5), (2, 2)])


def test_anti_join_does_not_shuffle_bucketed_index(spark):
    index = DigestIndex(spark, buckets=4)
    index.add(make_documents_df(spark, ["a", "b"]))
    unseen = index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_dedup_preserves_columns_and_removes_duplicate_rows(spark):
    unique_id_rows = [(1, "a"), (2, "a "), (None, "a"), (3, None), (4, "")]
    duplicate_id_rows = [
        *unique_id_rows,
        (2, "a "),
        (2, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
    ]
    deduped = [(2, "a "), (3, None)]
    for rows, expected in (
        (unique_id_rows, deduped),
        (duplicate_id_rows, [*deduped, (1, "b"), (None, "c")]),
    ):
        docs, expected_df = (
            with_conflicting_columns(make_documents_df(spark, r))
            for r in (rows, expected)
        )
        assert_same_table(drop_exact_duplicates(docs, DigestIndex(spark)), expected_df)


def test_empty_input(spark):
    assert DigestIndex(spark).add(make_documents_df(spark, [])).isEmpty()
