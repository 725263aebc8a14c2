"""Test exact rule statistics and both quality models' accuracy on held-out documents."""

from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbontally.llm import jobs
from carbontally.llm.corpus import read_table
from carbontally.llm.factorization_machine import FactorizationMachine
from carbontally.llm.isolation_forest import IsolationForest
from carbontally.llm.quality_classifier import QualityClassifier
from carbontally.llm.quality_rules import QualityRules, calibrate_threshold
from carbontally.llm.text_statistics import TextCounts
from tests.builders import make_df
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    prose,
    read_table_rows,
    read_document_texts,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = ["doc_id", *TextCounts._fields[:5], "base_failed"]
EDGE_CASE_LABELS = [(None, 1), (9, 1), (9, None), (-5, 1), (-5, 0), (0, 0), (404, 1)]


def base_statistics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        repeated_words,
        len(words) < 20 or 100 * repeated_words > 30 * len(words),
    )


def read_quality_labels(data_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"\n\r\x0b\x1c\xa0é#", "a ", "a a a a ", "b\n"]), max_size=40
    )
)
def test_text_counts_match_reference_implementation(parts):
    text = "".join(parts)
    assert TextCounts.of(text.encode())[:5] == base_statistics(text)[:5]


def test_rule_statistics_on_sample_data(spark, small_dir):
    verdicts = jobs.quality_verdicts(spark, small_dir)
    expected = [
        (n, *base_statistics(text))
        for n, text in read_document_texts(small_dir).items()
    ]
    assert_same_rows(verdicts.select(BASE_COLUMNS), expected)
    assert verdicts.filter("kept AND base_failed").isEmpty()


def test_isolation_forest_classifies_held_out_documents(spark, medium_dir):
    docs, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    verdicts = QualityRules.fit(docs, labels_df.filter("doc_id % 2 = 0")).judge(docs)
    labels = read_quality_labels(medium_dir)
    held_out = (
        verdicts.filter("doc_id % 2 = 1 AND NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    good_kept, bad_kept = (
        [kept for n, kept in held_out if labels.get(n) == q] for q in (1, 0)
    )
    assert (
        len(bad_kept) >= 10 and np.mean(bad_kept) <= 0.1 and np.mean(good_kept) >= 0.98
    )


@pytest.mark.parametrize(
    "known", [EDGE_CASE_LABELS, []], ids=["odd labels", "no labels"]
)
def test_rules_handle_edge_case_rows(spark, known):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rules = QualityRules.fit(docs, make_labels_df(spark, known))
    expected = [(n, *base_statistics(text)) for n, text, _ in EDGE_CASE_ROWS]
    assert_same_rows(rules.judge(docs).select(BASE_COLUMNS), expected)
    if not known:
        passing_rows = [
            row for row in EDGE_CASE_ROWS if not base_statistics(row[1])[-1]
        ]
        assert_same_table(
            rules.filter(docs),
            with_conflicting_columns(make_documents_df(spark, passing_rows)),
        )


def test_threshold_is_midpoint_between_classes_despite_label_noise(spark):
    rows = [(1, 0.3), (0, 0.35), (1, 0.4), (1, 0.5), (0, 0.75), (0, 0.9)]
    assert (
        calibrate_threshold(make_df(spark, "quality bigint, anomaly double", rows))
        == 0.625
    )


def test_anomaly_score_increases_with_distance_even_for_constant_feature():
    points = np.random.default_rng(0).normal(size=(500, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(points, trees=50, tree_rows=128, seed=0)
    centre, edge, far, off_plane = forest.anomalies(
        [[0, 0, 0], [3, 0, 0], [30, 0, 0], [0, 0, 1]]
    )
    assert 0 < centre < 0.5 < edge < far < 1 and off_plane > edge


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=30), rng.normal(size=(30, 4)))
    indices = rng.permutation(30)[:12]
    values = rng.normal(size=12)
    pairs = combinations(zip(model.factors[indices], values), 2)
    interactions = sum(u @ v * x * y for (u, x), (v, y) in pairs)
    expected = 0.5 + model.weights[indices] @ values + interactions
    assert model.log_odds(indices, values) == pytest.approx(expected)


def test_factorization_machine_learns_xor():
    examples = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    model = FactorizationMachine.fit(
        examples * 50, [0, 1, 1, 0] * 50, 4, rank=4, epochs=9, seed=0
    )
    assert [round(model.probability(*example)) for example in examples] == [0, 1, 1, 0]


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = jobs.quality_scores(spark, medium_dir)
    labels = read_quality_labels(medium_dir)
    rows = scores.collect()
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == quality
        ]
        assert len(predictions) >= 5 and predictions.count(quality) >= 0.9 * len(
            predictions
        )

    flipped_labels = [
        (r.doc_id, labels[r.doc_id] ^ r.held_out) for r in rows if r.doc_id in labels
    ]
    make_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs_without_metadata = (
        read_table(spark, medium_dir, "documents").drop("lang", "source").repartition(3)
    )
    docs_without_metadata.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), rows)


def test_classifier_learns_from_metadata_features(spark):
    rows = [(n, prose(n % 5), "press" if n % 2 else None) for n in range(200)]
    docs = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    scored = QualityClassifier.fit(docs, labels_df, ["source"], max_examples=100).score(
        docs
    )
    assert all(round(row.score) == row.doc_id % 2 for row in scored.collect())


@pytest.mark.parametrize(
    "known", [EDGE_CASE_LABELS, []], ids=["odd labels", "no labels"]
)
def test_classifier_handles_edge_case_rows(spark, known):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "'old' AS score")
    scored = QualityClassifier.fit(docs, make_labels_df(spark, known)).score(docs)
    rows = scored.select("doc_id", "score").collect()
    assert scored.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 and (known or score == 0.5) for _, score in rows)
    assert dict(rows)[0] == dict(rows)[1]


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    labels_df = make_labels_df(spark, EDGE_CASE_LABELS)
    assert QualityRules.fit(docs, labels_df).judge(docs).isEmpty()
    assert QualityClassifier.fit(docs, labels_df).score(docs).isEmpty()
