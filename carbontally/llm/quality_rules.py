"""Filter low-quality documents with two fixed rules and an isolation forest on text statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, struct, xxhash64

from carbontally.llm.corpus import text_bytes
from carbontally.llm.isolation_forest import IsolationForest
from carbontally.llm.labels import with_labels
from carbontally.llm.text_statistics import TextCounts
from carbontally.llm.workers import with_computed_columns, with_computed_columns_batched
from carbontally.operators.checkpoints import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Thresholds are multiples of 1 / _THRESHOLD_STEPS, which bounds the calibration histogram's size.
_THRESHOLD_STEPS = 1000
_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, anomaly double"""


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that fail a base rule or have an anomaly score above ``threshold``."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_trees: int = 100,
        samples_per_tree: int = 256,
        seed: int = 0,
    ) -> "QualityRules":
        """Fit on the labelled documents that pass the base rules.

        The forest is trained on a deterministic sample of at most ``n_trees * samples_per_tree``
        good documents. The threshold is calibrated on all labelled ones. If none is labelled good,
        there is no baseline for anomaly detection and only the base rules apply.
        """

        def extract_features(text: bytes) -> tuple:
            counts = TextCounts.of(text)
            return _fails_base_rules(counts), counts.ratios()

        labelled = with_labels(docs.select("doc_id", "text"), labels)
        with_features = with_computed_columns(
            labelled,
            extract_features,
            "base_failed boolean, ratios array<double>",
            text_bytes(),
        )
        examples = checkpoint(
            with_features.filter("NOT base_failed").drop("text", "base_failed")
        )
        sample = (
            examples.filter("quality = 1")
            .orderBy(xxhash64("doc_id", lit(seed)), "ratios")
            .limit(n_trees * samples_per_tree)
        )
        features = [row.ratios for row in sample.collect()]
        if not features:
            return cls()
        forest = IsolationForest.grow(features, n_trees, samples_per_tree, seed)
        scored = with_computed_columns_batched(
            examples,
            lambda ratios: zip(forest.anomalies(ratios)),
            "anomaly double",
            "ratios",
        )
        return cls(forest, calibrate_threshold(scored))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the first five :class:`TextCounts` fields, ``base_failed``, ``kept`` and ``anomaly``.

        Existing columns with these names are replaced. Each row is evaluated independently on its
        full text, so duplicate rows and null ids need no special handling. Null or empty text has
        no words and fails. Without a forest, every anomaly score is 0.
        """

        def evaluate_batch(texts: list[bytes]) -> Iterator[tuple]:
            text_counts = list(map(TextCounts.of, texts))
            features = [counts.ratios() for counts in text_counts]
            scores = (
                self.forest.anomalies(features)
                if self.forest
                else np.zeros(len(features))
            )
            for counts, score in zip(text_counts, scores.tolist()):
                base_failed = _fails_base_rules(counts)
                yield *counts[
                    :5
                ], base_failed, not base_failed and score <= self.threshold, score

        return with_computed_columns_batched(
            docs, evaluate_batch, _VERDICT_SCHEMA, text_bytes()
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass, with their columns unchanged."""
        wrapped = docs.select(struct("*").alias("row"), "text")
        return self.judge(wrapped).filter("kept").select("row.*")


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the median ``anomaly`` threshold among those with the fewest ``quality`` errors."""
    bucket_col = ceil(col("anomaly") * _THRESHOLD_STEPS)
    bad_counts, good_counts = histogram = np.zeros((2, _THRESHOLD_STEPS + 1), int)
    for quality, bucket, n_rows in (
        scored.groupBy("quality", bucket_col).count().collect()
    ):
        histogram[quality, bucket] = n_rows
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_buckets = np.flatnonzero(errors == errors.min())
    return int(best_buckets[len(best_buckets) // 2]) / _THRESHOLD_STEPS


def _fails_base_rules(counts: TextCounts) -> bool:
    too_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return counts.n_words < MIN_WORDS or too_repetitive
