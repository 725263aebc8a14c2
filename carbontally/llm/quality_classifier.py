"""Score document quality with a factorisation machine over words, structure and metadata."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    log2,
    xxhash64,
)
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from carbontally.llm.corpus import text_bytes
from carbontally.llm.factorization_machine import FactorizationMachine, Features
from carbontally.llm.labels import with_labels
from carbontally.llm.text_statistics import TextCounts
from carbontally.llm.workers import with_computed_columns
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the metadata columns it uses in addition to the text."""

    machine: FactorizationMachine
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 10_000,
        n_features: int = 2**18,
        rank: int = 8,
        epochs: int = 4,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit on a deterministic sample of at most ``max_examples`` labelled documents.

        Executors encode each full text as a sparse vector of at most ``n_features`` values, so no
        text is collected to the driver. Examples are deduplicated by id. Without labels, every
        score is 0.5.
        """
        sample = (
            with_labels(docs.select("doc_id"), labels)
            .distinct()
            .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
            .limit(max_examples)
        )
        inputs = docs.select(
            "doc_id", "text", _metadata_tokens(docs, metadata).alias("tokens")
        )
        encoded = with_computed_columns(
            lookup_join(inputs, checkpoint(sample), ["doc_id"]),
            lambda text, tokens: extract_hashed_features(text, tokens, n_features),
            "indices array<int>, values array<float>",
            text_bytes(),
            "tokens",
        )
        table = (
            encoded.groupBy("doc_id", "quality")
            .agg(expr("min(struct(indices, values)) AS example"))
            .select("doc_id", "quality", "example.*")
            .toArrow()
            .sort_by("doc_id")
        )
        examples = list(zip(table["indices"].to_numpy(), table["values"].to_numpy()))
        targets = table["quality"].to_pylist()
        model = FactorizationMachine.fit(
            examples, targets, n_features, rank, epochs, seed
        )
        return cls(model, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full text would be labelled good.

        Every row is scored. Null text is treated as empty, null metadata is a separate category,
        and identical rows get identical scores.
        """
        model = self.machine

        def predict_probability(text: bytes, tokens: list[bytes]) -> tuple[float]:
            return (
                model.probability(
                    *extract_hashed_features(text, tokens, len(model.weights))
                ),
            )

        tokens = _metadata_tokens(docs, self.metadata)
        return with_computed_columns(
            docs, predict_probability, "score double", text_bytes(), tokens
        )


def extract_hashed_features(
    text: bytes, metadata: list[bytes], n_features: int
) -> Features:
    """Hash L2-normalised word features and binary indicators for text statistics and metadata.

    Indicator names contain a space, so they never equal a word. Each statistic sets one indicator
    per power of two it reaches, so weights learned for a value also apply to larger values.
    """
    counts = TextCounts.of(text)
    word_counts = Counter(text.lower().split())
    statistics = [
        counts.n_words,
        counts.n_lines,
        *(32 * ratio for ratio in counts.ratios()),
    ]
    indicators = [
        b"%d %d" % (stat_index, power)
        for stat_index, value in enumerate(statistics)
        for power in range(int(value).bit_length())
    ]
    feature_names = [*word_counts, *indicators, *metadata]
    values = np.ones(len(feature_names))
    values[: len(word_counts)] = np.sqrt(
        np.fromiter(word_counts.values(), float) / max(counts.n_words, 1)
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, feature_names), np.uint64, len(feature_names)
    )
    indices, inverse = np.unique(hashes % n_features, return_inverse=True)
    return indices.astype(np.int32), np.bincount(inverse, values).astype(np.float32)


def _metadata_tokens(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Build a name-value token per column, bucketing numeric values by order of magnitude."""

    def build_token(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = floor(log2(F.abs(value.cast("double")) + 1))
        return concat_ws(" ", lit(f"{name} is"), value.cast("string"))

    return array(*map(build_token, columns)).cast("array<binary>")
