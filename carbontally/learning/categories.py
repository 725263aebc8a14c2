"""Text classification of SKU descriptions into categories."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode_outer,
    expr,
    lit,
    struct,
)

from carbontally.functions.text import extract_distinct_words
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join, union_all
from carbontally.operators.sizing import repartition_if_small
from carbontally.settings import USAGE_CATEGORIES

# Hold out a deterministic 20% of the labelled descriptions for evaluation.
_HOLDOUT_CONDITION = (
    "known_category IS NOT NULL AND crc32(CAST(sku_description AS BINARY)) % 5 = 0"
)


def label_usage_categories(raw_bills: DataFrame, raw_usage: DataFrame) -> DataFrame:
    """Label every description with the usage category from its bills.

    ``known_category`` is null unless the bills contain exactly one distinct valid category.
    """
    valid_category = (
        f"IF(usage_category IN {USAGE_CATEGORIES}, usage_category, NULL) AS category"
    )
    bill_labels = raw_bills.selectExpr("sku_description", valid_category)
    return (
        union_all([bill_labels, raw_usage.select("sku_description")])
        .filter("sku_description IS NOT NULL")
        .distinct()
        .groupBy("sku_description")
        .agg(expr("IF(count(category) = 1, max(category), NULL) AS known_category"))
    )


def label_product_categories(raw_bills: DataFrame) -> DataFrame:
    """Label each billed description as grid or dedicated, whichever has higher emissions.

    Ties resolve to grid. The label is null if neither category has positive emissions.
    """
    grid, dedicated = (
        f"sum(IF(product_category = '{name}', greatest(total_emissions_kgco2, 0), 0))"
        for name in ("grid", "dedicated")
    )
    label_sql = f"CASE WHEN {dedicated} > {grid} THEN 'dedicated' WHEN {grid} > 0 THEN 'grid' END"
    valid_bills = raw_bills.filter("sku_description IS NOT NULL")
    return valid_bills.groupBy("sku_description").agg(
        expr(f"{label_sql} AS known_category")
    )


def classify_descriptions(labelled: DataFrame) -> DataFrame:
    """Add ``held_out`` and ``predicted_category`` to descriptions with a ``known_category`` column.

    Uses a naive Bayes classifier over words. The model is a DataFrame with one row per word, so
    vocabulary size is unbounded. Predictions are null if there are no training examples.
    """
    df = repartition_if_small(labelled, "sku_description")
    df = df.selectExpr("*", f"{_HOLDOUT_CONDITION} AS held_out")
    tokenized = checkpoint(df.withColumn("words", extract_distinct_words()))
    train_df = tokenized.filter("known_category IS NOT NULL AND NOT held_out")
    class_counts = dict(sorted(train_df.groupBy("known_category").count().collect()))
    if not class_counts:
        return tokenized.selectExpr(*df.columns, "string(NULL) AS predicted_category")

    scores = [
        struct(
            expr(f"coalesce(sum(evidence[{i}]), 0) + {math.log(count)}D AS score"),
            lit(category).alias("name"),
        )
        for i, (category, count) in enumerate(class_counts.items())
    ]
    tokens = tokenized.select(*df.columns, explode_outer("words").alias("word"))
    return (
        lookup_join(
            tokens,
            _compute_word_log_probs(train_df, list(class_counts)),
            ["word"],
            "left",
        )
        .groupBy(*df.columns)
        .agg(array_max(array(*scores))["name"].alias("predicted_category"))
    )


def _compute_word_log_probs(train_df: DataFrame, classes: list[str]) -> DataFrame:
    """Compute each word's Laplace-smoothed log-probability per class.

    Words found in only one description, such as catalogue codes, do not generalize and are dropped.
    """
    columns = [f"in_{i}" for i in range(len(classes))]
    word_counts = checkpoint(
        train_df.selectExpr("known_category", "explode(words) AS word")
        .groupBy("word")
        .agg(
            *[
                count_if(col("known_category") == c).alias(n)
                for c, n in zip(classes, columns)
            ]
        )
        .filter(f"{' + '.join(columns)} > 1")
    )
    totals = word_counts.selectExpr(
        *[f"coalesce(sum({name} + 1), 1)" for name in columns]
    ).first()
    log_probs = [f"ln(({name} + 1) / {total})" for name, total in zip(columns, totals)]
    return word_counts.selectExpr("word", f"array({', '.join(log_probs)}) AS evidence")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout set's size and prediction accuracy."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(predicted_category <=> known_category)) AS accuracy",
    )
