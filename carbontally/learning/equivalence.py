"""Learn which SKUs are interchangeable from their descriptions and human-labelled pairs.

Descriptions have the format ``product, size or tier, plan (code)``. Sizes must always match. The
labels determine the equivalence classes of products and of plans. Without labels, SKUs are
interchangeable only if product, size and plan all match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    struct,
)

from carbontally.functions.text import normalize_spelling
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.components import connected_components
from carbontally.operators.joins import lookup_join

_DESCRIPTION_PARTS = ("product", "size", "plan")
# The product name may contain commas. The plan may be followed by a code or additional notes.
_DESCRIPTION_PATTERN = r"^([^(;]+),([^,(;]+),([^,(;]+)(?:[(;]|$)"


@dataclass(frozen=True)
class Equivalence:
    """Maps each product or plan (``node``) to its equivalence class representative (``root``)."""

    products: DataFrame
    plans: DataFrame

    @classmethod
    def learn(cls, labelled_pairs: DataFrame, margin: int = 2) -> "Equivalence":
        """Merge two products or plans when their SKU pairs give at least ``margin`` net votes.

        Labels are noisy, and a single false positive would merge two entire classes. A positive
        label counts for both the products and the plans. A negative label counts against one of
        these parts only if the other is known to be equivalent.
        """
        texts = [
            normalize_spelling(name)
            for name in ("sku_description", "other_description")
        ]
        pair_votes = checkpoint(
            labelled_pairs.filter("interchangeable IS NOT NULL")
            .groupBy(least(*texts).alias("a"), greatest(*texts).alias("b"))
            .agg(expr("signum(sum(IF(interchangeable, 1, -1))) AS vote"))
            .select(
                *_extract_description_parts("a", "a_"),
                *_extract_description_parts("b", "b_"),
                "vote",
            )
            .filter("a_size = b_size")
        )

        def build_classes(part: str, votes: DataFrame) -> DataFrame:
            endpoints = [
                f"{fn}(a_{part}, b_{part}) AS {fn}_end" for fn in ("least", "greatest")
            ]
            net_votes = votes.groupBy(*map(expr, endpoints)).agg(
                expr("sum(vote) AS votes")
            )
            edges = net_votes.filter(f"votes >= {margin}")
            return connected_components(edges, "least_end", "greatest_end")

        plans = build_classes(
            "plan", pair_votes.filter("vote > 0 OR a_product = b_product")
        )
        mapped_votes = _map_to_equivalence_class(
            _map_to_equivalence_class(pair_votes, "a_plan", plans), "b_plan", plans
        )
        return cls(
            build_classes(
                "product", mapped_votes.filter("vote > 0 OR a_plan = b_plan")
            ),
            plans,
        )

    def with_work(
        self, df: DataFrame, description: str = "sku_description"
    ) -> DataFrame:
        """Add ``work``, a key shared by interchangeable SKUs; null for unparseable descriptions."""
        parsed = df.select(
            struct("*").alias("row"),
            *_extract_description_parts(normalize_spelling(description)),
        )
        mapped = _map_to_equivalence_class(
            _map_to_equivalence_class(parsed, "product", self.products),
            "plan",
            self.plans,
        )
        return mapped.selectExpr(
            "row.*", "concat(product, '|', size, '|', plan) AS work"
        )


def _extract_description_parts(
    normalized_text: Column | str, prefix: str = ""
) -> list[Column]:
    return [
        nullif(
            regexp_extract(normalized_text, _DESCRIPTION_PATTERN, group), lit("")
        ).alias(prefix + part)
        for group, part in enumerate(_DESCRIPTION_PARTS, 1)
    ]


def _map_to_equivalence_class(
    df: DataFrame, column: str, classes: DataFrame
) -> DataFrame:
    joined = lookup_join(df, classes.toDF(column, "root"), [column], "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")
