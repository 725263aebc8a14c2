"""Fuzzy matching and clustering of misspelt SKU descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from carbontally.functions.amounts import to_kg
from carbontally.functions.text import normalize_spelling
from carbontally.models.allocation import allocate
from carbontally.models.ledger import Ledger
from carbontally.models.staging import drop_incomplete_rows
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.components import connected_components
from carbontally.operators.edit_distance import (
    edit_distance_join,
    find_single_edit_edges,
)
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU

_NORMALIZED_KEYS = ("provider", "folded")


def suggest_matches(
    raw_usage: DataFrame, raw_bills: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest billed description for each usage description with no usable bill.

    Candidates have a usable bill from the same provider and are within ``max_distance`` edits after
    normalization. All candidates are found and counted, regardless of string length.
    """
    spellings = _get_distinct_spellings(raw_usage, raw_bills)
    unmatched = spellings.filter("usage_rows > 0 AND NOT is_usable")
    usable = spellings.filter("is_usable")
    # Deduplicate both sides by normalized text so that each pair is matched only once.
    billed = usable.groupBy("provider", expr("folded AS target")).agg(
        expr("min(sku_description) AS as_billed"), expr("count(*) AS spellings")
    )
    pairs = edit_distance_join(
        _get_normalized_texts(unmatched), _get_normalized_texts(usable), max_distance
    )
    best_matches = (
        lookup_join(
            pairs.toDF(*_NORMALIZED_KEYS, "target", "distance"),
            billed,
            ["provider", "target"],
        )
        .groupBy(*_NORMALIZED_KEYS)
        .agg(
            expr("min(struct(distance, as_billed)) AS best"),
            expr("sum(spellings) AS found"),
        )
    )
    return lookup_join(unmatched, best_matches, _NORMALIZED_KEYS, "left").selectExpr(
        *SKU,
        "usage_rows",
        "best.as_billed AS suggested_description",
        "best.distance AS edit_distance",
        "coalesce(found, 0) AS candidate_count",
    )


def recover_misspelt_usage(ledger: Ledger) -> DataFrame:
    """Compute the emissions (kg) missing from each project's footprint due to misspelt usage.

    Only descriptions with exactly one candidate match are corrected. Corrected rows then go through
    the standard allocation.
    """
    suggestions = suggest_matches(ledger.raw_usage, ledger.raw_bills)
    unique_matches = suggestions.filter("candidate_count = 1").select(
        *SKU, "suggested_description"
    )
    corrected = lookup_join(
        ledger.staged_usage, unique_matches, SKU, "left"
    ).withColumn(
        "sku_description", coalesce("suggested_description", "sku_description")
    )
    return (
        allocate(corrected, ledger.staged_bills)
        .groupBy("project_id")
        .agg(
            expr("count(suggested_description) AS recovered_rows"),
            to_kg("sum(IF(suggested_description IS NULL, co2_mg, 0))").alias(
                "reported_kg"
            ),
            to_kg("sum(IF(suggested_description IS NULL, 0, co2_mg))").alias(
                "recovered_kg"
            ),
            to_kg("sum(co2_mg)").alias("corrected_kg"),
        )
        .filter("recovered_rows > 0")
    )


def group_spelling_variants(raw_usage: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Cluster each provider's descriptions into connected components linked by single edits.

    The most frequent description in each cluster is its canonical description.
    """
    spellings = _get_distinct_spellings(raw_usage, raw_bills)
    components = connected_components(
        find_single_edit_edges(_get_normalized_texts(spellings)),
        "struct(scope AS provider, probe AS folded)",
        "struct(scope AS provider, target AS folded)",
    ).selectExpr("node.*", "root.folded AS root")
    members = lookup_join(spellings, components, _NORMALIZED_KEYS, "left").withColumn(
        "root", coalesce("root", "folded")
    )
    most_frequent_sql = (
        "min(struct(-bill_rows, -usage_rows, sku_description)).sku_description"
    )
    groups = members.groupBy("provider", "root").agg(
        expr(f"{most_frequent_sql} AS canonical_description"),
        expr("count(*) AS group_size"),
    )
    return lookup_join(members, groups, ["provider", "root"]).select(
        *SKU, "canonical_description", "group_size"
    )


def _get_distinct_spellings(raw_usage: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Return distinct descriptions per provider, with normalized text and row counts by source."""
    usage_skus = raw_usage.selectExpr(*SKU, "false AS is_bill", "false AS is_usable")
    bill_skus = raw_bills.selectExpr(*SKU, "true", "total_emissions_kgco2 IS NOT NULL")
    return checkpoint(
        drop_incomplete_rows(usage_skus.union(bill_skus), SKU)
        .groupBy(*SKU)
        .agg(
            expr("count_if(NOT is_bill) AS usage_rows"),
            expr("count_if(is_bill) AS bill_rows"),
            expr("bool_or(is_usable) AS is_usable"),
        )
        .withColumn("folded", normalize_spelling())
    )


def _get_normalized_texts(spellings: DataFrame) -> DataFrame:
    return spellings.selectExpr("provider AS scope", "folded AS text").distinct()
