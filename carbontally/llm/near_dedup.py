"""Near-duplicate detection: MinHash LSH finds candidates, and full shingle sets verify them.

A bucket may hold a third of the corpus, so an all-pairs comparison within it is avoided. Instead:

1. Documents with identical shingle sets are linked to the lowest id among them, and only that
   representative is processed further.
2. Each member of a bucket is compared with the bucket's most central member, its *hub*.
3. If a bucket's other members still span several components, an exact prefix filter finds the few
   pairs that could connect them.

The resulting connected components match those of an all-pairs comparison within every bucket.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, row_number
from xxhash import xxh3_128_digest

from carbontally.llm.corpus import text_bytes
from carbontally.llm.minhash import CirculantMinHash, hash_shingles
from carbontally.llm.workers import with_computed_columns
from carbontally.operators.checkpoints import checkpoint, short_lived_checkpoints
from carbontally.operators.components import connected_components
from carbontally.operators.joins import LookupPlan, find_hot_keys, lookup_join


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. LSH misses a pair exactly at the threshold with probability
    ``miss_rate``, and more similar pairs far less often.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that is its own id). Rows with no words or a null id
    are never linked and are kept. Rows that share an id are treated as one document, with the edges
    of all its texts and a single ``kept`` value. Other columns are ignored. Empty input gives empty
    output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    hasher = CirculantMinHash.for_similarity(threshold, miss_rate)
    similarity = Fraction(threshold).limit_denominator(1_000_000)

    def compute_signature(text: bytes) -> tuple:
        shingles = hash_shingles(text, shingle_words)
        return len(shingles), xxh3_128_digest(shingles), hasher.buckets(shingles)

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    signature_schema = "n_shingles long, fingerprint binary, buckets array<long>"
    with short_lived_checkpoints() as checkpoint_result:
        signatures = checkpoint(
            with_computed_columns(
                texts, compute_signature, signature_schema, "text"
            ).drop("text")
        )
        valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        components = _find_duplicate_components(
            valid_signatures, texts, shingle_words, similarity
        )
        with_components = _with_component_ids(
            signatures.select("doc_id", "n_shingles"), components
        )
        return checkpoint_result(
            with_components.withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicate_groups` keeps, unchanged."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = groups.filter("NOT kept").select("doc_id").distinct()
    return lookup_join(docs, duplicate_ids, ["doc_id"], "anti")


def _find_duplicate_components(
    signatures: DataFrame, texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Compute the connected components using the three steps in the module docstring."""
    representatives, identical_edges = _split_identical_sets(signatures)

    members = checkpoint(_get_bucket_members(representatives))
    sets = checkpoint(
        _build_candidate_shingle_sets(
            texts, members.select("doc_id").distinct(), shingle_words
        )
    )
    non_hub_members = members.filter("doc_id <> hub")
    hub_edges = _confirmed(non_hub_members.select("doc_id", "hub"), sets, similarity)
    components = connected_components(identical_edges.union(hub_edges), "one", "other")

    unresolved_docs = checkpoint(
        lookup_join(
            sets, _find_docs_in_mixed_buckets(non_hub_members, components), ["doc_id"]
        )
    )
    if unresolved_docs.isEmpty():
        return components
    pairs = _find_cross_component_candidates(unresolved_docs, similarity)
    cross_component_edges = checkpoint(
        _confirmed(pairs, unresolved_docs.drop("component_id"), similarity)
    )
    if cross_component_edges.isEmpty():
        return components
    return connected_components(cross_component_edges.union(components), "one", "other")


def _split_identical_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each shingle set, and edges to it from its duplicates."""
    representative_ids = (
        signatures.groupBy("fingerprint")
        .agg(expr("min(doc_id) AS first"), expr("count(*) AS rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    joined = lookup_join(
        signatures, checkpoint(representative_ids), ["fingerprint"], "left"
    )
    return (
        joined.filter("doc_id = coalesce(first, doc_id)"),
        joined.filter("doc_id <> first").selectExpr("doc_id AS one", "first AS other"),
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``hub`` for each member of a multi-document bucket.

    The hub is the member with the largest total bucket size. Among variants of one text this is the
    original, so most variants are compared only once, against their best match.
    """
    postings = representatives.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
    members = checkpoint(
        lookup_join(postings, checkpoint(shared_buckets), ["bucket"])
        .groupBy("doc_id")
        .agg(expr("collect_set(bucket) AS buckets"), expr("sum(count) AS company"))
        .selectExpr("doc_id", "company", "explode(buckets) AS bucket")
    )
    hubs = members.groupBy("bucket").agg(
        expr("max_by(doc_id, struct(company, doc_id)) AS hub")
    )
    return lookup_join(members.drop("company"), checkpoint(hubs), ["bucket"])


def _build_candidate_shingle_sets(
    texts: DataFrame, ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Build shingle sets for the candidate ``ids`` only, since sets are larger than their texts."""
    return with_computed_columns(
        lookup_join(texts, checkpoint(ids), ["doc_id"], "semi").distinct(),
        lambda text: (hash_shingles(text, shingle_words),),
        "shingles array<long>",
        "text",
    ).drop("text")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the id pairs (``one``, ``other``) whose exact Jaccard similarity meets the threshold.

    Shingle sets are as large as texts, so they are never broadcast. Hot keys, such as hubs with
    many pairs, are salted.
    """
    with_sets = pairs = checkpoint(pairs.toDF("one", "other").distinct())
    for join_key in pairs.columns:
        join_plan = LookupPlan((join_key,), hot_keys=find_hot_keys(pairs, [join_key]))
        with_sets = join_plan.join(with_sets, sets.toDF(join_key, f"{join_key}_set"))
    overlap = "size(array_intersect(one_set, other_set))"
    meets_threshold = _jaccard_condition_sql(
        overlap, "size(one_set) + size(other_set)", similarity
    )
    return with_sets.filter(meets_threshold).select("one", "other")


def _find_docs_in_mixed_buckets(
    non_hub_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the documents in buckets that span multiple components, ignoring hubs."""
    with_components = _with_component_ids(non_hub_members, components)
    mixed_buckets = (
        with_components.groupBy("bucket")
        .agg(expr("min(component_id) < max(component_id) AS mixed"))
        .filter("mixed")
    )
    mixed_members = lookup_join(
        with_components, checkpoint(mixed_buckets), ["bucket"], "semi"
    )
    return checkpoint(mixed_members.select("doc_id", "component_id").distinct())


def _find_cross_component_candidates(
    sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Use prefix filtering to find candidate id pairs that cover every cross-component edge.

    Only shingles that occur in multiple components can contribute to such a pair's overlap. The
    overlap is bounded by the ``reach`` of the pair's rarest shared shingle in either document: the
    number of cross-component shingles that are at least as frequent. Documents are joined only on
    shingles whose bound can meet the threshold.
    """
    occurrences = sets.selectExpr(
        "doc_id",
        "component_id",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    cross_component_shingles = (
        occurrences.groupBy("shingle")
        .agg(
            expr("count(*) AS frequency"),
            expr("min(component_id) < max(component_id) AS x"),
        )
        .filter("x")
        .drop("x")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    prefixes = checkpoint(
        lookup_join(occurrences, checkpoint(cross_component_shingles), ["shingle"])
        .withColumn("reach", row_number().over(frequency_window))
        .filter(_jaccard_condition_sql("reach", "size + reach", similarity))
        .drop("frequency")
    )
    shingle_stats = (
        prefixes.groupBy("shingle", "component_id")
        .agg(expr("count(*) AS rows"), expr("min(size) AS size"))
        .groupBy("shingle")
        .agg(
            expr("max_by(component_id, struct(rows, component_id)) AS main"),
            expr("min(size) AS smallest"),
        )
    )
    candidates = lookup_join(prefixes, checkpoint(shingle_stats), ["shingle"]).filter(
        _jaccard_condition_sql("reach", "size + smallest", similarity)
    )
    # Keep each shingle's largest component on one side of the join to avoid joining it to itself.
    minority_candidates = candidates.filter("component_id <> main").selectExpr(
        "shingle", "struct(doc_id, component_id, size, reach) AS other"
    )
    is_cross_component = "(component_id = main OR component_id < other.component_id)"
    can_meet_threshold = _jaccard_condition_sql(
        "least(reach, other.reach)", "size + other.size", similarity
    )
    pairs = lookup_join(
        candidates,
        minority_candidates,
        ["shingle"],
        condition=expr(f"{is_cross_component} AND {can_meet_threshold}"),
    )
    return pairs.selectExpr(
        "least(doc_id, other.doc_id)", "greatest(doc_id, other.doc_id)"
    )


def _jaccard_condition_sql(overlap: str, total_size: str, similarity: Fraction) -> str:
    """Build SQL for ``overlap / (total_size - overlap) >= similarity`` in integer arithmetic."""
    numerator, denominator = similarity.as_integer_ratio()
    return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({total_size})"


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, components.toDF("doc_id", "component_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
