"""Pseudonymize PII across a corpus with keyed surrogates.

An entity maps to the same surrogate in every document, which preserves referential integrity.
Surrogates are unique per entity and never collide with a real value in the corpus. Common given
names are exempt from the last rule: they are swapped for others of the same script and gender.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when, xxhash64

from carbontally.functions.names import unique_column_name
from carbontally.llm.corpus import sanitize_utf8, text_or_empty
from carbontally.llm.pii_detection import find_mentions, replace_mentions
from carbontally.llm.pii_surrogates import generate_surrogate, match_mention_format
from carbontally.llm.workers import with_computed_columns
from carbontally.operators.checkpoints import checkpoint, short_lived_checkpoints
from carbontally.operators.joins import lookup_join, union_all

_PSEUDONYMIZED_SCHEMA = (
    "text string, replacements array<struct<kind: string, start: int, length: int>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text``, and add or replace ``replacements`` with the surrogates' spans.

    Covers names, street, e-mail, IP and MAC addresses, phone, card, account and social security
    numbers, and credentials. Null, empty and PII-free texts are unchanged. Ids and other columns
    pass through, and duplicate rows produce identical output. Empty input returns an empty
    DataFrame.

    Detected entities are written to the checkpoint directory and deleted before this returns.
    """

    def extract_entities(text: str) -> tuple[list[str]]:
        return (sorted({mention.entity for mention in find_mentions(text)}),)

    def pseudonymize_text(
        text: str | None, retry_attempts: list[tuple[str, int]] | None
    ) -> tuple:
        mentions = find_mentions(text or "")
        attempt_by_digest = dict(retry_attempts or ())
        surrogates, spans, offset = [], [], 0
        for mention in mentions:
            attempt = attempt_by_digest.get(
                sha256(mention.entity.encode()).hexdigest(), 0
            )
            surrogate = generate_surrogate(mention.entity, attempt, key)
            surrogates.append(formatted := match_mention_format(mention, surrogate))
            spans.append((mention.kind, mention.start + offset, len(formatted)))
            offset += len(formatted) - len(mention.value)
        return text and replace_mentions(text, mentions, surrogates), spans

    hash_col = unique_column_name("_text_hash", docs)
    attempts_col = unique_column_name("_attempts", docs)
    hashed_docs = docs.withColumn(hash_col, xxhash64(text_or_empty()))
    detected = with_computed_columns(
        hashed_docs, extract_entities, "entities array<string>", sanitize_utf8()
    )
    with short_lived_checkpoints() as durable_checkpoint:
        text_entities = checkpoint(
            detected.select(hash_col, explode("entities").alias("entity"))
        )
        assignments = assign_surrogates(text_entities.select("entity").distinct(), key)
        # First attempts can be recomputed anywhere, so only join back the few retried entities.
        retried = assignments.filter("attempt > 0").select("entity", "attempt")
        attempt_map_expr = (
            "map_from_entries(collect_set(struct(sha2(entity, 256), attempt)))"
        )
        attempts_per_text = durable_checkpoint(
            lookup_join(text_entities, retried, ["entity"])
            .groupBy(hash_col)
            .agg(expr(attempt_map_expr).alias(attempts_col))
        )
    joined = lookup_join(hashed_docs, attempts_per_text, [hash_col], "left")
    text = when(col("text").isNotNull(), sanitize_utf8())
    return with_computed_columns(
        joined, pseudonymize_text, _PSEUDONYMIZED_SCHEMA, text, attempts_col
    ).drop(hash_col, attempts_col)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``entity`` a unique ``surrogate`` and record the successful ``attempt``.

    A candidate is rejected if it matches a real entity, is already assigned, or is also generated
    for an entity that sorts earlier. Entities with rejected candidates are retried.
    """
    pending = entities = checkpoint(entities)
    reserved = entities.filter("NOT startswith(entity, 'given_name:')").toDF(
        "surrogate"
    )
    assignments = []
    while not assignments or not pending.isEmpty():
        candidates = with_computed_columns(
            pending.withColumn("attempt", lit(len(assignments))),
            lambda entity, attempt: (generate_surrogate(entity, attempt, key),),
            "surrogate string",
            "entity",
            "attempt",
        )
        deduplicated = candidates.groupBy("surrogate", "attempt").agg(
            expr("min(entity) AS entity")
        )
        accepted = checkpoint(
            deduplicated.join(reserved.hint("merge"), "surrogate", "anti")
        )
        pending = checkpoint(pending.join(accepted.hint("merge"), "entity", "anti"))
        reserved = reserved.union(accepted.select("surrogate"))
        assignments.append(accepted)
    return union_all(assignments)
