"""Exact deduplication against a persistent index of text digests, using only DataFrame functions.

Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty and
blank texts are all duplicates of each other.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    expr,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)

from carbontally.filesystem import Location
from carbontally.functions.names import unique_column_name
from carbontally.llm.corpus import WHITE_SPACE, text_or_empty
from carbontally.operators.checkpoints import checkpoint, create_scratch_folder
from carbontally.operators.joins import lookup_join


class DigestIndex:
    """An index from each distinct text's ``digest`` to the ``keep_id`` of the retained document.

    The Parquet files are bucketed and sorted by digest, so batches can be joined without shuffling
    the index. Choose ``buckets`` for the expected final size; the count is stored with the index
    and defaults to the number of shuffle partitions. Without a ``path``, the index only lasts for
    the lifetime of the application. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        path = Location(spark, path or create_scratch_folder(spark)).absolute()
        buckets_file = Location(spark, f"{path}/_buckets")
        if not buckets_file.exists():
            buckets_file.create_text(
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
            )
        self.buckets = int(buckets_file.read_text())
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {{path}}""",
            path=path,
        )
        spark.catalog.refreshTable(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows (one per ``digest``) not in the index, using a sort-merge anti-join."""
        return self._merge(digests, "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication result per row.

        An already indexed text keeps its original document. Otherwise the row with the most code
        points is kept, with ties broken by smallest id (nulls last). The operation is idempotent,
        so an interrupted batch can be retried.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (batch rows with the same text), ``kept``
        and ``text_sha256``; other input columns are ignored. Identical rows are each counted and
        get the same result. Empty input produces empty output.
        """
        doc_digests = checkpoint(
            docs.select(
                col("doc_id").cast("bigint"),
                char_length(text_or_empty()).alias("length"),
                text_digest().alias("digest"),
            )
        )
        groups = checkpoint(
            doc_digests.groupBy("digest").agg(
                expr(
                    "min_by(doc_id, struct(doc_id IS NULL, -length, doc_id)) AS best_id"
                ),
                expr("count(*) AS group_size"),
            )
        )
        self.unseen(groups).select("digest", "best_id").write.insertInto(self.table)
        duplicates = self._merge(groups, "inner").filter(
            "group_size > 1 OR NOT keep_id <=> best_id"
        )
        keep_id_expr = "IF(group_size IS NULL, doc_id, keep_id)"
        return lookup_join(
            doc_digests, checkpoint(duplicates), ["digest"], "left"
        ).selectExpr(
            "doc_id",
            f"{keep_id_expr} AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            f"doc_id <=> {keep_id_expr} AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", how)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    return unhex(sha2(normalized, 256))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows kept by :meth:`DigestIndex.add`, one per new text, with all their columns.

    Identical rows are deduplicated to a single copy.
    """
    dedup_results = index.add(docs)
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.filter("count > 1").isEmpty():
        duplicate_ids = dedup_results.filter("NOT kept").select("doc_id")
        return lookup_join(docs, duplicate_ids, ["doc_id"], "anti", null_safe=True)

    # doc_id is not unique, so add the digest to the join key.
    digest_col = unique_column_name("_digest", docs)
    retained_keys = (
        dedup_results.filter("kept")
        .select("doc_id", unhex("text_sha256").alias(digest_col))
        .distinct()
    )
    hashed_docs = docs.withColumn(digest_col, text_digest())
    sort_key = struct(char_length(text_or_empty()), "text")
    return (
        lookup_join(
            hashed_docs, retained_keys, ["doc_id", digest_col], "semi", null_safe=True
        )
        .select(
            col(digest_col).alias("digest"),
            struct("*").alias("row"),
            sort_key.alias("rank"),
        )
        .groupBy("digest")
        .agg(expr("max_by(row, rank) AS row"))
        .select("row.*")
        .drop(digest_col)
    )
