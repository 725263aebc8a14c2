"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages except the last return unmodified rows of ``docs``.
See the operators' docstrings for how they handle nulls, empty texts and duplicate rows. Extra
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from carbontally.llm.corpus import read_table, fingerprint_tables
from carbontally.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from carbontally.llm.jobs import SOURCE_WEIGHTS, pieces_with_ids
from carbontally.llm.mixing import mix, assign_round_robin_weights
from carbontally.llm.near_dedup import drop_near_duplicates
from carbontally.llm.quality_rules import QualityRules
from carbontally.operators.checkpoints import short_lived_checkpoints
from carbontally.sources.warehouse import Warehouse


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs, DigestIndex(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their ID."""
    return mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece's position and token IDs."""
    return pieces_with_ids(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    If ``output_dir`` is set, results are persisted there by stage name, and later runs skip any
    stage whose input is unchanged. To resume an interrupted run, run the pipeline again.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint_tables(spark, sf_dir, "documents", "labels")
    for name, stage in STAGES:
        table = warehouse.table(name)
        if table.notes().get("made_from") != input_fingerprint:
            with short_lived_checkpoints():
                table.replace(
                    stage(spark, docs, sf_dir), {"made_from": input_fingerprint}
                )
        docs = table.read()
        input_fingerprint = table.fingerprint()
    return docs
