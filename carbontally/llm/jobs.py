"""Jobs that run each operator on its full input table in a data folder, with production parameters.

If ``output_dir`` is omitted, output goes to a scratch folder that lives as long as the application.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carbontally.llm.corpus import read_table
from carbontally.llm.encoding import Encoding, resolve_tokenizer_path
from carbontally.llm.exact_dedup import DigestIndex
from carbontally.llm.mixing import plan_mix, assign_round_robin_weights
from carbontally.llm.near_dedup import find_near_duplicate_groups
from carbontally.llm.packing import pack_sequences, explode_sequence_pieces
from carbontally.llm.pii import pseudonymize
from carbontally.llm.quality_classifier import QualityClassifier
from carbontally.llm.quality_rules import QualityRules
from carbontally.llm.site_templates import extract_main_text
from carbontally.llm.token_counts import count_tokens
from carbontally.llm.token_files import read_token_files, write_token_files
from carbontally.operators.checkpoints import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_SCORE_THRESHOLD = 0.3
SURROGATE_KEY_SETTING = "spark.carbontally.surrogates.secret"


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy, and record new texts in ``digest_index``."""
    index = DigestIndex(
        spark, f"{output_dir or create_scratch_folder(spark)}/digest_index"
    )
    return index.add(read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site template boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to ``token_files``, and read back each document's position and checksum."""
    folder = f"{output_dir or create_scratch_folder(spark)}/token_files"
    encoding = Encoding.load(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), folder, encoding)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).select(
        "doc_id", "n_tokens"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        QualityRules.fit(docs, read_table(spark, data_dir, "labels"))
        .judge(docs)
        .drop("text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    # Exclude language and source from the features to avoid scoring documents by their origin.
    metadata_columns = [name for name in docs.columns if name == "n_chars"]
    scored = QualityClassifier.fit(docs, train_labels, metadata_columns).score(docs)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens, and return each piece's position."""
    return pieces_with_ids(read_table(spark, data_dir, "documents")).drop("token_ids")


def pieces_with_ids(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` as in :func:`packed_pieces`, keeping the ``token_ids`` of each piece."""
    sequences = pack_sequences(
        docs, Encoding.load(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=1)
    )
    return explode_sequence_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and credentials in each document with surrogates."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not secret_key:
        warnings.warn(
            f"Set {SURROGATE_KEY_SETTING}, or anyone can test guesses against surrogates"
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, secret_key.encode())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85)
