"""Builders for small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
_SYLLABLES = "ba do ki lu mé no pa ri su ta vo ze".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row size rank digest _digest kept copies draw rows _salt _hash _computed tokens
    quality shingles component_id blocks host entities _text_hash _attempts count""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 120) -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(rng.randint(4, 14), words)
        sentence_words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[rng.choice(_SYLLABLES)], [], [words[i]] * 2])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "no break space\x1cand\x85more　 x",
    "日本語のテキスト 🙂🙂 Ünï\x00code",
    "it's  we'll\n\nend.  \n Next,line\r\n<|endoftext|> 12,345.6 ",
    "x" * 30_000,
    prose(0, 40_000),
]
# Includes a null ID, null sources and a duplicate row.
EDGE_CASE_ROWS = [
    *((n, text, "a" if n % 2 else None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, prose(1), "a"),
    *[(-5, prose(2), "b")] * 2,
]


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples or auto-numbered texts."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        "'dotted' AS `a.b`",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
