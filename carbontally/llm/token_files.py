"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A folder holds one *shard* per range of document ids, stored as three little-endian arrays:

    <shard>.tokens    all token ids, as unsigned 16- or 32-bit integers
    <shard>.offsets   document start offsets plus the final end offset, as unsigned 64-bit integers
    <shard>.doc_ids   each document's id, as signed 64-bit integers; null ids sort last and are
                      omitted

The Parquet table ``manifest`` lists the shards. Its ``token_base`` is the prefix sum of preceding
shard sizes, so base plus offset is a global position in the corpus. Retries are safe because each
task attempt writes uniquely named files and only successful attempts are listed in the manifest.
"""

import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from carbontally.filesystem import Location
from carbontally.llm.encoding import Encoding
from carbontally.llm.workers import map_batches
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.ordering import running_totals

_TOKEN_BATCH_SIZE = 2**20


def write_token_files(docs: DataFrame, folder: str, encoding: Encoding) -> DataFrame:
    """Tokenize and write each row's full text in ascending ``doc_id`` order; return the manifest.

    ``folder`` must be shared storage accessible to PyArrow and must not already contain a manifest.
    Null or empty text produces only the end token. Duplicate rows are all written, and rows with
    the same id are ordered deterministically. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    folder, id_type = Location(spark, folder).absolute(), encoding.id_type()
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoding.encode(batches)
        if (first_batch := next(encoded, None)) is None:
            return
        fs, root = _resolve_filesystem(folder)
        fs.create_dir(root)
        shard = f"shard-{TaskContext.get().partitionId():010}-{uuid.uuid4().hex}"
        n_docs = n_tokens = 0
        with (
            fs.open_output_stream(f"{root}/{shard}.tokens") as tokens_file,
            fs.open_output_stream(f"{root}/{shard}.offsets") as offsets_file,
            fs.open_output_stream(f"{root}/{shard}.doc_ids") as doc_ids_file,
        ):
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], encoded):
                tokens_file.write(batch.ids.astype(id_type))
                offsets_file.write((n_tokens + batch.offsets[1:]).astype("<u8"))
                doc_ids_file.write(batch.doc_ids.drop_null().to_numpy().astype("<i8"))
                n_docs += len(batch.doc_ids)
                n_tokens += len(batch.ids)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "id_type": id_type,
                    "n_docs": n_docs,
                    "n_tokens": n_tokens,
                }
            ]
        )

    # The last two sort keys avoid skew by letting rows with the same id, or a null id, span shards.
    keyed_docs = encoding.inputs(docs).selectExpr(
        "text",
        "doc_id IS NULL AS id_is_null",
        "doc_id",
        "xxhash64(text) AS text_hash",
        "spark_partition_id() AS origin",
    )
    sort_keys = keyed_docs.columns[1:]
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = "shard string, id_type string, n_docs long, n_tokens long"
    shards = checkpoint(map_batches(sorted_docs, write_shard, schema))
    running_totals(shards, ["n_tokens"], ["shard"]).selectExpr(
        *shards.columns, "running_n_tokens - n_tokens AS token_base"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

    Token ids are returned as binary, packed as little-endian unsigned 32-bit integers.
    """
    folder = Location(spark, folder).absolute()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, **shard)

    manifest = spark.read.parquet(f"{folder}/manifest").select(
        "shard", "id_type", "token_base"
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_shards, schema
    )


def load_shard_array(
    folder: str, filename: str, dtype: str, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Load a shard array or a slice of it, memory-mapping local files and fetching remote ones."""
    (fs, root), itemsize = _resolve_filesystem(folder), np.dtype(dtype).itemsize
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with opener(f"{root}/{filename}") as file:
        file.seek(start * itemsize)
        n_bytes = (file.size() if end is None else end * itemsize) - file.tell()
        return np.frombuffer(file.read_buffer(n_bytes), dtype)


def _read_shard(
    folder: str, shard: str, id_type: str, token_base: int
) -> Iterator[pa.RecordBatch]:
    offsets = load_shard_array(folder, f"{shard}.offsets", "<i8")
    non_null_ids = pa.array(load_shard_array(folder, f"{shard}.doc_ids", "<i8"))
    doc_ids = pa.concat_arrays(
        [
            non_null_ids,
            pa.nulls(len(offsets) - 1 - len(non_null_ids), non_null_ids.type),
        ]
    )
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _TOKEN_BATCH_SIZE, prepend=-1)
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
        bounds = offsets[start : end + 1]
        tokens = load_shard_array(
            folder, f"{shard}.tokens", id_type, bounds[0], bounds[-1]
        ).astype("<u4")
        token_ids = [
            part.tobytes() for part in np.split(tokens, bounds[1:-1] - bounds[0])
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": token_base + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": pa.array(token_ids, pa.binary()),
            }
        )


@cache
def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
