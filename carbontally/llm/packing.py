"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006. The algorithm is online,
so each task packs its own partition in a single streaming pass, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbontally.llm.encoding import Encoding
from carbontally.llm.workers import map_batches
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.sizing import is_plain_scan

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, token_ids binary, pieces array<struct<
    doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_SEQUENCE_BATCH_SIZE = 512


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, with its offset and the document's length."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + index, ids=self.ids[index:])
        return self._replace(ids=self.ids[:index]), remainder


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer for one stream of documents.

    ``counts[level]`` is the number of open (partly filled) windows that hold ``level`` tokens.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity = capacity
        self.max_open = max_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in self.counts]

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squared counts.

        Level 0 is a new window. Empty and full windows are not counted. Ties go to the fullest.
        """
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - size + 1])[::-1], 0
        )
        old_level_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        new_level_delta = np.where(
            levels + size < self.capacity, 1 + 2 * self.counts[levels + size], 0
        )
        return int(levels[np.argmin(old_level_delta + new_level_delta)])

    def add(self, piece: Piece) -> Iterator[Window]:
        """Pack a document, and yield any windows that are closed as a result."""
        while len(piece.ids) >= self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        if len(piece.ids):
            # A view would keep its whole batch in memory for as long as the window is open.
            piece = piece._replace(ids=piece.ids.copy())
            yield from self._place(piece, self.best_level(len(piece.ids)))
        if self.counts.sum() > self.max_open:
            yield self._take(np.flatnonzero(self.counts)[-1])

    def finish(self, min_gap: int) -> Iterator[Window]:
        """Flush all open windows, after repacking the emptiest into gaps of ``min_gap`` or more."""
        underfilled_counts = self.counts[: max(self.capacity - min_gap + 1, 0)]
        while underfilled_counts.sum() > 1:
            pending_pieces = self._take(np.flatnonzero(underfilled_counts)[0])
            while pending_pieces:
                level = (
                    int(np.flatnonzero(underfilled_counts)[-1])
                    if underfilled_counts.any()
                    else 0
                )
                piece, remainder = pending_pieces.pop().cut(self.capacity - level)
                yield from self._place(piece, level)
                if len(remainder.ids):
                    pending_pieces.append(remainder)
        for level in np.repeat(np.arange(len(self.counts)), self.counts):
            yield self._take(level)

    def _place(self, piece: Piece, level: int) -> Iterator[Window]:
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self.counts[level] += 1
            self._windows[level].append(window)

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._windows[level].pop()


def pack_sequences(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 2048,
    max_open: int = 8192,
    min_gap: int = 32,
) -> DataFrame:
    """Pack every token of every row into exactly one sequence of at most ``capacity`` tokens.

    A longer document is split into full sequences, and its remainder is packed like a short
    document. Each task keeps at most ``max_open`` windows open and closes the fullest when it
    exceeds that limit. At the end of a partition, open windows with at least ``min_gap`` free
    tokens are filled by splitting a few more documents. Set ``min_gap`` to ``capacity`` to never
    split a short document.

    Returns a unique ``sequence_id``, ``n_tokens``, the unpadded ``token_ids`` as little-endian
    unsigned 32-bit integers, and the ``pieces`` that make up the sequence. Null or empty text
    yields only the end token, duplicate rows are each packed, and null ids are preserved. Other
    columns are ignored. Empty input gives empty output.
    """
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Window]:
        packer = SumOfSquaresPacker(capacity, max_open)
        for batch in encoding.encode(batches):
            documents = np.split(batch.ids, batch.offsets[1:-1])
            for doc_id, ids in zip(batch.doc_ids.to_pylist(), documents):
                yield from packer.add(Piece(doc_id, 0, len(ids), ids))
        yield from packer.finish(min_gap)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_windows = enumerate(
            generate_windows(batches), start=TaskContext.get().partitionId() << 33
        )
        for window_batch in batched(indexed_windows, _SEQUENCE_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_record(*item) for item in window_batch], arrow_schema
            )

    # Task retries must see the same rows in the same order, which requires materialized input.
    inputs = encoding.inputs(docs)
    return map_batches(
        inputs if is_plain_scan(inputs) else checkpoint(inputs), pack_partition, schema
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    pieces_sql = """transform(pieces, piece -> struct(
        piece, substring(token_ids, 4 * piece.offset + 1, 4 * piece.length) AS ids))"""
    return sequences.selectExpr(
        "sequence_id", f"inline({pieces_sql}) AS (piece, token_ids)"
    ).select("sequence_id", "piece.*", "token_ids")


def _build_sequence_record(sequence_id: int, window: Window) -> dict:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    ids = np.concatenate([piece.ids for piece in window], dtype="<u4").tobytes()
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "token_ids": ids,
        "pieces": pieces,
    }
