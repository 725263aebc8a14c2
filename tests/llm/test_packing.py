"""Tests that packing follows the sum-of-squares heuristic and places each token exactly once."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from carbontally.llm.encoding import Encoding, resolve_tokenizer_path
from carbontally.llm.jobs import BYTE_BPE_FILE, packed_pieces
from carbontally.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_sequences,
    explode_sequence_pieces,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_document_texts,
    with_conflicting_columns,
)

ENCODING = Encoding.load(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=1)
REFERENCE_TOKENIZER = Tokenizer.from_str(ENCODING.definition)


def assert_packed(pieces, rows, capacity=2048) -> float:
    """Assert that every token is packed exactly once with no gaps. Return the padding fraction."""
    token_ids = {
        doc_id: [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for doc_id, text, *_ in rows
    }
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in token_ids.items()}
    sequences = defaultdict(list)
    for piece in pieces:
        span = slice(piece.start, piece.start + piece.length)
        assert piece.length > 0 and piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == crc32(np.array(token_ids[piece.doc_id][span], "<u4"))
        coverage[piece.doc_id][span] += 1
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, num_copies in Counter(row[0] for row in rows).items():
        assert (coverage[doc_id] == num_copies).all()
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(sequences))


def make_piece(size: int, doc_id: int = 0) -> Piece:
    return Piece(doc_id, 0, size, np.arange(size))


def test_sample_data_is_packed_with_little_padding(spark, small_dir):
    pieces = packed_pieces(spark, small_dir).collect()
    assert assert_packed(pieces, read_document_texts(small_dir).items()) < 0.02


def test_edge_case_rows_with_few_open_windows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    sequences = pack_sequences(docs, ENCODING, capacity=512, max_open=2)
    pieces = explode_sequence_pieces(sequences).selectExpr(
        "*", "crc32(token_ids) AS ids_crc32"
    )
    assert_packed(pieces.collect(), EDGE_CASE_ROWS, 512)


def test_empty_input(spark):
    assert pack_sequences(make_documents_df(spark, []), ENCODING).isEmpty()


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(capacity=20, max_open=1000)
    for _ in range(500):
        size, candidates = rng.randint(1, 19), []
        for level in range(21 - size):
            if level == 0 or packer.counts[level]:
                counts = packer.counts.copy()
                counts[level] -= 1
                counts[level + size] += 1
                candidates.append((np.square(counts[1:20]).sum(), -level))
        assert packer.best_level(size) == -min(candidates)[1]
        list(packer.add(make_piece(size)))
        assert np.square(packer.counts).sum() == min(candidates)[0]


def test_open_windows_are_bounded_when_no_pieces_fit_together():
    packer = SumOfSquaresPacker(capacity=10, max_open=5)
    closed_windows = [window for _ in range(50) for window in packer.add(make_piece(7))]
    assert (len(closed_windows), packer.counts.sum()) == (45, 5)


@pytest.mark.parametrize(("min_gap", "windows"), [(1, 7), (10, 10)])
def test_gap_filling_splits_documents_only_when_min_gap_allows(min_gap, windows):
    packer = SumOfSquaresPacker(capacity=10, max_open=50)
    assert not [
        window for doc_id in range(10) for window in packer.add(make_piece(7, doc_id))
    ]
    closed_windows = list(packer.finish(min_gap))
    tokens = [
        (p.doc_id, p.start + i)
        for w in closed_windows
        for p in w
        for i in range(len(p.ids))
    ]
    assert len(closed_windows) == windows
    assert sorted(tokens) == [(doc_id, i) for doc_id in range(10) for i in range(7)]
