"""Test that encoding and token files produce the same token IDs as the reference tokenizer."""

import json
from functools import cache
from itertools import product
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carbontally.llm import encoding as encoding_module
from carbontally.llm.encoding import Encoding, resolve_tokenizer_path
from carbontally.llm.jobs import BYTE_BPE_FILE, token_file_contents
from carbontally.llm.token_files import (
    load_shard_array,
    read_token_files,
    write_token_files,
)
from tests.comparison import assert_same_rows
from tests.conftest import NO_COALESCE_SETTINGS
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_document_texts,
    with_conflicting_columns,
)

ENCODING = Encoding.load(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
REFERENCE_TOKENIZER = Tokenizer.from_str(ENCODING.definition)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.,'asZé9語🙂©",
    "'ll",
    "<|endoftext|>",
]


def ids_of(text, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def encode_to_lists(texts, encoding=ENCODING):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    chunks = (
        np.split(chunk.ids, chunk.offsets[1:-1]) for chunk in encoding.encode([batch])
    )
    return [ids.tolist() for chunk in chunks for ids in chunk]


def compute_token_layout(rows):
    """Yield (doc ID, start offset, token count, token bytes) for contiguously stored documents."""
    offset = 0
    for doc_id, text in rows:
        ids = np.array(ids_of(text), "<u4")
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(texts):
    assert encode_to_lists(texts) == [ids_of(text) for text in texts]


def test_small_chunk_and_cache_sizes_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(encoding_module, "_BYTES_AT_ONCE", 2000)
    monkeypatch.setattr(encoding_module, "_REMEMBERED_BYTES", 20_000)
    texts = [*map(prose, range(40)), *EDGE_CASE_TEXTS[1:]]
    assert encode_to_lists(texts) == [ids_of(text) for text in texts]


def test_plain_words_bypass_tokenizer_pipeline_and_are_cached(monkeypatch):
    tokenizer_spy = Mock(wraps=Tokenizer.from_str(ENCODING.definition))
    monkeypatch.setattr(
        encoding_module, "Tokenizer", Mock(from_str=lambda definition: tokenizer_spy)
    )
    monkeypatch.setattr(
        encoding_module, "_encoder", cache(encoding_module._FragmentEncoder)
    )
    words = ["".join(letters) for letters in product("abZéñßж", repeat=4)]
    text = " ".join([*words, "it's"])
    assert encode_to_lists([text]) == encode_to_lists([text]) == [ids_of(text)]
    tokenizer_spy.encode_batch_fast.assert_called_once_with(
        ["'s"], add_special_tokens=False
    )
    assert len(words) <= tokenizer_spy.model.tokenize.call_count < 1.01 * len(words)


def test_unicode_characters_within_words_match_reference():
    texts = [f"a{c}b {c}.\n{c}{c}'s{c}1 a\n{c}" for c in map(chr, range(0x3100))]
    assert encode_to_lists(texts) == [ids_of(text) for text in texts]


@pytest.mark.parametrize("remembered_bytes", [1, 1_000_000])
def test_similar_words_do_not_collide_in_cache(monkeypatch, remembered_bytes):
    monkeypatch.setattr(encoding_module, "_REMEMBERED_BYTES", remembered_bytes)
    for stem in ("a", "\x00", "語"):
        for text in [
            stem * n + suffix
            for n in range(27)
            for suffix in ("", "", "\x00", "b", "b")
        ]:
            assert encode_to_lists([text]) == [ids_of(text)]


def test_added_tokens_are_matched_within_words():
    tokenizer = Tokenizer.from_str(ENCODING.definition)
    tokenizer.add_tokens(["arbo", "é", "No.1"])
    texts = ["low carbon café", "arbo carb, No.1 and No.2"]
    assert encode_to_lists(texts, Encoding(tokenizer.to_str(), 0)) == [
        ids_of(t, tokenizer) for t in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    prefix_space_config = json.loads(ENCODING.definition)
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    for definition in (
        json.dumps(prefix_space_config),
        resolve_tokenizer_path("word_bpe_49k.json").read_text(),
    ):
        texts, tokenizer = EDGE_CASE_TEXTS[1:8], Tokenizer.from_str(definition)
        assert encode_to_lists(texts, Encoding(definition, 0)) == [
            ids_of(t, tokenizer) for t in texts
        ]


def test_special_tokens_can_be_encoded_as_plain_text():
    assert encode_to_lists(["<|endoftext|>"]) == [[50256, 0]]
    assert (
        50256
        not in encode_to_lists(
            ["<|endoftext|>"], Encoding(ENCODING.definition, 0, True)
        )[0]
    )


def test_sample_data_round_trips_across_multiple_shards(spark, configure, small_dir):
    configure(NO_COALESCE_SETTINGS)
    expected = compute_token_layout(sorted(read_document_texts(small_dir).items()))
    assert_same_rows(
        token_file_contents(spark, small_dir),
        [(*row[:3], crc32(row[3])) for row in expected],
    )


def test_edge_case_rows_round_trip_despite_orphaned_shard(spark, configure, tmp_path):
    configure(NO_COALESCE_SETTINGS)
    output_dir = tmp_path / "token files"
    output_dir.mkdir()
    (output_dir / "shard-0000000000-lost.tokens").write_bytes(b"half")
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    manifest = (
        write_token_files(docs, str(output_dir), ENCODING).orderBy("shard").collect()
    )
    sorted_rows = sorted(
        (row[:2] for row in EDGE_CASE_ROWS), key=lambda row: (row[0] is None, row[0])
    )
    assert_same_rows(
        read_token_files(spark, str(output_dir)), compute_token_layout(sorted_rows)
    )

    shards = [
        np.fromfile(output_dir / f"{row.shard}.tokens", "<u2") for row in manifest
    ]
    assert np.concatenate(shards).tolist() == [
        n for _, text in sorted_rows for n in ids_of(text)
    ]
    assert [row.token_base for row in manifest[1:]] == np.cumsum(
        [*map(len, shards[:-1])]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), ENCODING)


def test_large_token_ids_use_wider_dtype(spark, tmp_path):
    encoding = Encoding(ENCODING.definition, end_id=70_000)
    [row] = write_token_files(
        make_documents_df(spark, [""]), str(tmp_path), encoding
    ).collect()
    assert load_shard_array(
        tmp_path.as_uri(), f"{row.shard}.tokens", row.id_type
    ).tolist() == [70_000]


def test_empty_input(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), ENCODING)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
