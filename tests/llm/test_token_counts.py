"""Test token counts against reference unigram tokenizers."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers, pre_tokenizers
from tokenizers.models import Unigram

from carbontally.llm.encoding import resolve_tokenizer_path
from carbontally.llm.jobs import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    unigram_token_counts,
)
from carbontally.llm.token_counts import UnigramCounter, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_document_texts,
    with_conflicting_columns,
)

MODEL = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
# Appending this protobuf field to a SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(model_file=str(MODEL))
    vocabulary = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(len(processor))
    ]
    model = Unigram(vocabulary, processor.unk_id(), byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def test_counts_match_reference_on_sample_data(spark, small_dir, library_count):
    expected = [
        (n, library_count(text)) for n, text in read_document_texts(small_dir).items()
    ]
    assert_same_rows(unigram_token_counts(spark, small_dir), expected)


def test_edge_case_rows(spark, library_count):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "'old' AS n_tokens")
    counts_df = count_tokens(docs, MODEL)
    assert counts_df.columns == docs.columns
    expected = [(n, library_count(text)) for n, text, _ in EDGE_CASE_ROWS]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def assert_token_counts_match(encode, spark, texts, model_path):
    counts_df = count_tokens(make_documents_df(spark, texts), model_path).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        counts_df, [(n, len(encode(text or ""))) for n, text in enumerate(texts)]
    )


def test_counts_match_sentencepiece_when_float32_precision_suffices(
    spark, small_dir, tmp_path
):
    # Runs of spaces score -1e9, so any score added to them is lost to float32 rounding.
    model_bytes = MODEL.read_bytes().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    (path := tmp_path / "unigram.model").write_bytes(
        model_bytes + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = [*read_document_texts(small_dir).values(), *EDGE_CASE_TEXTS]
    assert_token_counts_match(
        SentencePieceProcessor(model_file=str(path)).encode, spark, texts, path
    )


def test_uses_normalizer_and_pre_tokenizer_from_tokenizer_json(
    spark, small_dir, tmp_path
):
    processor = SentencePieceProcessor(model_file=str(MODEL))
    rng = random.Random(0)
    ids = [n for n in range(len(processor)) if not processor.is_byte(n)]
    tokenizer = Tokenizer(
        Unigram([(processor.id_to_piece(n), -rng.uniform(2, 14)) for n in ids], 0)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.NFKC(), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.save(path := str(tmp_path / "unigram.json"))
    texts = [*read_document_texts(small_dir).values(), *EDGE_CASE_TEXTS]
    assert_token_counts_match(tokenizer.encode, spark, texts, path)


def test_rejects_non_unigram_tokenizer_json(spark):
    with pytest.raises(ValueError, match="not BPE"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)
        )


def test_invalid_utf8_counts_as_replacement_character(spark, library_count):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(docs, MODEL).first().n_tokens == library_count("a�b")


def test_empty_input(spark):
    assert count_tokens(make_documents_df(spark, []), MODEL).isEmpty()


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("letters", ["abé", "ab▁"])
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    byte_fallback, letters
):
    rng = random.Random(1)
    for _ in range(60):
        pieces = sorted(
            {"".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(12)}
        )
        scores = {piece: -float(rng.choice([len(piece), 2])) for piece in pieces}
        byte_pieces = [(f"<0x{n:02X}>", 0.0) for n in range(256)]
        model = Unigram(
            [("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
        )
        counter = UnigramCounter(scores, byte_fallback)
        for _ in range(30):
            text = "".join(rng.choices("aaabbé▁語", k=rng.randint(0, 16)))
            assert counter.count(text) == len(model.tokenize(text)), (scores, text)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"abcd": -4.0, "e": -1.0, "a": -1.0, "b": -1.0, "cde": -3.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcde") == 3
