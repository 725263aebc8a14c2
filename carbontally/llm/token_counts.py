"""Count tokens for a unigram tokenizer without materialising the token sequence."""

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from carbontally.llm.corpus import sanitize_utf8
from carbontally.llm.workers import with_computed_columns_batched

# SentencePiece encodes a space as U+2581. A word here includes its leading spaces.
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
# An unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 32


class UnigramCounter:
    """Counts the pieces in the Viterbi segmentation of a normalised text.

    Tie-breaking matches the unigram tokenizers: among equally scored paths to a position, the one
    with the longest last piece is chosen. An out-of-vocabulary character is *unknown*. With
    ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise, consecutive unknowns count
    as one token. Scores are summed in double precision, as in the ``tokenizers`` library.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._by_word = "▁" in scores and all(map(_WORD_PATTERN.fullmatch, scores))
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str) -> int:
        """Count tokens, segmenting each word independently if no piece crosses a word boundary."""
        if not self._by_word:
            return self._viterbi(text)
        count_cached = self._remembered
        count_uncached = self._viterbi
        words = _WORD_PATTERN.findall(text)
        return sum(
            [
                (
                    count_cached(w)
                    if len(w) <= _MAX_CACHED_WORD_LENGTH
                    else count_uncached(w)
                )
                for w in words
            ]
        )

    def _viterbi(self, text: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # Matches are ordered by end position, then from longest to shortest.
        matches = self._pieces.iter(text)
        match_end, match = next(matches, (None, None))
        for position, character in enumerate(text):
            best_score = -math.inf
            count = 0
            is_unknown = False
            while match_end == position:
                length, score = match
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match_end, match = next(matches, (None, None))
            if (
                character not in self._characters
                and scores[-1] + self._unknown_score > best_score
            ):
                n_tokens = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + n_tokens
                is_unknown = True
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]


def count_tokens(docs: DataFrame, model_path: Path | str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text under a unigram tokenizer.

    The model file provides the normaliser, the pieces and their scores. It is either a ``.json``
    file from the ``tokenizers`` library or a SentencePiece model. The latter is always read as a
    unigram model, so counts for a BPE-trained model do not reflect its merges. SentencePiece itself
    sums scores in single precision and may choose a different path due to rounding.

    Special tokens are neither added nor matched. Null and empty texts have zero tokens. Each row is
    counted independently, regardless of its other columns. Empty input returns an empty DataFrame.
    """
    model = Path(model_path).read_bytes()
    get_counter = (
        _get_tokenizers_counter
        if Path(model_path).suffix == ".json"
        else _get_sentencepiece_counter
    )
    # Fail fast on the driver if the model file is invalid, rather than in every task.
    get_counter(model)

    def count_batch(texts: list[str]) -> Iterator[tuple[int]]:
        return zip(map(get_counter(model), texts))

    return with_computed_columns_batched(
        docs, count_batch, "n_tokens long", sanitize_utf8()
    )


@lru_cache(maxsize=1)
def _get_tokenizers_counter(definition: bytes) -> Callable[[str], int]:
    """Build a token counter from a ``tokenizers`` JSON definition, cached per Python worker."""
    model = json.loads(definition)["model"]
    tokenizer = Tokenizer.from_buffer(definition)
    if not isinstance(tokenizer.model, Unigram):
        raise ValueError(
            f"Expected a unigram tokenizer, not {type(tokenizer.model).__name__}"
        )
    counter = UnigramCounter(dict(model["vocab"]), model.get("byte_fallback", False))
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def count(text: str) -> int:
        text = text if normalizer is None else normalizer.normalize_str(text)
        parts = (
            [text]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
        return sum(map(counter.count, parts))

    return count


@lru_cache(maxsize=1)
def _get_sentencepiece_counter(model: bytes) -> Callable[[str], int]:
    """Build a token counter from a SentencePiece model, cached per Python worker."""
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    non_text_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in non_text_checks)
    }
    counter = UnigramCounter(
        scores, byte_fallback=any(map(processor.is_byte, piece_ids))
    )
    return lambda text: counter.count(processor.normalize(text))
