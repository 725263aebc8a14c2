"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. For byte-level BPE, texts are therefore split at pre-tokenizer
boundaries and each distinct fragment is tokenized once, giving the same ids as encoding the whole
text. All other tokenizers receive the texts unsplit.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carbontally.llm.corpus import sanitize_utf8

_BYTES_AT_ONCE = 3 * 1024**2
_REMEMBERED_BYTES = 48 * 1024**2


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class EncodedBatch:
    """Tokenized documents, where document ``n`` has the ids ``ids[offsets[n] : offsets[n + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and end-of-document id, serialized to the executors with each task.

    No special tokens are added. Special tokens that appear literally in the text are recognised
    unless ``special_as_text`` is set.
    """

    definition: str = field(repr=False)
    end_id: int
    special_as_text: bool = False

    @classmethod
    def load(
        cls, path: Path | str, end_id: int, special_as_text: bool = False
    ) -> "Encoding":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, special_as_text)

    def id_type(self) -> str:
        """Return the smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        return "<u2" if max(self.end_id, *vocabulary.values()) < 2**16 else "<u4"

    @staticmethod
    def inputs(docs: DataFrame) -> DataFrame:
        """Select the columns that :meth:`encode` expects."""
        return docs.select(col("doc_id").cast("bigint"), sanitize_utf8().alias("text"))

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a partition in order, in chunks of a few megabytes of whole documents."""
        encoder = _encoder(self.definition, self.special_as_text, _REMEMBERED_BYTES)
        for batch in batches:
            chunk_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_AT_ONCE
            )
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                ids, offsets = encoder.encode(batch["text"][start:end])
                yield EncodedBatch(
                    batch["doc_id"][start:end],
                    np.insert(ids, offsets[1:], self.end_id),
                    offsets + np.arange(len(offsets)),
                )


class _FragmentCache:
    """A fixed-size, direct-mapped cache of token ids for short fragments, with O(1) lookups.

    Each fragment hashes to one slot, which stores the full fragment, so a collision causes a miss
    but never returns wrong ids. An entry that has been hit gets a second chance before eviction.
    """

    _KEY_BYTES = _ID_BYTES = 24
    # Row n pads a key of n bytes with 0xFF, which never occurs in UTF-8.
    _PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
        np.uint64
    )

    def __init__(self, size_bytes: int, max_token_id: int):
        id_type = np.min_scalar_type(max_token_id)
        num_slots = max(size_bytes // (self._KEY_BYTES + self._ID_BYTES + 2), 1)
        self._keys = np.zeros((num_slots, self._KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, self._ID_BYTES // id_type.itemsize), id_type)
        self._counts = np.zeros(num_slots, np.uint8)
        self._reused = np.zeros(num_slots, bool)

    def ids_of(
        self, fragments: pa.DictionaryArray, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each fragment's token ids, calling ``tokenize`` on the distinct cache misses."""
        distinct = fragments.dictionary
        keys, slots, fits_key = self._locate(distinct)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        is_hit &= fits_key & (self._counts[slots] > 0)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = self._recall(slots[hits])
        new_ids = tokenize(distinct.take(misses))
        self._remember(keys[misses], slots[misses], fits_key[misses], new_ids)
        positions = np.empty(len(distinct), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(distinct))
        return pa.concat_arrays([cached_ids, new_ids]).take(
            pc.take(positions, fragments.indices)
        )

    def _locate(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each fragment's cache key, its slot, and whether it fits entirely in the key."""
        content, byte_offsets = _get_bytes_and_offsets(fragments)
        lengths = np.diff(byte_offsets)
        width = self._KEY_BYTES
        keys = sliding_window_view(np.pad(content, (0, width)), width)[
            byte_offsets[:-1]
        ].view(np.uint64)
        keys |= self._PADDING.take(np.minimum(lengths, width), axis=0)
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 32
        return keys, (hashes % len(self._keys)).astype(np.intp), lengths <= width

    def _recall(self, slots: np.ndarray) -> pa.Array:
        self._reused[slots] = True
        ids = self._ids.take(slots, axis=0)
        counts = self._counts[slots]
        valid_ids = ids[np.arange(ids.shape[1], dtype=np.uint8) < counts[:, None]]
        offsets = np.pad(counts.cumsum(dtype=np.int64), (1, 0))
        return pa.LargeListArray.from_arrays(offsets, valid_ids.astype(np.uint32))

    def _remember(
        self, keys: np.ndarray, slots: np.ndarray, fits_key: np.ndarray, ids: pa.Array
    ) -> None:
        offsets = ids.offsets.to_numpy()
        width = self._ids.shape[1]
        counts = np.diff(offsets)
        candidates = np.flatnonzero(fits_key & (counts <= width) & ~self._reused[slots])
        self._reused[slots] = False
        slots, first_indices = np.unique(slots[candidates], return_index=True)
        admitted = candidates[first_indices]
        rows = sliding_window_view(np.pad(ids.values.to_numpy(), (0, width)), width)
        self._keys[slots], self._counts[slots] = keys[admitted], counts[admitted]
        self._ids[slots] = rows[offsets[admitted]]


class _FragmentEncoder:
    """An encoder that caches recent fragments' token ids for the lifetime of its Python worker."""

    def __init__(self, definition: str, special_as_text: bool, cache_bytes: int):
        # Spark allocates one core to this task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        config = json.loads(definition)
        self._may_cut = _is_plain_byte_level(config)
        # Added tokens must not be split or treated as part of a plain word.
        added_tokens = [token["content"] for token in config.get("added_tokens", ())]
        self._marks = ~np.isin(np.arange(0x80), list("".join(added_tokens).encode()))
        letters = set(map(chr, np.flatnonzero(_LETTER_MASK))) - {
            token[:1] for token in added_tokens
        }
        self._word_pattern = f"^ ?(?:{'|'.join(sorted(letters))})+$"
        max_token_id = max(self._tokenizer.get_vocab().values(), default=0)
        self._recent = _FragmentCache(cache_bytes, max_token_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, and each text's start offset followed by the id count."""
        content, byte_offsets = _get_bytes_and_offsets(
            pa.concat_arrays([texts.cast(pa.large_string())])
        )
        boundaries = byte_offsets
        if self._may_cut:
            is_boundary = _find_word_boundaries(content, self._marks)
            is_boundary[byte_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
        buffers = map(pa.py_buffer, (boundaries, content))
        fragments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        ids = self._recent.ids_of(fragments.dictionary_encode(), self._tokenize)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, byte_offsets)],
        )

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments. Plain words skip pre-tokenization, which halves their cost."""
        content, byte_offsets = _get_bytes_and_offsets(fragments)
        symbols, word_mask = "", [False] * len(fragments)
        if self._may_cut:
            symbols = _BYTE_SYMBOLS[content].tobytes().decode("utf-16-le")
            word_mask = pc.match_substring_regex(
                fragments, self._word_pattern
            ).to_pylist()
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        ids = []
        offsets = [0]
        raw_bytes = content.tobytes()
        for (start, end), is_word in zip(pairwise(byte_offsets.tolist()), word_mask):
            if is_word:
                ids += [token.id for token in tokenize_word(symbols[start:end])]
            else:
                ids += encode(
                    [raw_bytes[start:end].decode()], add_special_tokens=False
                )[0].ids
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.array(offsets), np.array(ids, np.uint32)
        )


_encoder = lru_cache(maxsize=1)(_FragmentEncoder)


def _get_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and its ``len(texts) + 1`` offsets. Slices are not supported."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(content, np.uint8, offsets[-1]), offsets


def _is_plain_byte_level(config: dict) -> bool:
    """Check that no token spans a :func:`_find_word_boundaries` split or depends on text past it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _build_letter_mask() -> np.ndarray:
    """Build a mask of the one- and two-byte characters the byte-level regex treats as letters."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return np.array([len(pre_tokenize(f"a{chr(code)}")) == 1 for code in range(0x800)])


def _build_byte_symbols() -> np.ndarray:
    """Map each byte to its vocabulary symbol: itself if printable, otherwise U+0100 onwards."""
    symbols = np.arange(256, dtype="<u2")
    unprintable = ~np.isin(symbols, list(map(ord, ByteLevel.alphabet())))
    symbols[unprintable] = 256 + np.arange(unprintable.sum())
    return symbols


_LETTER_MASK = _build_letter_mask()
_BYTE_SYMBOLS = _build_byte_symbols()


def _find_word_boundaries(
    content: np.ndarray, delimiter_mask: np.ndarray
) -> np.ndarray:
    """Return a mask over byte positions, including the end, where the byte-level regex must split.

    Splits occur between a visible character and whitespace, between a single line feed and a
    visible character, and between a letter and an ASCII digit or symbol set in ``delimiter_mask``.
    """
    # In UTF-8, non-ASCII whitespace starts with 0xC2 (two bytes) or 0xE1 to 0xE3 (three bytes).
    two_byte_lead = content == 0xC2
    three_byte_lead = (content >= 0xE1) & (content <= 0xE3)
    ends_visible = content > 0x20
    starts_visible = ends_visible & ~(two_byte_lead | three_byte_lead)
    ends_visible[1:] &= ~two_byte_lead[:-1]
    ends_visible[2:] &= ~three_byte_lead[:-2]
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & is_space[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & (content[1:-1] == ord("\n")) & starts_visible[2:]
    )

    lower = content | 0x20
    is_delimiter = (
        starts_visible & (content < 0x80) & ((lower < ord("a")) | (lower > ord("z")))
    )
    positions = np.flatnonzero(is_delimiter[2:]) + 2
    lead = content[positions - 2].astype(np.uint16)
    last = content[positions - 1]
    two_byte_code = np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | (last & 0x3F), 0)
    is_boundary[positions] |= (
        _LETTER_MASK[np.where(last < 0x80, last, two_byte_code)]
        & delimiter_mask[content[positions]]
    )
    return is_boundary
