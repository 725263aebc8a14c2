"""Text statistics used by the quality operators."""

import operator
import string
from collections import Counter
from typing import NamedTuple

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UPPERCASE_BYTES = string.ascii_uppercase.encode()
_PUNCTUATION_BYTES = string.punctuation.encode()


class TextCounts(NamedTuple):
    """Counts computed over a full text. All are zero for a text without words."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters in SYMBOLS
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated n-gram of length REPEAT_WINDOW
    n_lines: int  # non-blank lines
    n_capitals: int  # ASCII uppercase letters
    n_punctuation: int  # ASCII punctuation, including symbols
    n_bare_marks: int  # punctuation-only words
    n_top_word: int  # occurrences of the most frequent word
    n_stutters: int  # words identical to the previous word

    @classmethod
    def of(cls, text: bytes) -> "TextCounts":
        words = text.split()
        word_bytes = b"".join(words)
        lines = [line for line in text.split(b"\n") if line.strip()]

        def count_bytes(byte_values: bytes) -> int:
            return len(word_bytes) - len(word_bytes.translate(None, byte_values))

        return cls(
            n_words=len(words),
            word_chars=len(word_bytes) - count_bytes(_CONTINUATION_BYTES),
            n_symbols=count_bytes(SYMBOLS),
            n_dup_lines=len(lines) - len(set(lines)),
            n_repeat_words=_count_words_in_repeated_ngrams(words),
            n_lines=len(lines),
            n_capitals=count_bytes(_UPPERCASE_BYTES),
            n_punctuation=count_bytes(_PUNCTUATION_BYTES),
            n_bare_marks=len(words)
            - len(text.translate(None, _PUNCTUATION_BYTES).split()),
            n_top_word=max(Counter(words).values(), default=0),
            n_stutters=sum(map(operator.eq, words, words[1:])),
        )

    def ratios(self) -> list[float]:
        """Return the length-normalised statistics used by the quality rules.

        Denominators are smoothed with the equivalent of a few ordinary lines, so that noise alone
        does not make a short text look anomalous.
        """
        lines = self.n_lines + 4
        words = self.n_words + 30
        chars = self.word_chars + 150
        return [
            self.word_chars / max(self.n_words, 1),
            self.n_symbols / words,
            self.n_punctuation / chars,
            self.n_capitals / chars,
            self.n_bare_marks / words,
            self.n_top_word / words,
            self.n_stutters / words,
            self.n_repeat_words / words,
            self.n_dup_lines / lines,
        ]


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    shifted = [words[shift:] for shift in range(REPEAT_WINDOW)]
    # Fast path: most texts have no repeats, which unique hashes prove without storing the n-grams.
    if len(set(map(hash, zip(*shifted)))) == len(shifted[-1]):
        return 0
    ngram_counts = Counter(zip(*shifted))
    n_covered = covered_end = 0
    for start, ngram in enumerate(zip(*shifted)):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_covered
