"""Generate format-preserving surrogates. Without the key, they reveal only an entity's format."""

import hmac
import random
import re
import string
import unicodedata
from functools import cache, lru_cache

from carbontally.llm.pii_detection import (
    NAME_POOLS,
    NUMBER_KINDS,
    STREET_WORD_PATTERN,
    Mention,
    iban_remainder,
    passes_luhn,
)

# Characters are substituted within their group: digits, or each script's vowels or consonants.
_CHARACTER_GROUPS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Substrings to preserve: a name's gendered suffix, the top-level domain, the street type, the card
# network digit, and the IBAN country code.
_PRESERVED_PATTERNS = {
    "name": re.compile(
        "(?<=..)([оеё]ва?|ина?|ская|ский|[ая]|[αηοάήό]ς|ο[υύ]|[αηάή]|sk[ai]|ová|ette|ine|[ao]|ة)$"
    ),
    "email": re.compile(r"(\.[^.]+)$"),
    "address": re.compile(f"({STREET_WORD_PATTERN})", re.IGNORECASE),
    "card": re.compile("^(.)"),
    "iban": re.compile("^(..)"),
}
_OCTET_RANGES = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
# After this many collisions the format is considered exhausted, and each retry may be longer.
_FORMAT_PRESERVING_ATTEMPTS = 4


def generate_surrogate(entity: str, attempt: int, key: bytes) -> str:
    """Return a surrogate of the same kind, script, gender and format, with valid check digits."""
    kind, _, value = entity.partition(":")
    if kind == "given_name":
        return f"{kind}:{_substitute_given_name(value, key)}"
    rng = random.Random(hmac.digest(key, f"{attempt}:{entity}".encode(), "sha256"))
    extra_length = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    if kind == "ipv4":
        choices = [
            range(1, 255) if extra_length else _OCTET_RANGES[len(part)]
            for part in value.split(".")
        ]
        return f"{kind}:{'.'.join(str(rng.choice(octets)) for octets in choices)}"

    is_hex = kind in ("secret", "ipv6", "mac") and set(value) <= {
        *string.hexdigits,
        ":",
    }

    def substitute_char(character: str) -> str:
        choices = (
            "abcdef"
            if is_hex and character.isalpha()
            else _get_replacement_chars(character)
        )
        # Avoid leading zeros in house numbers.
        choices = choices.lstrip("0") if kind == "address" else choices
        return _match_case(character, rng.choice(choices))

    # Parts at even indices are replaced; those at odd indices are preserved.
    parts = (
        _PRESERVED_PATTERNS[kind].split(value)
        if kind in _PRESERVED_PATTERNS
        else [value]
    )
    longest_index = max(
        range(0, len(parts), 2), key=lambda i: sum(map(str.isalnum, parts[i]))
    )
    parts[longest_index] += (parts[longest_index] * extra_length)[:extra_length]
    parts[::2] = ["".join(map(substitute_char, part)) for part in parts[::2]]
    value = "".join(parts)
    if kind == "card":
        value = next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    elif kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    return f"{kind}:{value}"


def match_mention_format(mention: Mention, surrogate: str) -> str:
    """Format the surrogate with the mention's case and separators."""
    characters = iter(surrogate.partition(":")[2])
    preserve_separators = mention.kind in NUMBER_KINDS
    formatted = [
        (
            c
            if preserve_separators and not c.isalnum()
            else _match_case(c, next(characters, ""))
        )
        for c in mention.value
    ]
    return "".join([*formatted, *characters])


def _match_case(reference: str, character: str) -> str:
    return character.upper() if reference.isupper() else character


@lru_cache(maxsize=1024)
def _substitute_given_name(name: str, key: bytes) -> str:
    """Return the adjacent name in a keyed permutation of its pool, so the mapping is one-to-one."""
    original = name.capitalize()
    pool = sorted(
        NAME_POOLS[original], key=lambda n: hmac.digest(key, n.encode(), "sha256")
    )
    return pool[pool.index(original) - 1].lower()


@cache
def _get_replacement_chars(character: str) -> str:
    """Return the character's group, falling back to nearby letters of the same script.

    Non-alphanumeric characters map to themselves.
    """
    character = character.lower()[0]
    for group in _CHARACTER_GROUPS:
        if character in group:
            return group

    def classify_char(c: str) -> tuple:
        return (
            unicodedata.name(c, "").partition(" ")[0],
            unicodedata.category(c),
            len(c.upper()),
        )

    nearby_chars = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    letters = "".join(
        c for c in nearby_chars if classify_char(c) == classify_char(character)
    )
    return letters if character.isalnum() else character
