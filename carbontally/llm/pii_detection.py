"""Detect PII and credentials in a single text."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Maria Marie Mary Monika
        Nicole Olivia Patricia Priya Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Carlos Charles Daniel David George Jacques James
        Javier John Joseph José Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter
        Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
NAME_POOLS = {name: pool for pool in GIVEN_NAMES.values() for name in pool}
# Titles that precede a name. Abbreviated titles may end in a full stop.
_ABBREVIATED_TITLES = set("Dr Mme Mr Mrs Ms Mx Prof Sr Sra".split())
_TITLES = _ABBREVIATED_TITLES | set(
    "Frau Herr Madame Miss Monsieur Señor Señora".split()
)
_NAME_START_WORDS = _TITLES | NAME_POOLS.keys()
# Lowercase name particles.
_PARTICLE_PATTERN = "(?:al|bin|da|de|del|den|der|des|di|du|la|le|van|von)"
# Street types in English, French, Spanish and German.
_STREET_EN = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
_STREET_FR = "avenue|boulevard|chemin|rue"
_STREET_ES = "Avenida|Calle|Paseo|Plaza"
_STREET_DE = "allee|gasse|platz|straße|strasse|weg"
STREET_WORD_PATTERN = rf"(?:\b(?:{_STREET_EN}|{_STREET_FR}|{_STREET_ES}|{_PARTICLE_PATTERN})|{_STREET_DE})\b"

_UPPERCASE_PATTERN = "[A-ZÀ-ÖØ-ÞĆČŁŘŚŠŻŽΆ-ΩЁ-Я]"
_WORD_PATTERN = rf"{_UPPERCASE_PATTERN}[^\W\d_]++"
_PROPER_NOUN_PATTERN = rf"(?:{_PARTICLE_PATTERN}[ -]){{0,2}}(?:{_UPPERCASE_PATTERN}(?:\. ?|['’])){{0,3}}{_WORD_PATTERN}(?:-{_WORD_PATTERN}){{0,2}}"
_CAPITALISED_WORD_PATTERN = re.compile(rf"{_UPPERCASE_PATTERN}(?<!\w.)[^\W\d_]+")
_NAME_CONTINUATION_PATTERN = re.compile(rf"(\.?)((?: {_PROPER_NOUN_PATTERN}){{1,3}})")
# Prefilter: every detector requires a digit, a symbol, a credential marker or an uncased script.
_DETECTOR_PREFILTER_PATTERN = re.compile(r"[0-9@=:_\u0600-\u097f\u4e00-\ud7a3]")
_CREDENTIAL_MARKERS = (
    "AKIA",
    "ASIA",
    "AIza",
    "sk-",
    "xox",
    "eyJ",
    "Bearer ",
    "KEY-----",
)


class Mention(NamedTuple):
    """An occurrence of an entity at the character span ``[start, end)``."""

    start: int
    end: int
    kind: str
    value: str

    @property
    def entity(self) -> str:
        """The canonical key shared by all mentions of an entity, normalising case and separators."""
        cleaned = "".join(
            c for c in self.value if c.isalnum() or self.kind not in NUMBER_KINDS
        )
        # The dotted capital I is the only letter that lowercases to two characters.
        return f"{self.kind}:{cleaned if self.kind == 'secret' else cleaned.replace('İ', 'I').lower()}"


# Entity kinds in which non-alphanumeric characters are only formatting.
NUMBER_KINDS = ("card", "iban", "mac", "phone", "ssn")


def passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97


def _is_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False


# (kind, pattern, validator) tuples, most specific first. Only the first capture group is replaced,
# which preserves vendor prefixes and country codes.
_DETECTORS = [
    (kind, re.compile(pattern), is_valid)
    for kind, pattern, is_valid in (
        ("secret", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{32,}+)-----END", bool),
        ("secret", r"eyJ(?<![\w-]...)([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})", bool),
        ("secret", r"Bearer ([\w+/~-]{20,})", bool),
        (
            "secret",
            r"://[^\s/:@]++:([^\s/@]++)@",
            lambda value: any(map(str.isalnum, value)),
        ),
        ("secret", r"A[KS]IA([0-9A-Z]{16})", bool),
        (
            "secret",
            r"\b(?:gh[oprsu]_|sk-|[rs]k_live_|xox[abp]-|AIza)([A-Za-z0-9_-]{20,})",
            bool,
        ),
        (
            "secret",
            r"""(?i:token|secret|passw(?:or)?d|api[_-]?key)\W{0,8}?[=:]\W{0,8}([\w+/-]{8,})""",
            lambda value: not value.isalpha(),
        ),
        ("secret", r'"([0-9A-Fa-f]{32,})"', bool),
        ("email", r"(?<![\w.+-])[.+-]*+([\w.+-]++@[\w-]++(?:\.[\w-]++)++)", bool),
        (
            "iban",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            lambda value: iban_remainder(value) == 1,
        ),
        ("card", r"(?<![\w+])(?<![0-9]\.)([0-9]{13,19})(?![0-9])", passes_luhn),
        ("card", r"\b([0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})\b", passes_luhn),
        ("card", r"\b([0-9]{4}([ -])[0-9]{6}\2[0-9]{5})\b", passes_luhn),
        (
            "ipv4",
            r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?[0-9])",
            _is_ip_address,
        ),
        (
            "ipv6",
            r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
            _is_ip_address,
        ),
        (
            "mac",
            r"(?<![\w:-])([0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5})(?![\w:-])",
            bool,
        ),
        ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])", bool),
        ("phone", r"(\([0-9]{3}\)\W{0,4}[0-9]{3}[ .-][0-9]{4})(?![0-9])", bool),
        ("phone", r"\b([0-9]{3}([.-])[0-9]{3}\2[0-9]{4})(?![0-9])", bool),
        (
            "phone",
            r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[0-9])"
            r"(\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4})(?![0-9])",
            lambda value: sum(map(str.isdigit, value)) >= 7,
        ),
        (
            "address",
            rf"\b([0-9]{{1,5}}[A-Z]?(?: {_PROPER_NOUN_PATTERN}){{1,3}}? (?:{_STREET_EN}))\b",
            bool,
        ),
        (
            "address",
            rf"\b([0-9]{{1,4}},? (?:{_STREET_FR})(?: {_PROPER_NOUN_PATTERN}){{1,2}})",
            bool,
        ),
        (
            "address",
            rf"((?:{_STREET_ES})(?: {_PROPER_NOUN_PATTERN}){{1,3}},? [0-9]{{1,4}})\b",
            bool,
        ),
        (
            "address",
            rf"\b({_UPPERCASE_PATTERN}[^\W\d_]{{2,30}}(?:{_STREET_DE}) [0-9]{{1,3}}[a-z]?)\b",
            bool,
        ),
        # Names in uncased scripts are detected by their honorific.
        ("name", r"(?:السيدة?|الدكتورة?) ([\u0621-\u064a]{2,})", bool),
        ("name", r"(?:श्रीमती|श्री|डॉ\.) ([\u0904-\u0939][\u0900-\u0963]+)", bool),
        ("name", r"([王李张刘陈杨黄赵吴周][\u4e00-\u9fff]{0,2})(?:先生|女士)", bool),
        ("name", r"([\u4e00-\u9fff]{2,4})さん", bool),
        ("name", r"([가-힣]{2,4}) [씨님]", bool),
    )
]


def find_mentions(text: str) -> list[Mention]:
    """Return all PII mentions, sorted by position. Mentions never overlap."""
    mentions = []
    if _DETECTOR_PREFILTER_PATTERN.search(text) or any(
        marker in text for marker in _CREDENTIAL_MARKERS
    ):
        for kind, pattern, is_valid in _DETECTORS:
            detected = [
                Mention(*m.span(1), kind, m[1])
                for m in pattern.finditer(text)
                if is_valid(m[1])
            ]
            text = replace_mentions(
                text, detected, ["\0" * len(mention.value) for mention in detected]
            )
            mentions += detected
    return sorted([*mentions, *_find_name_mentions(text)])


def replace_mentions(
    text: str, mentions: list[Mention], replacements: list[str]
) -> str:
    parts, position = [], 0
    for mention, replacement in zip(mentions, replacements):
        parts += [text[position : mention.start], replacement]
        position = mention.end
    return "".join([*parts, text[position:]])


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name; yield every occurrence of their words.

    Initials and particles may appear within a name but are not reported as mentions.
    """
    if _NAME_START_WORDS.isdisjoint(_CAPITALISED_WORD_PATTERN.findall(text)):
        return
    words = list(_CAPITALISED_WORD_PATTERN.finditer(text))
    name_parts = set()
    for word in words:
        continuation = word[
            0
        ] in _NAME_START_WORDS and _NAME_CONTINUATION_PATTERN.match(text, word.end())
        if continuation and (not continuation[1] or word[0] in _ABBREVIATED_TITLES):
            name_parts.update(
                map(
                    str.capitalize,
                    [word[0], *_CAPITALISED_WORD_PATTERN.findall(continuation[2])],
                )
            )
    name_parts -= _TITLES
    for word in words:
        if (part := word[0].capitalize()) in name_parts:
            yield Mention(
                *word.span(), "given_name" if part in NAME_POOLS else "name", word[0]
            )
