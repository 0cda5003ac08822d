"""Detect PII, normalize mentions to entities, and generate format-preserving surrogates."""

import re
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from ipaddress import ip_address
from random import Random
from string import hexdigits

import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.name_finding import (
    NAME_HINT,
    Span,
    iter_candidate_name_words,
    find_names_in_context,
)
from cashtide.llm.person_names import (
    FAMILY,
    GIVEN,
    NAME_KINDS,
    generate_name,
    sample_same_script_letter,
)

# Number of collisions after which a format is considered exhausted and is widened.
ATTEMPTS_PER_FORMAT = 256

# Entity kinds identified by their alphanumeric characters, regardless of separators.
_SEPARATOR_FORMATTED_KINDS = ("phone", "card", "ssn", "iban")
# Substrings that are preserved because they indicate the value's type without identifying anyone.
_PRESERVED_PART_PATTERNS = {
    "email": re.compile(r"(?:(?<=[@.])example)?\.[^.]+$"),
    "card": re.compile(r"^\d"),
    "phone": re.compile(r"^0"),
    "iban": re.compile(r"^.."),
    "secret": re.compile(r"^(?:AKIA|ASIA|gh[pousr]_|sk-)"),
}


@dataclass(frozen=True, repr=False)
class Key:
    """A secret key for hashing values so they can be compared without being revealed."""

    secret: bytes

    @classmethod
    def of(cls, secret: bytes) -> "Key":
        if not secret:
            raise ValueError("the key must not be empty")
        return cls(blake2b(secret).digest())

    def digest(self, *parts: str) -> str:
        return blake2b(
            "\0".join(parts).encode(), key=self.secret, digest_size=16
        ).hexdigest()

    def tag(self, *parts: str) -> int:
        return int(self.digest(*parts)[:16], 16) - (1 << 63)


def _luhn_remainder(number: str) -> int:
    digits = [int(digit) for digit in reversed(number) if digit.isdecimal()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _iban_remainder(iban: str) -> int:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip_address(text: str) -> bool:
    try:
        return not ip_address(text).is_unspecified
    except ValueError:
        return False


@dataclass(frozen=True)
class EntityPattern:
    """Regex detector that yields the span of each match's last group if it passes ``check``."""

    kind: str
    pattern: str
    check: Callable[[str], bool] = bool

    def __call__(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text):
            if self.check(match[match.lastindex]):
                yield *match.span(match.lastindex), self.kind


_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"

# Detectors keyed by a cheap prefilter regex that matches any text containing such an entity.
ENTITY_PATTERNS = {
    r"@": EntityPattern(
        "email", r"(?<![\w.+-])([\w.+-]+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,})"
    ),
    rf"""{_SECRET_NAME}["']? ?[=:]|A[KS]IA|gh[pousr]_|sk-""": EntityPattern(
        "secret",
        rf"""{_SECRET_NAME}["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s\d]{{0,64}}\d))"""
        r"""([^\s"',;&<>]{5,}[^\s"',;&<>.)])"""
        r"|\b(A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,})\b",
    ),
    r"[A-Z]{2}\d\d": EntityPattern(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        lambda iban: _iban_remainder(iban) == 1,
    ),
    r"\d{4}[ -]?\d{4}": EntityPattern(
        "card",
        r"\b([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        lambda number: _luhn_remainder(number) == 0,
    ),
    r"\d-\d\d-\d": EntityPattern(
        "ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
    ),
    r"\d\.\d+\.\d+\.\d": EntityPattern(
        "ipv4", r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)", _is_ip_address
    ),
    r":[0-9a-fA-F]*:": EntityPattern(
        "ipv6",
        r"(?<![\w:])([0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7})(?![\w:])",
        _is_ip_address,
    ),
    r"\+\d|\d{3}[ .-]\d{3}": EntityPattern(
        "phone",
        r"(?<![\w+.-])(?:\+?1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w|[.-]\d)"
        r"|(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)"
        r"((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,11})(?!\w|[.-]\d)"
        r"|(?<![\w+.-])(?<!\d )(0\d{1,4} \d{3,4} \d{3,4})(?!\w|[ .-]\d{3})",
    ),
    NAME_HINT: lambda text: (
        part for name in find_names_in_context(text) for part in name
    ),
}


def prefilter_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each row that matches the prefilter regex."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def find_mentions(
    texts: pa.Array, rows_with_names: Container[int] = ()
) -> list[list[tuple[int, int, str, str]]]:
    """Return each text's mentions as sorted (start, end, kind, entity), with code point offsets.

    Overlaps are resolved by earliest start, then longest span. For ``rows_with_names``, any
    remaining word that could be part of a name is also returned as a mention.
    """
    spans = [[] for _ in range(len(texts))]
    for prefilter, detector in ENTITY_PATTERNS.items():
        for row, text in prefilter_texts(prefilter, texts):
            spans[row] += detector(text)
    mentions = [[] for _ in spans]
    for row, row_spans in enumerate(spans):
        text = texts[row].as_py() if row_spans or row in rows_with_names else ""
        row_spans.sort(key=lambda span: (span[0], -span[1]))
        if row in rows_with_names:
            row_spans += (
                (start, start + len(word), GIVEN)
                for start, word, *_ in iter_candidate_name_words(text)
            )
        covered = bytearray(len(text))
        for start, end, kind in row_spans:
            if not any(covered[start:end]):
                covered[start:end] = [True] * (end - start)
                mentions[row].append(
                    (start, end, kind, _normalize_mention(kind, text[start:end]))
                )
    return list(map(sorted, mentions))


def make_format_template(key: Key, kind: str, value: str) -> str:
    """Return a synthetic value that reveals only the format and can be stored instead of the PII."""
    return _generate_format_preserving_value(
        FAMILY if kind in NAME_KINDS else kind, value, 0, key.digest("shape", value)
    )


def generate_surrogate(
    key: Key, kind: str, entity_digest: str, template: str, attempt: int
) -> str:
    """Generate a surrogate from an entity digest and format template, deterministic per key."""
    widened = _widen_template(kind, template, attempt // ATTEMPTS_PER_FORMAT)
    return _generate_format_preserving_value(
        kind, widened, attempt, key.digest(kind, entity_digest, str(attempt))
    )


def _generate_format_preserving_value(
    kind: str, value: str, attempt: int, seed: str
) -> str:
    """Generate a seeded random value in the same format, with valid check digits."""
    rng = Random(seed)
    if kind in NAME_KINDS:
        return generate_name(kind, value, attempt, rng)
    if kind == "ipv4":
        octet_ranges = {0: (1, 254), 1: (1, 9), 2: (10, 99), 3: (100, 223)}
        return ".".join(
            str(rng.randint(*octet_ranges[len(part)])) for part in value.split(".")
        )

    preserved = (
        _PRESERVED_PART_PATTERNS[kind].search(value)
        if kind in _PRESERVED_PART_PATTERNS
        else None
    )
    start, end = preserved.span() if preserved else (0, 0)
    result = (
        _scramble(value[:start], rng) + value[start:end] + _scramble(value[end:], rng)
    )
    if kind == "card":
        return result[:-1] + str(-_luhn_remainder(result[:-1] + "0") % 10)
    if kind == "iban":
        return f"{result[:2]}{98 - _iban_remainder(result[:2] + '00' + result[4:]):02d}{result[4:]}"
    return result


def _widen_template(kind: str, template: str, steps: int) -> str:
    """Return a valid template with a larger value space.

    Fixed-length kinds are unchanged, as are names, which already grow during generation.
    """
    if not steps:
        return template
    widened_by_kind = {
        "ipv4": "...",
        "ipv6": ":".join(["0a0a"] * 8),
        "email": next(filter(str.isalnum, template), "") * steps + template,
        "secret": template.ljust(min(len(template) + steps, 16), "x"),
        "phone": (
            template.ljust(min(len(template) + steps, 10), "0")
            if len(template) < 8
            else template
        ),
    }
    return widened_by_kind.get(kind, template)


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate to match the separators or letter case of the original mention."""
    if kind in _SEPARATOR_FORMATTED_KINDS:
        characters = iter(surrogate)
        return "".join(
            [*(next(characters) if c.isalnum() else c for c in mention), *characters]
        )
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.capitalize()
    character_pairs = zip(surrogate, mention.ljust(len(surrogate)))
    return "".join(
        new.upper() if old.isupper() else new for new, old in character_pairs
    )


def _normalize_mention(kind: str, mention: str) -> str:
    if kind in _SEPARATOR_FORMATTED_KINDS:
        return "".join(filter(str.isalnum, mention))
    return mention if kind == "secret" else mention.lower()


def _scramble(text: str, rng: Random) -> str:
    """Randomize digits and letters, preserving script and case. Hex input remains valid hex."""
    is_hex = all(character in hexdigits + ":" for character in text)
    scrambled = []
    for character in text:
        if character.isdecimal():
            character = chr(ord(character) - int(character) + rng.randrange(10))
        elif character.isalpha():
            letter = (
                rng.choice("abcdef")
                if is_hex
                else sample_same_script_letter(character, rng)
            )
            character = letter.upper() if character.isupper() else letter
        scrambled.append(character)
    return "".join(scrambled)
