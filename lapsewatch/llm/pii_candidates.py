"""Find definite and candidate PII spans, and extract the features used to score candidates.

Strict matches are accepted without scoring. Loose patterns generate many more candidates, which
may overlap and are mostly false positives. Every pattern runs in linear time on a single line.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret")
# Prefilter: lines without a match contain no spans. The syntax works in both RE2 and ``regex``.
HINT_PATTERN = r"[0-9@=:]|[\[({ ](?:dot|DOT)[\])} ]|[\[({](?:at|AT)[\])}]"

CONTEXT_CHARS = 40
# Context keywords for each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "adresse"),
    "card": ("card", "credit", "debit", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "bearer",
        "passwort",
    ),
}
# Context keywords for numbers and codes that are not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "part",
    "serial",
    "isbn",
    "version",
    "commit",
    "checksum",
    "sha1",
    "total",
)


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points, labelled with a PII kind."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment card numbers."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def iban_mod97(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_REGEX.sub("", text)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    return 12 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


_HINT_REGEX = regex.compile(HINT_PATTERN)
_NON_DIGIT_REGEX = regex.compile(r"[^0-9]+")
# The lookbehinds do not affect results. They stop a failed match from being retried at every
# position in the same run of characters.
_STRICT_MATCHERS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 9 <= len(_extract_digits(s)) <= 15,
    ),
}

_AT_PATTERN = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) |@)"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) |\.)"
_LOCAL_PART_PATTERN = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_LOOSE_MATCHERS = [
    (kind, regex.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"{_LOCAL_PART_PATTERN}{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{2,63}}+){{1,4}}",
        ),
        ("ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        ("secret", r"(?<![\w+/-])(?=[\p{L}_+/-]*+[0-9])[\w+/-]{16,}+=?=?"),
        ("secret", r"""\w["']? ?[:=] ?["']?\K[^\s"',;]{6,}+"""),
    )
]
_DIGIT_GROUP_REGEX = regex.compile(r"\(\+?[0-9]++\)|\+?[0-9]++")
_NUMBER_REGEX = regex.compile(
    rf"(?:{_DIGIT_GROUP_REGEX.pattern})(?:[ ./-]?(?:{_DIGIT_GROUP_REGEX.pattern}))*+"
)
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}

_NUMBER_FORMAT_REGEXES = [
    regex.compile(pattern)
    for pattern in (
        r"[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        r"[0-9]{4}([ ./-]?)(?:[0-9]{4}\1){2}[0-9]{4}",
        r"0[1-9][0-9]{0,3}(?:[ /.][0-9]{2,8}){1,4}",
        r".*(?:[12][0-9]{3}-[01][0-9]-[0-3][0-9]|[0-3][0-9][./][0-3][0-9][./][12][0-9]{3}).*",
        r"[0-9a-f]+",
        r".*(?:[\[({@]| dot | DOT |::).*",
        r".*\W(?:com|org|net|edu|gov|info|io|uk|de|fr|es)",
    )
]
_CUE_REGEXES = {
    kind: regex.compile(r"(?ri)(?<!\p{L})\L<words>(?!\p{L})", words=words)
    for kind, words in {**CUES, None: NON_PII_CUES}.items()
}
_DIGIT_BEFORE = regex.compile(r"[0-9)][ ./-]?$")
_DIGIT_AFTER = regex.compile(r"[ ./-]?[0-9]")


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict pattern that pass validation."""
    for offset, line in _iter_hinted_lines(text):
        for kind, (pattern, is_valid) in _STRICT_MATCHERS.items():
            for match in pattern.finditer(line):
                if is_valid(match[0]):
                    yield Span(kind, offset + match.start(), offset + match.end())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that may be PII, including each plausible subrange of a run of digit groups."""
    for offset, line in _iter_hinted_lines(text):
        for kind, pattern in _LOOSE_MATCHERS:
            for match in pattern.finditer(line):
                yield Span(kind, offset + match.start(), offset + match.end())
        for number in _NUMBER_REGEX.finditer(line):
            yield from _iter_number_spans(number[0], offset + number.start())


def features(text: str, span: Span) -> list[float]:
    """Return the feature vector describing a span's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    right_context = text[span.end : span.end + CONTEXT_CHARS]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    kind_cue_distance = _cue_distance(span.kind, left_context)
    non_pii_cue_distance = _cue_distance(None, left_context)
    return [
        *(span.kind == kind for kind in KINDS),
        *(pattern.fullmatch(value) is not None for pattern in _NUMBER_FORMAT_REGEXES),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.islower, str.isupper)
        ),
        *(value.count(separator) for separator in " .-:"),
        len(value),
        len(_extract_digits(value)),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        _passes_validation(span.kind, value),
        kind_cue_distance,
        non_pii_cue_distance,
        kind_cue_distance
        - min(_cue_distance(kind, left_context) for kind in _CUE_REGEXES),
        left_context.rstrip(" \"'")[-1:] in ("=", ":"),
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        bool(_DIGIT_BEFORE.search(left_context))
        + bool(_DIGIT_AFTER.match(right_context)),
    ]


def _iter_hinted_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        if _HINT_REGEX.search(line):
            yield offset, line
        offset += len(line) + 1


def _iter_number_spans(number: str, offset: int) -> Iterator[Span]:
    groups = [
        (*group.span(), len(_extract_digits(group[0])))
        for group in _DIGIT_GROUP_REGEX.finditer(number)
    ]
    for first_group, (start, _, _) in enumerate(groups):
        total_digits = 0
        for _, end, group_digits in groups[first_group : first_group + 6]:
            total_digits += group_digits
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if total_digits in valid_counts:
                    yield Span(kind, offset + start, offset + end)


def _passes_validation(kind: str, value: str) -> bool:
    match kind:
        case "card":
            return _is_card_number(value)
        case "iban":
            return iban_mod97(value.replace(" ", "")) == 1
        case "ip" if ":" in value:
            return value.count("::") == 1 or value.count(":") == 7
        case "ip":
            return _is_ip_address(_NON_DIGIT_REGEX.sub(".", value))
    return False


def _cue_distance(kind: str | None, left_context: str) -> int:
    """Return the number of characters since the last cue word, or ``2 * CONTEXT_CHARS`` if none."""
    cue = _CUE_REGEXES[kind].search(left_context)
    return len(left_context) - cue.end() if cue else 2 * CONTEXT_CHARS
