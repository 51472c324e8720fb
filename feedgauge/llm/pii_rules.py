"""PII detection rules: the patterns that generate candidate spans and the labeling functions that vote on them.

Every pattern runs in linear time in the length of the text, for any input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "account",
    "national_id",
    "birth_date",
    "address",
    "name",
    "secret",
)

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Chris Claire Daniel
    David Elena Elizabeth Emily Emma Francisco Hans Helga Isabel Jacques James Jane Javier Jean Jennifer Jessica John
    Jorge Jose José Joseph Juan Julia Jürgen Karen Karl Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Maria
    María Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul
    Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
_GIVEN = rf"(?:{'|'.join(_GIVEN_NAMES)})\b"
# Access key prefixes of well-known services.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[_-]|xox[abps]-"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"


class Span(NamedTuple):
    """A candidate span and its preceding context."""

    kind: str
    text: str
    before: str


class Finder(NamedTuple):
    """A rule that proposes matches of ``pattern`` that pass ``valid``. ``hint`` is a cheap regex to prefilter texts."""

    kind: str
    hint: str
    pattern: regex.Pattern
    valid: Callable[[str], bool] = bool


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return (
        len(text) >= 16 and 16 <= len(_extract_digits(text)) <= 19 and passes_luhn(text)
    )


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _make_finder(
    kind: str, hint: str, pattern: str, validator: Callable[[str], bool] = bool
) -> Finder:
    return Finder(kind, hint, regex.compile(pattern), validator)


# Matches are treated as PII regardless of votes. The lookbehinds only skip start positions that have already failed.
BASE_FINDERS = (
    _make_finder(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _make_finder("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4),
    _make_finder("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    _make_finder(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
)

CANDIDATE_FINDERS = (
    _make_finder(
        "email",
        rf"(?i){_AT}|{_DOT}",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++|(?: at |@)[\w-]++(?:{_DOT}[\w-]++)++)",
    ),
    _make_finder(
        "ip", ":", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"
    ),
    _make_finder("card", "[0-9]", r"(?<![\w.])[0-9](?:[ .-]?[0-9]){12,18}+(?![0-9])"),
    _make_finder(
        "phone",
        "[0-9]",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9](?:[ .-]?[0-9]){4,8}+(?!\w)",
    ),
    _make_finder(
        "account",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    _make_finder(
        "national_id",
        "[0-9]",
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{7,9}[A-Z]?)(?![\w-])",
    ),
    _make_finder(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    ),
    _make_finder(
        "address", "[0-9]", rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}\b"
    ),
    _make_finder(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        rf"\b(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?!Dear )(?:(?={_GIVEN})|(?!\w++ {_GIVEN}))"
        rf"{_CAPITALIZED}(?: {_CAPITALIZED}){{1,2}}\b",
    ),
    _make_finder(
        "secret",
        f"[0-9]|{_KEY_PREFIXES}",
        rf"(?a)(?<![\w-])(?=[\w-]{{8}})(?=[A-Za-z_-]*+[0-9]|{_KEY_PREFIXES})(?=[0-9_-]*+[A-Za-z])[\w-]++",
    ),
)


def _compile_by_kind(**patterns: str) -> dict[str, regex.Pattern]:
    return {kind: regex.compile(pattern) for kind, pattern in patterns.items()}


def _build_cue_pattern(keywords: str) -> str:
    """Build a pattern that matches one of ``keywords`` followed by at most two other words before the span."""
    return rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})(?:\W+\p{{L}}+){{0,2}}\W*$"


_STRICT_FORMATS = _compile_by_kind(
    email=r"(?i).*(?:@|[\[(]at[\])]).*",
    ip=r"(?i)[0-9.]+|[0-9a-f]{4}:.*:[0-9a-f]+(?<=::.*|(?::[0-9a-f]+){7})",
    card=r"[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5}",
    phone=r"\+.*|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
    national_id=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    secret=r"A[KS]IA[A-Z0-9]{16}|[a-z]{2,6}[_-](?:[a-z]+[_-])?[A-Za-z0-9]{24,}",
)
_CHECKSUMS = {"card": passes_luhn, "account": _is_iban}
# Gazetteers: top-level domains, street types, given names and the prefixes of well-known access keys.
_KNOWN_PARTS = _compile_by_kind(
    email=r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    address=r"\b(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Square|Way)\b",
    name=rf"^{_GIVEN}",
    secret=rf"^(?:{_KEY_PREFIXES}).{{12}}",
)
# Gazetteer of terms indicating that a capitalized phrase is not a person's name.
_NON_PERSON_TERMS = regex.compile(
    r"\b(?:The|License|Public|Version|Inc|Ltd|Company|Foundation|University|Institute|Museum|Airport|Bank|Prize|Act)\b"
)
_PERSONAL_CUES = _compile_by_kind(
    email=_build_cue_pattern("e-?mail|mail|contact|write|courriel|correo"),
    ip=_build_cue_pattern("ip|ipv6|host|client"),
    card=_build_cue_pattern("card|visa|mastercard|amex|kreditkarte|carte|tarjeta"),
    phone=_build_cue_pattern(
        "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
    ),
    account=_build_cue_pattern("iban|account|konto|compte|cuenta"),
    national_id=_build_cue_pattern("ssn|social security|passport|dni|ausweis"),
    birth_date=_build_cue_pattern(
        "born|birth|birthday|dob|geboren|naissance|nacimiento"
    ),
    address=_build_cue_pattern("address|lives?|ship|adresse|dirección"),
    name=r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Dear)\.?|\b[Nn]ame(?: is|:)|\b(?:[Rr]egards|Sincerely),)\s$",
    secret=_build_cue_pattern(
        "password|passwd|pwd|passwort|token|secret|key|apikey|bearer"
    ),
)
_IMPERSONAL_CUE = regex.compile(
    _build_cue_pattern(
        "version|isbn|order|invoice|serial|ticket|commit|checksum|hash|doi|price|total"
    )
)


def _matches_kind_pattern(
    patterns: dict[str, regex.Pattern], kind: str, text: str
) -> int:
    return int(kind in patterns and patterns[kind].search(text) is not None)


def strict_format(span: Span) -> int:
    """Vote 1 if the span matches a high-precision format for its kind."""
    return int(
        span.kind in _STRICT_FORMATS
        and _STRICT_FORMATS[span.kind].fullmatch(span.text) is not None
    )


def checksum(span: Span) -> int:
    """Vote 1 if the checksum is valid and -1 if it is not. Abstain for kinds without a checksum."""
    return (
        0
        if span.kind not in _CHECKSUMS
        else 1 if _CHECKSUMS[span.kind](span.text) else -1
    )


def monotonous(span: Span) -> int:
    """Vote -1 for placeholders: at most two distinct alphanumeric characters, or a single repeated word."""
    words = span.text.split()
    return -int(
        sum(map(str.isalnum, set(span.text))) <= 2 or len(set(words)) == 1 < len(words)
    )


def known_part(span: Span) -> int:
    """Vote 1 if the span contains a gazetteer entry for its kind."""
    return _matches_kind_pattern(_KNOWN_PARTS, span.kind, span.text)


def names_a_thing(span: Span) -> int:
    """Vote -1 if the span names a non-person entity, such as an organization or license."""
    return -int(_NON_PERSON_TERMS.search(span.text) is not None)


def personal_cue(span: Span) -> int:
    """Vote 1 if the span is preceded by a PII keyword for its kind."""
    return _matches_kind_pattern(_PERSONAL_CUES, span.kind, span.before)


def impersonal_cue(span: Span) -> int:
    """Vote -1 if the preceding context indicates a non-personal value, such as a version or order number."""
    return -int(_IMPERSONAL_CUE.search(span.before) is not None)


# Pattern, gazetteer and context labeling functions. Each returns 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = (
    strict_format,
    checksum,
    monotonous,
    known_part,
    names_a_thing,
    personal_cue,
    impersonal_cue,
)


def traits(span: Span) -> list[int]:
    """Return binary span features that no labeler votes on, which help the classifier generalize."""
    prev_char = span.before.rstrip(" \"'")[-1:]
    features = (
        len(span.text) >= 16,
        len(span.text) >= 32,
        span.text.isalnum(),
        span.text.isupper(),
        prev_char in ("=", ":"),
    )
    return [int(feature) for feature in features]
