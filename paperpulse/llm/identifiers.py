"""Detect email addresses, IP addresses, card numbers and phone numbers in text."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Identifier(NamedTuple):
    """A detected identifier with its code-point offsets and normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def _normalise_email(found: str) -> str | None:
    return found.lower() if "@" in found else None


def _normalise_ip(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _normalise_card(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if not 14 <= len(digits) <= 19:
        return None
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    passes_luhn = sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    return digits if passes_luhn else None


def _normalise_phone(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    return digits if 10 <= len(digits) <= 15 else None


# Maps each kind to its regex and a function that normalises or rejects a match. The email and IP
# patterns also match their leading run on its own, which is then rejected. Otherwise, the search
# would restart at every character of a long run and take quadratic time.
_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], str | None]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalise_email,
    ),
    "ip": (re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _normalise_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _normalise_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalise_phone),
}
KINDS = tuple(_PATTERNS)
PROTECTED = "protected"

_PREFILTER_PATTERN = r"@|\+[0-9]|[0-9]\.[0-9]|(?:[0-9][ -]?){14}"


class IdentifierFinder:
    """Finds the four built-in identifier kinds and, ignoring case, ``protected`` words or phrases."""

    def __init__(self, protected: Sequence[str] = ()):
        self._patterns = dict(_PATTERNS)
        # Prefilter: a text that does not match this pattern contains no identifiers.
        self.telltale = _PREFILTER_PATTERN
        if phrases := sorted(filter(None, protected), key=len, reverse=True):
            phrase_pattern = f"(?i:{'|'.join(map(re.escape, phrases))})"
            self._patterns[PROTECTED] = (
                re.compile(rf"(?<!\w){phrase_pattern}(?!\w)"),
                str.lower,
            )
            self.telltale += f"|{phrase_pattern}"

    def find(self, text: str) -> list[Identifier]:
        """Return each kind's valid leftmost, non-overlapping matches, ordered by start and kind."""
        identifiers = [
            Identifier(kind, *match.span(), value)
            for kind, (pattern, normalise) in self._patterns.items()
            if kind != "email" or "@" in text
            for match in pattern.finditer(text)
            if (value := normalise(match[0]))
        ]
        return sorted(identifiers, key=lambda identifier: identifier.start)
