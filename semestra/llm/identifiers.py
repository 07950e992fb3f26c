"""PII detection for email addresses, IP addresses, card numbers and phone numbers in text."""

import re
from typing import NamedTuple

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# Group 1 is captured only for a complete match. Incomplete matches are still consumed, so the
# search does not restart at each of their characters and runs in linear time on any input.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])++)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")


class Span(NamedTuple):
    """A half-open range of code points and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


# Maps each identifier kind to (required substring, pattern, validator).
_DETECTION_RULES = {
    "email": ("@", _EMAIL, bool),
    "ip": (".", _IP, _is_ip_address),
    "card": ("", _CARD, _is_card_number),
    "phone": ("+", _PHONE, _is_phone_number),
}
IDENTIFIER_KINDS = tuple(_DETECTION_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost matches, sorted by start, then ``IDENTIFIER_KINDS`` order.

    Spans of the same kind never overlap; spans of different kinds may.
    """
    spans = [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (required_substring, pattern, is_valid) in _DETECTION_RULES.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
