"""Rule-based PII detection using regexes and validators that need no surrounding context."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether the text contains 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


# (pattern, validator) per entity type. A match counts only if its capture group matched. Making the
# group optional lets a failed attempt consume its whole prefix, which keeps the search linear.
RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda value: True,
    ),
    "ip": (
        re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
        lambda value: all(map(is_octet, value.split("."))),
    ),
    "card": (re.compile(r"[0-9]((?:[ -]?[0-9])+)"), is_card_number),
    "phone": (
        re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_spans(text: str) -> list[Span]:
    """Find each rule's leftmost non-overlapping matches and return those that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match.lastindex and is_valid(match[0])
    ]
