"""Regex patterns and validation checks for PII in standard formats."""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The standard format of each PII kind. Spans with the same start are sorted in this order.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(PATTERNS)

# A pattern that fails at the start of one of these runs fails throughout it. Skipping the run keeps the search linear.
LEADING_RUNS = {"email": r"|[A-Za-z0-9._%+-]+", "ip": r"|[0-9]+"}

# The minimum that a value of each kind must contain, regardless of format.
PLAUSIBILITY_PATTERNS = {
    "email": r"(?i)@|\Wat\W",
    "ip": r"\d(?:\D++\d++){3}",
    "card": r"(?:\d\W*+){13}",
    "phone": r"(?:\d\W*+){7}",
}

CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)


class Span(NamedTuple):
    """A range of code points from `start` to `end` (exclusive). If `kind` is None, it may or may not be PII."""

    kind: str | None
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _checked(kind: str, text: str) -> Iterator[Span]:
    for match in re.finditer(f"({PATTERNS[kind]}){LEADING_RUNS.get(kind, '')}", text):
        if not match[1]:
            continue
        digits = re.sub("[^0-9]", "", match[1])
        is_valid = True
        if kind == "ip":
            is_valid = all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[1].split(".")
            )
        elif kind != "email" and len(digits) not in (
            CARD_DIGITS if kind == "card" else PHONE_DIGITS
        ):
            continue
        elif kind == "card":
            is_valid = passes_luhn(digits)
        yield Span(kind if is_valid else None, *match.span())


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each pattern's leftmost non-overlapping matches per text, skipping those with an invalid digit count.

    A well-formed match that fails validation, such as a mistyped card number, is returned with `kind=None`.
    """
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ):
            spans_by_text[text_idx] += _checked(kind, texts[text_idx].as_py())
    return spans_by_text


def is_plausible(span: Span, text: str) -> bool:
    """Return whether a span missed by the standard patterns meets the minimum requirements for its kind."""
    return bool(
        re.search(PLAUSIBILITY_PATTERNS[span.kind], text[span.start : span.end])
    )


def generate_format_variant(kind: str, value: str, rng: random.Random) -> str:
    """Rewrite the value in another common format, usually one that the patterns miss."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        # Randomise the letters so the tagger does not overfit to the few domains a corpus may contain.
        value = re.sub(
            r"\w+",
            lambda _: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
            value,
        )
        return value.replace("@", rng.choice(["@", "[at]", "(at)", " [at] ", " (at) "]))
    if kind == "ip":
        return value.replace(".", "[.]")
    if kind == "card":
        return rng.choice(" -").join(re.findall(".{1,4}", digits)) or value
    template = rng.choice(["({}) {}-{}", "{}-{}-{}", "+1 {} {} {}"])
    return (
        template.format(digits[-10:-7], digits[-7:-4], digits[-4:])
        if len(digits) in PHONE_DIGITS
        else value
    )


def generate_non_pii_number(rng: random.Random) -> str:
    """Generate a count, year, date, time, price or version as a negative example for the tagger."""
    templates = (
        "{n} {year} ({year}) {year}-{year} {year}-{month:02}-{day:02} {day:02}.{month:02}.{year} {month}/{day}/{year}"
        " {month}:{day:02} ${n}.{day:02} {day},{n} {n},{n},{n} {n}{n} {day}% [{day}] {month}.{day} v{month}.{day}.{n}"
    )
    ranges = {"n": (100, 999), "year": (1900, 2099), "month": (1, 12), "day": (1, 28)}
    return rng.choice(templates.split()).format(
        **{name: rng.randint(*bounds) for name, bounds in ranges.items()}
    )
