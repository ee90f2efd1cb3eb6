"""Synthetic ids, names and contact details for test tables."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, raise_error, when

from leadlight.functions.columns import ColumnOrName, as_column
from leadlight.functions.draws import Draws

# Ranges of the two numeric parts of a bank id such as C14098-53792.
ID_HEAD_RANGE = range(100, 99_999)
ID_TAIL_RANGE = range(10_000, 999_999)
ID_CAPACITY = len(ID_HEAD_RANGE) * len(ID_TAIL_RANGE)
_PERMUTATION_ROUNDS = 2


def _words(*syllables: str) -> tuple[str, ...]:
    """Return every word formed by taking one syllable from each space-separated list."""
    return tuple(
        map("".join, itertools.product(*(choices.split() for choices in syllables)))
    )


FIRST_NAMES = _words(
    "Al Bel Cor Dar El Fen Gal Hal Is Jor Kel Lin Mar Nor Os Per",
    "a e i o",
    "na ra lo n th",
)
LAST_NAMES = _words(
    "Ash Birch Cald Dun Ever Fair Gold Hart Kings Lang Mor Red",
    "en er in",
    "by wick ton ley well",
)
CITIES = _words(
    "Amber Bright Clear Deep Elder Frost Green High Iron Long",
    "brook field haven mere port stead",
)
STREETS = _words(
    "Acorn Beacon Cedar Dover Falcon Garnet Heron Juniper", "gate hill side view wood"
)
STATES = _words("Q X Z Y J", "A B C D E F G H I J")
COMPANY_SUFFIXES = (
    "Foods",
    "Freight",
    "Holdings",
    "Labs",
    "Motors",
    "Textiles",
    "Tools",
    "Works",
)
# Reserved example domains, so generated addresses never reach a real mailbox.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")


def generate_bank_id(index: ColumnOrName, prefix: str, draws: Draws) -> Column:
    """Map an index from 0 to ``ID_CAPACITY`` - 1 to a pseudorandom id ``<prefix><head>-<tail>``.

    Distinct indexes always produce distinct ids. The index is split into two parts, and each is
    offset in turn by a hash of the other. Every step is invertible (a Feistel network), so the mapping
    is a permutation and needs no collision check. An index of ``ID_CAPACITY`` or more fails the job.
    """
    index = as_column(index)
    head = floor(index / len(ID_TAIL_RANGE))
    tail = index.cast("long") % len(ID_TAIL_RANGE)
    for round_idx in range(_PERMUTATION_ROUNDS):
        round_rng = draws.about("id", prefix, round_idx)
        head = (
            head
            + round_rng.about("head").keyed_by(tail).integer(0, len(ID_HEAD_RANGE) - 1)
        ) % len(ID_HEAD_RANGE)
        tail = (
            tail
            + round_rng.about("tail").keyed_by(head).integer(0, len(ID_TAIL_RANGE) - 1)
        ) % len(ID_TAIL_RANGE)
    bank_id = _join(prefix, head + ID_HEAD_RANGE.start, "-", tail + ID_TAIL_RANGE.start)
    return when(index < ID_CAPACITY, bank_id).otherwise(
        raise_error(f"there are only {ID_CAPACITY:,} bank ids")
    )


def _join(*parts: Column | str) -> Column:
    return concat(
        *[lit(part) if isinstance(part, str) else part.cast("string") for part in parts]
    )


def fake_id(draws: Draws) -> Column:
    """Generate a short id such as ``417-20931``. Uniqueness is not guaranteed."""
    return _join(
        draws.about("head").integer(10, 900),
        "-",
        draws.about("tail").integer(1_000, 90_000),
    )


def fake_name(draws: Draws) -> Column:
    """Generate a full name such as ``fake_Belina Hartenby``."""
    return _join(
        "fake_",
        draws.about("first").choice(FIRST_NAMES),
        " ",
        draws.about("last").choice(LAST_NAMES),
    )


def fake_email(draws: Draws) -> Column:
    """Generate an email address such as ``fake_belina204@example.org``."""
    name = draws.about("name").choice([name.lower() for name in FIRST_NAMES])
    return _join(
        "fake_",
        name,
        draws.about("number").integer(1, 999),
        "@",
        draws.about("domain").choice(EMAIL_DOMAINS),
    )


def fake_phone(draws: Draws, separator: str = " - ") -> Column:
    """Generate a phone number such as ``(555)204 - 7781``."""
    exchange = draws.about("exchange").integer(100, 999)
    line = draws.about("line").integer(1_000, 9_999)
    return _join("(555)", exchange, separator, line)


def fake_address(draws: Draws) -> Column:
    """Generate a street address such as ``2041 Cedarhill Fake St.``."""
    return _join(
        draws.about("number").integer(1, 9_999),
        " ",
        draws.about("street").choice(STREETS),
        " Fake St.",
    )


def fake_company(draws: Draws) -> Column:
    """Generate a company name such as ``Hartenby Freight``."""
    return _join(
        draws.about("founder").choice(LAST_NAMES),
        " ",
        draws.about("trade").choice(COMPANY_SUFFIXES),
    )


def fake_partnership(draws: Draws) -> Column:
    """Generate a name such as ``Dunerton & Hartenby Freight``, with much higher cardinality than ``fake_company``."""
    return _join(draws.about("partner").choice(LAST_NAMES), " & ", fake_company(draws))


# Synthetic value generators that a table spec can reference by name.
GENERATORS: dict[str, Callable[[Draws], Column]] = {
    "id": fake_id,
    "name": fake_name,
    "email": fake_email,
    "phone": fake_phone,
    "address": fake_address,
    "company": fake_company,
    "first_name": lambda draws: draws.choice(FIRST_NAMES),
    "last_name": lambda draws: draws.choice(LAST_NAMES),
    "city": lambda draws: draws.choice(CITIES),
    "state": lambda draws: draws.choice(STATES),
    "blank": lambda draws: lit(""),
}
