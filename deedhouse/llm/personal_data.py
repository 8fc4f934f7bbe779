"""Finding e-mail addresses, IP addresses, payment cards and phone numbers, with built-in functions only."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from deedhouse.llm.arrays import let, locate_matches


class EntityKind(NamedTuple):
    """A kind of protected entity: the matches of a Java `pattern` that pass `is_valid`.

    `hint` is a quick pattern that every text with such a match also matches. Other texts are not searched.
    It is tried only where a character of the class `hint_starts` stands.
    """

    name: str
    pattern: str
    hint: str
    hint_starts: str = r"\s\S"
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def luhn_value(digit: Column, from_right: Column) -> Column:
        product = digit.cast("int") * (from_right % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    total = aggregate(
        transform(split(reverse(digits), ""), luhn_value), lit(0), lambda a, b: a + b
    )
    return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda part: part.cast("double") <= 255)


# A leftmost match starts where a run of its first characters does, or where the last match ended. Saying so,
# and never giving characters back, keeps the search linear and off the stack on very long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_DIGIT_CHARS = "0123456789"

EMAIL = EntityKind("email", _EMAIL_PATTERN, "@", "@")
IP = EntityKind("ip", _IP_PATTERN, r"[0-9]\.[0-9]++\.", _DIGIT_CHARS, _has_valid_octets)
CARD = EntityKind(
    "card",
    _CARD_PATTERN,
    r"[0-9](?:[ -]?[0-9]){11}",
    _DIGIT_CHARS,
    lambda value: let(_extract_digits(value), _is_card_number),
)
PHONE = EntityKind(
    "phone",
    _PHONE_PATTERN,
    r"\+[0-9]",
    "+",
    lambda value: length(_extract_digits(value)).between(9, 15),
)

KINDS = (EMAIL, IP, CARD, PHONE)


def may_contain_entities(text: Column, kinds: Sequence[EntityKind] = KINDS) -> Column:
    """False for texts that certainly hold none of the kinds, null ones included."""
    starts = "".join(kind.hint_starts for kind in kinds)
    hints = "|".join(f"(?:{kind.hint})" for kind in kinds)
    return coalesce(text.rlike(f"(?=[{starts}])(?:{hints})"), lit(False))


def find_entities(text: Column, kinds: Sequence[EntityKind] = KINDS) -> Column:
    """`start`, `end`, `kind` and `value` of every entity in a text, by start and then in the order of `kinds`.

    Matches of one kind are leftmost and never overlap; those of different kinds may. A match that fails its
    check is dropped, and no part of it is tried again. Positions count code points. A null text is empty.
    """

    def of_kind(precedence: int, kind: EntityKind) -> Column:
        matches = locate_matches(coalesce(text, lit("")), kind.pattern)
        return transform(
            F.filter(matches, lambda match: kind.is_valid(match["value"])),
            lambda match: struct(
                match["start"].alias("start"),
                lit(precedence).alias("precedence"),
                match["end"].alias("end"),
                lit(kind.name).alias("kind"),
                match["value"].alias("value"),
            ),
        )

    return sort_array(
        concat(*[of_kind(precedence, kind) for precedence, kind in enumerate(kinds)])
    )
