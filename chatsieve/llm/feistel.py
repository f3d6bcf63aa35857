"""A keyed, format-preserving permutation, as a column expression of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10

_ALPHANUMERIC_PATTERN = "[A-Za-z0-9]"


class Key(NamedTuple):
    """Chooses one permutation or, if ``backwards``, its inverse."""

    secret: str
    backwards: bool = False


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute_digits(digits: Column, radices: Column, key: Key) -> Column:
    """Map an array of digits, each below its radix, one-to-one to another such array.

    The even and the odd places are the two halves of an alternating Feistel network. Each round
    shifts the digits of one half by amounts drawn from the SHA-256 of the key and the other half.
    The inverse takes the same shifts back, the last one first.
    """

    def one_round(state: Column, number: Column, bases: Column) -> Column:
        def moves(place: Column) -> Column:
            return (place + number) % 2 == 0

        def shifted(digit: Column, place: Column, digest: Column) -> Column:
            shift = F.when(
                moves(place), F.pmod(F.xxhash64(digest, place), bases[place])
            ).otherwise(0)
            return F.pmod(
                digit - shift if key.backwards else digit + shift, bases[place]
            )

        resting = F.filter(state, lambda _, place: ~moves(place))
        message = F.concat_ws(
            "|",
            F.lit(key.secret),
            *(part.cast("string") for part in (bases, number, resting)),
        )
        return let(
            F.sha2(message, 256),
            lambda digest: F.transform(state, lambda d, i: shifted(d, i, digest)),
        )

    first, last = (ROUNDS, 1) if key.backwards else (1, ROUNDS)
    rounds = F.sequence(F.lit(first), F.lit(last))
    start = digits.cast("array<long>")
    return let(
        radices,
        lambda bases: F.aggregate(
            rounds, start, lambda state, n: one_round(state, n, bases)
        ),
    )


def extract_alphanumerics(value: Column) -> Column:
    """The ASCII letters and digits of a string, as an array."""
    return F.regexp_extract_all(value, F.lit(_ALPHANUMERIC_PATTERN), 0)


def permute_alphanumerics(symbols: Column, key: Key) -> Column:
    """Map digits to digits and letters to letters. Case is kept and does not affect the mapping."""

    def origin(symbol: Column) -> Column:
        return (
            F.when(symbol <= "9", ord("0"))
            .when(symbol <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    def permuted(old: Column) -> Column:
        digits = F.transform(old, lambda symbol: F.ascii(symbol) - origin(symbol))
        radices = F.transform(
            old, lambda symbol: F.when(symbol <= "9", 10).otherwise(26)
        )
        return F.zip_with(
            old,
            permute_digits(digits, radices, key),
            lambda was, now: F.char(origin(was) + now),
        )

    return let(symbols, permuted)


def interleave(gaps: Column, fillings: Column) -> Column:
    """Join the first gap, the first filling, the second gap and so on into one string."""
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)),
        "",
    )


def replace_alphanumerics(value: Column, symbols: Column) -> Column:
    """``value`` with its letters and digits replaced by ``symbols`` and all else left in place."""
    return interleave(F.split(value, _ALPHANUMERIC_PATTERN), symbols)
