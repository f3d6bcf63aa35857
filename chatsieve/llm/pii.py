"""Replace personal data by pseudonyms of the same format, with built-in functions only.

A pattern finds candidates, each kind validates its own, and a keyed Feistel network permutes the
valid values of that kind among themselves. A pseudonym is thus valid too and as long as the value.
Equal values get equal pseudonyms in every document, however they are punctuated, and different
values get different ones. No table of values is kept and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.feistel import (
    Key,
    replace_alphanumerics,
    interleave,
    let,
    permute_digits,
    permute_alphanumerics,
    extract_alphanumerics,
)

# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
_BASE_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)

# The length of an IBAN in the countries of Europe. Others are accepted at any possible length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|ME|RS|VA",
    24: "AD|CZ|ES|MD|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|BY|CY|HU|PL",
    29: "UA",
    31: "MT",
}

_PHONE_DIGITS = (8, 15)
_NATIONAL_DIGITS = 10
_UNISSUED_AREA = 666


def _drop_first(symbols: Column, count: Column | int) -> Column:
    return F.slice(symbols, F.lit(count) + 1, F.size(symbols))


def _luhn_check_digit(payload: Column) -> Column:
    def weighted(symbol: Column, place: Column) -> Column:
        product = symbol.cast("int") * (2 - place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    total = F.aggregate(
        F.transform(F.reverse(payload), weighted), F.lit(0), lambda a, b: a + b
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymise_card(value: Column, key: Key) -> Column:
    """A number that passes the Luhn test. Its first digit stays and its check digit is made anew."""
    digits = extract_alphanumerics(value)
    payload = F.slice(digits, 1, F.size(digits) - 1)
    permuted = F.concat(
        F.slice(digits, 1, 1), permute_alphanumerics(_drop_first(payload, 1), key)
    )
    pseudonym = let(
        permuted,
        lambda new: replace_alphanumerics(
            value, F.array_append(new, _luhn_check_digit(new))
        ),
    )
    return F.when(_luhn_check_digit(payload) == F.element_at(digits, -1), pseudonym)


def _pseudonymise_iban(value: Column, key: Key) -> Column:
    """An account number with right check digits, which are made anew. The country stays."""
    symbols = extract_alphanumerics(value)
    country = F.slice(symbols, 1, 2)
    account = _drop_first(symbols, 4)

    def append(remainder: Column, symbol: Column) -> Column:
        return (
            remainder * F.when(symbol <= "9", 10).otherwise(100)
            + F.conv(symbol, 36, 10).cast("int")
        ) % 97

    def completed(number: Column) -> Column:
        check = 98 - F.aggregate(F.concat(number, country), F.lit(0), append) * 100 % 97
        return F.concat(
            country, extract_alphanumerics(F.lpad(check.cast("string"), 2, "0")), number
        )

    pseudonym = replace_alphanumerics(
        value, let(permute_alphanumerics(account, key), completed)
    )
    return F.when(
        F.size(symbols).between(15, 34) & (completed(account) == symbols), pseudonym
    )


def _pseudonymise_phone(value: Column, key: Key) -> Column:
    """A number of a possible length. The last ten digits change, but not the first after a plus."""
    digits = extract_alphanumerics(value)
    country_digits = (
        F.when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    n_fixed = F.greatest(F.size(digits) - _NATIONAL_DIGITS, country_digits)
    permuted = F.concat(
        F.slice(digits, 1, n_fixed),
        permute_alphanumerics(_drop_first(digits, n_fixed), key),
    )
    return F.when(
        F.size(digits).between(*_PHONE_DIGITS), replace_alphanumerics(value, permuted)
    )


def _pseudonymise_ssn(value: Column, key: Key) -> Column:
    """An area of 001 to 899 other than 666, and a group and serial number that are not zero."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    digits = F.array(
        area - 1 - (area > _UNISSUED_AREA).cast("int"), group - 1, serial - 1
    )

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= _UNISSUED_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    valid = area.between(1, 899) & (area != _UNISSUED_AREA) & (group > 0) & (serial > 0)
    return F.when(
        valid, let(permute_digits(digits, F.lit([898, 99, 9999]), key), written)
    )


def _pseudonymise_ip_address(value: Column, key: Key) -> Column:
    """Four numbers up to 255, each of which keeps its number of digits."""

    def by_width(octet: Column, *choices: int) -> Column:
        return (
            F.when(octet < 10, choices[0])
            .when(octet < 100, choices[1])
            .otherwise(choices[2])
        )

    octets = F.split(value, r"\.").cast("array<int>")
    digits = F.transform(octets, lambda octet: octet - by_width(octet, 0, 10, 100))
    radices = F.transform(octets, lambda octet: by_width(octet, 10, 90, 156))
    new = F.zip_with(
        octets,
        permute_digits(digits, radices, key),
        lambda was, now: by_width(was, 0, 10, 100) + now,
    )
    return F.when(
        F.array_max(octets) <= 255, F.array_join(new.cast("array<string>"), ".")
    )


def _pseudonymise_date(value: Column, key: Key, order: str) -> Column:
    """A day of the calendar, whose year, month and day are written in the given order."""
    parts = F.split(value, r"\D")
    date = F.concat_ws("-", *(parts[order.index(field)] for field in "ymd")).try_cast(
        "date"
    )
    first_day = F.lit(_BASE_DATE).cast("date")
    radix = _DAY_RADICES[1]

    def written(new: Column) -> Column:
        fields = F.split(
            F.date_add(first_day, (new[0] * radix + new[1]).cast("int")).cast("string"),
            "-",
        )
        return replace_alphanumerics(
            value,
            extract_alphanumerics(
                F.concat(*(fields["ymd".index(field)] for field in order))
            ),
        )

    def pseudonym(day: Column) -> Column:
        digits = F.array(F.floor(day / radix), day % radix)
        return F.when(
            day.isNotNull(),
            let(permute_digits(digits, F.lit(list(_DAY_RADICES)), key), written),
        )

    return let(F.datediff(date, first_day), pseudonym)


def _pseudonymise_email(value: Column, key: Key) -> Column:
    """The ASCII letters and digits of the mailbox change. The domain stays."""
    mailbox = F.substring_index(value, "@", 1)
    new_mailbox = replace_alphanumerics(
        mailbox, permute_alphanumerics(extract_alphanumerics(mailbox), key)
    )
    return F.concat_ws("@", new_mailbox, F.substring_index(value, "@", -1))


@dataclass(frozen=True)
class _PiiFormat:
    """``replace(value, key)`` is the pseudonym of a match of ``pattern``, or null if it is not valid."""

    kind: str
    pattern: str
    replace: Callable[[Column, Key], Column]


def _build_pii_formats(day_first: bool) -> list[_PiiFormat]:
    year = r"(?:19|20)\d\d"
    octet = r"(?:0|[1-9]\d{0,2})"
    north_american = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}"
    international = r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    ibans = [
        rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    ibans.append(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    )
    card_tail = r"\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
    return [
        _PiiFormat(
            "email",
            r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,63}",
            _pseudonymise_email,
        ),
        _PiiFormat(
            "iban", rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(ibans)})", _pseudonymise_iban
        ),
        _PiiFormat(
            "date",
            year + r"(?:-\d\d-|/\d\d/)\d\d",
            partial(_pseudonymise_date, order="ymd"),
        ),
        _PiiFormat(
            "date", r"\d\d\.\d\d\." + year, partial(_pseudonymise_date, order="dmy")
        ),
        _PiiFormat(
            "date",
            r"\d\d/\d\d/" + year,
            partial(_pseudonymise_date, order="dmy" if day_first else "mdy"),
        ),
        _PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
        _PiiFormat(
            "ip_address",
            rf"(?<!\d\.){octet}(?:\.{octet}){{3}}(?!\.\d)",
            _pseudonymise_ip_address,
        ),
        _PiiFormat("phone", f"{north_american}|{international}", _pseudonymise_phone),
        _PiiFormat(
            "card", rf"(?<!\d\.)[2-6]\d{{3}}(?:{card_tail})", _pseudonymise_card
        ),
    ]


def pseudonymise_text(
    text: Column, secret: str, day_first: bool = False, backwards: bool = False
) -> Column:
    """A struct of the new ``text`` and its ``pseudonyms``: kind and new value, in text order.

    ``backwards`` applies the inverse permutations, which turn pseudonyms into the values again.
    """
    if not secret:
        raise ValueError("A secret is needed to make or undo pseudonyms")
    formats = _build_pii_formats(day_first)
    # A value stands apart from letters and digits, except that a time of day may follow a date.
    candidate = rf"(?<![\p{{L}}\d])(?:{'|'.join(form.pattern for form in formats)})(?=T\d\d:|[^\p{{L}}\d]|\z)"

    def judge(value: Column) -> Column:
        def try_first(otherwise: Column, form: _PiiFormat) -> Column:
            new = form.replace(value, Key(f"{secret}|{form.kind}", backwards))
            verdict = F.struct(F.lit(form.kind).alias("kind"), new.alias("pseudonym"))
            return F.when(value.rlike(f"^(?:{form.pattern})$"), verdict).otherwise(
                otherwise
            )

        return reduce(try_first, reversed(formats), F.lit(None))

    def rewritten(values: Column, verdicts: Column) -> Column:
        fillings = F.zip_with(
            values,
            verdicts,
            lambda value, verdict: F.coalesce(verdict["pseudonym"], value),
        )
        return F.struct(
            F.when(F.size(values) > 0, interleave(F.split(text, candidate), fillings))
            .otherwise(text)
            .alias("text"),
            F.filter(verdicts, lambda verdict: verdict["pseudonym"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(candidate), 0)
    return let(
        found,
        lambda values: let(F.transform(values, judge), partial(rewritten, values)),
    )


def pseudonymise(docs: DataFrame, secret: str, day_first: bool = False) -> DataFrame:
    """The documents with personal data in ``text`` replaced, and the list of their ``pseudonyms``.

    Covered are e-mail addresses, payment cards, IBANs, phone numbers, US social security numbers,
    IPv4 addresses, and dates of 1900 to 2099. ``day_first`` says how to read ``03/04/2020``. What
    fails validation is left as it is, and so are null and empty texts. An input column named
    ``pseudonyms`` is replaced.

    Whoever has ``secret`` can ``restore`` the values. It is part of the query plan, so guard the
    job's logs like the secret itself.
    """
    docs = docs.drop("pseudonyms")
    done = docs.select(
        F.struct("*").alias("row"),
        F.inline(F.array(pseudonymise_text(F.col("text"), secret, day_first))),
    )
    return done.withColumn("row", F.col("row").withField("text", F.col("text"))).select(
        "row.*", "pseudonyms"
    )


def depseudonymise(docs: DataFrame, secret: str, day_first: bool = False) -> DataFrame:
    """Undo ``pseudonymise`` in ``text``, for instance to tell a person which of their data a corpus holds.

    Other columns, and null and empty texts, stay as they are. Every valid value is the pseudonym of
    another, so a wrong ``secret`` or ``day_first`` cannot be noticed: it gives other valid values.
    """
    return docs.withColumn(
        "text",
        pseudonymise_text(F.col("text"), secret, day_first, backwards=True)["text"],
    )
