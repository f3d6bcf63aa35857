"""All addresses, numbers and secrets in this module are synthetic or standard published test values."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.llm import pii, queries
from chatsieve.llm.feistel import Key, permute_digits
from tests.llm.corpora import EDGE_CASE_ROWS, read_texts, row_counts

SECRET = "made up for the test"

VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
        "SA0380000000608010167519",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "(202) 555-0143",
        "202.555.0143",
        "+12025550143",
        "+44 20 7946 0958",
    ],
    "social_security": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "ip_address": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "2024/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": [
        "Jo.Doe+7@mail.example.com",
        "jo.doe+7@mail.example.com",
        "zoë_k@example.org",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "41111111111111110000",
    "x4111111111111111",
    "0.4111111111111111",
    "GB83WEST12345698765432",
    "666-05-1120",
    "078-00-1120",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "2024-13-01",
    "1899-12-31",
    "version 2.0.",
    "a@b",
]


def _run(spark, texts, secret=SECRET, **options):
    docs = create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )
    return sorted(pii.pseudonymise(docs, secret, **options).collect())


def _format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def _digits(text):
    return re.sub(r"\D", "", text)


def _passes_luhn(number):
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(_digits(number)))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [
        (pii_type, value)
        for pii_type, examples in VALID_PII.items()
        for value in examples
    ]
    rows = _run(spark, [f"«{value}», or {value} AND {value}." for _, value in values])
    pseudonyms_by_type = {pii_type: [] for pii_type in VALID_PII}
    for (pii_type, value), row in zip(values, rows):
        pseudonym = row.pseudonyms[0].pseudonym
        assert (row.text, row.pseudonyms) == (
            f"«{pseudonym}», or {pseudonym} AND {pseudonym}.",
            [(pii_type, pseudonym)] * 3,
        )
        assert pseudonym != value and _format_mask(pseudonym) == _format_mask(value)
        pseudonyms_by_type[pii_type].append(pseudonym)
    return pseudonyms_by_type


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(map(_passes_luhn, pseudonyms["card"]))
    for iban in (value.replace(" ", "") for value in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        re.match(r"(?!000|666|9)...-(?!00)..-(?!0000)", value)
        for value in pseudonyms["social_security"]
    )
    assert all(
        int(octet) < 256
        for value in pseudonyms["ip_address"]
        for octet in value.split(".")
    )
    assert pseudonyms["phone"][-1].startswith("+44 ") and pseudonyms["email"][
        0
    ].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y/%m/%d")
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    assert len({_digits(value) for value in pseudonyms["card"][:3]}) == 1
    assert len({_digits(value)[-10:] for value in pseudonyms["phone"][:4]}) == 1
    assert pseudonyms["iban"][1].replace(" ", "") == pseudonyms["iban"][0]
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]


def test_invalid_values_are_unchanged(spark):
    assert [row[1:] for row in _run(spark, INVALID_PII)] == [
        (text, []) for text in INVALID_PII
    ]


def test_date_mapping_is_one_to_one_and_depends_on_secret(spark, pseudonyms):
    days = [date(2024, 2, 29) + timedelta(n) for n in range(1500)]
    text = " ".join(f"{day:%d/%m/%Y}T10:00" for day in days)
    [row] = _run(spark, [text], secret="another made-up one", day_first=True)
    mapped = [
        datetime.strptime(value, "%d/%m/%YT10:00").date() for value in row.text.split()
    ]
    assert (
        len(set(mapped)) == len(row.pseudonyms) == len(days)
        and str(mapped[0]) != pseudonyms["date"][0]
    )
    assert 1900 <= min(mapped).year < 1910 and 2090 < max(mapped).year <= 2099


@pytest.mark.parametrize("radices", [[7], [10, 10], [3, 26, 5]])
def test_feistel_network_permutes_full_domain_and_is_invertible(spark, radices):
    size, digits = 1, []
    for radix in radices:
        digits.append(F.expr(f"id div {size} % {radix}"))
        size *= radix
    domain = spark.range(size).select(F.array(*digits).alias("old"))
    mapped = domain.withColumn(
        "new", permute_digits(F.col("old"), F.lit(radices), Key(SECRET))
    )
    inverted = mapped.withColumn(
        "back",
        permute_digits(F.col("new"), F.lit(radices), Key(SECRET, backwards=True)),
    )
    original, permuted, restored = zip(*inverted.collect())
    assert sorted(original) == sorted(permuted) and restored == original


def test_depseudonymise_restores_original_texts(spark, medium_dir):
    examples = [value for values in VALID_PII.values() for value in values]
    texts = [
        *examples,
        "; ".join(examples + INVALID_PII),
        None,
        "",
        *(text for _, text in read_texts(medium_dir)),
    ]
    pseudonymised = [row[:2] for row in _run(spark, texts)]
    restored = pii.depseudonymise(
        create_local_dataframe(spark, pseudonymised, "doc_id long, text string"), SECRET
    )
    assert sorted(restored.collect()) == list(enumerate(texts)) != pseudonymised


def test_replaces_all_valid_pii_in_generated_documents(spark, medium_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+(?:\.\d+){3}|\+1 \(\d{3}\) \d{3}-\d{4}"
    )
    rows = sorted(queries.pseudonymised_documents(spark, medium_dir).collect())
    replacements = set()
    for (_, text), row in zip(sorted(read_texts(medium_dir)), rows, strict=True):
        pairs = list(zip(pii_pattern.findall(text), pii_pattern.findall(row.text)))
        valid_pairs = [
            (old, new) for old, new in pairs if not old.isdigit() or _passes_luhn(old)
        ]
        assert pii_pattern.split(text) == pii_pattern.split(
            row.text
        ) and row.n_replaced == len(valid_pairs)
        assert valid_pairs == [(old, new) for old, new in pairs if old != new]
        replacements.update(valid_pairs)
    old, new = map(set, zip(*replacements))
    assert len(old) == len(new) == len(replacements) and not old & new


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(
    odd_docs, no_docs, plan_of
):
    result = pii.pseudonymise(odd_docs, SECRET)
    assert sorted(result.columns) == sorted(odd_docs.columns)
    assert row_counts(result, "doc_id", "text", "row", F.size("pseudonyms")) == Counter(
        (*row, "row", 0) for row in EDGE_CASE_ROWS
    )
    assert not re.search("Python|Arrow|Exchange", plan_of(result))
    assert pii.pseudonymise(no_docs, SECRET).collect() == []
    with pytest.raises(ValueError, match="secret"):
        pii.pseudonymise(odd_docs, "")
