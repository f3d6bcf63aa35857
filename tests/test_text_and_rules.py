import random
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F
from chatsieve.frames import create_local_dataframe
from chatsieve.functions import cards, matching, text
from chatsieve.operators import relevance
from chatsieve.operators.messages import with_text_forms
from chatsieve.sources.tables import load_rule_set
from tests import brute
from tests.compare import collect_sorted_rows

# Synthetic queries: (text, removal reason, query type, confidence) under the built-in word lists.
CLASSIFICATION_CASES = [
    ("связь с оператором", "operator_request", "operator_request", 0.85),
    ("где моя посылка", "delivery_related", "delivery_related", 0.9),
    ("ПОЛУЧИТЬ КОД", "delivery_related", "delivery_related", 0.9),
    ("Не работает постамат!", "protected_phrase", "delivery_related", 0.9),
    ("не работает постамат", "protected_phrase", "protected_phrase", 1.0),
    ("продлить срок хранения", "protected_phrase", "protected_phrase", 1.0),
    ("срок хранения", "no_relevant_content", "delivery_related", 0.9),
    ("хранения срок", "no_relevant_content", "delivery_related", 0.9),
    ("спасибо", "exact_greeting", "exact_greeting", 1.0),
    ("большое спасибо", "exact_greeting", "exact_greeting", 1.0),
    ("да нет", "all_non_informative", "all_non_informative", 1.0),
    ("да?", "too_short", "all_non_informative", 1.0),
    ("ок", "too_short", "too_short", 1.0),
    ("?!", "empty_or_not_string", "too_short", 1.0),
    (None, "empty_or_not_string", "too_short", 1.0),
    (
        "соединить с менеджером по доставке",
        "delivery_and_operator",
        "delivery_and_operator",
        0.95,
    ),
    ("я вчера весь вечер гулял", "long_phrase", "long_phrase", 0.6),
    ("я весь вечер гулял!", "no_relevant_content", "no_relevant_content", 0.8),
    ("жду ответа", "no_relevant_content", "delivery_related", 0.9),
    ("да " * 200_000, "all_non_informative", "all_non_informative", 1.0),
    ("да " * 200_000 + "оператор", "operator_request", "operator_request", 0.85),
]


def _make_text_df(spark, texts):
    return create_local_dataframe(
        spark, list(enumerate(texts)), "id bigint, text string"
    )


def test_whitespace_set_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }


def test_text_forms_match_python_for_european_scripts_and_symbols(spark):
    code_points = [*range(0x600), *range(0x2000, 0x2190), *map(ord, text.WHITE_SPACE)]
    texts = [
        f"{c}Яa{c}{c}b {c}"
        for c in map(chr, code_points)
        if unicodedata.category(c) != "Cn"
    ]
    expected = [
        (
            n,
            raw,
            raw.lower().strip(),
            brute.clean(raw),
            tuple(brute.clean(raw).split()),
            8,
            len(raw.split()),
        )
        for n, raw in enumerate(texts)
    ]
    assert collect_sorted_rows(with_text_forms(_make_text_df(spark, texts))) == expected


@pytest.mark.parametrize("seed", range(4))
def test_term_matching_equals_naive_substring_search(spark, seed):
    rng = random.Random(seed)

    def random_string(max_length):
        return "".join(rng.choices("aaя𝐩 .\\E(\n", k=rng.randint(1, max_length)))

    terms = {random_string(4) for _ in range(10 + 20 * seed)}
    texts = [random_string(9) for _ in range(400)]
    matches_df = _make_text_df(spark, texts).select(
        "id",
        matching.equals_any("text", terms).alias("equals"),
        matching.contains_any("text", terms).alias("contains"),
        F.sort_array(matching.find_contained_terms("text", terms)).alias("terms"),
    )
    expected_terms = [
        tuple(sorted(term for term in terms if term in raw)) for raw in texts
    ]
    assert collect_sorted_rows(matches_df) == [
        (n, raw in terms, bool(expected_terms[n]), expected_terms[n])
        for n, raw in enumerate(texts)
    ]
    assert matching.find_redundant_terms(terms) == {
        term for term in terms if any(other in term for other in terms - {term})
    }


def test_card_percentages_round_half_even_to_one_decimal(spark):
    percentages = [0.0, 0.05, 0.15, 0.25, 6.25, 12.35, 18.75, 99.95, 100.0]
    schema = "size bigint, percentage double, keywords string, examples string"
    profile_df = create_local_dataframe(
        spark, [(12345, percentage, "", "") for percentage in percentages], schema
    )
    for percentage, section in profile_df.select(
        "percentage", cards.format_profile_section()
    ).collect():
        assert f"12345 запросов ({percentage:.1f}%)" in section


def test_lowercasing_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        forms_df = with_text_forms(
            create_local_dataframe(spark, [("ГДЕ IPHONE",)], "text string")
        ).select("phrase", "words")
        assert collect_sorted_rows(forms_df) == [("где iphone", ("где", "iphone"))]
    finally:
        locale.setDefault(original_locale)
    assert forms_df.dtypes == [("phrase", "string"), ("words", "array<string>")]


def test_relevance_rules_support_large_word_lists(spark):
    terms_df = spark.range(50_000).selectExpr(
        "'long' AS rule_set",
        "if(id % 2 = 0, 'delivery', 'non_informative') AS kind",
        "concat('ж', id, 'я') AS term",
    )
    queries_df = create_local_dataframe(
        spark,
        [("вот аж49998яя",), ("ж49999я",), ("ж1я ж3я",), ("ж50000я",)],
        "text string",
    )
    annotated_rows = relevance.annotate_relevance(
        queries_df, load_rule_set(terms_df, "long")
    ).collect()
    expected = [
        "delivery_related",
        "exact_greeting",
        "all_non_informative",
        "no_relevant_content",
    ]
    assert [row.removal_reason for row in annotated_rows] == expected
