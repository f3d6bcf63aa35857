"""Format per-query results as text cards for support agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.functions.scalars import lookup

# User-facing strings and card templates.
EMPTY_QUERY = "Пустой запрос"
TYPE_DETAILS = {
    "protected_phrase": "Известная релевантная фраза",
    "too_short": "Запрос слишком короткий",
    "exact_greeting": "Простое приветствие",
    "all_non_informative": "Не содержит полезной информации",
    "delivery_and_operator": "Обнаружены ключевые слова: доставка + оператор",
    "delivery_related": "Обнаружены ключевые слова: доставка",
    "operator_request": "Обнаружены ключевые слова: оператор",
    "long_phrase": "Длинный запрос, может быть релевантным",
    "no_relevant_content": "Не обнаружено релевантных ключевых слов",
}
PRIORITY_MARKERS = {"high": "[!!!]", "medium": "[!!]", "low": "[!]"}
_SEPARATOR = "=" * 60
_TITLE = "РЕЗУЛЬТАТ КЛАССИФИКАЦИИ"
_ERROR_LINE = "[ОШИБКА] %s"
_TYPE_LINES = """\
Тип запроса: %s
Категория: %s
Релевантность: %s
Приоритет: %s %s
Уверенность: %s%%
Описание: %s
Детали: %s"""
_CLUSTER_LINES = """\
Запрос: %s
Кластер: %s
Уверенность: %s%%"""
_PROFILE_LINES = """
Информация о кластере:
  Размер: %s запросов (%s%%)
  Ключевые слова: %s
  Примеры: %s"""


def _format_card(*sections: Column) -> Column:
    return F.concat_ws(
        "\n",
        F.lit(f"{_SEPARATOR}\n{_TITLE}\n{_SEPARATOR}"),
        *sections,
        F.lit(_SEPARATOR),
    )


def _confidence_pct() -> Column:
    return F.format_number(F.col("confidence") * 100, 1)


def format_type_card() -> Column:
    """Format the card for a classified query. The row must include its catalogue columns."""
    return _format_card(
        F.format_string(
            _TYPE_LINES,
            "type_name",
            "query_type",
            F.when(F.col("is_relevant"), "[RELEVANT]").otherwise("[NOT RELEVANT]"),
            F.coalesce(
                lookup("priority", PRIORITY_MARKERS), F.lit(PRIORITY_MARKERS["low"])
            ),
            F.upper("priority"),
            _confidence_pct(),
            "description",
            F.when(F.col("is_empty"), EMPTY_QUERY).otherwise(
                lookup("query_type", TYPE_DETAILS)
            ),
        )
    )


def format_profile_section() -> Column:
    """Format a cluster profile row as a section of the cluster card."""
    return F.format_string(
        _PROFILE_LINES, "size", F.format_number("percentage", 1), "keywords", "examples"
    )


def format_cluster_card(profile_section: Column) -> Column:
    """Format the card for a cluster prediction, omitting ``profile_section`` if it is null."""
    prediction = F.format_string(
        _CLUSTER_LINES, "query_cleaned", "cluster_id", _confidence_pct()
    )
    return F.when(
        F.isnull("error"), _format_card(prediction, profile_section)
    ).otherwise(F.format_string(_ERROR_LINE, "error"))
