"""Small test datasets covering edge cases. All messages and files are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chatsieve.frames import create_local_dataframe
from chatsieve.functions.rules import RuleSet
from chatsieve.functions.vectors import VECTOR_TYPE
from chatsieve.operators.vectorizer import FeatureMatrix

_TEXT = pa.string()
_LONG = pa.int64()
_REAL = pa.float64()
_MESSAGE_COLUMNS = {"id": _LONG, "text": _TEXT, "datetime": pa.timestamp("us", "UTC")}

COLUMNS = {
    "query_log": _MESSAGE_COLUMNS,
    "incoming_queries": _MESSAGE_COLUMNS,
    "log_exports": {"file_name": _TEXT, "content": _TEXT},
    "rule_terms": {"rule_set": _TEXT, "kind": _TEXT, "term": _TEXT},
    "stop_words": {"word": _TEXT},
    "query_types": {
        "query_type": _TEXT,
        "type_name": _TEXT,
        "description": _TEXT,
        "priority": _TEXT,
    },
    "answer_templates": {
        "query_type": _TEXT,
        "response": _TEXT,
        "alternatives": pa.list_(_TEXT),
    },
    "model_features": {"feature_index": _LONG, "feature_name": _TEXT, "idf": _REAL},
    "model_centres": {"cluster_id": _LONG, "feature_index": _LONG, "weight": _REAL},
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
}

RULES = RuleSet(
    delivery=frozenset(
        {
            "коробк",
            "коробка",
            "робк",
            "срок хранения",
            "qr-код",
            "п.в.",
            "экспресс+",
            "жд",
        }
    ),
    operator=frozenset({"дежурн", "живой голос", "\\e[", "a'b"}),
    protected=frozenset({"шкаф завис", "чп"}),
    non_informative=frozenset({"да", "нет", "спасибо", "от души"}),
)
STOP_WORDS = frozenset({"это", "моя", "на"})

TEXTS = [
    None,
    "",
    " ",
    "\N{IDEOGRAPHIC SPACE}\x1f\t",
    "?!",
    "NA",
    "null",
    "ок",
    "да?",
    "!да?",
    "ЧП",
    "чп!",
    "да нет",
    "Спасибо",
    "от души",
    "да от души",
    "Шкаф завис",
    "шкаф завис!",
    "срок хранения",
    "хранения срок",
    "Где моя коробка",
    "где моя коробка?",
    " ГДЕ  моя\N{NO-BREAK SPACE}коробка\N{LINE SEPARATOR}",
    "где\N{ZERO WIDTH SPACE}коробка",
    "коробка коробка коробка",
    "коробка я и коробка на складе",
    "коробка null nan",
    "null nan и коробка",
    'коробка, "мятая"\r\nи\nгрязная\\',
    "#коробка\rмятая",
    "нужен QR-код",
    "нужен qr код",
    "где п.в. и пхвх",
    "тариф экспресс+",
    "нужен живой, голос",
    "позовите дежурного где коробка",
    "позовите дежурного",
    "путь \\E[ и a'b",
    "я вчера весь вечер гулял",
    "а б в г д",
    "е\N{COMBINING DIAERESIS}лка ёлка елка коробка",
    "𝐩𝐢𝐧 包裹 ١٢٣ ½ snake_case 𝐩 жду 🙏",
    "привет мир",
    "это моя коробка это моя полка это моя коробка",
    " ".join(f"слово{n % 150} коробка" for n in range(3000)),
    " ".join(f"слово{n} жду" for n in range(150)),
    *(f"коробка слово{n} слово{n * n % 150} дежурный слово{n % 7}" for n in range(120)),
]

START = datetime(2024, 3, 1, 20, 10, tzinfo=timezone.utc)
_EDGE_CASE_TIMESTAMPS = {
    0: None,
    1: datetime(1970, 1, 1, tzinfo=timezone.utc),
    2: START - timedelta(days=20_000),
}


def make_messages(texts, first_id=0):
    """Build (id, text, datetime) rows, some with null or very old timestamps."""
    return [
        (
            first_id + 3 * n,
            text,
            _EDGE_CASE_TIMESTAMPS.get(n % 11, START + timedelta(minutes=37 * n)),
        )
        for n, text in enumerate(texts)
    ]


_HISTORY = make_messages(
    TEXTS + ["позовите дежурного"] * 60 + TEXTS[:30], first_id=2**40
)
_LOW_ID_MESSAGES = make_messages(["где моя коробка?", "новая коробка"], first_id=-9)
_HIGH_ID_MESSAGES = make_messages(
    TEXTS[:46] + ["новая коробка", "новая полка коробка", "иной вопрос"], first_id=2**62
)

LOG = _HISTORY[::-1] + _HISTORY[15:25] * 3
FEED = _HIGH_ID_MESSAGES + _HIGH_ID_MESSAGES[18:30] + _LOW_ID_MESSAGES + _HISTORY[19:23]

EXPORTS = {
    "null.csv": None,
    "empty.csv": "",
    "blank lines.csv": "\n\r\n\n",
    "header only.csv": "\N{BYTE ORDER MARK}id,text,datetime\r\n",
    "plain+%41.csv": (
        "id,text,datetime\n"
        "1,где коробка,2023-11-01 10:00:00\n"
        '2,"коробка, ""мятая""\r\n\r\nи\nгрязная\\",2023-02-30 10:00:00\n'
        "\n"
        '"3"," где коробка? ","2023-11-01 23:59:59"\n'
        '4,слишком,"много, полей",2023-11-01 10:00:00\n'
        "5,мало полей\n"
        "id,text,datetime\n"
        '9223372036854775808,"NA",01.11.2023 10:00\n'
        "-9223372036854775808,12345,2023-11-1 1:00:00\n"
        " 6,-nan,NaN\n"
        '7.0,"",\n'
        ",,,\n"
        '8,"#коробка\rмятая",2023-11-01 24:00:00\n'
        '9,"""",2023-11-01T10:00:00'
    ),
    "Shuffled.csv": '\N{BYTE ORDER MARK}\r\ndatetime,"id",text\r\n2023-12-01 00:00:00,10,где коробка\r\n\r\n',
    "renamed [1], {a}*.csv": "id,message,datetime\n11,позовите дежурного,\n11,позовите дежурного,\n",
    "вопросы.csv": 'question\n""\n \nnull\nгде, коробка\n"где, коробка"\n',
}

_RULE_ROWS = [
    (rule_set, kind, term)
    for rule_set in ("relevance", "query_type", "query_type")
    for kind, terms in vars(RULES).items()
    for term in sorted(terms)
]

EDGE_CASE_TABLES = {
    "query_log": LOG,
    "incoming_queries": FEED,
    "log_exports": list(EXPORTS.items()),
    "rule_terms": [
        *_RULE_ROWS,
        ("draft", "delivery", "полк"),
        ("draft", "non_informative", "привет"),
    ],
    "stop_words": [(word,) for word in [*sorted(STOP_WORDS), "это"]],
    "query_types": [
        ("delivery_related", "Перевозка", "О коробке, 100%", "high"),
        ("operator_request", "Дежурный", "Зовут человека", "medium"),
        ("long_phrase", "Письмо", "Много слов", "someday"),
        ("retired", "Архив", "Не используется", "high"),
    ],
    "answer_templates": [
        ("delivery_related", "Ищу коробку.", ["Секунду.", "Минуту."]),
        ("long_phrase", "Читаю.", []),
        ("too_short", "Подробнее?", None),
    ],
    # Indices and cluster ids have gaps, clusters 7 and 9 tie, and feature 999 has no name.
    "model_features": [
        (40, "коробка", 1.0),
        (-3, "где", 2.0),
        (2**35, "дежурного", 1.5),
        (7, "позовите дежурного", 3.0),
        (8, "null", 2.5),
        (9, "талон", 4.0),
    ],
    "model_centres": [
        (9, 40, 0.6),
        (9, -3, 0.6),
        (7, 40, 0.6),
        (7, -3, 0.6),
        (2, 2**35, 0.4),
        (2, 7, 0.8),
        (2, 999, 0.1),
        (30, 999, 0.3),
        (31, 9, 0.99),
    ],
    "documents": [
        (n, text, "ru", "web", len(text or "")) for n, text in enumerate(TEXTS[:50] * 2)
    ],
}

EMPTY_TABLES = {
    **EDGE_CASE_TABLES,
    "query_log": [],
    "incoming_queries": [],
    "log_exports": [],
    "documents": [],
}

# Many rows, but no two documents share a term after preprocessing, so the fitted vocabulary is empty.
FEATURELESS_TABLES = {
    **EDGE_CASE_TABLES,
    "query_log": make_messages(["коробка", "дежурный", *["а б в г д"] * 120]),
    "stop_words": [],
}


def sparse_matrix(spark, points):
    """Convert a dense array to a sparse FeatureMatrix, using row indices as ids."""
    rows = [
        (row_id, {"indices": point.nonzero()[0], "values": point[point != 0]})
        for row_id, point in enumerate(points)
    ]
    return FeatureMatrix(
        create_local_dataframe(spark, rows, f"id bigint, vector {VECTOR_TYPE}"),
        *points.shape,
    )


def arrow_table(name, rows):
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write(folder, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), Path(folder, f"{name}.parquet"))
    return str(folder)


def write_uploads(folder, names=tuple(EXPORTS)):
    Path(folder).mkdir(exist_ok=True)
    for name in names:
        Path(folder, name).write_bytes((EXPORTS[name] or "").encode())
    return str(folder)
