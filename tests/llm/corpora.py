"""Small test corpora covering edge cases. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "ROW_",
    "bucket",
    "shard",
    "slot",
    "digest",
    "own",
    "preference",
    "fingerprint",
    "leaks",
    "score",
    "ticket",
    "count",
    "piece",
    "length",
    "place",
    "passages",
    "toxic",
    "pseudonyms",
    "a.b",
)


def generate_text(n_words, seed, syllables="ka lo mi ne pu ra so ti vu we zy ba"):
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "a",
    "Two words",
    "two  WORDS\n",
    "T w o w o r d s",
    "Tw o wo rd s   ",
    "12 345 ?!",
    "Ünï ÇÖDÉ straße İstanbul 漢字 かな \U0001f9a9 \U0001d429\U0001d422 e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} \x85 \x1c  \N{IDEOGRAPHIC SPACE}x \x00 nul",
    "it's <s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|> ▁ ▁▁a",
    "line\n\n  indented\r\n\tend é\n é  é ",
    " " * 300 + "x",
    "z" * 30_000,
    "spam " * 5000,
    "spam " * 40,
    generate_text(120_000, 1),
    generate_text(120_000, 1)[:-9] + " changed",
    generate_text(300, 2),
    generate_text(300, 2).upper(),
    generate_text(40, 3)
    + "\n"
    + generate_text(150, 2)
    + " "
    + generate_text(40, 4)
    + " "
    + generate_text(20, 2),
]

EDGE_CASE_ROWS = [
    *((7 * n - 20, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(500, generate_text(60, 5))] * 3,
    (501, generate_text(60, 6)),
    (501, generate_text(30, 6) + " " + generate_text(30, 7)),
    (2**62, generate_text(30, 7)),
    (None, generate_text(60, 5)),
    (None, generate_text(60, 8)),
    (None, None),
    *((1000 + n, generate_text(25, 9)) for n in range(150)),
]


def documents(spark, rows, partitions=3):
    """Build a repartitioned DataFrame of ``(doc_id, text)`` rows, adding null and name-conflicting columns."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    conflicting_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    null_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit(None).cast("string"),
    }
    return docs.withColumns(
        {
            **null_cols,
            **conflicting_cols,
            "tags": F.create_map(F.lit("k"), F.col("doc_id")),
        }
    )


def row_counts(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_texts(data_dir, table="documents"):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def nulls_last_key(doc_id):
    """Return a sort key that orders null ids last."""
    return (doc_id is None, doc_id or 0)
