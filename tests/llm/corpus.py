"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Edge cases covering nulls, whitespace, casing, Unicode, special tokens and duplicate lines.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "one two",
    "Één twee drie İstanbul ΟΔΟΣ",
    "één twee drie i̇stanbul οδος",
    "no\u00a0break\u2003em\x1fspace\x85here",
    "😀 a😀😀b 漢字かな e\u0301 \x00",
    "it's <|endoftext|> we'll<|startoftext|>x <|ENDOFTEXT|> 12345",
    "same line\nsame line\n\n \n \nsame line\r\nother",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc_key",
        "document",
        "kept",
        "count",
        "size",
        "copies",
        "rank",
        "draw",
        "data",
        "name",
    ),
    *(
        "fingerprint",
        "ratio",
        "score",
        "is_good",
        "pattern",
        "start",
        "_salt",
        "odd.name here",
    ),
)

_SYLLABLES = "ka lo mi ten sur ba ve nor pi da ru sel on ti ma".split()


def prose(n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def junk(n_words, seed=0):
    """Generate low-quality text by corrupting prose in one of three ways, chosen by `seed`."""
    words = prose(n_words, seed).split()
    repeated_words = [word for word in words[: n_words // 10] for _ in range(10)]
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(repeated_words)][
        seed % 3
    ]


def make_df(spark, rows, columns):
    return create_small_dataframe(spark, rows, StructType.fromDDL(columns))


def make_documents(spark, rows):
    """Create a documents DataFrame from texts (given sequential IDs) or (id, text[, source])."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_df(spark, [(*row, "web")[:3] for row in records], DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs_df):
    return docs_df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
