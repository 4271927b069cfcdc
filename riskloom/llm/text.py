"""Text helpers shared by the operators: null handling, word splitting and lowercasing."""

import re
import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_PATTERN = re.compile(rb"\s")
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def count_words(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def iter_segments(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Split text at word boundaries so a task never holds all words of a large text at once."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(data, start + size):
        yield data[start : match.start()]
        start = match.start()
    yield data[start:]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes for jobs that run inside this context.

    Spark's default batch size suits narrow rows. With documents, the executor and its Python
    workers each allocate hundreds of megabytes off-heap and retain that memory in later stages.
    """
    previous_size = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_size)
