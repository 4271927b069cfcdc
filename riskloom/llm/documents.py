"""Helpers for keying, filtering and sampling documents.

Operators compute filter decisions on narrow tables without the text column. These are joined back
to the documents on `doc_key`, which distinguishes documents even if ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, uniform
from riskloom.llm.text import text_or_empty
from riskloom.operators.joins import Lookup


def doc_key() -> Column:
    """Build a non-null join key that is equal for rows with the same id and text."""
    return F.concat_ws(":", "doc_id", F.sha2(text_or_empty(), 256)).alias("doc_key")


def filter_documents(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `decisions`, a report keyed by `doc_key`.

    If `once` is set, also deduplicate by id and text. The lookup contains only the keys to drop or
    deduplicate, so the join does not shuffle the texts if the lookup is small enough to broadcast.
    """
    needs_dedup = (F.col("count") > 1) & F.lit(once)
    lookup = Lookup.computed(
        decisions.groupBy("doc_key", "kept")
        .count()
        .filter(~F.col("kept") | needs_dedup),
        ["doc_key"],
    )
    keyed = docs.select(doc_key(), F.col("doc_id"), F.struct("*").alias("document"))
    joined = lookup.join(keyed, keys_from=decisions)
    result = joined.filter(F.col("kept").isNull()).select("document")
    if not lookup.table.filter("kept").isEmpty():
        canonical = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
            "document"
        )
        result = result.union(
            joined.filter("kept").groupBy("doc_key").agg(canonical).select("document")
        )
    return result.select("document.*")


def bounded_sample(
    df: DataFrame, max_rows: int, namespace: str, *key_cols: str
) -> DataFrame:
    """Deterministically sample up to `max_rows` rows, taking the lowest key-derived random values.

    Rows with values well above the expected cutoff are filtered first to keep the final sort small.
    """
    random_value = uniform(namespace, DEFAULT_SEED, *key_cols)
    threshold = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(random_value < threshold)
        .orderBy(random_value, *key_cols)
        .limit(max_rows)
    )
