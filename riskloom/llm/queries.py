"""Queries that run each corpus operator on a full table with the production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import recipe
from riskloom.llm.exact_dedup import find_copies
from riskloom.llm.importance_resampling import resample_by_importance
from riskloom.llm.ngram_model import NgramModel
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.secret_scan import (
    MODEL_KIND,
    PATTERN_KINDS,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from riskloom.llm.simhash import find_near_copies
from riskloom.llm.surrogates import replace_personal_data
from riskloom.llm.tables import read_documents, read_pages, read_quality_labels
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.url_filter import AssociationRules, classify_urls, label_by_host_words

SURROGATE_SECRET = "spark.riskloom.surrogateSecret"

_log = logging.getLogger(__name__)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and its spans, formatted as `kind:start:end`.

    `base_sha256` is a digest of the regex-matched spans only, so it is stable across model refits.
    """
    docs = read_documents(spark, data_dir)
    secrets_df = scan_secrets(
        docs, RandomnessModel.fit(generate_training_samples(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secrets_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(MODEL_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.pack_training_sequences(read_documents(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    quality_df = apply_quality_rules(
        docs, NgramModel.fit(docs, read_quality_labels(spark, data_dir))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    report = recipe.MIXER.report(read_documents(spark, data_dir))
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count.

    The secret is read from the session config `spark.riskloom.surrogateSecret`.
    """
    secret = spark.conf.get(SURROGATE_SECRET, "")
    if not secret:
        _log.warning(
            "%s is not set, so anyone can work the surrogates out", SURROGATE_SECRET
        )
    pseudonymised_df = replace_personal_data(read_documents(spark, data_dir), secret)
    return pseudonymised_df.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), recipe.load_vocabulary(spark)
    )
    return counts.withColumn(
        "over_limit", F.col("n_tokens") > recipe.LONG_DOCUMENT_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = find_near_copies(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the site rule or mined rule that applied."""
    pages = read_pages(spark, data_dir)
    return classify_urls(
        pages, AssociationRules.mine(label_by_host_words(pages)), recipe.SITE_RULES
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether the quality classifier samples it."""
    docs = read_documents(spark, data_dir)
    model = NgramModel.fit(docs, read_quality_labels(spark, data_dir))
    return resample_by_importance(docs, model).select(
        "doc_id", "kept", "log_weight", "gumbel_key"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id retained from each document's exact-duplicate group, ignoring ASCII case."""
    groups = find_copies(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
    FROM documents)
WINDOW same AS (PARTITION BY normal)
"""
