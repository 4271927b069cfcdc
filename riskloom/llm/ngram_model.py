"""Multinomial models over hashed n-grams for the target (trusted text) and the raw corpus.

Their log-likelihood ratio measures how much more a text resembles the trusted documents than the
corpus as a whole (Xie et al., 2023). Labels are a DataFrame of `doc_id` and `is_good`.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_below
from riskloom.llm.documents import bounded_sample
from riskloom.llm.skew import salted_shuffle_join
from riskloom.llm.text import iter_segments, small_batches, text_bytes
from riskloom.runtime import materialize

DEFAULT_BUCKET_BITS = 16
DEFAULT_MAX_TARGET_DOCUMENTS = 200_000

# Matches runs of alphanumerics (any non-ASCII byte counts as a letter) or runs of symbols.
_TOKEN_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
# Sentinel hash for a token equal to the previous one, so all consecutive repeats share a feature.
_REPEAT_HASH = zlib.crc32(b" ")
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PSEUDO_COUNT = 1.0
# Half of the good documents go into the target set, so each held-out one counts twice.
_HELD_OUT_WEIGHT = 2
_NEAR_BEST_RATIO = 0.98


@dataclass(frozen=True)
class NgramModel:
    """Holds the log ratio of target probability to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray
    # Labels of the documents that were not used to fit the target model.
    held_out: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        bucket_bits: int = DEFAULT_BUCKET_BITS,
        max_target_documents: int = DEFAULT_MAX_TARGET_DOCUMENTS,
    ) -> "NgramModel":
        """Count unigrams and bigrams for the full corpus and the target set in a single pass.

        The target set is a random half of the good documents, capped at `max_target_documents` to
        bound the broadcast of their ids. Null labels are ignored, and a document with conflicting
        labels is treated as not good. If there is no target text, all log ratios are 0.
        """
        valid_labels = labels.select("doc_id", "is_good").dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.every("is_good").alias("is_good")
        )
        is_sampled = (
            random_below(_HELD_OUT_WEIGHT, "target half", DEFAULT_SEED, "doc_id") == 0
        )
        sampled_df = valid_labels.filter(F.col("is_good") & is_sampled)
        target_df = F.broadcast(
            materialize(
                bounded_sample(sampled_df, max_target_documents, "target", "doc_id")
            )
        )
        count_ngrams = partial(_count_ngrams, bucket_bits=bucket_bits)
        bucket_counts = (
            docs.select("doc_id", text_bytes().alias("data"))
            .join(target_df, "doc_id", "left")
            .select("data", F.col("is_good").isNotNull().alias("is_target"))
            .mapInArrow(count_ngrams, "bucket bigint, other bigint, target bigint")
            .groupBy("bucket")
            .agg(F.sum("other").alias("other"), F.sum("target").alias("target"))
        )
        with small_batches(docs.sparkSession):
            totals = bucket_counts.toArrow()
        other_counts, target_counts = np.zeros((2, 1 << bucket_bits))
        other_counts[totals["bucket"].to_numpy()] = totals["other"].to_numpy()
        target_counts[totals["bucket"].to_numpy()] = totals["target"].to_numpy()
        log_ratios = _log_ratios(target_counts, target_counts + other_counts)
        return cls(log_ratios, valid_labels.join(target_df, "doc_id", "left_anti"))

    def score(self) -> Column:
        """Return a struct of each document's total `log_ratio` and its n-gram count, `n_grams`."""
        log_ratios = self.log_ratios
        bucket_bits = len(self.log_ratios).bit_length() - 1

        @F.arrow_udf("log_ratio double, n_grams bigint")
        def likelihood_ratio(texts: pa.Array) -> pa.Array:
            features = (hash_ngrams(text.as_py(), bucket_bits) for text in texts)
            scores = [(log_ratios[buckets].sum(), len(buckets)) for buckets in features]
            return pa.array(
                scores, pa.struct({"log_ratio": pa.float64(), "n_grams": pa.int64()})
            )

        return likelihood_ratio(text_bytes())

    def best_threshold(
        self, scored_df: DataFrame, score_col: str, bin_width: float
    ) -> float:
        """Return the threshold that best separates good from bad documents in the held-out set.

        Scores are counted in bins of `bin_width`. The median of the near-optimal thresholds is
        chosen, to leave a margin on both sides. Returns -inf, so that every score passes, if no
        threshold has a positive gain or the labels do not include both classes.
        """
        binned_df = scored_df.select(
            "doc_id", F.floor(F.col(score_col) / bin_width).alias("bin")
        )
        bins = (
            salted_shuffle_join(binned_df, self.held_out, ["doc_id"])
            .groupBy("is_good", "bin")
            .count()
        )
        bins = bins.collect()
        if len({is_good for is_good, _, _ in bins}) < 2:
            return -math.inf
        min_bin = min(row.bin for row in bins)
        max_bin = max(row.bin for row in bins)
        counts = np.zeros((2, max_bin - min_bin + 1))
        for is_good, bin_id, count in bins:
            counts[int(is_good), bin_id - min_bin] = count
        gain = np.cumsum(counts[0] - _HELD_OUT_WEIGHT * counts[1])
        if gain.max() <= 0:
            return -math.inf
        best_indices = np.flatnonzero(gain >= _NEAR_BEST_RATIO * gain.max())
        return float(min_bin + best_indices[len(best_indices) // 2] + 1) * bin_width


def hash_ngrams(data: bytes, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in a UTF-8 encoded text."""
    hashes = [
        np.fromiter(map(zlib.crc32, _TOKEN_PATTERN.findall(segment)), "u8")
        for segment in iter_segments(data)
    ]
    tokens = np.concatenate(hashes)
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_HASH
    ngrams = np.concatenate([tokens, tokens[:-1] << 32 | tokens[1:]])
    return (ngrams * _HASH_MULTIPLIER >> (64 - bucket_bits)).view(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    other_counts, target_counts = np.zeros((2, 1 << bucket_bits), np.int64)
    for batch in batches:
        for text, is_target in zip(
            batch["data"], batch["is_target"].to_pylist(), strict=True
        ):
            np.add.at(
                target_counts if is_target else other_counts,
                hash_ngrams(text.as_py(), bucket_bits),
                1,
            )
    buckets = np.flatnonzero(other_counts + target_counts)
    yield pa.record_batch(
        {
            "bucket": buckets,
            "other": other_counts[buckets],
            "target": target_counts[buckets],
        }
    )


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log probability ratio for each bucket.

    Both models get the same uniform smoothing, so an n-gram that is rare in both scores near 0.
    """
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(target_counts + _PSEUDO_COUNT) - np.log(
        expected_counts + _PSEUDO_COUNT
    )
