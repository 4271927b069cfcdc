"""Deterministic quality rules: limits on length and repetition, and a likelihood threshold."""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import doc_key
from riskloom.llm.ngram_model import NgramModel
from riskloom.llm.spans import let
from riskloom.llm.text import WORD_PATTERN, iter_segments, text_bytes, text_or_empty
from riskloom.runtime import materialize

DEFAULT_MIN_WORDS = 20
DEFAULT_MAX_REPEAT_PERCENT = 30
DEFAULT_REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SCORE_STEP = 0.005


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    min_score: float | None = None,
    min_words: int = DEFAULT_MIN_WORDS,
    max_repeat_percent: int = DEFAULT_MAX_REPEAT_PERCENT,
    repeat_window: int = DEFAULT_REPEAT_WINDOW,
) -> DataFrame:
    """Compute quality metrics for each document and flag the documents that pass.

    Returns one row per input row, with `doc_id`, `doc_key` and:

    - `n_words`, `word_chars` and `n_symbols`;
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: number of words covered by a repeated n-gram of `repeat_window` words;
    - `base_failed`: whether the document has too few words or too many repeated words;
    - `score`: the model's log-likelihood ratio per n-gram;
    - `kept`: true unless `base_failed` is set or the score is below `min_score`, which defaults to
      the model's best threshold.

    Null or empty text gets 0 for every metric and fails. A score equal to the threshold passes.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
    metrics_df = materialize(
        docs.select(
            "doc_id",
            doc_key(),
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _repeated_word_count(repeat_window).alias("n_repeat_words"),
            model.score().alias("ratio"),
        ).select(
            "doc_id",
            "doc_key",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            (F.col("ratio.log_ratio") / F.greatest("ratio.n_grams", F.lit(1))).alias(
                "score"
            ),
        )
    )
    if min_score is None:
        min_score = model.best_threshold(metrics_df, "score", _SCORE_STEP)
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    fails_base_rules = (F.col("n_words") < min_words) | is_repetitive
    passes_all_rules = ~fails_base_rules & (F.col("score") >= min_score)
    return metrics_df.withColumns(
        {"base_failed": fails_base_rules, "kept": passes_all_rules}
    )


def _repeated_word_count(ngram_size: int) -> Column:
    @F.arrow_udf("bigint")
    def count_repeated_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_count_repeated_words(text.as_py(), ngram_size) for text in texts],
            pa.int64(),
        )

    return count_repeated_words(text_bytes())


def _count_repeated_words(data: bytes, ngram_size: int) -> int:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram gets a collision-free id, built from the ids of two shorter n-grams.
    """
    word_ids, positions = {}, count()
    encoded_segments = (
        map(word_ids.setdefault, segment.split(), positions)
        for segment in iter_segments(data)
    )
    ngram_ids = np.concatenate(
        [np.fromiter(segment, np.int64) for segment in encoded_segments]
    )
    if len(ngram_ids) <= ngram_size:
        return 0
    length = 1
    while length < ngram_size:
        step = min(length, ngram_size - length)
        ngram_ids, uniques = pd.factorize(ngram_ids[:-step] << 32 | ngram_ids[step:])
        if len(uniques) == len(ngram_ids):
            return 0
        length += step
    is_repeat_start = np.bincount(ngram_ids)[ngram_ids] > 1
    return np.count_nonzero(np.convolve(is_repeat_start, np.ones(ngram_size)))
