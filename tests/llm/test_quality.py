import math
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.importance_resampling import resample_by_importance
from riskloom.llm.ngram_model import NgramModel, hash_ngrams
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.tables import read_documents, read_quality_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    junk,
    prose,
    split_words,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, is_good boolean"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Return documents (every fifth is low quality) and a model fit with the first half labelled."""
    docs_df = make_documents(
        spark, [(prose if n % 5 else junk)(200, n) for n in range(400)]
    )
    labels_df = make_df(
        spark,
        [(n, n % 5 > 0) for n in range(200)] + [(None, True), (7, None)],
        LABELS_SCHEMA,
    )
    return docs_df, NgramModel.fit(docs_df, labels_df)


def test_quality_rules_query_matches_brute_force(spark, data_dir, sample_texts):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(result_df.select("doc_id", *METRIC_COLUMNS).collect(), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_metrics_for_edge_case_boundary_and_long_texts(spark, mixed):
    def make_number_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        make_number_text(0, 19),
        make_number_text(0, 20),
    ]
    texts += [
        f"{make_number_text(0, 51)} {make_number_text(0, n)}" for n in (7, 8, 9, 10)
    ]
    texts.append(f"{prose(200_000)} {prose(10)}")
    result_df = apply_quality_rules(
        make_documents(spark, texts), mixed[1], min_score=-math.inf
    )
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(result_df.select("doc_id", *METRIC_COLUMNS).collect(), expected)
    assert result_df.filter("kept = base_failed").isEmpty()


@pytest.mark.parametrize("judge", [apply_quality_rules, resample_by_importance])
def test_drops_unlabelled_low_quality_text_and_keeps_prose(mixed, judge):
    kept_rows = judge(*mixed).filter("kept").select("doc_id").collect()
    assert sorted(row.doc_id for row in kept_rows) == [n for n in range(400) if n % 5]


# Disable the minimum-length rule because very short documents are labelled as good.
@pytest.mark.parametrize(
    "judge", [partial(apply_quality_rules, min_words=0), resample_by_importance]
)
def test_accuracy_on_holdout_labels(spark, large_data_dir, judge):
    docs_df = read_documents(spark, large_data_dir)
    labels_df = read_quality_labels(spark, large_data_dir)
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    result_df = judge(docs_df, NgramModel.fit(docs_df, labels_df.filter(~is_holdout)))
    holdout_df = result_df.join(labels_df.filter(is_holdout), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("is_good").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[True] > 0.97 and keep_rates[False] < 0.05


def test_classifier_query_matches_labels(spark, data_dir):
    result_df = queries.importance_sample(spark, data_dir)
    assert result_df.count() == read_documents(spark, data_dir).count()
    labelled_df = result_df.join(read_quality_labels(spark, data_dir), "doc_id")
    assert labelled_df.filter("kept = is_good").count() > 0.98 * labelled_df.count()


def test_log_ratios_match_smoothed_multinomials(spark):
    texts = [prose(30, n) for n in range(40)]
    labels_df = make_df(spark, [(n, True) for n in range(20)], LABELS_SCHEMA)
    model = NgramModel.fit(
        make_documents(spark, texts), labels_df, bucket_bits=6, max_target_documents=4
    )
    target_ids = set(range(20)) - {row.doc_id for row in model.held_out.collect()}
    assert len(target_ids) == 4

    counts = [
        np.bincount(hash_ngrams(text.encode(), 6), minlength=64) for text in texts
    ]
    raw_counts = sum(counts)
    target_counts = sum(counts[doc_id] for doc_id in target_ids)
    assert raw_counts.sum() == 40 * (30 + 29)
    smoothing = 64 / (target_counts.sum() + 64)
    p_target, p_raw = (
        (1 - smoothing) * c / c.sum() + smoothing / 64
        for c in (target_counts, raw_counts)
    )
    assert model.log_ratios == pytest.approx(np.log(p_target / p_raw))


@pytest.mark.parametrize(("k", "n_kept"), [(0, 0), (37, 37), (1000, 400)])
def test_keeps_top_k_gumbel_keys_regardless_of_partitioning(mixed, k, n_kept):
    docs_df, model = mixed
    rows, coalesced_rows = (
        resample_by_importance(df, model, k).collect()
        for df in (docs_df, docs_df.coalesce(1))
    )
    rows.sort(key=lambda row: -row.gumbel_key)
    assert [row.kept for row in rows] == [True] * n_kept + [False] * (400 - n_kept)
    assert_same_rows(rows, coalesced_rows)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1024)
    log_ratios[hash_ngrams(b"heavy", 10)] = math.log(3)
    docs_df = spark.range(40_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'heavy', 'light') text"
    )
    result_df = resample_by_importance(
        docs_df, NgramModel(log_ratios, make_df(spark, [], LABELS_SCHEMA)), k=1000
    )
    assert result_df.filter("kept AND doc_id % 2 = 0").count() == pytest.approx(
        750, abs=50
    )


def test_resampling_without_labels_keeps_all_documents(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, junk(50)])
    rows = resample_by_importance(
        docs_df, NgramModel.fit(docs_df, make_df(spark, [], LABELS_SCHEMA))
    ).collect()
    assert [(row.log_weight, row.kept) for row in rows] == [(0, True)] * docs_df.count()
