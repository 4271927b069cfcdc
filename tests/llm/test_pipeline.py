"""Tests for the corpus pipeline and edge-case handling in every operator and stage."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from riskloom.llm import recipe
from riskloom.llm.exact_dedup import find_copies
from riskloom.llm.importance_resampling import resample_by_importance
from riskloom.llm.ngram_model import NgramModel
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from riskloom.llm.simhash import find_near_copies
from riskloom.llm.skew import salted_shuffle_join
from riskloom.llm.surrogates import replace_personal_data
from riskloom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import compute_max_partition_fraction

# The email address is synthetic.
EDGE_CASE_ROWS = [
    *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10**6)),
    *[(None, None, None), (None, prose(30), None), (-1, "write to a.b@example.com", "")]
    * 2,
    (-1, prose(1500), "web"),
]


def with_ngram_model(judge, docs_df):
    labels_df = docs_df.selectExpr("doc_id", "nullif(doc_id % 3, 2) = 0 AS is_good")
    return judge(docs_df, NgramModel.fit(docs_df, labels_df))


REPORTS = {
    "secrets": lambda df: scan_secrets(
        df, RandomnessModel.fit(generate_training_samples(df))
    ),
    "rules": partial(with_ngram_model, apply_quality_rules),
    "classifier": partial(with_ngram_model, resample_by_importance),
    "mix": recipe.MIXER.report,
    "surrogates": partial(replace_personal_data, secret="made up"),
    "tokens": lambda df: count_tokens(
        df, recipe.load_vocabulary(df.sparkSession), 1000
    ),
    "near copies": find_near_copies,
    "copies": find_copies,
}


@pytest.fixture(scope="module")
def odd(spark):
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row_and_handles_empty_input(odd, name):
    report_df = REPORTS[name](odd)
    empty_df = REPORTS[name](odd.limit(0))
    assert Counter(row.doc_id for row in report_df.collect()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert empty_df.dtypes == report_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_passes_edge_case_rows_through_unchanged(
    spark, small_data_dir, odd, name, stage
):
    result_df, empty_df = (
        stage(spark, docs_df, small_data_dir) for docs_df in (odd, odd.limit(0))
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == odd.dtypes and set() < set(
            result_df.collect()
        ) <= set(odd.collect())


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [(n, (prose if n % 5 else junk)(300, n), "abc"[n % 3]) for n in range(150)]
    long_text = prose(40_000, 1000)
    rows += [
        (200, rows[1][1].capitalize(), "a"),
        (201, long_text, "a"),
        (202, long_text + " ka", "a"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make_df(
        spark, [(n, int(n % 5 > 0)) for n in range(90)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    chunks_df = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(
            row.doc_id for row in spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        )
        for name, _ in corpus_pipeline.STAGES
    )
    assert filtered == Counter([n for n in range(150) if n % 5] + [200, 201, 202])
    assert filtered - exact_deduped == Counter(
        [1]
    ) and exact_deduped - near_deduped == Counter([202])
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in chunks_df.filter("start = 0").collect()) == mixed
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) key")
    joined_df = salted_shuffle_join(
        skewed_df, skewed_df.select("key").distinct(), ["key"]
    )
    assert (
        joined_df.count() == 6000 and compute_max_partition_fraction(joined_df) < 0.25
    )
