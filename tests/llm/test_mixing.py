from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from riskloom.llm import queries, recipe
from riskloom.llm.mixing import SourceMixer, weights_by_name
from tests.llm.corpus import make_documents, prose, split_words
from tests.support import assert_same_rows


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(report):
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        rows = rows_by_source[name]
        assert all(
            (r.source_size, r.target) == (sizes[name], pytest.approx(target))
            for r in rows
        )
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
        assert all(0 <= r.copies - target // sizes[name] <= 1 for r in rows if r.size)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_source_mix_query_meets_all_targets(spark, data_dir, sample_texts):
    report = queries.source_mix(spark, data_dir).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()}
    assert {row.doc_id: row.size for row in report} == sizes
    assert_meets_targets(report)


def test_mix_weights_edge_case_sources_in_code_point_order_and_is_deterministic(
    spark, any_size
):
    sources = [None, "", "=", "Z", "a", "\uffff", "😀", "a", "a"]
    rows = [(n, prose(n % 23, n), sources[n % 9]) for n in range(400)]
    docs_df = make_documents(
        spark, [*rows, (None, None, "wordless"), (None, prose(3000), "Z")]
    )
    report = recipe.MIXER.report(docs_df).collect()
    assert_meets_targets(report)
    mixed_rows = (
        recipe.MIXER.mix(docs_df.repartition(3)).select("doc_id", "source").collect()
    )
    assert_same_rows(
        mixed_rows, [(r.doc_id, r.source) for r in report for _ in range(r.copies)]
    )


def test_inclusion_probability_is_proportional_to_size(spark):
    docs_df = spark.range(6000).selectExpr(
        "id doc_id", "repeat('w ', if(id % 2 = 0, 1, 4)) text", "'only' source"
    )
    mixer = SourceMixer(weights_by_name({"only": 1}), total_share=1.34, size_power=1)
    sampled_by_size = Counter(
        row.size for row in mixer.report(docs_df).filter("copies = 2").collect()
    )
    assert [sampled_by_size[1] / 3000, sampled_by_size[4] / 3000] == pytest.approx(
        [0.1, 0.4], abs=0.02
    )


def test_short_documents_fill_budget_when_large_document_straddles_cutoff(spark):
    docs_df = spark.range(30 * 205).selectExpr(
        "id doc_id",
        "repeat('w ', if(id < 30 * 5, 1000, 50)) text",
        "string(id % 30) source",
    )
    mixer = SourceMixer(weights_by_name({}, default=1), total_share=1.45)
    totals = mixer.report(docs_df).groupBy("source", "target").sum("taken").collect()
    assert len(totals) == 30
    assert all(abs(sampled_size - target) <= 50 for _, target, sampled_size in totals)


def test_duplicate_rows_are_sampled_together_and_unweighted_sources_are_dropped(spark):
    rows = [(n, prose(5, n), "wanted" if n < 40 else None) for n in range(50)] * 2
    mixer = replace(
        recipe.MIXER, weighting=weights_by_name({"wanted": 1}), total_share=0.4
    )
    copies = Counter(
        row.doc_id for row in mixer.mix(make_documents(spark, rows)).collect()
    )
    assert list(copies.values()) == [2] * 20 and max(copies) < 40
