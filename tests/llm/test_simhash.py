import random
from itertools import combinations

import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    find_near_copies,
    build_similarity_edges,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, prose
from tests.support import assert_same_rows, settings

ALL_BITS = 2**64 - 1


def reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]


def test_near_duplicates_query_matches_brute_force(spark, data_dir, sample_texts):
    clusters = brute_force_clusters(sample_texts)
    expected = [
        (doc_id, f"{fingerprint:016x}", root, doc_id == root)
        for doc_id, fingerprint, root in clusters
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir).collect(), expected)


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(200_000),
        prose(3000, 1),
        prose(3000, 1) + " more",
        "a b c d",
    ]
    rows = find_near_copies(make_documents(spark, texts)).collect()
    actual = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    ]
    assert_same_rows(actual, brute_force_clusters(dict(enumerate(texts))))


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 1024), (3, 16), (1, 8)])
def test_bucket_splitting_preserves_connected_components(spark, distance, max_bucket):
    rng = random.Random(1)
    fingerprints = set()
    for centre in (0, ALL_BITS, rng.getrandbits(64)):
        candidate_bits = [63, *rng.sample(range(63), 21)]
        bit_flips = (rng.sample(candidate_bits, rng.randint(1, 6)) for _ in range(150))
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    expected_edges = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= distance
    }

    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(
        map(
            tuple,
            build_similarity_edges(fingerprints_df, distance, max_bucket).collect(),
        )
    )
    assert edges
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_chain_and_star_components_span_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, n) for n in range(1000, 1400)]
        + [(70, 71)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = dict(
            connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert reference_connected_components(roots, roots.items()) == expected
    assert len(set(roots.values())) == 3


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text, other_text = prose(3000), prose(50, 2)
    rows = [
        (None, text),
        (5, text + " x"),
        (5, text + " x"),
        (9, text),
        (None, other_text),
    ] * 2
    deduped_df = drop_near_duplicates(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df.collect(), [(5, text + " x"), (None, other_text)])
