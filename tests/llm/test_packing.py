import zlib
from collections import defaultdict

import numpy as np

from riskloom.llm import queries, recipe
from riskloom.llm.packing import pack_documents
from riskloom.llm.vocabulary import ID_TYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose


def group_contiguous_chunks(chunks, group_col, offset_col):
    """Group and sort chunks, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        group = groups[chunk[group_col]]
        assert chunk[offset_col] == (
            group[-1][offset_col] + group[-1].length if group else 0
        )
        group.append(chunk)
    return groups


def sequence_lengths(chunks):
    return [
        sum(c.length for c in seq)
        for seq in group_contiguous_chunks(chunks, "sequence_id", "offset").values()
    ]


def test_packing_query_packs_each_token_once_with_little_padding(
    spark, data_dir, sample_texts, library_ids
):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    assert chunks_by_doc.keys() == sample_texts.keys()
    for doc_id, doc_chunks in chunks_by_doc.items():
        token_ids = np.array([*library_ids(sample_texts[doc_id]), 2], ID_TYPE)
        assert {
            sum(c.length for c in doc_chunks),
            *(c.doc_tokens for c in doc_chunks),
        } == {len(token_ids)}
        assert all(
            c.ids_crc32 == zlib.crc32(token_ids[c.start : c.start + c.length])
            for c in doc_chunks
        )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_partial_sequences_are_merged_across_partitions(spark, library_ids):
    texts = [*EDGE_CASE_TEXTS, *(prose(n % 17, n) for n in range(150)), prose(20_000)]
    docs_df = make_documents(spark, texts).repartition(12)
    chunks = pack_documents(
        docs_df, recipe.load_vocabulary(spark), 7, 64, 3, max_padding=2
    ).collect()
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks_by_doc[doc_id]), ID_TYPE
        )
        assert token_ids.tolist() == [*library_ids(text), 7]
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 64 and sum(length < 62 for length in lengths) <= 1


def test_packing_uses_best_fit_and_evicts_fullest_sequence(spark):
    docs_df = make_documents(
        spark, ["a " * (n - 1) for n in (5, 7, 2, 6, 4, 5)]
    ).coalesce(1)
    chunks = pack_documents(
        docs_df, recipe.load_vocabulary(spark), 2, 10, 2, max_padding=1
    ).collect()
    sequences = sorted(group_contiguous_chunks(chunks, "sequence_id", "offset").items())
    assert [[chunk.doc_id for chunk in seq] for _, seq in sequences] == [
        [1, 2],
        [3, 4],
        [0, 5],
    ]


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    chunks_df = recipe.pack_training_sequences(docs_df).select(
        "doc_id", "start", "length", "offset"
    )
    assert chunks_df.orderBy("offset").collect() == [
        (1, 0, 3, 0),
        (1, 0, 3, 3),
        (None, 0, 1, 6),
    ]
