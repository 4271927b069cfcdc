"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into d + 3 blocks, at least three of the
blocks are equal. Fingerprints are therefore bucketed by every combination of three blocks, and
Hamming distances are checked within each bucket (Manku, Jain and Das Sarma, 2007). This finds every
pair within the distance threshold.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, union_sets
from riskloom.llm.documents import doc_key, filter_documents
from riskloom.llm.skew import salted_shuffle_join
from riskloom.llm.text import iter_segments, small_batches, text_bytes
from riskloom.operators.joins import Lookup
from riskloom.runtime import materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 3
DEFAULT_MAX_BUCKET = 1024

_HASH_SEED = 42
_SHARED_BLOCKS = 3
_BUCKET_KEYS = ["mask", "shared_bits"]


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    max_bucket: int = DEFAULT_MAX_BUCKET,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of similar fingerprints.

    Returns one row per input row with `doc_id`, `doc_key`, `fingerprint`, `component_id` (the
    smallest id in the cluster) and `kept` (true for the document with that id). Texts with no words
    get fingerprint 0 and are clustered like any other. Null ids sort last, ties are broken by the
    smallest `doc_key`, and rows with the same id and text get the same result.
    """
    with small_batches(docs.sparkSession):
        hashed_df = materialize(
            docs.select("doc_id", doc_key(), fingerprint(shingle_words))
        )
    components = connected_components(
        build_similarity_edges(hashed_df, max_distance, max_bucket)
    )
    joined_df = salted_shuffle_join(
        hashed_df,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    members = materialize(
        joined_df.select(
            *hashed_df.columns, F.coalesce("root", "fingerprint").alias("root")
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "doc_key"
    )
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("keeper"))
    return salted_shuffle_join(members, representatives, ["root"]).select(
        *hashed_df.columns,
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("doc_key") == F.col("keeper.doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_copies` cluster, preserving all columns."""
    return filter_documents(
        docs, find_near_copies(docs, shingle_words, max_distance), once=True
    )


def fingerprint(shingle_words: int = DEFAULT_SHINGLE_WORDS) -> Column:
    """Compute a document's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than `shingle_words` is hashed as a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.uint64()).view(pa.int64())

    return simhash(text_bytes()).alias("fingerprint")


def build_similarity_edges(
    df: DataFrame,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    max_bucket: int = DEFAULT_MAX_BUCKET,
) -> DataFrame:
    """Build edges (`a`, `b`) that connect all `fingerprint` values within `max_distance` bits.

    Fingerprints are deduplicated first, and each bucket emits fewer edges than it has members.
    Buckets larger than `max_bucket` are split again on the bits where their members differ. By the
    same pigeonhole argument no pair is lost, so the limit only affects task size.
    """
    if max_bucket < 2**max_distance:
        raise ValueError("max_bucket must be at least 2 ** max_distance")

    def assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
        exploded_df = members.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "shared_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    members = assign_buckets(
        df.select("fingerprint").distinct(), _block_masks(max_distance)
    )
    bucket_dfs = []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        oversized = Lookup.computed(
            members.groupBy(*_BUCKET_KEYS)
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > max_bucket)
            .select(*_BUCKET_KEYS, _refine_masks(max_distance).alias("finer_masks")),
            _BUCKET_KEYS,
        )
        bucket_dfs.append(
            oversized.join(members, "left_anti")
            .groupBy(*_BUCKET_KEYS)
            .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
            .filter(F.size("members") > 1)
            .select("members")
        )
        if not oversized.n_bytes:
            find_edges = partial(_find_bucket_edges, max_distance=max_distance)
            return reduce(DataFrame.union, bucket_dfs).mapInArrow(
                find_edges, "a bigint, b bigint"
            )
        members = materialize(
            assign_buckets(
                oversized.join(members, "inner"), F.col("finer_masks")
            ).distinct()
        )


def _block_masks(max_distance: int) -> Column:
    """Build a bitmask for each combination of blocks that near-duplicates may share."""
    n_blocks = max_distance + _SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, _SHARED_BLOCKS)], np.uint64
    )
    return F.lit(masks.view(np.int64).tolist()).cast("array<bigint>")


def _refine_masks(max_distance: int) -> Column:
    """Extend a bucket's `mask` with each of the `max_distance + 1` blocks of its `varying` bits."""
    n_blocks = max_distance + 1
    return F.expr(f"""transform(sequence(0, {max_distance}), block -> aggregate(
                filter(
                    filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                    (bit, n) -> n % {n_blocks} = block),
                mask,
                (finer, bit) -> finer | shiftleft(1L, bit)))""")


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the first member of its connected component within the bucket.

    Comparisons are vectorized across all buckets in a batch. Members are compared at offset 1, then
    offset 2, and so on, which avoids holding all pairs in memory at once.
    """
    for batch in batches:
        buckets = batch["members"]
        fingerprints = buckets.flatten().to_numpy()
        bits = fingerprints.view(np.uint64)
        sizes = buckets.value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        labels = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            labels = union_sets(labels, matches, matches + offset)
        is_non_root = labels != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[labels[is_non_root]], "b": fingerprints[is_non_root]}
        )


def _simhash(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for segment in iter_segments(data):
        words += segment.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
        words = words[len(hashes) :]
    if not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _HASH_SEED) if words else 0
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"), "little"
    )
