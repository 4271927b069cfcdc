"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

Long texts are split into overlapping chunks and tokenized in parallel. Tokens near a chunk's edges
may be wrong, so adjacent chunks are merged only at a stable boundary: both start a pre-token there,
and both have the same token ids and offsets for the whole pre-token on either side. BPE merges
never cross pre-tokens, so the later chunk is correct from that point on. If any overlap has no such
boundary, the text is retried with a larger overlap, in the worst case as a single chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.documents import doc_key
from riskloom.llm.skew import salted_shuffle_join
from riskloom.llm.spans import let
from riskloom.llm.text import text_or_empty
from riskloom.llm.vocabulary import ID_TYPE, Vocabulary
from riskloom.operators.joins import Lookup
from riskloom.runtime import materialize

DEFAULT_CHUNK_CHARS = 32_768
DEFAULT_OVERLAP_CHARS = 128

_OVERLAP_GROWTH_FACTOR = 8

# Maps each boundary in an overlap, keyed by its surrounding tokens, to its token index in the chunk.
_BOUNDARIES_TYPE = pa.map_(pa.binary(), pa.int64())
_ENCODED_FIELDS = [
    ("n_tokens", pa.int64()),
    ("head", _BOUNDARIES_TYPE),
    ("tail", _BOUNDARIES_TYPE),
]


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = DEFAULT_CHUNK_CHARS,
    overlap_chars: int = DEFAULT_OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row.

    `n_tokens` matches the result of tokenizing the whole text at once. Null and empty texts have
    zero bytes and tokens, and duplicate rows are counted separately. Chunks start every
    `chunk_chars` code points. Texts that fit in one chunk need no alignment.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        encoded = vocabulary.encode(text.as_py() for text in texts)
        return pa.array([len(ids) // ID_TYPE.itemsize for ids in encoded], pa.int64())

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > chunk_chars + overlap_chars
    short_counts = texts.where(~is_long).select(
        "doc_id",
        "n_bytes",
        count_tokens_udf(F.col("text").cast("binary")).alias("n_tokens"),
    )
    long_texts = texts.where(is_long).select("*", doc_key())
    return short_counts.unionByName(
        _count_in_chunks(long_texts, vocabulary, chunk_chars, overlap_chars)
    )


def _count_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    chunks = _encode_chunks(texts, vocabulary, stride, overlap)
    docs = chunks.where(F.col("chunk_no") == 0).select("doc_id", "n_bytes", "doc_key")
    count_dfs = []
    while True:
        merged_df = materialize(_merge_chunk_counts(chunks))
        count_dfs.append(merged_df.where("is_aligned"))
        unaligned = Lookup.stored(merged_df.where(~F.col("is_aligned")), ["doc_key"])
        if not unaligned.n_bytes:
            result_df = salted_shuffle_join(
                docs, reduce(DataFrame.union, count_dfs), ["doc_key"]
            )
            return result_df.select("doc_id", "n_bytes", "n_tokens")
        texts = materialize(unaligned.join(texts, "left_semi"))
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunks = _encode_chunks(texts, vocabulary, max(stride, 2 * overlap), overlap)


def _encode_chunks(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Split texts into overlapping chunks and tokenize them.

    Returns one row per chunk with `chunk_no`, `is_last`, `n_tokens`, and the boundaries in its
    leading (`head`) and trailing (`tail`) overlaps.
    """
    segments = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{stride}}}+"), 0)
    overlapping_chunks = let(
        segments,
        lambda parts: F.transform(
            F.sequence(F.lit(0), F.col("n_chunks") - 1),
            lambda i: F.concat_ws(
                "", parts[i], F.substring(F.get(parts, i + 1), 1, overlap)
            ),
        ),
    )
    n_chunks = F.greatest(F.ceil((F.length("text") - overlap) / stride), F.lit(1)).cast(
        "int"
    )
    chunks = (
        texts.withColumn("n_chunks", n_chunks)
        .select("*", F.posexplode(overlapping_chunks).alias("chunk_no", "chunk"))
        .withColumn("is_last", F.col("chunk_no") == F.col("n_chunks") - 1)
        .drop("text", "n_chunks")
        .repartition("doc_key", "chunk_no")
    )
    schema = chunks.drop("chunk").schema
    for field in from_arrow_schema(pa.schema(_ENCODED_FIELDS)):
        schema = schema.add(field)
    encode = partial(
        _encode_batches, vocabulary=vocabulary, stride=stride, overlap=overlap
    )
    return materialize(chunks.mapInArrow(encode, schema))


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk token counts into `n_tokens` and `is_aligned` per `doc_key`.

    `is_aligned` is true if every overlap has a stable boundary, and only then is `n_tokens` valid.
    It is the last chunk's count plus, for each overlap, the number of tokens before the boundary in
    the earlier chunk minus the number before it in the later chunk.
    """
    chunks = chunks.dropDuplicates(["doc_key", "chunk_no"])
    next_heads = chunks.select(
        "doc_key", (F.col("chunk_no") - 1).alias("chunk_no"), "head"
    )
    boundary = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("head")), 0)
    token_delta = F.try_element_at("tail", boundary) - F.try_element_at(
        "head", boundary
    )
    net_tokens = F.when(F.col("is_last"), F.col("n_tokens")).otherwise(token_delta)
    return (
        chunks.drop("head")
        .join(next_heads, ["doc_key", "chunk_no"], "left")
        .groupBy("doc_key")
        .agg(
            F.every(net_tokens.isNotNull()).alias("is_aligned"),
            F.sum(net_tokens).alias("n_tokens"),
        )
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = vocabulary.tokenizer
    # A special token split by a chunk edge is encoded as plain text, so the margin must cover it.
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = 1 + max((len(token.content) for token in special_tokens), default=0)

    def encode(chunk: str) -> tuple:
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32)
        offsets = np.array(encoding.offsets, np.int32).reshape(-1, 2)
        pretoken_bounds = np.flatnonzero(
            np.diff(encoding.word_ids, prepend=-1, append=-1)
        )
        starts = pretoken_bounds[:-2]
        splits = pretoken_bounds[1:-1]
        ends = pretoken_bounds[2:]

        def find_boundaries(overlap_start: int) -> dict[bytes, int]:
            spans = offsets - overlap_start
            in_overlap = (spans[starts, 0] >= margin) & (
                spans[ends - 1, 1] <= overlap - margin
            )
            return {
                np.concatenate(
                    [[split - lo], ids[lo:hi], spans[lo:hi].ravel()], dtype=np.int32
                ).tobytes(): split
                for lo, split, hi in zip(
                    starts[in_overlap],
                    splits[in_overlap],
                    ends[in_overlap],
                    strict=True,
                )
            }

        return len(ids), find_boundaries(0), find_boundaries(stride)

    for batch in batches:
        results = [encode(chunk.as_py()) for chunk in batch["chunk"]]
        batch = batch.drop_columns("chunk")
        for i, (name, data_type) in enumerate(_ENCODED_FIELDS):
            batch = batch.append_column(
                name, pa.array([row[i] for row in results], data_type)
            )
        yield batch
