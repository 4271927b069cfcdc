"""Exact deduplication by block naming, in built-in functions alone.

Texts are cut into blocks of a fixed size, and sorting the blocks gives equal ones the same integer
name. Adjacent names are then paired and named in the same way, level by level, until one name is
left per text (Karp, Miller and Rosenberg, 1972). Names come from comparing the values themselves,
so two texts end with the same name only if they are equal. Hashes merely choose where to sort.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import doc_key, filter_documents
from riskloom.llm.skew import find_skewed_keys, salted_shuffle_join
from riskloom.llm.text import lower_ascii, text_or_empty
from riskloom.operators.joins import Lookup, add_salt_counts
from riskloom.runtime import materialize

DEFAULT_BLOCK_BYTES = 4096

# A name is made of a bucket, a rank in it and a level. Its sign marks the most common values.
_BUCKET_BITS, _RANK_BITS, _LEVEL_BITS = 27, 31, 5


def find_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Group the documents whose normalised texts are equal; the one with the largest id stays.

    Returns a row per input row: the columns of `name_texts`, `keep_id`, `group_size` and `kept`.
    Null and empty texts form one group. A null id stays only if its group has no other. If several
    rows of a group have its largest id, the one with the largest `doc_key` stays. Rows that repeat
    both id and text get the same verdict, and each counts towards `group_size`.
    """
    named = materialize(assign_text_ids(docs, normalize, block_bytes))
    groups = named.groupBy("identity").agg(
        F.max(F.struct("doc_id", "doc_key")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return salted_shuffle_join(named, groups, ["identity"]).select(
        *named.columns,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_key") == F.col("keeper.doc_key")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Exactly one row of each group of `find_copies`, with all its columns."""
    return filter_documents(docs, find_copies(docs, normalize, block_bytes), once=True)


def assign_text_ids(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Per input row: `doc_id`, `doc_key`, and the `identity` and `text_sha256` of its normal form.

    Identities hold within one call; the digest is there to recognise a text later on. The text is
    shuffled once. Each further level moves only names, and about half as many as the one before.
    """
    leaves = materialize(
        _assign_node_ids(
            _split_into_blocks(docs, normalize, block_bytes), ["block"], level=0
        )
    )
    most_blocks = leaves.agg(F.max("last_position") + 1).first()[0] or 1
    levels = [leaves]
    for level in range(1, (most_blocks - 1).bit_length() + 1):
        levels.append(
            materialize(
                _assign_node_ids(
                    _pair_adjacent_nodes(levels[-1]), ["left", "right"], level
                )
            )
        )

    roots = [
        nodes.filter(F.col("last_position") == 0).select("doc_key", "name")
        for nodes in levels
    ]
    identities = (
        reduce(DataFrame.union, roots).distinct().withColumnRenamed("name", "identity")
    )
    rows = leaves.filter(F.col("position") == 0).select(
        "doc_id", "doc_key", "text_sha256"
    )
    return salted_shuffle_join(rows, identities, ["doc_key"]).select(
        *rows.columns, "identity"
    )


def _split_into_blocks(
    docs: DataFrame, normalize: Callable[[Column], Column], size: int
) -> DataFrame:
    """A row per block of each text. An empty text has one block, which is empty."""
    data = F.col("data")
    last_position = F.floor(F.greatest(F.length(data) - 1, F.lit(0)) / size).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last_position),
        lambda n: F.substring(data, n * size + 1, size),
    )
    return (
        docs.select(
            "doc_id", doc_key(), normalize(text_or_empty()).cast("binary").alias("data")
        )
        .withColumns({"text_sha256": F.sha2(data, 256), "last_position": last_position})
        .select("*", F.posexplode(blocks).alias("position", "block"))
        .drop("data")
    )


def _pair_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Pair up the names of the unfinished texts. An odd one out is paired with 0, never a name."""
    is_left = F.col("position") % 2 == 0
    halved = [
        F.shiftright(name, 1).alias(name) for name in ("position", "last_position")
    ]
    return (
        nodes.filter(F.col("last_position") > 0)
        .groupBy("doc_key", *halved)
        .agg(
            F.max(F.when(is_left, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~is_left, F.col("name"))), F.lit(0)).alias("right"),
        )
    )


def _assign_node_ids(nodes: DataFrame, value: Sequence[str], level: int) -> DataFrame:
    """Replace the `value` columns by a `name` that equal values share and no others have.

    Values too common for one task are named first, from one row each, and looked up. Their nodes
    then pass through the sort without their value, spread evenly.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*value))
    name = F.shiftleft(F.shiftleft("bucket", _RANK_BITS) + rank, _LEVEL_BITS) + level

    def bucket(*columns: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _BUCKET_BITS)

    dominant = find_skewed_keys(nodes, value)
    nodes = nodes.withColumn("bucket", bucket(*value))
    if dominant is not None:
        common = (
            add_salt_counts(nodes, value, dominant)
            .filter(F.col("_pieces").isNotNull())
            .select("bucket", *value)
            .distinct()
            .select(*value, (-name).alias("common_name"))
        )
        is_rare = F.col("common_name").isNull()
        spread = F.when(is_rare, F.col("bucket")).otherwise(
            bucket("doc_key", "position")
        )
        emptied = {column: F.when(is_rare, F.col(column)) for column in value}
        nodes = Lookup.computed(common, value).join(nodes)
        nodes = nodes.withColumns({"bucket": spread, **emptied})
        name = F.coalesce("common_name", name)
    return nodes.withColumn("name", name).drop("bucket", "common_name", *value)
