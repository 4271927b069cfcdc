"""Dictionary encoding of low-cardinality columns to reduce shuffle size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup

# Categorical transaction columns that no window feature reads.
PLAIN_CATEGORIES = ("gender", "merchant", "city", "card_type", "status", "is_prime")


def with_dictionary_encoding(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `df` with `columns` dictionary-encoded as a single ID.

    Intended for transforms that shuffle the rows and pass `columns` through without reading them.
    Each distinct combination of values is encoded before the transform and decoded afterwards.
    Encoding is skipped if the dictionary is too large to broadcast.
    """
    columns = [name for name in columns if name in df.columns]
    if not columns:
        return transform(df)
    encoded_id = F.monotonically_increasing_id().alias("_bundle_no")
    lookup = Lookup.computed(
        df.select(*columns).distinct().select("*", encoded_id), columns
    )
    if not lookup.fits_broadcast:
        return transform(df)
    # A struct join key is null-safe: unlike plain columns, its null fields compare as equal.
    join_key = F.struct(*columns).alias("_bundle")
    dictionary = F.broadcast(lookup.table.select(join_key, "_bundle_no"))
    encoded = df.select("*", join_key).join(dictionary, "_bundle", "left")
    result = transform(encoded.drop("_bundle", *columns))
    decoded = result.join(dictionary, "_bundle_no", "left").select("*", "_bundle.*")
    return decoded.select(
        *dict.fromkeys([*df.columns, *result.drop("_bundle_no").columns])
    )
