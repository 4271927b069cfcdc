"""Quality classification by importance resampling (Xie et al., 2023).

A document's importance weight is the ratio of its likelihood under the target (trusted text) model
to its likelihood under the raw corpus model. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, in proportion to their weights.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, uniform
from riskloom.llm.documents import doc_key, filter_documents
from riskloom.llm.ngram_model import NgramModel
from riskloom.llm.text import small_batches
from riskloom.operators.ordering import bucket_by_range, get_values_at_positions
from riskloom.runtime import materialize

DEFAULT_PASSAGE_GRAMS = 256

_WEIGHT_BIN_WIDTH = 1.0


def resample_by_importance(
    docs: DataFrame,
    model: NgramModel,
    k: int | None = None,
    passage_ngrams: int = DEFAULT_PASSAGE_GRAMS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `k` documents, by default as many as have a weight meeting the model's best threshold.

    Returns one row per input row: `doc_id`, `doc_key`, `log_weight`, `gumbel_key` and `kept`. For
    texts longer than `passage_ngrams` n-grams, the log weight is normalised to that length, so that
    document length does not dominate the sampling. Null or empty text has a log weight of 0.

    The noise is a hash of the document id and text, so results are deterministic. Rows with the
    same id and text tie and are kept together, even if the sample then exceeds `k`.
    """
    n_passages = F.greatest(F.col("ratio.n_grams") / passage_ngrams, F.lit(1.0))
    uniform_draw = F.greatest(uniform("gumbel", seed, "doc_key"), F.lit(2.0**-54))
    with small_batches(docs.sparkSession):
        weighted_df = materialize(
            docs.select("doc_id", doc_key(), model.score().alias("ratio"))
            .select(
                "doc_id",
                "doc_key",
                (F.col("ratio.log_ratio") / n_passages).alias("log_weight"),
            )
            .withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform_draw)))
        )
    if k is None:
        threshold = model.best_threshold(weighted_df, "log_weight", _WEIGHT_BIN_WIDTH)
        k = weighted_df.filter(F.col("log_weight") >= threshold).count()
    return weighted_df.withColumn(
        "kept", F.col("gumbel_key") >= _kth_largest_key(weighted_df, k)
    )


def filter_resampled(
    docs: DataFrame, model: NgramModel, k: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows sampled by `resample_by_importance`, with all input columns."""
    return filter_documents(docs, resample_by_importance(docs, model, k, seed=seed))


def _kth_largest_key(weighted_df: DataFrame, k: int) -> float:
    """Return the k-th largest Gumbel key.

    Counts the keys per range bucket and sorts only one bucket, since k grows with the corpus.
    """
    if k <= 0:
        return math.inf
    bucketed_df = bucket_by_range(weighted_df.select("gumbel_key"), "gumbel_key")
    row = get_values_at_positions(
        bucketed_df, [], "gumbel_key", lambda n_rows: [n_rows - k]
    ).first()
    return row.picked[0] if row else -math.inf
